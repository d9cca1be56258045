"""Property tests: generated inputs (each example is a batch of cases run as one Spark
job) checked against plain-Python versions of the same rules and against the laws
between layers."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from lendmart.operators import conform, fx
from lendmart.plans.datasets import LABOUR_FORCE
from lendmart.sources.tables import FX_DAILY_SCHEMA, LOAN_SCHEMA, RATE_SERIES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_names(fields):
    """The header-name rule, one field after another."""
    out = []
    for f in fields:
        s = re.sub(r"[^A-Za-z0-9]+", "_", f.strip(" "))
        s = s.strip("_").lower() or "col"
        s = "col_" + s if s[0].isdigit() else s
        if s in out:
            k = 2
            while f"{s}_{k}" in out:
                k += 1
            s = f"{s}_{k}"
        out.append(s)
    return out


field_text = st.text(alphabet=st.sampled_from(list("aAbB1_ -%.")), max_size=5)


value_text = st.one_of(st.none(), st.sampled_from(["", " ", "n/a", "np", "..", "1,204.5", "-0", "+12.50", " 7 ",
                                                   "1e3", "12.", ".5"]),
                       st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(str))


def py_plain(v):
    if v is None:
        return None
    t = v.strip()
    return Decimal(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["M", "A", "Q"]), st.sampled_from(["2020-07", "2021", "2019-Q2", "x-y"]),
                          value_text), min_size=1, max_size=40))
def test_staging_and_curation_laws(spark, rows):
    cols = list(dict.fromkeys(["structure_id", "structure_name", "time_period", "obs_value", "obs_comment"] +
                              [c for ps in (LABOUR_FORCE.leading_pairs, LABOUR_FORCE.trailing_pairs,
                                            LABOUR_FORCE.closing_pairs) for _, a, b in ps for c in (a, b)]))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    data = [tuple({"freq": f, "time_period": p, "obs_value": v}.get(c) for c in cols) for f, p, v in rows]
    raw = spark.createDataFrame(data, schema)
    staged = conform.stage(raw, LABOUR_FORCE)
    got = [r["obs_value"] for r in staged.collect()]
    assert len(got) == len(rows)
    assert got == [py_plain(v) for _, _, v in rows]
    nulls = sum(1 for g in got if g is None)
    assert conform.curate(staged).count() == len(rows) - nulls


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from([None, 1, 7, 15]),
                          st.one_of(st.none(), st.integers(1, 10**6))), min_size=1, max_size=40),
       st.lists(st.tuples(st.integers(0, 40), st.integers(1, 28), st.one_of(st.none(), st.integers(1, 2000))),
                max_size=30))
def test_enrichment_laws(spark, loan_rows, rate_rows):
    base = dt.date(2014, 1, 1)

    def month(i, day=1):
        y, m = divmod(i, 12)
        return dt.date(base.year + y, m + 1, day)

    loans = spark.createDataFrame(
        [(k, None, None if d is None else month(mi, d), None, 1, None, None,
          None if a is None else Decimal(a), None, None, None, None, None, "t")
         for k, (mi, d, a) in enumerate(loan_rows)], LOAN_SCHEMA)
    rates = spark.createDataFrame(
        [(month(mi, d), None if r is None else Decimal(r) / 1000) + (None,) * (len(RATE_SERIES) - 1)
         for mi, d, r in rate_rows], FX_DAILY_SCHEMA)
    fact = {r["loan_key"]: r for r in fx.enrich_loans(loans, rates).collect()}
    assert len(fact) == len(loan_rows)
    months = {}
    for mi, d, r in rate_rows:
        months.setdefault(month(mi), []).append(None if r is None else r / 1000)
    for k, (mi, d, a) in enumerate(loan_rows):
        row = fact[k]
        key = None if d is None else month(mi, d)
        matched = key in months
        assert row["fx_match_status"] == (fx.MATCHED if matched else fx.MISSING)
        quotes = [q for q in months.get(key, []) if q is not None]
        if matched and quotes:
            assert abs(row["usd_to_aud"] - len(quotes) / sum(quotes)) < 1e-9 * row["usd_to_aud"]
            if a is not None:
                assert abs(row["loan_amount_aud"] - a * row["usd_to_aud"]) < 1e-6 * max(1, row["loan_amount_aud"])
        else:
            assert row["usd_to_aud"] is None and row["loan_amount_aud"] is None


def py_add_months(d, k):
    import calendar

    y, m = divmod(d.month - 1 + k, 12)
    y, m = d.year + y, m + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from([1, 15, 28, 29, 30, 31]), st.integers(0, 9),
                          st.one_of(st.none(), st.integers(0, 500))), min_size=1, max_size=30, unique_by=lambda t: t[:2]))
def test_trailing_window_matches_python(spark, rows):
    import calendar

    from lendmart.operators.analytics import trailing_months

    data = []
    for mi, day, n, amount in rows:
        y, m = divmod(mi, 12)
        y, m = 2014 + y, m + 1
        d = dt.date(y, m, min(day, calendar.monthrange(y, m)[1]))
        data.append((d, n, amount))
    data = list({d: (d, n, a) for d, n, a in data}.values())
    mart = spark.createDataFrame(data, "issue_month date, loan_count bigint, amount bigint")
    got = {r["issue_month"]: (r["n"], r["a"]) for r in
           trailing_months(mart, "issue_month", {"n": "loan_count", "a": "amount"}).collect()}
    for d, _, _ in data:
        lo = py_add_months(d, -11)
        window = [(n, a) for e, n, a in data if lo <= e <= d]
        assert got[d] == (sum(n for n, _ in window), sum(a or 0 for _, a in window))

"""Jobs without a fixed output, tested against brute force (pandas over the same rows),
their stated laws, or held-out accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lendmart.operators import quality, upsert
from lendmart.plans import jobs
from lendmart.sources import tables


def test_approx_distinct_within_five_percent(spark, sf01):
    loans = tables.read_loans(spark, sf01)
    got = {r["column_name"]: (r["approx_distinct"], r["null_count"])
           for r in quality.approx_profile_columns(loans).collect()}
    pdf = loans.toPandas()
    assert set(got) == set(pdf.columns)
    for c in pdf.columns:
        exact = pdf[c].dropna().nunique()
        assert abs(got[c][0] - exact) <= 0.05 * exact, c
        assert got[c][1] == pdf[c].isna().sum(), c


def test_quantiles_are_member_values_within_rank_error(spark, sf01):
    got = jobs.monthly_amount_quantiles(spark, sf01).toPandas()
    pdf = tables.read_loans(spark, sf01).select("issue_month", "loan_amount_usd").toPandas()
    pdf = pdf[pdf.issue_month.notna()]
    assert len(got) == pdf.issue_month.nunique()
    for row in got.itertuples():
        amounts = np.sort(pdf.loc[pdf.issue_month == row.issue_month, "loan_amount_usd"].dropna().astype(float).values)
        n = len(amounts)
        assert row.loan_count == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert value is None
                continue
            v = float(value)
            lo, hi = np.searchsorted(amounts, v, "left") + 1, np.searchsorted(amounts, v, "right")
            assert lo <= hi, "value is one of the month's amounts"
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sample_rows_are_distinct_fact_rows(spark, sf01):
    fact = jobs.fct_loans_aud(spark, sf01).drop("fx_enriched_at")
    sample = jobs.sample_loan_rows(spark, sf01).drop("fx_enriched_at")
    assert sample.count() == 20
    assert sample.subtract(fact).count() == 0


def test_sample_periods(spark, sf01):
    got = jobs.sample_periods(spark, sf01).toPandas()
    raw = tables.read_statistics(spark, sf01)
    for name, df in raw.items():
        periods = set(r[0] for r in df.select("time_period").distinct().collect())
        mine = got.loc[got.table_name == name, "time_period"].tolist()
        assert len(mine) == min(8, len(periods)) and len(set(mine)) == len(mine)
        assert set(mine) <= periods


def test_top_borrowers_against_pandas(spark, sf01):
    got = jobs.top_borrower_exposure(spark, sf01).toPandas()
    pdf = tables.read_loans(spark, sf01).select("borrower_profile_key", "loan_amount_usd").toPandas()
    pdf["amt"] = pdf.loan_amount_usd.astype(float)
    g = pdf.groupby("borrower_profile_key").agg(n=("amt", "size"), total=("amt", "sum")).reset_index()
    g = g.sort_values(["total", "borrower_profile_key"], ascending=[False, True]).head(100)
    assert got["rank"].tolist() == list(range(1, 101))
    assert got.borrower_profile_key.tolist() == g.borrower_profile_key.tolist()
    assert np.allclose(got.share.astype(float), g.total / pdf.amt.sum())


def test_upsert_keeps_one_current_row_and_is_idempotent(spark, sf01):
    fact = jobs.fct_loans_aud(spark, sf01)
    once = upsert.merge_current_rows(None, fact, "loan_key", upsert.loan_precedence())
    twice = upsert.merge_current_rows(once, fact, "loan_key", upsert.loan_precedence())
    n_keys = fact.select("loan_key").distinct().count()
    assert once.count() == n_keys == once.select("loan_key").distinct().count()
    conflicting = (fact.groupBy("loan_key").agg(F.max((F.col("default_flag") == 1).cast("int")).alias("bad"),
                                                F.countDistinct("default_flag").alias("k"))
                       .filter("k > 1"))
    resolved = once.join(conflicting, "loan_key")
    assert resolved.filter((F.col("bad") == 1) & (F.col("default_flag") != 1)).count() == 0
    cols = [c for c in fact.columns if c != "fx_enriched_at"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0


def test_correction_wins_over_stored_row(spark):
    target = spark.createDataFrame([(1, 0, "old"), (2, 1, "keep")], "loan_key long, default_flag int, note string")
    changes = spark.createDataFrame([(1, None, "new")], "loan_key long, default_flag int, note string")
    merged = {r["loan_key"]: r["note"] for r in
              upsert.merge_current_rows(target, changes, "loan_key", upsert.loan_precedence()[:1]).collect()}
    assert merged == {1: "new", 2: "keep"}


def test_rollup_levels_add_up(spark, sf01):
    got = jobs.portfolio_by_year_purpose(spark, sf01).toPandas()
    total = got[got.level == "total"]
    assert len(total) == 1 and total.issue_year.isna().all() and total.loan_purpose_key.isna().all()
    years = got[got.level == "year"]
    details = got[got.level == "detail"]
    assert years.loan_count.sum() == details.loan_count.sum() == total.loan_count.iloc[0]
    assert total.loan_count.iloc[0] == tables.read_loans(spark, sf01).count()


def test_correlations_against_pandas(spark, sf01):
    got = jobs.macro_loan_correlation(spark, sf01).toPandas()
    mart = jobs.mart_portfolio_with_macro(spark, sf01).toPandas()
    mart = mart[mart.issue_month.notna()]
    x = mart.loan_count.astype(float)
    y = mart.unemployment_rate.astype(float)
    ok = x.notna() & y.notna()
    row = got[(got.measure == "loan_count") & (got.indicator == "unemployment_rate")].iloc[0]
    assert row.months == ok.sum()
    assert abs(row.correlation - np.corrcoef(x[ok], y[ok])[0, 1]) < 1e-9
    assert len(got) == 18


def test_rolling_window_against_pandas(spark, sf01):
    got = jobs.portfolio_rolling_12m(spark, sf01).toPandas().set_index("issue_month")
    mart = jobs.mart_portfolio_monthly(spark, sf01).toPandas()
    mart = mart[mart.issue_month.notna()]
    months = pd.to_datetime(mart.issue_month)
    for m in list(mart.issue_month)[:40]:
        t = pd.Timestamp(m)
        window = mart[(months <= t) & (months >= t - pd.DateOffset(months=11))]
        assert got.loc[m, "trailing_loan_count"] == window.loan_count.sum()
        assert got.loc[m, "trailing_bad_count"] == window.bad_loan_count.sum()


def test_incremental_upsert_into_stored_table(spark, sf01):
    from lendmart.plans.warehouse import upsert_table
    from lendmart.sources.sinks import Warehouse

    wh = Warehouse.for_session(spark)
    fact = jobs.fct_loans_aud(spark, sf01)
    first = fact.filter(F.col("default_flag").isNull() | (F.col("default_flag") != 1))
    upsert_table(wh, "dwh", "upsert_probe", first, "loan_key", upsert.loan_precedence())
    corrections = fact.filter(F.col("default_flag") == 1)
    stored = upsert_table(wh, "dwh", "upsert_probe", corrections, "loan_key", upsert.loan_precedence())
    n_keys = fact.select("loan_key").distinct().count()
    assert stored.count() == n_keys == stored.select("loan_key").distinct().count()
    bad_keys = corrections.select("loan_key").distinct().count()
    assert stored.filter(F.col("default_flag") == 1).count() == bad_keys

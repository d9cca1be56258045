"""Literal edge cases of the conforming, rate, mart and quality operators, on small
rows built here (including NULLs, repeats and malformed values)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from lendmart.functions.numbers import plain_decimal, whole_number_preview
from lendmart.operators import conform, fx, quality, series
from lendmart.plans.datasets import BUSINESS_STRUCTURE, BUSINESS_TURNOVER
from lendmart.sources.tables import FX_DAILY_SCHEMA, LOAN_SCHEMA, RATE_SERIES


def one_col(spark, values, name="v", dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, dtype)]))


def test_plain_decimal_parse(spark):
    rows = one_col(spark, ["12.5", "n/a", None, "1,204.5", "", " 7 ", "-3", "+0.25", "1e5", "12."]) \
        .select(plain_decimal(F.col("v")).alias("d")).collect()
    assert [r["d"] for r in rows] == [Decimal("12.5"), None, None, None, None, Decimal("7"), Decimal("-3"),
                                      Decimal("0.25"), None, None]


def test_whole_number_preview_rounds_half_up(spark):
    assert one_col(spark, ["12.5"]).select(whole_number_preview(F.col("v"))).first()[0] == Decimal(13)


def _raw(spark, dataset, rows):
    """Raw statistics rows with only the columns that staging reads (others NULL)."""
    cols = ["structure_id", "structure_name", "time_period", "obs_value", "obs_comment"]
    for pairs in (dataset.leading_pairs, dataset.trailing_pairs, dataset.closing_pairs):
        for _, code, label in pairs:
            cols += [code, label]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in dict.fromkeys(cols)])
    freq = next(code for stem, code, _ in dataset.leading_pairs if stem == "freq")
    data = [{freq: f, "time_period": p, "obs_value": v} for f, p, v in rows]
    return spark.createDataFrame([tuple(d.get(c) for c in schema.names) for d in data], schema)


def test_period_parts_and_failures(spark):
    raw = _raw(spark, BUSINESS_TURNOVER, [("A", "2020", "12.5"), ("M", "2020-07", "n/a"), ("Q", "2020-Q1", None),
                                          ("M", "2020", "1,204.5")])
    rows = conform.stage(raw, BUSINESS_TURNOVER).select("period_year", "period_month", "obs_value").collect()
    assert [(r[0], r[1]) for r in rows] == [(2020, None), (2020, 7), (None, None), (2020, None)]
    assert [r[2] for r in rows] == [Decimal("12.5"), None, None, None]
    staged = conform.stage(raw, BUSINESS_TURNOVER)
    failed = staged.filter(F.col("obs_value_raw").isNotNull() & F.col("obs_value").isNull()).count()
    assert failed == 2
    assert conform.curate(staged).count() == 1


def test_structure_monthly_rows_get_no_year(spark):
    raw = _raw(spark, BUSINESS_STRUCTURE, [("M", "2020-07", "1")])
    r = conform.stage(raw, BUSINESS_STRUCTURE).first()
    assert (r["period_year"], r["period_month"]) == (None, 7)


def _rates(spark, rows):
    full = [(d, r) + (None,) * (len(RATE_SERIES) - 1) for d, r in rows]
    return spark.createDataFrame(full, FX_DAILY_SCHEMA)


def _loans(spark, rows):
    """Loans with (loan_key, issue_month, amount, default_flag); other columns fixed."""
    out = []
    for key, month, amount, flag in rows:
        out.append((key, f"LN{key:010d}", month, 1, 7, Decimal("50000.00"), Decimal("10.00"), amount, 700,
                    None if flag is None else flag == 1, flag, Decimal("0.00"), Decimal("1.00"), "test"))
    return spark.createDataFrame(out, LOAN_SCHEMA)


def test_reciprocal_of_mean_and_conversion(spark):
    jan = dt.date(2014, 1, 1)
    rates = _rates(spark, [(dt.date(2014, 1, 2), Decimal("0.5")), (dt.date(2014, 1, 3), Decimal("1.0"))])
    m = fx.monthly_mean_rate(rates).first()
    assert m["aud_to_usd"] == pytest.approx(0.75)
    assert m["usd_to_aud"] == pytest.approx(1.3333333333, abs=1e-10)
    fact = fx.enrich_loans(_loans(spark, [(1, jan, Decimal("300.00"), 0)]), rates).first()
    assert fact["loan_amount_aud"] == pytest.approx(400.0)
    assert fact["fx_match_status"] == fx.MATCHED


def test_many_rates_one_loan_row(spark):
    rates = _rates(spark, [(dt.date(2014, 1, d), Decimal("0.8")) for d in range(2, 25)])
    assert fx.enrich_loans(_loans(spark, [(1, dt.date(2014, 1, 1), Decimal("10.00"), 0)]), rates).count() == 1


def test_match_status_rules(spark):
    rates = _rates(spark, [(dt.date(2014, 1, 2), Decimal("0.8")), (dt.date(2014, 2, 3), None)])
    loans = _loans(spark, [(1, dt.date(2014, 3, 1), Decimal("10.00"), 1),   # no rates that month
                           (2, dt.date(2014, 1, 15), Decimal("10.00"), 0),  # mid-month date
                           (3, dt.date(2014, 2, 1), Decimal("10.00"), None),  # only NULL rates
                           (4, None, Decimal("10.00"), 0)])
    got = {r["loan_key"]: (r["fx_match_status"], r["loan_amount_aud"])
           for r in fx.enrich_loans(loans, rates).collect()}
    assert got == {1: (fx.MISSING, None), 2: (fx.MISSING, None), 3: (fx.MATCHED, None), 4: (fx.MISSING, None)}


def test_zero_rate_fails(spark):
    rates = _rates(spark, [(dt.date(2014, 1, 2), Decimal("0"))])
    with pytest.raises(Exception, match="zero"):
        fx.stage_rates(rates).collect()


def test_portfolio_counts_and_null_sums(spark):
    rates = _rates(spark, [(dt.date(2014, 1, 2), Decimal("0.8"))])
    mar = dt.date(2014, 3, 1)
    loans = _loans(spark, [(1, mar, Decimal("1.00"), 1), (2, mar, Decimal("2.00"), 0), (3, mar, None, None)])
    r = series.portfolio_monthly(fx.enrich_loans(loans, rates)).first()
    assert (r["loan_count"], r["bad_loan_count"], r["good_loan_count"]) == (3, 1, 1)
    assert r["total_loan_amount_aud"] is None and r["total_loan_amount_usd"] == Decimal("3.00")
    assert r["missing_exchange_rate_count"] == 3


def _dim(spark, rows, extra_cols):
    cols = ["measure_label", "region_label", "adjustment_type_label", "freq_code", "period_year", "period_month",
            "obs_value"] + extra_cols
    schema = T.StructType([T.StructField(c, T.IntegerType() if c.startswith("period_") else
                                         T.DecimalType(38, 10) if c == "obs_value" else T.StringType())
                           for c in cols])
    return spark.createDataFrame(rows, schema)


def test_macro_mean_max_and_alignment(spark):
    sa, au = "Seasonally Adjusted", "Australia"
    turnover = _dim(spark, [("Business Turnover Index", au, sa, "M", 2020, 1, Decimal(100), "i1"),
                            ("Business Turnover Index", au, sa, "M", 2020, 1, Decimal(110), "i2"),
                            ("Business Turnover Index", au, sa, "M", 2020, 2, Decimal(90), "i1"),
                            ("Business Turnover Index", au, sa, "M", 2020, 13, Decimal(1), "i1")],
                    ["industry_label"])
    labour = _dim(spark, [("Unemployment rate", au, sa, "M", 2020, 2, Decimal(5), "Persons"),
                          ("Unemployment rate", au, sa, "M", 2020, 2, Decimal(12), "Persons"),
                          ("Unemployment rate", au, sa, "M", 2020, 3, Decimal(6), "Persons"),
                          ("Unemployment rate", au, sa, "M", 2020, 3, Decimal(60), "Males")],
                  ["sex_label"])
    got = {r["period_month"]: (r["business_turnover_index"], r["unemployment_rate"])
           for r in series.macro_monthly(turnover, labour).collect()}
    assert got == {dt.date(2020, 1, 1): (105.0, None), dt.date(2020, 2, 1): (90.0, Decimal("12.0000000000")),
                   dt.date(2020, 3, 1): (None, Decimal("6.0000000000")), None: (1.0, None)}


def test_profile_distinct_and_blank(spark):
    r = quality.profile_columns(one_col(spark, ["a", "a", "", " ", None])).first()
    assert (r["distinct_count"], r["blank_count"]) == (3, 2)


def test_duplicates_ignore_stamp(spark):
    schema = "k int, v string, staged_at timestamp"
    df = spark.createDataFrame([(1, None, dt.datetime(2020, 1, 1)), (1, None, dt.datetime(2021, 1, 1)),
                                (2, "x", dt.datetime(2020, 1, 1))], schema)
    r = quality.duplicate_count(df, ["staged_at"]).first()
    assert (r["total_rows"], r["distinct_rows"], r["duplicate_rows"]) == (3, 2, 1)


def test_key_duplicates(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None)], "k int, v string")
    r = quality.key_duplicate_count(df, "k").first()
    assert tuple(r) == (5, 4, 1, 2, 1)


def test_frequency_mix_order(spark):
    df = spark.createDataFrame([("M",), ("M",), ("A",), ("Q",), (None,), ("A",)], "freq string")
    r = quality.raw_inspection(df.withColumn("time_period", F.lit("2020")).withColumn("obs_value", F.lit("1")),
                               "freq").first()
    assert r["freq_mix"] == "A=2,M=2,Q=1,NULL=1"


def test_top_labels_ties_and_nulls_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "measure_label string")
    got = [(r["rank"], r["label"]) for r in quality.top_labels(df, ["measure_label"], 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_table_shape_and_ranges(spark):
    df = spark.createDataFrame([("2020-01", 1), ("2019-12", None), (None, 3)], "p string, v int")
    shape = [tuple(r) for r in quality.table_shape(df).orderBy("position").collect()]
    assert shape == [(0, "p", 3), (1, "v", 3)]
    assert tuple(quality.period_range(df, "p").first()) == (3, "2019-12", "2020-01")
    assert tuple(quality.matched_range(df, "p", F.col("v").isNotNull()).first()) == ("2020-01", "2020-01")


def test_value_counts_order(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), (None,), ("c",)], "s string")
    got = [tuple(r) for r in quality.value_counts(df, "s").collect()]
    assert got == [("b", 2), (None, 2), ("a", 1), ("c", 1)]


def test_first_periods_and_head_tail_order(spark):
    rows = [(dt.date(2020, m, 1), m) for m in (5, 1, 3, 2, 4)] + [(None, 0)]
    df = spark.createDataFrame(rows, "d date, v int")
    assert [r["v"] for r in quality.first_periods(df, "d", 3).collect()] == [1, 2, 3]
    assert [r["v"] for r in quality.first_periods(df, "d", 6).collect()][-1] == 0
    ht = [r["v"] for r in quality.head_and_tail(df.filter("d is not null"), "d", 2).collect()]
    assert ht == [1, 2, 5, 4]


def test_rate_gap_months(spark):
    rates = _rates(spark, [(dt.date(2014, 1, 2), Decimal("0.8")), (dt.date(2014, 4, 1), None),
                           (dt.date(2014, 4, 2), Decimal("0.7"))])
    loans = _loans(spark, [(1, dt.date(2014, 2, 1), Decimal("1.00"), 0), (2, dt.date(2014, 2, 1), None, None),
                           (3, dt.date(2014, 2, 15), Decimal("1.00"), 1), (4, None, Decimal("1.00"), 0)])
    got = sorted(tuple(r) for r in fx.rate_gap_months(rates, loans).collect())
    assert got == [(dt.date(2014, 2, 1), 2), (dt.date(2014, 3, 1), 0)]

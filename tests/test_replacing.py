"""Replacing tables under readers, streams over folders of part files, malformed CSV, and
literal results of the monthly marts and the concentration report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendmart.operators import analytics, quality, series
from lendmart.plans import jobs
from lendmart.sources import tables
from lendmart.sources.sinks import Warehouse


def test_readers_keep_the_version_they_opened(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/versions")
    before = wh.replace(spark.range(3), "mart", "numbers")
    report = before.agg({"id": "sum"})
    after = wh.replace(spark.range(5), "mart", "numbers")
    assert (report.first()[0], before.count(), after.count()) == (3, 3, 5)
    assert wh.table("mart", "numbers").count() == spark.table("mart.numbers").count() == 5
    with pytest.raises(Exception):
        wh.replace(spark.range(2).selectExpr("raise_error('stopped') AS id"), "mart", "numbers")
    assert wh.table("mart", "numbers").count() == 5


def test_streams_read_a_folder_of_parts_and_no_other_table(spark, sf001, scratch):
    data = f"{scratch}/parts"
    loans = spark.read.parquet(f"{sf001}/loans.parquet")
    loans.repartition(3).write.parquet(f"{data}/loans.parquet")
    loans.limit(10).write.parquet(f"{data}/loans_old.parquet")
    spark.read.parquet(f"{sf001}/fx_daily.parquet").write.parquet(f"{data}/fx_daily.parquet")
    assert jobs.incremental_loan_enrichment(spark, data).count() == loans.count()
    streamed, batch = (job(spark, data).agg({"loan_count": "sum"}).first()[0]
                       for job in (jobs.streaming_portfolio_monthly, jobs.mart_portfolio_monthly))
    assert streamed == batch == loans.count()


def test_profile_of_an_empty_table_has_its_columns(spark):
    rows = quality.profile_tables({"t": spark.createDataFrame([], "a string, b string")}).orderBy("column_name").collect()
    assert [tuple(r) for r in rows] == [("t", "a", 0, 0), ("t", "b", 0, 0)]


def test_largest_keys_of_a_year(spark):
    day = dt.date(2015, 3, 1)
    rows = [(day, 2, 7, Decimal(30)), (day, 1, 7, Decimal(30)), (day, None, 8, Decimal(40)), (None, None, 9, None)]
    loans = spark.createDataFrame(rows, "issue_month date, loan_purpose_key int, borrower_profile_key long, loan_amount_usd decimal(18,2)")
    found = {(r.issue_year, r.dimension): tuple(r)[2:] for r in analytics.loan_concentration(loans).collect()}
    assert found[2015, "loan_purpose"] == (1, 3, Decimal("100.00"), 1 / 3, 0.3)
    assert found[2015, "borrower_profile"] == (7, 3, Decimal("100.00"), 2 / 3, 0.6)
    assert found[None, "loan_purpose"] == (None, 1, Decimal("0.00"), None, None)


def test_largest_keys_are_found_without_sorting_all(spark, sf001, capsys):
    analytics.loan_concentration(tables.read_loans(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_macro_mart_takes_means_and_greatest_values(spark):
    head = "measure_label string, region_label string, adjustment_type_label string, freq_code string, "
    tail = "sex_label string, period_year int, period_month int, obs_value decimal(38,10)"
    turnover = [("Business Turnover Index", region, "Seasonally Adjusted", "M", None, 2020, 1, Decimal(v))
                for region, v in (("Australia", 100), ("Australia", 110), ("Victoria", 900))]
    labour = [("Unemployment rate", "Australia", "Seasonally Adjusted", "M", sex, 2020, month, Decimal(v))
              for sex, month, v in (("Persons", 1, 5), ("Persons", 1, 6), ("Males", 1, 9), ("Persons", 2, 7))]
    mart = series.macro_monthly(spark.createDataFrame(turnover, head + tail), spark.createDataFrame(labour, head + tail))
    found = {r.period_month: (r.business_turnover_index, r.unemployment_rate) for r in mart.collect()}
    assert found == {dt.date(2020, 1, 1): (105.0, Decimal(6)), dt.date(2020, 2, 1): (None, Decimal(7))}

"""The CSV export round trip and the typed rate table built from the report sheets."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendmart.operators import sheets
from lendmart.plans import jobs
from lendmart.sources import tables
from tests.compare import assert_rows_equal


def test_csv_export_reads_back_the_clean_rows(spark, sf01):
    clean = sheets.clean_sheets(tables.read_sheet_rows(spark, sf01))
    back = jobs.rate_csv_export(spark, sf01)
    assert back.schema == clean.schema
    assert_rows_equal(back, clean, rel=0.0)


def test_typed_rates_follow_the_series_map(spark, sf01):
    typed = jobs.raw_rates_from_sheets(spark, sf01)
    clean = sheets.clean_sheets(tables.read_sheet_rows(spark, sf01))
    assert typed.count() == clean.count()
    assert list(typed.columns) == ["rate_date"] + list(tables.RATE_SERIES)
    smap = {r["series_id"]: r["column_name"] for r in tables.read_table(spark, sf01, "rate_series_map").collect()}
    pairs = (clean.select(F.to_date("rate_date").alias("d"), F.col("RX_USD").alias("x"))
                  .groupBy("d").agg(F.sort_array(F.collect_list(F.round("x", 6))).alias("x")))
    got = (typed.select(F.col("rate_date").alias("d"), F.col(smap["RX_USD"]).cast("double").alias("y"))
                .groupBy("d").agg(F.sort_array(F.collect_list("y")).alias("y")))
    mismatched = pairs.join(got, "d").filter(F.col("x") != F.col("y")).count()
    assert mismatched == 0

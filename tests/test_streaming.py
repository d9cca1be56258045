"""Streaming jobs: loan files arrive in several parts, the query stops and restarts from
its checkpoint, and the final result equals the batch result over all loans, each row
counted exactly once."""

from __future__ import annotations

import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from lendmart.operators import fx, series
from lendmart.operators.series import PORTFOLIO_METRICS
from lendmart.sources import tables
from lendmart.streaming import enrichment, portfolio
from tests.compare import assert_rows_equal


def _split_loans(spark, sf_dir, folder, parts, which):
    """Write the loans in ``parts`` files (by a hash of all columns, so repeats and late
    rows land anywhere) and keep only the parts in ``which``."""
    loans = tables.read_loans(spark, sf_dir)
    bucket = F.abs(F.xxhash64(*loans.columns)) % parts
    for p in which:
        loans.filter(bucket == p).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p}")


def test_enrichment_restarts_without_loss_or_repeats(spark, sf01, scratch):
    run = tempfile.mkdtemp(prefix="enrich-", dir=scratch)
    src, sink, ckpt = f"{run}/in", f"{run}/fact", f"{run}/ckpt"
    rates = tables.read_fx_daily(spark, sf01)
    _split_loans(spark, sf01, src, 4, [0, 1])
    enrichment.start_loan_enrichment(spark, src, rates, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    first = enrichment.read_enriched(spark, sink).count()
    _split_loans(spark, sf01, src, 4, [2, 3])
    enrichment.start_loan_enrichment(spark, src, rates, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = enrichment.read_enriched(spark, sink)
    expected = fx.enrich_loans(tables.read_loans(spark, sf01), rates)
    assert 0 < first < got.count()
    assert_rows_equal(got.drop("fx_enriched_at"), expected.drop("fx_enriched_at"))


def test_portfolio_stream_updates_months_and_restarts(spark, sf01, scratch):
    run = tempfile.mkdtemp(prefix="mart-", dir=scratch)
    src, mart, ckpt = f"{run}/in", f"{run}/mart", f"{run}/ckpt"
    rates = tables.read_fx_daily(spark, sf01)
    _split_loans(spark, sf01, src, 3, [0])
    portfolio.start_portfolio_stream(spark, src, rates, mart, ckpt).awaitTermination()
    partial = portfolio.read_mart(spark, mart).agg(F.sum("loan_count")).first()[0]
    _split_loans(spark, sf01, src, 3, [1, 2])
    portfolio.start_portfolio_stream(spark, src, rates, mart, ckpt, max_files_per_trigger=1).awaitTermination()
    got = portfolio.read_mart(spark, mart)
    expected = series.portfolio_monthly(fx.enrich_loans(tables.read_loans(spark, sf01), rates)).drop("mart_loaded_at")
    assert partial < got.agg(F.sum("loan_count")).first()[0]
    assert_rows_equal(got.select(*expected.columns), expected)


def test_mart_is_merged_by_many_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "long")
    changed = spark.range(0, 8, 1, 4).select(F.expr("date_add('2014-01-01', int(id))").alias("issue_month"), *(task("id").alias(c) for c in PORTFOLIO_METRICS))
    mart = tempfile.mkdtemp(prefix="mart-", dir=scratch)
    portfolio.merge_changed_months(spark, mart, changed, 0)
    assert {r.loan_count for r in portfolio.read_mart(spark, mart).collect()} == {0, 1, 2, 3}

"""A continuously maintained monthly portfolio mart.

Loans stream in, are enriched against the static rate table, and are aggregated per
issue month by Spark's stateful streaming aggregation. Late loans (older issue months)
simply update their own month: no watermark is set, so nothing is dropped for lateness;
state holds one row per issue month, which the calendar bounds.

In update mode each micro-batch emits the full current figures of the months it
changed. ``foreachBatch`` merges them into the stored mart as a new version,
``version = batch id``, computed from version ``batch id - 1``. A replayed batch
rewrites its own version from the same inputs, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.operators.fx import enrich_loans
from lendmart.operators.series import PORTFOLIO_METRICS, portfolio_aggregates
from lendmart.streaming.enrichment import loan_stream

VERSION = "version"


def _latest_version(spark: SparkSession, mart_dir: str):
    try:
        versions = spark.read.parquet(mart_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None, None
        raise
    latest = versions.agg(F.max(VERSION)).first()[0]
    if latest is None:
        return None, None
    return latest, versions.filter(F.col(VERSION) == latest).drop(VERSION)


def _version(spark: SparkSession, mart_dir: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{mart_dir}/{VERSION}={batch_id}")


def merge_changed_months(spark: SparkSession, mart_dir: str, changed: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id`` of the mart: version ``batch_id - 1`` with the changed
    months replaced (the NULL month included, matched null-safely).

    Batch ids are consecutive and every batch writes its own version, so the previous
    version is read directly, at a cost that does not grow with the number of batches."""
    if batch_id == 0:
        previous = None
    else:
        try:
            previous = _version(spark, mart_dir, batch_id - 1)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            raise ValueError(f"mart version {batch_id - 1} is missing under {mart_dir}; the stream's "
                             "checkpoint belongs to another mart folder") from exc
    # The batch is read twice below; keep its few rows (one per changed month) instead of
    # running the stateful aggregation again.
    changed = changed.select("issue_month", *PORTFOLIO_METRICS).persist()
    try:
        if previous is None:
            merged = changed
        else:
            kept = previous.join(changed.select("issue_month"),
                                 previous["issue_month"].eqNullSafe(changed["issue_month"]), "left_anti")
            merged = kept.unionByName(changed)
        # One file, but not one task for all partitions of the state, as coalesce would have it.
        merged.repartition(1).write.mode("overwrite").parquet(f"{mart_dir}/{VERSION}={batch_id}")
    finally:
        changed.unpersist()


def start_portfolio_stream(spark: SparkSession, source_dir: str, fx_daily: DataFrame, mart_dir: str,
                           checkpoint_dir: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the monthly portfolio mart at ``mart_dir`` current."""
    enriched = enrich_loans(loan_stream(spark, source_dir, glob, max_files_per_trigger), fx_daily)
    monthly = enriched.groupBy("issue_month").agg(*portfolio_aggregates())
    writer = (monthly.writeStream.outputMode("update")
                     .option("checkpointLocation", checkpoint_dir)
                     .foreachBatch(lambda df, batch_id: merge_changed_months(spark, mart_dir, df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The newest stored version of the mart."""
    _, latest = _latest_version(spark, mart_dir)
    if latest is None:
        raise ValueError(f"no mart version stored under {mart_dir}")
    return latest

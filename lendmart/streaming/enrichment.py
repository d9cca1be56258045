"""Continuous loan enrichment: new loan files are converted to AUD as they arrive and
appended to the fact.

The loan stream is joined to the static monthly rate table (always
broadcast), so each micro-batch is a map-only job. The Parquet file sink records committed
batches in its own log next to the data; together with the checkpoint this gives
exactly-once appends: a restarted query resumes after the last committed batch, and
readers of the sink folder never see files of an uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendmart.operators.fx import enrich_loans
from lendmart.sources.tables import LOAN_SCHEMA


def loan_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Loan files arriving anywhere under ``source_dir`` as a stream, or with ``glob`` under the
    tables there whose names match it, each a file or a folder; read with the declared loan
    schema (never inferred)."""
    reader = spark.readStream.schema(LOAN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}" if glob else source_dir)


def start_loan_enrichment(spark: SparkSession, source_dir: str, fx_daily: DataFrame, sink_dir: str,
                          checkpoint_dir: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the enrichment stream. ``fx_enriched_at`` is the time of the micro-batch
    that converted the row. With ``available_now`` the query processes everything
    present and stops; otherwise it keeps running."""
    enriched = enrich_loans(loan_stream(spark, source_dir, glob, max_files_per_trigger), fx_daily)
    writer = (enriched.writeStream.format("parquet")
                      .option("path", sink_dir)
                      .option("checkpointLocation", checkpoint_dir)
                      .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_enriched(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The appended fact, as committed by the stream."""
    return spark.read.parquet(sink_dir)

"""Which loans changed with each delivery: a loan appears only when its current row does.

Every loan file is a delivery, in the order in which the files were written. A micro-batch may
bring any number of them, which are settled in one pass: a loan's rows are put in the order of
their deliveries, after its current row from earlier batches, and those greater by precedence
than all before them are the changes. So the work follows the rows delivered, not the number of
files. Repeated rows and rows that lose to the current one change nothing.

Under one folder, every batch writes its own version of two tables: ``deliveries``, the files
with their numbers, and ``changes``. A batch reads those before it only, and a replayed one
rewrites its own, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendmart.operators.upsert import loan_precedence, ranked_row
from lendmart.sources.tables import LOAN_COLUMNS, LOAN_SCHEMA
from lendmart.streaming.enrichment import loan_stream

CHANGES_SCHEMA = T.StructType([*LOAN_SCHEMA.fields, T.StructField("delivery", T.LongType()), T.StructField("before", LOAN_SCHEMA)])


def delivered_loans(spark: SparkSession, source_dir: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The loan stream with the file of every row and the time at which it was written."""
    return loan_stream(spark, source_dir, glob, max_files_per_trigger).select(
        *LOAN_COLUMNS, F.col("_metadata.file_modification_time").alias("written_at"), F.col("_metadata.file_path").alias("file_path"))


def apply_changes(spark: SparkSession, folder: str, loans: DataFrame, batch_id: int) -> DataFrame:
    """Store the changes by the deliveries of one micro-batch and return them: the loan columns
    of each row that became current, its ``delivery``, and the row ``before`` it, if any. Rows
    without the columns of their file are one delivery."""
    if "file_path" not in loans.columns:
        loans = loans.withColumns({"written_at": F.lit(None).cast("timestamp"), "file_path": F.lit(None).cast("string")})
    files = loans.groupBy("written_at", "file_path").agg(F.min("loan_key"), F.max("loan_key")).collect()
    first = 0
    if batch_id > 0:
        first = spark.read.parquet(f"{folder}/deliveries/batch={batch_id - 1}").agg(F.max("delivery")).first()[0] + 1
    paths = [path for _, path, *_ in sorted(files)] or [None]
    numbers = f"{folder}/deliveries/batch={batch_id}"
    spark.createDataFrame([(path, first + k) for k, path in enumerate(paths)], "path string, delivery long").coalesce(1).write.mode(
        "overwrite").parquet(numbers)

    ranked = ranked_row(list(LOAN_COLUMNS), loan_precedence()).alias("ranked")
    rows = (loans.join(F.broadcast(spark.read.parquet(numbers)), F.col("file_path").eqNullSafe(F.col("path")))
            .select("loan_key", "delivery", ranked))
    keys = [key for *_, least, greatest in files for key in (least, greatest) if key is not None]
    if batch_id > 0 and keys:
        # Files whose keys lie outside the delivered ones are skipped.
        earlier = (spark.read.schema(LOAN_SCHEMA).option("basePath", f"{folder}/changes")
                   .parquet(*(f"{folder}/changes/batch={k}" for k in range(batch_id))).where(F.col("loan_key").between(min(keys), max(keys))))
        held = earlier.join(loans.select("loan_key").distinct(), "loan_key", "left_semi")
        rows = rows.unionByName(held.select("loan_key", F.lit(-1).cast("long").alias("delivery"), ranked))
    in_order = Window.partitionBy("loan_key").orderBy("delivery", F.desc("ranked"))
    best = F.max("ranked").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = rows.withColumn("best", best).where("delivery >= 0 AND (best IS NULL OR ranked > best)")
    path = f"{folder}/changes/batch={batch_id}"
    changes.select("ranked._row.*", "delivery", F.col("best._row").alias("before")).write.mode("overwrite").parquet(path)
    return spark.read.schema(CHANGES_SCHEMA).parquet(path)


def start_loan_changes(spark: SparkSession, source_dir: str, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write the changes by all loan files in ``source_dir`` that ``folder`` hasn't seen yet. Rows
    without a loan_key are no loan's and never appear."""
    def write(loans: DataFrame, batch_id: int) -> None:
        apply_changes(spark, folder, loans, batch_id)

    return (delivered_loans(spark, source_dir, glob, max_files_per_trigger).where("loan_key IS NOT NULL").writeStream
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).foreachBatch(write).start())


def read_loan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes so far: the loan columns, and ``delivery``, counted from 0."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{folder}/changes").select(*LOAN_COLUMNS, "delivery")

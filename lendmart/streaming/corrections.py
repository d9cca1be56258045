"""A monthly portfolio mart in which every loan counts once, kept current by signed changes.

Loans arrive in deliveries, some of them corrected versions of earlier rows. Each file is a
delivery, and only the loans delivered are compared with their current rows. Where a
row becomes current, it adds to its month's sums and the row before it is taken back from
its own. Sums are kept as exact decimals, so taking back leaves no trace.

A micro-batch may bring many deliveries. Beside the changes of loans, it writes its own version
of the table ``months``: the sums of each month after every delivery that changed it. A batch
reads the version before it only, and a replayed one rewrites its own, so a restart neither
loses nor doubles a delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.operators.fx import CONVERTED_AMOUNTS, monthly_mean_rate
from lendmart.operators.series import PORTFOLIO_METRICS
from lendmart.sources.tables import LOAN_COLUMNS
from lendmart.streaming.current_loans import apply_changes, delivered_loans

SUMMED = (*CONVERTED_AMOUNTS.values(), "debt_to_income_ratio")
COUNTED = {"loans": "TRUE", "bad": "row.default_flag = 1", "good": "row.default_flag = 0"}


def _signed_sums() -> list[Column]:
    """The shares of rows that come (sign 1) or go (-1) in their month's sums and counts."""
    sign, total = F.col("sign"), []
    for name in SUMMED:
        value = F.col(f"row.{name}")
        total += [F.coalesce(F.sum(value * sign), F.lit(0)).cast("decimal(38,2)").alias(name),
                  F.coalesce(F.sum(F.when(value.isNotNull(), sign)), F.lit(0)).cast("long").alias(f"{name}_known")]
    return total + [F.coalesce(F.sum(F.when(F.expr(rule), sign)), F.lit(0)).cast("long").alias(name) for name, rule in COUNTED.items()]


def apply_delivery(spark: SparkSession, folder: str, delivery: DataFrame, batch_id: int) -> None:
    """Bring the mart in ``folder`` up to date with the loan rows of one micro-batch, delivery by
    delivery."""
    changes = apply_changes(spark, folder, delivery, batch_id)
    row = F.struct(*LOAN_COLUMNS).alias("row")
    signed = changes.select("delivery", row, F.lit(1).alias("sign")).unionByName(
        changes.where("before IS NOT NULL").select("delivery", F.col("before").alias("row"), F.lit(-1).alias("sign")))
    sums = signed.groupBy(F.col("row.issue_month").alias("issue_month"), "delivery").agg(*_signed_sums())
    if batch_id > 0:
        sums = _newest(spark.read.parquet(f"{folder}/months/batch={batch_id - 1}")).unionByName(sums)
    so_far = Window.partitionBy("issue_month").orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    months = sums.select("issue_month", "delivery", *(F.sum(c).over(so_far).cast(sums.schema[c].dataType).alias(c) for c in sums.columns[2:]))
    months.write.mode("overwrite").parquet(f"{folder}/months/batch={batch_id}")


def _newest(months: DataFrame) -> DataFrame:
    """The sums of each month after the last delivery that changed it."""
    sums = [c for c in months.columns if c not in ("issue_month", "delivery", "batch")]
    newest = months.groupBy("issue_month").agg(F.max(F.struct("delivery", *sums)).alias("newest"))
    return newest.select("issue_month", "newest.*").where("loans > 0")


def start_corrected_portfolio(spark: SparkSession, source_dir: str, folder: str, glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply all deliveries of loan files in ``source_dir`` that ``folder`` hasn't seen yet."""
    return (delivered_loans(spark, source_dir, glob, max_files_per_trigger).writeStream
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
            .foreachBatch(lambda rows, batch_id: apply_delivery(spark, folder, rows, batch_id)).start())


def read_corrected_portfolio(spark: SparkSession, folder: str, fx_daily: DataFrame, delivery: int | None = None) -> DataFrame:
    """The mart after the last delivery, or after an earlier one, counted from 0. All loans of a month have one rate, so its AUD totals
    are its USD totals at that rate."""
    sums = spark.read.parquet(f"{folder}/months")
    wanted = F.col("batch") == sums.agg(F.max("batch")).first()[0] if delivery is None else F.col("delivery") <= delivery
    sums = _newest(sums.where(wanted))
    joined = sums.join(monthly_mean_rate(fx_daily), F.col("issue_month") == F.col("rate_month"), "left")
    rate, matched = F.col("usd_to_aud"), F.col("rate_month").isNotNull()
    known = lambda name, value: F.when(F.col(f"{name}_known") > 0, value)
    figures = {"loan_count": F.col("loans"), "avg_applied_usd_to_aud": rate, "bad_loan_count": F.col("bad"), "good_loan_count": F.col("good"),
               "actual_rba_rate_used_count": F.when(matched, F.col("loans")).otherwise(0).cast("long"),
               "missing_exchange_rate_count": F.when(matched, 0).otherwise(F.col("loans")).cast("long"),
               "avg_dti": known("debt_to_income_ratio", F.col("debt_to_income_ratio").cast("double") / F.col("debt_to_income_ratio_known"))}
    for aud, usd in CONVERTED_AMOUNTS.items():
        figures[f"total_{usd}"] = known(usd, F.col(usd).cast("decimal(28,2)"))
        figures[f"total_{aud}"] = known(usd, F.col(usd).cast("double") * rate)
    return joined.select("issue_month", *(figures[name].alias(name) for name in PORTFOLIO_METRICS))

"""Quality reports for each layer, returned as DataFrames that can be stored and
asserted on. Metrics of one table are computed in one aggregate pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators import quality
from lendmart.operators.fx import MATCHED, MISSING


def side_by_side(frames: list[DataFrame], key: str | None = None) -> DataFrame:
    """Set the columns of one-row aggregates side by side (one row per ``key`` value when
    given) without a join: the rows are unioned, missing columns NULL, and each column
    keeps its one non-NULL value in a single small aggregate."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for c in union.columns if c != key]
    values = [F.max(c).alias(c) for c in cols]
    return union.groupBy(key).agg(*values) if key else union.agg(*values)


def staging_report(table_name: str, staged: DataFrame) -> DataFrame:
    """Rows, period range, NULL values, failed parses and duplicates of a staged table.

    One grouping by every column except the stamp yields the distinct rows with their
    multiplicities; every other metric is a weighted sum over those groups, so the whole
    report costs one shuffle."""
    cols = [c for c in staged.columns if c != "staged_at"]
    groups = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("row_count"),
        F.min("time_period").alias("first_period"),
        F.max("time_period").alias("last_period"),
        F.coalesce(F.sum(F.when(F.col("obs_value").isNull(), n)), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum(F.when(F.col("obs_value_raw").isNotNull() & F.col("obs_value").isNull(), n)),
                   F.lit(0)).cast("bigint").alias("failed_parses"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "first_period", "last_period",
             "null_values", "failed_parses",
             (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"))


def curated_report(table_name: str, curated: DataFrame) -> DataFrame:
    """Rows, period range and NULL values (always 0) of a curated table."""
    return curated.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("time_period").alias("first_period"),
        F.max("time_period").alias("last_period"),
        F.count_if(F.col("obs_value").isNull()).cast("bigint").alias("null_values"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "first_period", "last_period",
             "null_values")


def fx_report(rates: DataFrame, fact: DataFrame) -> DataFrame:
    """Rate coverage, loans by match status, month ranges and control totals in one row.
    The AUD total covers matched loans only, the USD total all loans."""
    r = rates.agg(
        F.count(F.lit(1)).cast("bigint").alias("rate_rows"),
        F.min("rate_date").alias("first_rate_date"),
        F.max("rate_date").alias("last_rate_date"),
    )
    matched = F.col("fx_match_status") == MATCHED
    f = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("loan_rows"),
        F.count_if(matched).cast("bigint").alias("matched_loans"),
        F.count_if(F.col("fx_match_status") == MISSING).cast("bigint").alias("missing_loans"),
        F.min("issue_month").alias("first_issue_month"),
        F.max("issue_month").alias("last_issue_month"),
        F.min(F.when(matched, F.col("issue_month"))).alias("first_matched_month"),
        F.max(F.when(matched, F.col("issue_month"))).alias("last_matched_month"),
        F.sum("loan_amount_usd").alias("total_loan_amount_usd"),
        F.sum("loan_amount_aud").alias("total_loan_amount_aud"),
    )
    return side_by_side([r, f]).select(*r.columns, *f.columns)


def mart_report(table_name: str, mart: DataFrame, month: str, metrics: list[str]) -> DataFrame:
    """Per checked metric of a mart: the mart's rows, month range and that metric's NULL
    count, from one aggregate pass."""
    row = mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        *[F.count_if(F.col(m).isNull()).cast("bigint").alias(m) for m in metrics],
    )
    return (row.unpivot(["row_count", "first_month", "last_month"], metrics, "metric", "null_count")
               .select(F.lit(table_name).alias("table_name"), "metric", "row_count", "first_month",
                       "last_month", "null_count"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def top_labels_report(curated: dict[str, DataFrame], dimensions=("measure", "region", "industry"),
                      k: int = 10) -> DataFrame:
    """Top ``k`` labels of each dimension a curated table has, for every table."""
    parts = []
    for name, df in curated.items():
        dims = [f"{d}_label" for d in dimensions if f"{d}_label" in df.columns]
        ranked = quality.top_labels(df, dims, k)
        parts.append(ranked.select(F.lit(name).alias("table_name"),
                                   F.regexp_replace("dimension", "_label$", "").alias("dimension"),
                                   "rank", "label", "row_count"))
    return union_all(parts)

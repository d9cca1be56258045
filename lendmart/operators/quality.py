"""Profiling and data-quality aggregations.

Each check is written as few aggregate passes as possible: many metrics go into one
``agg`` (one scan, partial aggregation per task), and per-column profiles unpivot once
instead of planning one distinct aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.numbers import is_plain_number, whole_number_preview


def _unpivot_rows(df: DataFrame, columns: list[str], name: str = "column_name",
                  value: str = "value") -> DataFrame:
    """One ``(name, value)`` row per input row and column, values cast to text."""
    return df.unpivot([], [F.col(c).cast("string").alias(c) for c in columns], name, value)


def table_shape(df: DataFrame) -> DataFrame:
    """The table's columns with its row count: ``(position, column_name, row_count)``.
    One count aggregate; the column list is schema metadata."""
    rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return rows.select(F.posexplode(F.array(*[F.lit(c) for c in df.columns])).alias("position", "column_name"),
                       "row_count").select(F.col("position").cast("int"), "column_name", "row_count")


def period_range(df: DataFrame, column: str) -> DataFrame:
    """Row count with the first and last value of ``column`` (text compares as text)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                  F.min(column).alias("first_period"), F.max(column).alias("last_period"))


def matched_range(df: DataFrame, column: str, predicate: Column) -> DataFrame:
    """First and last value of ``column`` among rows matching ``predicate``."""
    return df.agg(F.min(F.when(predicate, F.col(column))).alias("first_matched"),
                  F.max(F.when(predicate, F.col(column))).alias("last_matched"))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count per column in one pass: ``(column_name, null_count)``."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct count (non-NULL values, compared exactly) and blank count (NULL or
    exactly the empty string) per column: ``(column_name, distinct_count, blank_count)``.
    See :func:`profile_tables`."""
    table = df.select(*columns) if columns else df
    return profile_tables({"": table}).drop("table_name")


def approx_profile_columns(df: DataFrame, lg_config_k: int = 13, columns: list[str] | None = None) -> DataFrame:
    """Approximate distinct count and exact NULL count per column, in one scan.

    Each column's values are hashed to 64 bits (NULL stays NULL) and summarised by a
    mergeable HyperLogLog sketch (``hll_sketch_agg`` with ``2 ** lg_config_k`` buckets;
    relative standard error about 1.04 / sqrt(2 ** lg_config_k), 1.2% at the default).
    Each task builds one sketch per column and only the sketches are shuffled and
    merged, so the cost does not depend on how skewed or how distinct a column is."""
    columns = list(columns or df.columns)
    hashed = df.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias(c) for c in columns])
    row = hashed.agg(*[F.hll_sketch_agg(c, lg_config_k).alias(f"s{i}") for i, c in enumerate(columns)],
                     *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                    F.hll_sketch_estimate(f"s{i}").cast("bigint").alias("approx_distinct"),
                                    F.col(f"n{i}").cast("bigint").alias("null_count"))
                           for i, c in enumerate(columns)])
    return row.select(F.inline(per_column))


def profile_tables(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct count and blank count for every column of several tables in one
    job: ``(table_name, column_name, distinct_count, blank_count)``.

    All tables are unpivoted into one ``(table, column, value)`` stream and grouped once
    by value (combining per task before the shuffle); the second grouping runs over the
    distinct values only. Blank (NULL or exactly '') counts are weighted by the value
    multiplicities of the same pass."""
    long = None
    for name, df in tables_by_name.items():
        part = _unpivot_rows(df, list(df.columns)).select(F.lit(name).alias("table_name"), "column_name", "value")
        long = part if long is None else long.unionByName(part)
    per_value = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    blank = F.col("value").isNull() | (F.col("value") == "")
    found = per_value.groupBy("table_name", "column_name").agg(
        F.count("value").alias("_distinct"), F.sum(F.when(blank, F.col("_n"))).alias("_blank"))
    # A table without rows has its columns too.
    every = long.sparkSession.createDataFrame(
        [(name, column) for name, df in tables_by_name.items() for column in df.columns], "table_name string, column_name string")
    return every.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("_distinct", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce("_blank", F.lit(0)).cast("bigint").alias("blank_count"))


def duplicate_count(df: DataFrame, exclude: list[str] | tuple = ()) -> DataFrame:
    """Total rows, distinct rows over every column except ``exclude`` (NULLs comparing
    equal) and their difference. Duplicates are counted, never removed."""
    cols = [c for c in df.columns if c not in exclude]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def key_versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: its rows (``deliveries``) and its distinct rows (``versions``, NULLs
    comparing equal).

    Two aggregations, both combining per task before their shuffle: by all columns
    (exact repeats collapse where they are read) and then by key over the distinct rows.
    A key holding a large share of the rows therefore never lands in one task; the second
    shuffle moves one partial row per key and task."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.groupBy(key).agg(F.sum("_n").cast("bigint").alias("deliveries"),
                                 F.count(F.lit(1)).cast("bigint").alias("versions"))


def key_duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """Exact repeated rows plus repeated keys (on more than one row) and conflicting keys
    (whose rows are not all identical)."""
    keys = key_versions(df, key)
    return keys.agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("deliveries") > 1).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("conflicting_keys"),
    ).select("total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
             "repeated_keys", "conflicting_keys")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys delivered on more than one row: ``(key, deliveries, versions, conflicting)``,
    ``conflicting`` meaning the deliveries disagree."""
    return (key_versions(df, key).filter(F.col("deliveries") > 1)
                                 .withColumn("conflicting", F.col("versions") > 1))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each value, largest first (ties by value, NULL last); NULL is a group."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), F.asc_nulls_last(column)))


def frequency_mix(column: str) -> Column:
    """Aggregate expression over pre-grouped ``(column, n)`` rows giving 'code=count'
    pairs joined by ',', largest count first, ties by code, NULL written 'NULL'."""
    pairs = F.collect_list(F.struct(F.col("n").alias("n"), F.col(column).alias("code")))

    def order(a: Column, b: Column) -> Column:
        return (F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
                 .when(a["code"].isNull() & b["code"].isNull(), 0)
                 .when(a["code"].isNull(), 1).when(b["code"].isNull(), -1)
                 .when(a["code"] < b["code"], -1).when(a["code"] > b["code"], 1)
                 .otherwise(0))

    rendered = F.transform(F.array_sort(pairs, order),
                           lambda p: F.concat(F.coalesce(p["code"], F.lit("NULL")), F.lit("="),
                                              p["n"].cast("string")))
    return F.array_join(rendered, ",")


def raw_inspection(df: DataFrame, freq_column: str, period: str = "time_period",
                   value: str = "obs_value") -> DataFrame:
    """One-row first look at a raw table: width, rows, period range (compared as text),
    NULL and non-numeric observation values, and the frequency mix.

    The frequency mix groups by the (few) frequency codes first and then gathers those
    groups, so only one short row per code reaches the final aggregate."""
    metrics = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.count_if(F.col(value).isNull()).cast("bigint").alias("null_values"),
        F.count_if(F.col(value).isNotNull() & ~F.coalesce(is_plain_number(F.col(value)), F.lit(False)))
         .cast("bigint").alias("non_numeric_values"),
    )
    mix = (df.groupBy(freq_column).agg(F.count(F.lit(1)).alias("n"))
             .agg(frequency_mix(freq_column).alias("freq_mix")))
    union = metrics.unionByName(mix, allowMissingColumns=True)
    return union.agg(*[F.max(c).alias(c) for c in union.columns]).select(
        F.lit(len(df.columns)).cast("int").alias("column_count"), "row_count", "first_period",
        "last_period", "null_values", "non_numeric_values", "freq_mix")


def coercion_preview(df: DataFrame, column: str = "obs_value", n: int = 5) -> DataFrame:
    """A few present values beside their whole-number parse, in value order."""
    return (df.filter(F.col(column).isNotNull())
              .select(F.col(column).alias("raw_value"), whole_number_preview(F.col(column)).alias("parsed"))
              .orderBy("raw_value").limit(n))


def top_labels(df: DataFrame, dimensions: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent labels of each dimension column: ``(dimension, rank, label,
    row_count)``, ties by label ascending with NULL last.

    One unpivot and one aggregate; the ranking window then runs over the distinct
    labels, partitioned by dimension."""
    counts = (_unpivot_rows(df, dimensions, "dimension", "label")
              .groupBy("dimension", "label").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))
    w = Window.partitionBy("dimension").orderBy(F.desc("row_count"), F.asc_nulls_last("label"))
    return (counts.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select("dimension", F.col("rank").cast("int"), "label", "row_count"))


def sample_rows(df: DataFrame, n: int = 20, seed: int | None = None) -> DataFrame:
    """Exactly ``n`` random rows (all rows when fewer), no row taken twice.

    Each task keeps its own ``n`` best random keys before one final merge, so the sample
    never gathers more than ``n`` rows per task."""
    key = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("_sample_key", key).orderBy("_sample_key").limit(n).drop("_sample_key")


def sample_distinct(df: DataFrame, column: str, n: int = 8, group: str | None = None,
                    seed: int | None = None) -> DataFrame:
    """``n`` random distinct values of ``column`` (NULL counts as a value), per ``group``
    when given."""
    distinct = df.select(*([group] if group else []), column).distinct()
    key = F.rand(seed) if seed is not None else F.rand()
    if not group:
        return sample_rows(distinct, n, seed)
    w = Window.partitionBy(group).orderBy("_sample_key")
    return (distinct.withColumn("_sample_key", key)
                    .withColumn("_pick", F.row_number().over(w))
                    .filter(F.col("_pick") <= n)
                    .drop("_sample_key", "_pick"))


def first_periods(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest rows by ``key``, NULL keys last."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def head_and_tail(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """First and last ``n`` rows by ``key``."""
    head = df.orderBy(F.asc_nulls_last(key)).limit(n)
    tail = df.orderBy(F.desc_nulls_first(key)).limit(n)
    return head.unionByName(tail)


def loan_faults() -> Column:
    """The rules that a loan row breaks, as a list of names: monthly marts would misplace or
    misread such a row. A sound row has an empty list."""
    month, flag = F.col("issue_month"), F.col("default_flag")
    rules = {
        "missing_issue_month": month.isNull(),
        "issue_month_not_first_day": month != F.trunc(month, "month"),
        "unknown_default_flag": ~flag.isin(0, 1),
        "default_fields_disagree": ~F.col("is_defaulted").eqNullSafe(flag == 1),
    }
    return F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))

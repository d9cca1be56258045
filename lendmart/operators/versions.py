"""Comparing two versions of a table.

Rows are first compared by checksums that don't depend on their order: every row falls into
a bucket by its hash, and only buckets whose checksums differ are looked at row by row. Two
versions that are nearly the same thus shuffle a few checksums and the rows near a change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
# Figures count as equal within this share of the larger one.
TOLERANCE = 1e-9


def _hashed(rows: DataFrame, buckets: int) -> DataFrame:
    names = [F.col(f"`{c}`") for c in rows.columns]
    # NULLs leave a hash as it is, so where they stand is hashed too.
    nulls = F.concat(*(F.when(c.isNull(), "0").otherwise("1") for c in names))
    found = F.xxhash64(*names, nulls)
    return rows.select(F.struct("*").alias("row"), F.pmod(found, F.lit(buckets)).alias("bucket"),
                       found.alias("hash"), F.xxhash64(nulls, *reversed(names), F.lit(1)).alias("other"))


def changed_rows(old: DataFrame, new: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The rows whose number of copies differs between ``old`` and ``new``, which have the same
    columns: those columns, old_copies and new_copies. NULL equals NULL."""
    sides = [_hashed(side, buckets) for side in (old, new.select(*old.columns))]
    sums = [side.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.col("hash").cast("decimal(38,0)")).alias("hash"),
                                       F.sum(F.col("other").cast("decimal(38,0)")).alias("other")) for side in sides]
    # Sums of equal rows are equal, repeated ones counted; a bucket in one version only differs too.
    differing = (sums[0].unionByName(sums[1]).groupBy("bucket", "n", "hash", "other").count()
                 .where("count = 1").select("bucket").distinct())
    rows = reduce(DataFrame.unionByName, (
        side.join(F.broadcast(differing), "bucket", "left_semi").select("row", F.lit(k).alias("side")) for k, side in enumerate(sides)))
    copies = rows.groupBy("row").agg(F.count_if(F.col("side") == 0).alias("old_copies"), F.count_if(F.col("side") == 1).alias("new_copies"))
    return copies.where("old_copies <> new_copies").select("row.*", "old_copies", "new_copies")


def _differ(a: Column, b: Column) -> Column:
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


def changed_figures(current: DataFrame, new: DataFrame, key: str, figures: list[str]) -> DataFrame:
    """(key, figure, current_value, new_value): every figure that differs between two versions
    of a table with one row per ``key``, NULL being a key of its own. A missing row has NULL figures."""
    sides = [side.unpivot([key], [F.col(c).cast("double").alias(c) for c in figures], "figure", value)
             for side, value in ((current, "current_value"), (new, "new_value"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(key, "figure").agg(
        F.max("current_value").alias("current_value"), F.max("new_value").alias("new_value"))
    return both.where(_differ(F.col("current_value"), F.col("new_value")))

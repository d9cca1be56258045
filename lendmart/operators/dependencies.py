"""Which columns of a table determine which others.

Columns X determine A when no two rows agree in all of X and differ in A. All minimal
dependencies with a few determining columns are found level by level, smaller X first.

A sample of rows refutes most candidates: two sampled rows that break a dependency break it
in the whole table too. Only what the sample leaves is tested over all rows, many X in one
pass, and every pass adds rows to the sample that agree in an X but not elsewhere, which
refute others. The answer is exact; the sample only saves passes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLED_ROWS = 10_000
# Sets of columns that one pass over the table tests.
TESTED_AT_ONCE = 50


def _codes(df: DataFrame) -> DataFrame:
    """The distinct rows with each value as a number, NULL as 0, so that NULL equals NULL."""
    return df.select(*(F.when(F.col(f"`{c}`").isNull(), F.lit(0)).otherwise(F.xxhash64(F.col(f"`{c}`").cast("string"))).alias(f"c{k}")
                       for k, c in enumerate(df.columns))).distinct()


def _differing(rows: np.ndarray, x: tuple[int, ...]) -> np.ndarray:
    """For each column whether two of ``rows`` agree in all of ``x`` and differ there."""
    if len(rows) == 0:
        return np.zeros(rows.shape[1], bool)
    rows = rows[np.lexsort([rows[:, c] for c in x])] if x else rows
    alike = (rows[1:, x] == rows[:-1, x]).all(axis=1)
    return (rows[1:][alike] != rows[:-1][alike]).any(axis=0)


def _tested(codes: DataFrame, sets: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ``sets`` and each column whether the whole table breaks the dependency,
    and rows that agree in a set but not everywhere."""
    names, row = codes.columns, F.struct(F.xxhash64(*codes.columns), *codes.columns)
    keys = F.array(*(F.struct(F.lit(k).alias("x"), F.xxhash64(F.lit(0), *(f"c{c}" for c in x)).alias("key")) for k, x in enumerate(sets)))
    groups = codes.select("*", row.alias("row"), F.explode(keys).alias("t")).groupBy("t.x", "t.key").agg(
        F.min("row").alias("a"), F.max("row").alias("b"), *(F.min(c).alias(f"least_{c}") for c in names), *(F.max(c).alias(c) for c in names))
    found = groups.groupBy("x").agg(*(F.bool_or(F.col(f"least_{c}") != F.col(c)) for c in names),
                                    F.max(F.when(F.col("a") != F.col("b"), F.struct("a", "b")))).orderBy("x").collect()
    seen = [list(row)[1:] for r in found if r[-1] is not None for row in r[-1]]
    return np.array([list(r)[1:-1] for r in found]).reshape(-1, len(names)), np.array(seen, np.int64).reshape(-1, len(names))


def minimal_dependencies(df: DataFrame, most: int = 3, sampled_rows: int = SAMPLED_ROWS) -> list[tuple[tuple[int, ...], int]]:
    """All (X, A) of column positions where X, ``most`` columns or fewer, determines A and no
    part of X does. In an empty table no columns determine every one."""
    codes = _codes(df).checkpoint()
    width = len(codes.columns)
    rows = np.array(codes.orderBy(F.xxhash64(*codes.columns)).limit(sampled_rows).collect(), np.int64).reshape(-1, width)
    complete = len(rows) < sampled_rows
    known: list[list[set]] = [[] for _ in range(width)]
    held_by = lambda x, a: any(part <= x for part in known[a])
    found = []
    for size in range(most + 1):
        # A set with a column that the others determine gives nothing minimal.
        left = [x for x in combinations(range(width), size) if not any(held_by({*x} - {c}, c) for c in x)]
        left = {x: open_ for x in left if (open_ := [a for a in range(width) if a not in x and not held_by({*x}, a)])}
        confirmed, fresh = [], rows
        while left:
            for x in list(left):
                breaks = _differing(fresh, x)
                left[x] = [a for a in left[x] if not breaks[a]]
                if not left[x]:
                    del left[x]
            if complete:
                confirmed += [(x, a) for x, held in left.items() for a in held]
                break
            now = list(left)[:TESTED_AT_ONCE]
            if now:
                broken, fresh = _tested(codes, now)
                rows = np.concatenate([rows, fresh])
                confirmed += [(x, a) for x, breaks in zip(now, broken) for a in left.pop(x) if not breaks[a]]
        for x, a in confirmed:
            known[a].append({*x})
        found += confirmed
    return found


def column_dependencies(tables: dict[str, DataFrame], most: int = 3, sampled_rows: int = SAMPLED_ROWS) -> DataFrame:
    """(table_name, determinants, dependent): all minimal dependencies of each table. Determinants
    are names joined by ','; the empty text stands for a column with one value throughout."""
    rows = [(name, ",".join(df.columns[c] for c in x), df.columns[a]) for name, df in tables.items()
            for x, a in minimal_dependencies(df, most, sampled_rows)]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, "table_name string, determinants string, dependent string")

"""Small helpers for any table: its most frequent rows, and names that it leaves free."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_common(counts: DataFrame, most: int, count_col: str = "n") -> DataFrame:
    """The rows of ``counts`` with the greatest counts, ``most`` at most. Counts within about
    4% of each other are taken together or not at all, so only a short histogram reaches the
    driver, and the same counts always give the same rows."""
    size = F.floor(F.log2(F.col(count_col)) * 16)
    held, least = 0, None
    for level, rows in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += rows
        if held > most:
            break
        least = level
    return counts.where(F.lit(False) if least is None else size >= least)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores before it as it takes to differ from all
    columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    depth = next(d for d in range(len(taken) + 1) if not any("_" * d + name.lower() in taken for name in names))
    return ["_" * depth + name for name in names]

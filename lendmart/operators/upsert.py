"""Merging corrected rows into a keyed table so each key keeps one current row.

Without a table format that supports MERGE, the merge is a keyed reduction: target and
change rows are unioned and each key keeps its best row, change rows winning over
target rows and a precedence ordering deciding among rows of the same side. The
reduction is one ``max(struct(...))`` per key, which combines per task before the
shuffle, so a key's rows are never gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def loan_status_rank() -> Column:
    """Precedence of a loan's default status: a resolved bad loan, then a resolved good
    one, then any other code, then a loan still current. Corrections resolve loans."""
    return (F.when(F.col("default_flag") == 1, 3)
             .when(F.col("default_flag") == 0, 2)
             .when(F.col("default_flag").isNotNull(), 1)
             .otherwise(0))


def loan_precedence() -> tuple[Column, ...]:
    """Status first, then the larger risk amount, an unknown one being the lowest."""
    return loan_status_rank(), F.col("estimated_risk_amount_usd")


def ranked_row(columns: list[str], precedence: tuple[Column, ...]) -> Column:
    """A row as a value that is greater the more it deserves to be current: ``precedence``
    first, then the row itself, ``_row``, column by column. NULL is lowest throughout."""
    return F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(precedence)], F.struct(*[F.col(c) for c in columns]).alias("_row"))


def reduce_to_current(rows: DataFrame, key: str | list[str], precedence: tuple[Column, ...]) -> DataFrame:
    """The greatest row by ``ranked_row`` of each ``key`` (a column or several), whatever order
    the rows come in."""
    best = rows.groupBy(key).agg(F.max(ranked_row(rows.columns, precedence)).alias("_best"))
    return best.select(*[F.col("_best._row").getField(c).alias(c) for c in rows.columns])


def merge_current_rows(target: DataFrame | None, changes: DataFrame, key: str,
                       precedence: tuple[Column, ...]) -> DataFrame:
    """Upsert ``changes`` into ``target``: keys only in the target keep their current row,
    keys in the changes take the best change row."""
    side = F.lit(1).alias("_side")
    rows = changes.select("*", side)
    if target is not None:
        rows = target.select(*changes.columns, F.lit(0).alias("_side")).unionByName(rows)
    current = reduce_to_current(rows, key, (F.col("_side"),) + tuple(precedence))
    return current.drop("_side")

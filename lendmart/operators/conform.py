"""Conforming all-text statistics extracts into typed staging and curated tables.

Staging is one projection over the raw scan (no shuffle); curation is a filter and a
projection over staging. Both keep every row, repeated rows included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.numbers import plain_decimal
from lendmart.operators.fx import build_stamp

OBS_VALUE_TYPE = "decimal(38,10)"

# Staged columns that curation drops: lineage, raw value, status and comment.
CURATION_DROPS = ("dataflow_id", "dataflow_name", "obs_value_raw", "obs_status_code",
                  "obs_status_label", "obs_comment", "staged_at")


@dataclass(frozen=True)
class StatisticsDataset:
    """How one raw statistics extract maps to its staged table.

    Each pair is ``(stem, code column, label column)`` and becomes ``<stem>_code`` and
    ``<stem>_label``. Raw names are mapped explicitly per dataset because one raw name can
    mean a code in one extract and a label in another.
    """

    name: str
    raw_table: str
    leading_pairs: tuple  # up to and including the frequency pair
    trailing_pairs: tuple  # after the observation value, up to the status pair
    closing_pairs: tuple = ()  # after the comment
    monthly_year: bool = True  # False: monthly rows get a month but no year

    @property
    def raw_columns(self) -> list[str]:
        """The raw columns that staging reads."""
        pairs = self.leading_pairs + self.trailing_pairs + self.closing_pairs
        return ["structure_id", "structure_name", "time_period", "obs_value", "obs_comment",
                *(column for _, code, label in pairs for column in (code, label))]

    @property
    def staged_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def curated_table(self) -> str:
        return f"dim_{self.name}"


def _pair_columns(pairs) -> list[Column]:
    out = []
    for stem, code, label in pairs:
        out.append(F.col(code).alias(f"{stem}_code"))
        out.append(F.col(label).alias(f"{stem}_label"))
    return out


def period_parts(freq_code: Column, time_period: Column, monthly_year: bool = True) -> tuple[Column, Column]:
    """Year and month of a period string by frequency code: 'A' is a year, 'M' is
    'YYYY-MM'; other codes give NULL. Unparsable parts give NULL."""
    year_part = F.split_part(time_period, F.lit("-"), F.lit(1))
    month_part = F.split_part(time_period, F.lit("-"), F.lit(2))
    year = F.when(freq_code == "A", time_period.try_cast("int"))
    if monthly_year:
        year = year.when(freq_code == "M", year_part.try_cast("int"))
    month = F.when(freq_code == "M", month_part.try_cast("int"))
    return year, month


def stage(raw: DataFrame, spec: StatisticsDataset, build_time: Column | None = None) -> DataFrame:
    """One typed, conformed row per raw row: codes and labels copied unchanged, the period
    split into year and month, the value parsed as ``decimal(38,10)`` beside its raw text,
    and the build time as ``staged_at``."""
    freq_code_col = next(code for stem, code, _ in spec.leading_pairs if stem == "freq")
    year, month = period_parts(F.col(freq_code_col), F.col("time_period"), spec.monthly_year)
    return raw.select(
        F.col("structure_id").alias("dataflow_id"),
        F.col("structure_name").alias("dataflow_name"),
        *_pair_columns(spec.leading_pairs),
        F.col("time_period"),
        year.alias("period_year"),
        month.alias("period_month"),
        F.col("obs_value").alias("obs_value_raw"),
        plain_decimal(F.col("obs_value")).alias("obs_value"),
        *_pair_columns(spec.trailing_pairs),
        F.col("obs_comment"),
        *_pair_columns(spec.closing_pairs),
        build_stamp(build_time).alias("staged_at"),
    )


def curate(staged: DataFrame, build_time: Column | None = None) -> DataFrame:
    """Staged rows that have a value, without lineage, raw-value, status and comment
    columns, stamped with ``dwh_loaded_at``. Nothing is deduplicated."""
    keep = [c for c in staged.columns if c not in CURATION_DROPS]
    return (staged.filter(F.col("obs_value").isNotNull())
                  .select(*keep, build_stamp(build_time).alias("dwh_loaded_at")))

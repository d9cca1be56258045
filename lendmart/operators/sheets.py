"""Cleaning exchange-rate report sheets held as an untyped grid.

The grid has one row per sheet row: ``(source, row_idx, cells)``, where ``cells`` is an
array of ``{text, is_number}``. A sheet has metadata rows, a header row whose first cell
reads 'Series ID', then one row per business day. Many sheets are cleaned in one job.

Per-source facts (header row, column names, column positions) are small: one row per
source, or one per source and series. They are computed with aggregates and joined back
to the grid by broadcast after a size check, so the grid itself is only ever projected
and filtered, never exploded into a pivot or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import parse_sheet_date
from lendmart.functions.names import unique_names
from lendmart.functions.numbers import plain_double, strip_space
from lendmart.session import checkpoint_root

HEADER_LABEL = "series id"
DEFAULT_HEADER_ROW = 10
# Header cells that name no series.
NAMELESS_HEADERS = ("", "nan", "None")


def _cell(i) -> Column:
    return F.get(F.col("cells"), i)


def sheet_layout(grid: DataFrame, default_row: int = DEFAULT_HEADER_ROW) -> DataFrame:
    """One aggregate pass over the grid giving, per source, ``header_row_idx``,
    ``header_cells`` and ``width`` (cells in the widest row).

    The header row is the first row whose first cell, stripped of surrounding white
    space and lower-cased, is 'series id'; else ``default_row``. A source with neither
    fails the job, naming the source."""
    label = F.lower(strip_space(_cell(0)["text"]))
    hit = label == HEADER_LABEL
    agg = grid.groupBy("source").agg(
        F.min(F.when(hit, F.col("row_idx"))).alias("_hit"),
        F.min_by("cells", F.when(hit, F.col("row_idx"))).alias("_hit_cells"),
        F.max(F.when(F.col("row_idx") == default_row, F.col("cells"))).alias("_default_cells"),
        F.max(F.col("row_idx") == default_row).alias("_has_default"),
        F.max(F.size("cells")).alias("width"))
    missing = F.concat(F.lit("no header row found in sheet "), F.col("source"))
    header = (F.when(F.col("_hit").isNotNull(), F.col("_hit"))
               .when(F.col("_has_default"), F.lit(default_row).cast("bigint"))
               .otherwise(F.raise_error(missing)))
    return agg.select("source", header.cast("bigint").alias("header_row_idx"),
                      F.when(F.col("_hit").isNotNull(), F.col("_hit_cells"))
                       .otherwise(F.col("_default_cells")).alias("header_cells"),
                      "width")


def header_rows(grid: DataFrame, default_row: int = DEFAULT_HEADER_ROW) -> DataFrame:
    """``(source, header_row_idx)`` for every sheet (see :func:`sheet_layout`)."""
    return sheet_layout(grid, default_row).select("source", "header_row_idx")


def _with_header(grid: DataFrame, headers: DataFrame) -> DataFrame:
    return grid.join((headers.select("source", "header_row_idx")), "source")


def column_names(grid: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """``(source, position, column_name)`` for positions 0 .. widest row - 1.

    Position 0 is 'rate_date'; others take the stripped header text, or
    ``col_<position>`` when the cell is missing, empty, 'nan' or 'None'; repeats get
    '_2', '_3', ... in order. Computed from the per-source layout, one row per sheet."""
    layout = layout if layout is not None else sheet_layout(grid)

    def name_at(i: Column) -> Column:
        text = strip_space(F.get(F.col("header_cells"), i)["text"])
        nameless = text.isNull() | text.isin(*NAMELESS_HEADERS)
        fallback = F.concat(F.lit("col_"), i.cast("string"))
        return F.when(i == 0, F.lit("rate_date")).when(nameless, fallback).otherwise(text)

    names = unique_names(F.transform(F.sequence(F.lit(0), F.col("width") - 1), name_at))
    return (layout.filter(F.col("width") > 0)
                  .select("source", F.posexplode(names).alias("position", "column_name"))
                  .select("source", F.col("position").cast("int"), "column_name"))


def data_rows(grid: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Rows below each source's header row, with ``rate_date`` parsed from the first
    cell (day serials and day-first text; anything else NULL)."""
    headers = headers if headers is not None else header_rows(grid)
    first = _cell(0)
    return (_with_header(grid, headers)
            .filter(F.col("row_idx") > F.col("header_row_idx"))
            .select("source", "row_idx", "cells",
                    parse_sheet_date(first["text"], F.coalesce(first["is_number"], F.lit(False)))
                    .alias("rate_date")))


def sheet_dates(grid: DataFrame) -> DataFrame:
    """``(source, row_idx, rate_date)`` for every row below the header."""
    return data_rows(grid).select("source", "row_idx", "rate_date")


def _per_source_facts(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet layouts and column names. The layouts, one row per source, are read several
    times by the cleaning plans, so they are checkpointed; names follow from them."""
    checkpoint_root(grid.sparkSession)
    layout = sheet_layout(grid).checkpoint()
    return layout, column_names(grid, layout)


def _position_maps(names: DataFrame) -> DataFrame:
    """``(source, positions)`` with ``positions`` a map from series name to position."""
    return (names.filter(F.col("position") > 0)
                 .groupBy("source")
                 .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("positions")))


def _value_of(series: str) -> Column:
    pos = F.try_element_at(F.col("positions"), F.lit(series))
    return plain_double(F.get(F.col("cells"), pos)["text"])


def kept_series(dated: DataFrame, names: DataFrame) -> list[str]:
    """Series names (in position order) holding at least one numeric value in any
    source. Only this list of names reaches the driver: it is the output schema."""
    values = (dated.select("source", F.posexplode("cells").alias("position", "cell"))
                   .filter((F.col("position") > 0) & plain_double(F.col("cell")["text"]).isNotNull())
                   .select("source", F.col("position").cast("int")).distinct())
    kept = (values.join(names, ["source", "position"])
                  .groupBy("column_name").agg(F.min("position").alias("p"))
                  .orderBy("p", "column_name"))
    return [r["column_name"] for r in kept.collect()]


def clean_sheets(grid: DataFrame) -> DataFrame:
    """The cleaned rate table: ``rate_date`` as ``yyyy-MM-dd`` text, then one double
    column per series that holds a value in any source, in position order; rows whose
    date does not parse are dropped, dated rows without values stay, repeated dates
    stay. Sorted by date.

    The set of output columns depends on the data, so this runs one small job to find
    the series names; the cleaning itself is a projection of the grid."""
    headers, names = _per_source_facts(grid)
    dated = data_rows(grid, headers).filter(F.col("rate_date").isNotNull())
    series = kept_series(dated, names)
    with_maps = dated.join((_position_maps(names)), "source", "left")
    return (with_maps.select(F.col("rate_date").alias("_d"),
                             F.date_format("rate_date", "yyyy-MM-dd").alias("rate_date"),
                             *[_value_of(s).alias(s) for s in series])
                     .orderBy("_d")
                     .drop("_d"))


def typed_rates(grid: DataFrame, series_map: DataFrame, targets: list[str]) -> DataFrame:
    """The typed daily rate table: ``rate_date`` as a date, then each target column taken
    from the sheet series whose name equals its ``series_id`` in ``series_map``, rounded
    half up to 6 decimals; unmapped targets are NULL. One row per cleaned row.

    The series map is joined to the (small) per-source column names, giving a map from
    target column to position per source; the grid is then only projected."""
    headers, names = _per_source_facts(grid)
    mapping = (names.join((series_map.select(F.col("series_id").alias("column_name"),
                                                                F.col("column_name").alias("target"))),
                          "column_name")
                    .filter(F.col("position") > 0)
                    .groupBy("source")
                    .agg(F.map_from_entries(F.collect_list(F.struct("target", "position"))).alias("positions")))
    dated = data_rows(grid, headers).filter(F.col("rate_date").isNotNull())
    rows = dated.join((mapping), "source", "left")
    return rows.select("rate_date", *[F.round(_value_of(t), 6).cast("decimal(18,6)").alias(t) for t in targets])

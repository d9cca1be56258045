"""Loading deliveries: statistics CSV exports and rate workbooks into the raw layer, and the
warehouse built from them."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart.functions.numbers import plain_decimal
from lendmart.operators.conform import OBS_VALUE_TYPE, StatisticsDataset
from lendmart.operators.series import MACRO_INDICATORS, PORTFOLIO_METRICS
from lendmart.operators.sheets import clean_sheets, typed_rates
from lendmart.operators.upsert import reduce_to_current
from lendmart.operators.versions import changed_figures, changed_rows
from lendmart.plans.datasets import DATASETS
from lendmart.plans.reports import union_all
from lendmart.plans.warehouse import BUILD_ORDER, SourceTables, derive_from_stored, write_tables
from lendmart.session import checkpoint_root
from lendmart.sources import csv_files
from lendmart.sources.sinks import Warehouse, write_csv
from lendmart.sources.tables import RATE_SERIES
from lendmart.sources.workbook import workbook_scan

# What identifies a labour force observation, and the monthly files that revise them.
OBSERVATION_KEY = ("measure", "sex", "age", "tsest", "region", "freq", "time_period")
RELEASE_FILE = r"^labour_force_([0-9]{4}_[0-9]{2})\.csv$"


def table_name_for(file_name: str) -> str:
    """The raw table name of a file: its name without '.csv'."""
    return re.sub(r"\.csv$", "", file_name, flags=re.IGNORECASE)


def read_statistics_files(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> dict[str, DataFrame]:
    """The records of each CSV file by the file's path, every column text and named by the
    normalized header. Malformed quoting in any of the files fails the call.

    The header names of all files are computed in one job, and only those names reach the
    driver."""
    facts = csv_files.checked_headers(spark, paths, multi_line)
    headers = spark.createDataFrame([(r["file_path"], r["header_line"]) for r in facts],
                                    "file_path string, header_line string")
    per_file = (csv_files.normalize_headers(headers, file_col="file_path")
                .groupBy(F.col("file_name").alias("file_path"))
                .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("cols"))
                .collect())
    return {row["file_path"]: csv_files.read_csv_text(spark, row["file_path"], [c["column_name"] for c in row["cols"]],
                                                      multi_line)
            for row in sorted(per_file, key=lambda r: r["file_path"])}


def _file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def load_statistics_files(spark: SparkSession, paths: str | list[str],
                          warehouse: Warehouse | None = None, multi_line: bool = True,
                          manifest: dict[str, str] | None = None, max_parallel: int = 4) -> DataFrame:
    """Load each CSV file into its own raw table, every column text and named by the
    normalized header, replacing any earlier table; report ``(table_name, row_count)``.
    Tables are named after their files (without '.csv') unless ``manifest`` maps a file
    name to a table name.

    Each file is written by its own Spark job, since every file has its own schema, with
    up to ``max_parallel`` files loading at once. Malformed quoting fails the load."""
    wh = warehouse or Warehouse.for_session(spark)

    def load(file: tuple[str, DataFrame]) -> DataFrame:
        name = _file_name(file[0])
        table = (manifest or {}).get(name) or table_name_for(name)
        stored = wh.replace(file[1], "raw", table)
        return (stored.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))

    # Files are independent: their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        counts = list(pool.map(load, read_statistics_files(spark, paths, multi_line).items()))
    return union_all(counts)


def _all_records(spark: SparkSession, dataset: StatisticsDataset, files: dict[str, DataFrame]) -> DataFrame:
    """The records of all files named after ``dataset``, none if there is no such file."""
    parts = [df for path, df in files.items() if _file_name(path).startswith(f"{dataset.name}_")]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in dataset.raw_columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def delivered_statistics(spark: SparkSession, paths: str | list[str]) -> dict[str, DataFrame]:
    """The raw statistics tables that a delivery of files makes, by name, without storing them.
    Malformed quoting in any file fails the call."""
    files = read_statistics_files(spark, paths)
    return {dataset.raw_table: _all_records(spark, dataset, files) for dataset in DATASETS}


def build_warehouse_from_files(spark: SparkSession, statistics_files: str | list[str], workbook_dir: str,
                               series_map: DataFrame, loans: DataFrame,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Load a delivery of statistics files and rate workbooks, build every warehouse layer
    from what was loaded, and return the stored mart of portfolio and macro figures.

    Files belong to the statistics dataset that their name begins with, and a record in two
    files counts twice. The raw tables (three of statistics, ``fx_daily`` of rates) and all
    tables after them are replaced. All files are checked, and the workbooks read, before
    the first statistics table is written, so a malformed delivery leaves the layers after
    the raw one as they were."""
    wh = warehouse or Warehouse.for_session(spark)
    delivered = delivered_statistics(spark, statistics_files)
    rates = typed_rates(workbook_scan(spark, workbook_dir), series_map, list(RATE_SERIES))
    loaded = {"loans": loans, "fx_daily": wh.replace(rates, "raw", "fx_daily")}
    for name, records in delivered.items():
        loaded[name] = wh.replace(records, "raw", name)
    stored = write_tables(wh, BUILD_ORDER, derive_from_stored(SourceTables(spark, given=loaded)))
    return stored["mart_portfolio_with_macro"]


def clean_rate_workbooks(spark: SparkSession, workbook_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Clean a folder of exchange-rate report workbooks into one dated table of daily
    quotes (one double column per series with values) and, when ``csv_dir`` is given,
    export it there as CSV. Workbooks are decoded one per task; cleaning is the grid
    cleaning of ``operators.sheets``."""
    clean = clean_sheets(workbook_scan(spark, workbook_dir))
    if csv_dir is not None:
        write_csv(clean, csv_dir)
    return clean


def _release_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of all labour force releases among the files: file_name, record_no,
    n_fields, and the key and obs_value by each file's own header."""
    records = csv_files.csv_raw_load(spark, paths, count_fields=True).where(F.col("file_name").rlike(RELEASE_FILE))
    names = (csv_files.normalize_headers(csv_files.header_lines(spark, paths))
             .groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("_at")))
    place = lambda name: F.col("_at")[name]
    return records.join(names, "file_name").select(
        "file_name", "record_no", "fields", *(F.get("fields", place(c)).alias(c) for c in (*OBSERVATION_KEY, "obs_value")),
        F.coalesce(F.col("n_fields") > place("obs_value"), F.lit(False)).alias("_whole"))


def merge_labour_force_releases(spark: SparkSession, loaded: DataFrame, paths: str | list[str],
                                warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the monthly labour force files among ``paths`` into the ``loaded`` observations.

    Each observation keeps its newest record whole: a file's before a loaded one, a later
    month's before an earlier one's, and the later record of a file; of loaded rows the one
    with the greatest structure_id. A newest record without a usable value gives NULL, as the
    value was withdrawn. Records that end before their value, or lack a part of the key, are
    stored as ``raw.labour_force_quarantined`` and change nothing. The result is stored as
    ``raw.labour_force_merged``; merging the same files again gives the same table."""
    wh = warehouse or Warehouse.for_session(spark)
    stored, revised = _observations(spark, loaded, paths, wh)
    newest = reduce_to_current(stored.union(revised), list(OBSERVATION_KEY),
                               (F.col("source_file").isNotNull(), F.col("_release"), F.col("record_no")))
    return wh.replace(newest.drop("_release", "record_no"), "raw", "labour_force_merged")


def labour_force_vintages(spark: SparkSession, loaded: DataFrame, paths: str | list[str],
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Every labour force value with the releases in which it stood, stored as
    ``raw.labour_force_vintages``.

    One row per observation and unbroken run of releases with the same obs_value: ``known_from``
    is the month (YYYY-MM) of the release that brought it, NULL for loaded rows, and ``known_to``
    that of the release that changed it, NULL while it stands. A release changes only the
    observations it holds, by its last record of each; NULL, a withdrawn value, is a value too.
    Bad records are set aside as in the merge."""
    wh = warehouse or Warehouse.for_session(spark)
    stored, revised = _observations(spark, loaded, paths, wh)
    month = F.when(F.col("source_file").isNotNull(), F.translate("_release", "_", "-")).alias("known_from")
    newest = (stored.union(revised).groupBy(*OBSERVATION_KEY, month)
              .agg(F.max(F.struct("_release", "record_no", "obs_value"))["obs_value"].alias("obs_value")))
    releases = Window.partitionBy(*OBSERVATION_KEY).orderBy(F.asc_nulls_first("known_from"))
    place, before = F.row_number().over(releases), F.lag("obs_value").over(releases)
    changes = newest.withColumn("_new", (place == 1) | ~F.col("obs_value").eqNullSafe(before)).where("_new")
    history = changes.select(*OBSERVATION_KEY, "obs_value", "known_from", F.lead("known_from").over(releases).alias("known_to"))
    return wh.replace(history, "raw", "labour_force_vintages")


def values_known_at(history: DataFrame, month: str | None) -> DataFrame:
    """The observations and values that stood once the release of ``month`` (YYYY-MM) was out;
    without a month, those of the loaded rows."""
    begun, month = F.col("known_from").isNull(), F.lit(month).cast("string")
    started = begun | F.coalesce(F.col("known_from") <= month, F.lit(False))
    ended = F.coalesce(F.col("known_to") <= month, F.lit(False))
    return history.where(started & ~ended).select(*OBSERVATION_KEY, "obs_value")


def _observations(spark: SparkSession, loaded: DataFrame, paths: str | list[str], wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The loaded observations and those of the release files, in the same columns. Records
    that can't be used are stored apart."""
    records = _release_records(spark, paths)
    sound = F.col("_whole") & ~F.greatest(*(F.col(c).isNull() for c in OBSERVATION_KEY))
    wh.replace(records.where(~sound).select("file_name", "record_no", "fields"), "raw", "labour_force_quarantined")
    value = plain_decimal(F.col("obs_value")).cast(OBS_VALUE_TYPE).alias("obs_value")
    revised = records.where(sound).select(
        *OBSERVATION_KEY, value, F.col("file_name").alias("source_file"),
        F.regexp_extract("file_name", RELEASE_FILE, 1).alias("_release"), "record_no")
    stored = loaded.select(
        *OBSERVATION_KEY, value, F.lit(None).cast("string").alias("source_file"),
        F.col("structure_id").alias("_release"), F.lit(0).cast("long").alias("record_no"))
    return stored, revised


def layer_row_diff(spark: SparkSession, current: dict[str, DataFrame], paths: str | list[str]) -> DataFrame:
    """Every row that differs between the curated statistics tables made of the ``current`` raw
    tables (by name) and those that a delivery of files would make: table_name, row_values (text
    of all columns but the value and the build time), obs_value, old_copies and new_copies."""
    old, new = SourceTables(spark, given=current), SourceTables(spark, given=delivered_statistics(spark, paths))
    checkpoint_root(spark)
    parts = []
    for dataset in DATASETS:
        # Comparing reads each version twice, so both are built once before.
        rows = changed_rows(*(side.curated(dataset).drop("dwh_loaded_at").checkpoint() for side in (old, new)))
        values = [F.col(c).cast("string") for c in rows.columns[:-2] if c != "obs_value"]
        parts.append(rows.select(F.lit(dataset.curated_table).alias("table_name"), F.array(*values).alias("row_values"),
                                 "obs_value", "old_copies", "new_copies"))
    return union_all(parts)


def mart_delivery_impact(spark: SparkSession, current: SourceTables, statistics_files: str | list[str], workbook_dir: str,
                         series_map: DataFrame) -> DataFrame:
    """Every monthly figure of the combined mart that a delivery of statistics files and rate
    workbooks would change: issue_month, figure, current_value and new_value. Nothing is stored."""
    delivered = delivered_statistics(spark, statistics_files)
    rates = typed_rates(workbook_scan(spark, workbook_dir), series_map, list(RATE_SERIES))
    new = SourceTables(spark, given={**delivered, "fx_daily": rates, "loans": current.loans()})
    return changed_figures(current.mart_portfolio_with_macro(), new.mart_portfolio_with_macro(), "issue_month",
                           [*PORTFOLIO_METRICS, *MACRO_INDICATORS])

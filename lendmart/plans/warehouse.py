"""The layered warehouse: every table derived lazily from the source folder, and the
build that stores each layer in lineage order.

Layers and tables:

- staging: ``stg_business_structure``, ``stg_business_turnover``, ``stg_labour_force``,
  ``stg_exchange_rates``
- dwh: ``dim_business_structure``, ``dim_business_turnover``, ``dim_labour_force``,
  ``fct_loans_aud``
- mart: ``mart_portfolio_monthly``, ``mart_macro_monthly``, ``mart_portfolio_with_macro``

In a build, each table is computed from the *stored* tables of the layer before it, so a
table's lineage is cut at every layer and a failed build can be rerun to completion.
"""

from __future__ import annotations

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.operators import conform, fx, series
from lendmart.operators.conform import StatisticsDataset
from lendmart.plans.datasets import BUSINESS_TURNOVER, DATASETS, LABOUR_FORCE
from lendmart.sources import tables
from lendmart.sources.sinks import Warehouse

TABLE_LAYERS = {
    "stg_business_structure": "staging",
    "stg_business_turnover": "staging",
    "stg_labour_force": "staging",
    "dim_business_structure": "dwh",
    "dim_business_turnover": "dwh",
    "dim_labour_force": "dwh",
    "stg_exchange_rates": "staging",
    "fct_loans_aud": "dwh",
    "mart_portfolio_monthly": "mart",
    "mart_macro_monthly": "mart",
    "mart_portfolio_with_macro": "mart",
}
BUILD_ORDER = tuple(TABLE_LAYERS)

# The stored tables each table is computed from in a build.
DEPENDS_ON = {
    "dim_business_structure": ("stg_business_structure",),
    "dim_business_turnover": ("stg_business_turnover",),
    "dim_labour_force": ("stg_labour_force",),
    "fct_loans_aud": ("stg_exchange_rates",),
    "mart_portfolio_monthly": ("fct_loans_aud",),
    "mart_macro_monthly": ("dim_business_turnover", "dim_labour_force"),
    "mart_portfolio_with_macro": ("mart_portfolio_monthly", "mart_macro_monthly"),
}


@dataclass
class SourceTables:
    """Lazy derivations of every warehouse table from a folder of source tables. Tables in
    ``given``, by name, are used in place of those in the folder.

    Nothing is computed until an action; shared sub-plans are expressed once and
    Catalyst prunes every scan to the columns each table needs."""

    spark: SparkSession
    data_dir: str | None = None
    build_time: Column | None = None
    given: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict = field(default_factory=dict)

    def raw(self, dataset: StatisticsDataset) -> DataFrame:
        name = dataset.raw_table
        return self.given[name] if name in self.given else tables.read_table(self.spark, self.data_dir, name)

    def staged(self, dataset: StatisticsDataset) -> DataFrame:
        return conform.stage(self.raw(dataset), dataset, self.build_time)

    def curated(self, dataset: StatisticsDataset) -> DataFrame:
        return conform.curate(self.staged(dataset), self.build_time)

    def loans(self) -> DataFrame:
        return self.given["loans"] if "loans" in self.given else tables.read_loans(self.spark, self.data_dir)

    def fx_daily(self) -> DataFrame:
        return self.given["fx_daily"] if "fx_daily" in self.given else tables.read_fx_daily(self.spark, self.data_dir)

    def stg_exchange_rates(self) -> DataFrame:
        return fx.stage_rates(self.fx_daily(), self.build_time)

    def fct_loans_aud(self) -> DataFrame:
        if "fact" not in self._cache:
            self._cache["fact"] = fx.enrich_loans(self.loans(), self.fx_daily(), self.build_time)
        return self._cache["fact"]

    def mart_portfolio_monthly(self) -> DataFrame:
        return series.portfolio_monthly(self.fct_loans_aud(), self.build_time)

    def mart_macro_monthly(self) -> DataFrame:
        return series.macro_monthly(self.curated(BUSINESS_TURNOVER), self.curated(LABOUR_FORCE),
                                    self.build_time)

    def mart_portfolio_with_macro(self) -> DataFrame:
        return series.portfolio_with_macro(self.mart_portfolio_monthly(), self.mart_macro_monthly(),
                                           self.build_time)

    def table(self, name: str) -> DataFrame:
        for d in DATASETS:
            if name == d.staged_table:
                return self.staged(d)
            if name == d.curated_table:
                return self.curated(d)
        return getattr(self, name)()


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, as one union of count aggregates."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def write_tables(wh: Warehouse, names, derive, max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write each named table with ``derive(name, stored)``, where ``stored`` holds the
    tables already written in this build, and return them in the given order.

    A table is written only after every table it depends on (``DEPENDS_ON``) among
    ``names`` is stored; tables whose inputs are ready are written concurrently, as
    separate Spark jobs from up to ``max_parallel`` threads, so small tables do not
    leave the cluster idle while they wait their turn."""
    names = list(names)
    pending = set(names)
    stored: dict[str, DataFrame] = {}
    running = {}
    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        while pending or running:
            ready = [n for n in names if n in pending
                     and all(d in stored or d not in names for d in DEPENDS_ON.get(n, ()))]
            for name in ready:
                pending.discard(name)
                df = derive(name, stored)
                running[pool.submit(wh.replace, df, TABLE_LAYERS[name], name)] = name
            if not running:
                raise RuntimeError(f"tables with unmet dependencies: {sorted(pending)}")
            done, _ = wait(running, return_when=FIRST_COMPLETED)
            for future in done:
                stored[running.pop(future)] = future.result()
    return {n: stored[n] for n in names}


def derive_from_stored(src: SourceTables):
    """Derivation rule for a full build: read the previous layer from storage when it has
    been written in this build, else derive it from the sources."""

    def derive(name: str, stored: dict[str, DataFrame]) -> DataFrame:
        def get(n: str) -> DataFrame:
            return stored[n] if n in stored else src.table(n)

        for d in DATASETS:
            if name == d.curated_table:
                return conform.curate(get(d.staged_table))
        if name == "fct_loans_aud":
            return fx.enrich_loans(src.loans(), get("stg_exchange_rates"))
        if name == "mart_portfolio_monthly":
            return series.portfolio_monthly(get("fct_loans_aud"))
        if name == "mart_macro_monthly":
            return series.macro_monthly(get("dim_business_turnover"), get("dim_labour_force"))
        if name == "mart_portfolio_with_macro":
            return series.portfolio_with_macro(get("mart_portfolio_monthly"), get("mart_macro_monthly"))
        return src.table(name)

    return derive


def build_warehouse(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh every layer in lineage order, replacing each table, and report the rows
    stored per table. Each table build gets its own audit stamp."""
    wh = warehouse or Warehouse.for_session(spark)
    stored = write_tables(wh, BUILD_ORDER, derive_from_stored(SourceTables(spark, data_dir)))
    return row_counts(stored)


def upsert_table(wh: Warehouse, layer: str, name: str, changes: DataFrame, key: str, precedence) -> DataFrame:
    """Merge ``changes`` into the stored table ``layer.name`` (created when absent): keys
    in the changes take their best change row, other keys keep their stored row.

    The result is computed from the table it replaces, so its lineage is cut with
    ``checkpoint()`` (into the session's checkpoint folder) before the table is
    overwritten."""
    from lendmart.operators.upsert import merge_current_rows
    from lendmart.session import checkpoint_root

    checkpoint_root(wh.spark)
    target = wh.table(layer, name) if wh.current_version(layer, name) else None
    merged = merge_current_rows(target, changes, key, precedence)
    return wh.replace(merged.checkpoint(), layer, name)

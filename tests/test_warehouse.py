"""The layered build: laws between layers, catalog namespaces, rebuilds that replace
rather than append, and the physical plans of the key joins and scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendmart.plans import jobs
from lendmart.plans.warehouse import BUILD_ORDER, TABLE_LAYERS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_twice_replaces_tables(spark, sf001):
    first = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, sf001).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, sf001).collect()}
    assert list(first) == list(BUILD_ORDER) and first == second
    for name, layer in TABLE_LAYERS.items():
        assert spark.table(f"{layer}.{name}").count() == first[name]
    assert first["stg_labour_force"] == spark.read.parquet(f"{sf001}/labour_force_raw.parquet").count()
    stg = spark.table("staging.stg_labour_force")
    assert first["dim_labour_force"] == stg.filter(F.col("obs_value").isNotNull()).count()
    assert first["fct_loans_aud"] == spark.read.parquet(f"{sf001}/loans.parquet").count()
    stamps = spark.table("staging.stg_labour_force").select("staged_at").distinct().count()
    assert stamps == 1


def test_rate_join_is_broadcast_and_fact_not_shuffled(spark, sf01):
    plan = _plan(jobs.fct_loans_aud(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_macro_filters_reach_the_scan(spark, sf01):
    plan = _plan(jobs.mart_macro_monthly(spark, sf01))
    assert "PushedFilters: [IsNotNull(region_2), EqualTo(region_2,Australia)" in plan.replace("\n", " ") or \
        "EqualTo(region_2,Australia)" in plan


def test_only_needed_columns_are_read(spark, sf01):
    plan = _plan(jobs.top_borrower_exposure(spark, sf01))
    assert "ReadSchema: struct<borrower_profile_key:bigint,loan_amount_usd:decimal(18,2)>" in plan


def test_no_python_in_the_warehouse_plans(spark, sf01):
    for name in ("fct_loans_aud", "mart_portfolio_with_macro", "stg_labour_force", "profile_raw_columns"):
        plan = _plan(getattr(jobs, name)(spark, sf01))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan


@pytest.mark.parametrize("name", ["mart_portfolio_monthly", "top_borrower_exposure", "monthly_amount_quantiles",
                                  "approx_profile_columns", "loan_duplicate_count", "portfolio_by_year_purpose"])
def test_loan_aggregates_combine_before_shuffling(spark, sf01, name):
    """Every exchange over loan rows is fed by a partial aggregate, so a hot key moves one
    partial row per task; no window runs over unaggregated loans."""
    plan = jobs.__dict__[name](spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and i + 1 < len(lines):
            below = "\n".join(lines[i + 1:i + 4])
            assert "HashAggregate" in below or "ObjectHashAggregate" in below or "SortAggregate" in below, line


@pytest.mark.parametrize("name", ["reconcile_layers", "grain_check", "inspect_raw_tables", "match_coverage",
                                  "mart_portfolio_with_macro", "top_borrower_exposure", "macro_loan_correlation"])
def test_no_cartesian_joins(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_rerun_after_a_failed_build_completes_it(spark, sf001, scratch):
    from lendmart.plans.warehouse import (BUILD_ORDER, SourceTables, derive_from_stored, row_counts,
                                          write_tables)
    from lendmart.sources.sinks import Warehouse

    wh = Warehouse(spark, f"{scratch}/rerun-warehouse")
    derive = derive_from_stored(SourceTables(spark, sf001))

    def failing(name, stored):
        if name == "mart_macro_monthly":
            raise RuntimeError("stopped on purpose")  # a made-up failure for the test
        return derive(name, stored)

    with pytest.raises(RuntimeError, match="on purpose"):
        write_tables(wh, BUILD_ORDER, failing)
    stored = write_tables(wh, BUILD_ORDER, derive)
    counts = {r["table_name"]: r["row_count"] for r in row_counts(stored).collect()}
    assert set(counts) == set(BUILD_ORDER)
    assert counts["fct_loans_aud"] == spark.read.parquet(f"{sf001}/loans.parquet").count()
    assert counts["mart_portfolio_with_macro"] == counts["mart_portfolio_monthly"]

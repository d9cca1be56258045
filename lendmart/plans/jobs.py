"""Runnable jobs: each takes a SparkSession and the folder of source tables and returns
a DataFrame. Jobs that build tables write them to the session's warehouse first and
return their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.operators import analytics, breaks, dependencies, fx, labels, quality, series, sheets, upsert
from lendmart.plans import reports
from lendmart.plans import warehouse as layered
from lendmart.plans.datasets import BUSINESS_STRUCTURE, BUSINESS_TURNOVER, DATASETS, LABOUR_FORCE
from lendmart.plans.warehouse import SourceTables, write_tables
from lendmart.session import checkpoint_root, new_run_folder
from lendmart.sources import csv_files, tables
from lendmart.sources.sinks import Warehouse, write_csv
from lendmart.streaming import corrections, current_loans, enrichment, portfolio

# The frequency column of each raw statistics table.
FREQUENCY_COLUMN = {
    "labour_force_raw": "freq",
    "business_turnover_raw": "freq",
    "business_structure_raw": "frequency",
}


def _src(spark: SparkSession, data_dir: str) -> SourceTables:
    return SourceTables(spark, data_dir)


# ---------------------------------------------------------------- warehouse tables

def stg_business_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged annual business structure observations, one row per raw row."""
    return _src(spark, data_dir).staged(BUSINESS_STRUCTURE)


def stg_business_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged business turnover observations, one row per raw row."""
    return _src(spark, data_dir).staged(BUSINESS_TURNOVER)


def stg_labour_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged labour force observations, one row per raw row."""
    return _src(spark, data_dir).staged(LABOUR_FORCE)


def dim_business_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated business structure observations that have a value."""
    return _src(spark, data_dir).curated(BUSINESS_STRUCTURE)


def dim_business_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated business turnover observations that have a value."""
    return _src(spark, data_dir).curated(BUSINESS_TURNOVER)


def dim_labour_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated labour force observations that have a value."""
    return _src(spark, data_dir).curated(LABOUR_FORCE)


def stg_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rates with the daily inverse USD quote and the rate month."""
    return _src(spark, data_dir).stg_exchange_rates()


def monthly_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AUD-to-USD quote per month and the reciprocal of that mean."""
    return fx.monthly_mean_rate(tables.read_fx_daily(spark, data_dir))


def fct_loans_aud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan converted to AUD at its issue month's mean rate, with a match status."""
    return _src(spark, data_dir).fct_loans_aud()


def mart_portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly portfolio figures per issue month."""
    return _src(spark, data_dir).mart_portfolio_monthly()


def mart_macro_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six national, seasonally adjusted macro indicators per month."""
    return _src(spark, data_dir).mart_macro_monthly()


def mart_portfolio_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship mart: portfolio figures beside the macro indicators of each month."""
    return _src(spark, data_dir).mart_portfolio_with_macro()


# ---------------------------------------------------------------- checks on the fact

def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and missing loan counts and the matched share."""
    fact = _src(spark, data_dir).fct_loans_aud()
    agg = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_loans"),
        F.count_if(F.col("fx_match_status") == fx.MATCHED).cast("bigint").alias("matched_loans"),
        F.count_if(F.col("fx_match_status") == fx.MISSING).cast("bigint").alias("missing_loans"))
    return agg.withColumn("matched_share",
                          F.when(F.col("total_loans") > 0,
                                 F.col("matched_loans") / F.col("total_loans")).cast("double"))


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment keeps one row per loan row, and month keys fall on day one."""
    src = _src(spark, data_dir)
    before = src.loans().agg(F.count(F.lit(1)).cast("bigint").alias("rows_before"))
    m = F.col("issue_month")
    after = src.fct_loans_aud().agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
        F.count_if(m.isNotNull() & (m != F.trunc(m, "month"))).cast("bigint").alias("off_day_months"),
        F.count_if(m.isNull()).cast("bigint").alias("null_months"))
    j = reports.side_by_side([before, after])
    same = F.col("rows_before") == F.col("rows_after")
    return j.select("rows_before", "rows_after", same.alias("same_count"), "off_day_months",
                    "null_months", (same & (F.col("off_day_months") == 0)).alias("ok"))


def fact_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the enriched fact, in one pass."""
    return quality.null_profile(_src(spark, data_dir).fct_loans_aud()).select(
        "column_name", F.col("null_count").cast("bigint"))


def sample_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty random loan rows, enriched after they are drawn."""
    return fx.enrich_loans(quality.sample_rows(tables.read_loans(spark, data_dir), 20), tables.read_fx_daily(spark, data_dir))


# ---------------------------------------------------------------- checks on the loans

def loan_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows, repeated keys and conflicting keys in the loan table."""
    return quality.key_duplicate_count(tables.read_loans(spark, data_dir), "loan_key")


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct and exact NULL counts for every loan column, in one pass."""
    return quality.approx_profile_columns(tables.read_loans(spark, data_dir))


def monthly_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 loan amount per issue month."""
    return analytics.monthly_amount_quantiles(tables.read_loans(spark, data_dir))


def portfolio_by_year_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan counts and amounts by issue year and purpose with subtotals and a total."""
    return analytics.portfolio_by_year_purpose(tables.read_loans(spark, data_dir))


def top_borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest borrower profiles by USD amount and their portfolio share."""
    return analytics.top_borrower_exposure(tables.read_loans(spark, data_dir), 100)


def portfolio_rolling_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month volume and default counts per issue month."""
    return analytics.portfolio_rolling_12m(_src(spark, data_dir).mart_portfolio_monthly())


def macro_loan_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of lending volume and default share with each macro indicator."""
    return analytics.macro_loan_correlation(_src(spark, data_dir).mart_portfolio_with_macro())


# ---------------------------------------------------------------- statistics checks

def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of raw, staged and curated layers per statistics dataset, reconciled."""
    src = _src(spark, data_dir)
    parts = []
    for d in DATASETS:
        tag = F.lit(d.name).alias("dataset")
        parts += [
            src.raw(d).agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows")).select(tag, "*"),
            src.staged(d).agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows"),
                              F.count_if(F.col("obs_value").isNull()).cast("bigint").alias("staged_nulls"))
                         .select(tag, "*"),
            src.curated(d).agg(F.count(F.lit(1)).cast("bigint").alias("curated_rows")).select(tag, "*"),
        ]
    r = reports.side_by_side(parts, key="dataset")
    a = F.col("raw_rows") == F.col("staged_rows")
    b = F.col("curated_rows") == F.col("staged_rows") - F.col("staged_nulls")
    return r.select("dataset", "raw_rows", "staged_rows", "staged_nulls", "curated_rows",
                    a.alias("raw_equals_staged"), b.alias("curated_equals_staged_minus_nulls"),
                    (a & b).alias("ok"))


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent measure, region and industry labels per curated table."""
    src = _src(spark, data_dir)
    return reports.top_labels_report({d.curated_table: src.curated(d) for d in DATASETS})


def check_staged_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows in each staged table, ignoring the audit stamp."""
    src = _src(spark, data_dir)
    return reports.union_all([
        quality.duplicate_count(src.staged(d), ["staged_at"])
        .select(F.lit(d.staged_table).alias("table_name"), "total_rows", "distinct_rows", "duplicate_rows")
        for d in DATASETS])


def inspect_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first look at each raw statistics table; also shows random periods and a preview
    of present values beside their whole-number parse."""
    raw = tables.read_statistics(spark, data_dir)
    rows = [quality.raw_inspection(df, FREQUENCY_COLUMN[name]).select(F.lit(name).alias("table_name"), "*")
            for name, df in raw.items()]
    for name, df in raw.items():
        print(f"{name}: eight random periods")
        quality.sample_distinct(df, "time_period", 8).show(8, truncate=False)
        print(f"{name}: present values beside their whole-number parse")
        quality.coercion_preview(df).show(5, truncate=False)
    return reports.union_all(rows)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct and blank counts for every column of the raw statistics tables."""
    return quality.profile_tables(tables.read_statistics(spark, data_dir))


def sample_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight random distinct time periods from each raw statistics table."""
    raw = tables.read_statistics(spark, data_dir)
    return reports.union_all([
        quality.sample_distinct(df.select(F.lit(name).alias("table_name"), "time_period"),
                                "time_period", 8, group="table_name")
        for name, df in raw.items()])


# ---------------------------------------------------------------- builds

def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every warehouse layer and report rows per table."""
    return layered.build_warehouse(spark, data_dir)


def stage_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three staged tables and report on each."""
    src, wh = _src(spark, data_dir), Warehouse.for_session(spark)
    names = [d.staged_table for d in DATASETS]
    stored = write_tables(wh, names, lambda n, _: src.table(n))
    return reports.union_all([reports.staging_report(n, stored[n]) for n in names])


def curate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three curated tables, report on each and show their top labels."""
    src, wh = _src(spark, data_dir), Warehouse.for_session(spark)
    names = [d.curated_table for d in DATASETS]
    stored = write_tables(wh, names, lambda n, _: src.table(n))
    reports.top_labels_report(stored).orderBy("table_name", "dimension", "rank").show(90, truncate=False)
    return reports.union_all([reports.curated_report(n, stored[n]) for n in names])


def build_fx_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rates and the AUD loan fact; report coverage and control totals
    and show a random sample of fact rows."""
    src, wh = _src(spark, data_dir), Warehouse.for_session(spark)

    def derive(name, stored):
        if name == "fct_loans_aud":
            return fx.enrich_loans(src.loans(), stored["stg_exchange_rates"])
        return src.table(name)

    stored = write_tables(wh, ["stg_exchange_rates", "fct_loans_aud"], derive)
    quality.value_counts(stored["fct_loans_aud"], "fx_match_status").show(truncate=False)
    quality.sample_rows(stored["fct_loans_aud"], 20).show(20, truncate=False)
    return reports.fx_report(stored["stg_exchange_rates"], stored["fct_loans_aud"]).select(
        "rate_rows", "first_rate_date", "last_rate_date", "loan_rows", "matched_loans", "missing_loans",
        "first_issue_month", "last_issue_month", "first_matched_month", "last_matched_month",
        F.col("total_loan_amount_usd").cast("decimal(28,2)"), F.col("total_loan_amount_aud").cast("double"))


MART_CHECKS = {
    "mart_portfolio_monthly": ("issue_month", ["total_loan_amount_aud", "avg_applied_usd_to_aud",
                                               "bad_loan_count", "avg_dti"]),
    "mart_macro_monthly": ("period_month", ["business_turnover_index", "business_turnover_pct_change",
                                            "unemployment_rate", "participation_rate", "employed_persons",
                                            "labour_force_persons"]),
    "mart_portfolio_with_macro": ("issue_month", ["unemployment_rate", "business_turnover_index",
                                                  "total_loan_amount_aud"]),
}


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts, report rows, month range and NULLs per checked metric, and
    show the 20 earliest months of the combined mart."""
    src, wh = _src(spark, data_dir), Warehouse.for_session(spark)

    def derive(name, stored):
        if name == "mart_portfolio_with_macro":
            return series.portfolio_with_macro(stored["mart_portfolio_monthly"], stored["mart_macro_monthly"])
        return src.table(name)

    stored = write_tables(wh, list(MART_CHECKS), derive)
    quality.first_periods(stored["mart_portfolio_with_macro"], "issue_month", 20).show(20, truncate=False)
    return reports.union_all([reports.mart_report(name, stored[name], month, metrics)
                              for name, (month, metrics) in MART_CHECKS.items()])


# ---------------------------------------------------------------- report sheets

def _exports_path(spark: SparkSession, name: str) -> str:
    return f"{Warehouse.for_session(spark).root}/exports/{name}"


def locate_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header row of each exchange-rate report sheet."""
    return sheets.header_rows(tables.read_sheet_rows(spark, data_dir))


def sheet_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column names of each sheet, from its header row."""
    return sheets.column_names(tables.read_sheet_rows(spark, data_dir))


def parse_sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed date of every row below each sheet's header."""
    return sheets.sheet_dates(tables.read_sheet_rows(spark, data_dir))


def clean_rate_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all sheets into one dated table of daily quotes, export it as CSV and show
    its first and last three rows and its shape."""
    # The cleaned table has one row per sheet day and is read four times below: store it.
    clean = sheets.clean_sheets(tables.read_sheet_rows(spark, data_dir)).checkpoint()
    write_csv(clean, _exports_path(spark, "rates_clean_csv"))
    quality.head_and_tail(clean, "rate_date", 3).show(truncate=False)
    print(f"shape: {clean.count()} rows x {len(clean.columns)} columns")
    return clean


def rate_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rate table as CSV and return the rows read back from it."""
    clean = sheets.clean_sheets(tables.read_sheet_rows(spark, data_dir))
    path = _exports_path(spark, "rates_csv")
    write_csv(clean, path)
    return (spark.read.schema(clean.schema).option("header", True).option("nullValue", "")
                 .option("escape", '"').option("mode", "FAILFAST").csv(path))


def raw_rates_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily rates from the cleaned sheets, series renamed through the series map;
    written to the raw layer and returned."""
    grid = tables.read_sheet_rows(spark, data_dir)
    series_map = tables.read_table(spark, data_dir, "rate_series_map")
    typed = sheets.typed_rates(grid, series_map, list(tables.RATE_SERIES))
    return Warehouse.for_session(spark).replace(typed, "raw", "fx_daily_from_sheets")


# ---------------------------------------------------------------- statistics files

def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe, unique column names for the header line of every statistics file held as
    lines in ``stat_file_lines``."""
    lines = tables.read_table(spark, data_dir, "stat_file_lines")
    headers = lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header_line"))
    return csv_files.normalize_headers(headers)


# ---------------------------------------------------------------- streams and merges

def _run_folder(spark: SparkSession, name: str) -> str:
    return new_run_folder(checkpoint_root(spark), name)


def incremental_loan_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the loan files of ``data_dir`` as a stream (static rates), appending to a
    fact folder; returns the appended fact once all present input is processed."""
    run = _run_folder(spark, "loan-enrichment")
    query = enrichment.start_loan_enrichment(
        spark, data_dir, tables.read_fx_daily(spark, data_dir), f"{run}/fact", f"{run}/checkpoint",
        glob="loans.parque[t]")
    query.awaitTermination()
    return enrichment.read_enriched(spark, f"{run}/fact")


def streaming_portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly portfolio mart from the loan files of ``data_dir`` read as a
    stream; returns the stored mart once all present input is processed."""
    run = _run_folder(spark, "portfolio-stream")
    query = portfolio.start_portfolio_stream(
        spark, data_dir, tables.read_fx_daily(spark, data_dir), f"{run}/mart", f"{run}/checkpoint",
        glob="loans.parque[t]")
    query.awaitTermination()
    return portfolio.read_mart(spark, f"{run}/mart")


def _current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert.merge_current_rows(None, tables.read_loans(spark, data_dir), "loan_key", upsert.loan_precedence())


def loan_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per loan: the enriched loan rows of ``data_dir`` (original rows,
    repeats and later corrections alike) merged into a current-state fact, where among a
    loan's rows a resolved default status wins; stored as ``dwh.fct_loans_aud_current``.

    The current table is rebuilt from the given loans on every run, so its contents
    depend only on them; ``operators.upsert.merge_current_rows`` merges new rows into a
    stored table incrementally, with new rows winning over stored ones."""
    current = fx.enrich_loans(_current_loans(spark, data_dir), tables.read_fx_daily(spark, data_dir))
    return Warehouse.for_session(spark).replace(current, "dwh", "fct_loans_aud_current")


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default model on resolved loans (holding out keys ending in 0), store it
    with the warehouse, and score every loan key."""
    from lendmart.operators import risk

    model, examples = risk.train(tables.read_loans(spark, data_dir))
    model.write().overwrite().save(f"{Warehouse.for_session(spark).root}/models/default_risk")
    print(f"held-out area under ROC: {risk.held_out_auc(model, examples):.4f}")
    return risk.score(model, examples)


def raw_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw statistics table's columns, by position, with the table's row count."""
    raw = tables.read_statistics(spark, data_dir)
    return reports.union_all([quality.table_shape(df).select(F.lit(name).alias("table_name"), "*")
                              for name, df in raw.items()])


def rate_date_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate dates delivered more than once, with the number of deliveries, the
    number of distinct versions and whether they disagree. Every delivery counts in the
    monthly mean rate, so repeated and revised dates are worth seeing."""
    return quality.repeated_keys(tables.read_fx_daily(spark, data_dir), "rate_date")


def rate_gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months inside the rate history with no rate rows, and the loans issued in each."""
    return fx.rate_gap_months(tables.read_fx_daily(spark, data_dir), tables.read_loans(spark, data_dir))


def loan_purpose_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each issue year's lending its largest purpose and borrower hold."""
    return analytics.loan_concentration(tables.read_loans(spark, data_dir))


def portfolio_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loan, revenue and risk totals in every other quoted currency."""
    return fx.portfolio_by_currency(_src(spark, data_dir).mart_portfolio_monthly(), tables.read_fx_daily(spark, data_dir))


def quarantine_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sound loan rows as ``staging.loans_accepted`` and the others, with the rules
    that they break, as ``staging.loans_quarantined``; return the latter."""
    wh = Warehouse.for_session(spark)
    judged = tables.read_loans(spark, data_dir).withColumn("reasons", quality.loan_faults())
    wh.replace(judged.where(F.size("reasons") == 0).drop("reasons"), "staging", "loans_accepted")
    return wh.replace(judged.where(F.size("reasons") > 0), "staging", "loans_quarantined")


def borrower_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every loan's current row, what its borrower profile had borrowed before."""
    from lendmart.operators import risk

    return risk.borrower_history(_current_loans(spark, data_dir))


def mart_industry_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, persons employed and mean turnover index per industry and year, stored
    as ``mart.mart_industry_annual``."""
    src = _src(spark, data_dir)
    mart = series.industry_annual(src.curated(BUSINESS_STRUCTURE), src.curated(BUSINESS_TURNOVER))
    return Warehouse.for_session(spark).replace(mart, "mart", "mart_industry_annual")


def borrower_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning borrowers per month and loan purpose."""
    return analytics.borrower_overlap(tables.read_loans(spark, data_dir))


def stratified_loan_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty current loans per purpose for an audit, with the totals to project findings by."""
    checkpoint_root(spark)
    return analytics.audit_sample(_current_loans(spark, data_dir).checkpoint(), 20)


def portfolio_delta_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loan files of ``data_dir``, one delivery each, to a monthly portfolio mart in
    which every loan counts once; returns the mart after the last one."""
    folder = _run_folder(spark, "corrected-portfolio")
    corrections.start_corrected_portfolio(spark, data_dir, folder, glob="loans.parque[t]").awaitTermination()
    return corrections.read_corrected_portfolio(spark, folder, tables.read_fx_daily(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns determine which in each raw statistics table."""
    checkpoint_root(spark)
    return dependencies.column_dependencies(tables.read_statistics(spark, data_dir))


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the national and regional labour force series change their course."""
    return breaks.series_breaks(_src(spark, data_dir).curated(LABOUR_FORCE))


def match_industry_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry labels of the business structure extract beside those of the turnover extract that
    are the same or nearly so, to join the two where their spelling differs."""
    structure, turnover = (_src(spark, data_dir).staged(d).select("industry_label") for d in (BUSINESS_STRUCTURE, BUSINESS_TURNOVER))
    return labels.match_labels(structure, turnover)


def loan_event_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the loan files of ``data_dir``, one delivery each, and return the loans whose current
    row each delivery changed."""
    folder = _run_folder(spark, "loan-changes")
    current_loans.start_loan_changes(spark, data_dir, folder, glob="loans.parque[t]").awaitTermination()
    return current_loans.read_loan_changes(spark, folder)

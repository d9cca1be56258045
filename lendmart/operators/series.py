"""Monthly series: the portfolio mart, the macro indicator mart and the flagship mart
that sets them side by side.

The portfolio mart is one hash aggregate over the enriched fact: each task combines its
rows per month before the shuffle, so only (tasks x months) partial rows move, however
skewed the months are. The macro mart aggregates two filtered statistics tables whose
filters reach the Parquet scan. Both marts hold one row per month, so adaptive execution
broadcasts the macro side into the final join once it has measured it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import month_from_parts
from lendmart.operators.fx import MATCHED, MISSING, build_stamp

PORTFOLIO_METRICS = (
    "loan_count", "total_loan_amount_usd", "total_loan_amount_aud",
    "total_estimated_revenue_usd", "total_estimated_revenue_aud",
    "total_estimated_risk_amount_usd", "total_estimated_risk_amount_aud",
    "avg_applied_usd_to_aud", "actual_rba_rate_used_count", "missing_exchange_rate_count",
    "bad_loan_count", "good_loan_count", "avg_dti",
)

# Macro indicators: output column -> exact measure label in the source extract.
TURNOVER_INDICATORS = {
    "business_turnover_index": "Business Turnover Index",
    "business_turnover_pct_change": "Business Turnover Percentage Change",
}
LABOUR_INDICATORS = {
    "unemployment_rate": "Unemployment rate",
    "participation_rate": "Participation rate",
    "employed_persons": "Employed persons",
    "labour_force_persons": "Labour Force",
}
MACRO_INDICATORS = tuple(TURNOVER_INDICATORS) + tuple(LABOUR_INDICATORS)

# The national, seasonally adjusted, monthly slice of both extracts.
NATIONAL_SLICE = {
    "region_label": "Australia",
    "adjustment_type_label": "Seasonally Adjusted",
    "freq_code": "M",
}
LABOUR_SLICE = {**NATIONAL_SLICE, "sex_label": "Persons"}


def portfolio_aggregates() -> list[Column]:
    """The portfolio measures as aggregate expressions; sums over no non-NULL value are
    NULL, so a month without any rate has NULL AUD totals."""
    return [
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount_usd").alias("total_loan_amount_usd"),
        F.sum("loan_amount_aud").alias("total_loan_amount_aud"),
        F.sum("estimated_revenue_usd").alias("total_estimated_revenue_usd"),
        F.sum("estimated_revenue_aud").alias("total_estimated_revenue_aud"),
        F.sum("estimated_risk_amount_usd").alias("total_estimated_risk_amount_usd"),
        F.sum("estimated_risk_amount_aud").alias("total_estimated_risk_amount_aud"),
        F.avg("usd_to_aud").alias("avg_applied_usd_to_aud"),
        F.count_if(F.col("fx_match_status") == MATCHED).alias("actual_rba_rate_used_count"),
        F.count_if(F.col("fx_match_status") == MISSING).alias("missing_exchange_rate_count"),
        F.count_if(F.col("default_flag") == 1).alias("bad_loan_count"),
        F.count_if(F.col("default_flag") == 0).alias("good_loan_count"),
        F.avg(F.col("debt_to_income_ratio").cast("double")).alias("avg_dti"),
    ]


def portfolio_monthly(fact: DataFrame, build_time: Column | None = None) -> DataFrame:
    """One row per distinct ``issue_month`` of the enriched fact (NULL included)."""
    return (fact.groupBy("issue_month").agg(*portfolio_aggregates())
                .withColumn("mart_loaded_at", build_stamp(build_time)))


def select_slice(df: DataFrame, equals: dict[str, str]) -> DataFrame:
    """Rows matching every ``column == value`` exactly (case and spaces included)."""
    cond = None
    for column, value in equals.items():
        term = F.col(column) == F.lit(value)
        cond = term if cond is None else cond & term
    return df.filter(cond)


def _period_month() -> Column:
    return month_from_parts(F.col("period_year"), F.col("period_month"))


def pivot_measures(df: DataFrame, labels: dict[str, str], how: str) -> DataFrame:
    """Per month, one column per named measure: the unweighted mean (``how='mean'``) or
    the maximum (``how='max'``) of its values. A month with only other measures still
    yields a row of NULLs."""
    agg = {"mean": lambda c: F.avg(c).cast("double"), "max": F.max}[how]
    exprs = [agg(F.when(F.col("measure_label") == F.lit(label), F.col("obs_value"))).alias(name)
             for name, label in labels.items()]
    return df.groupBy(_period_month().alias("period_month")).agg(*exprs)


def align_series(left: DataFrame, right: DataFrame, key: str = "period_month") -> DataFrame:
    """Full outer join of two monthly series with a coalesced key. NULL keys never pair,
    so each side's NULL-month row stays a row of its own."""
    l, r = left.alias("l"), right.alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "full")
    others = [F.col(f"l.{c}") for c in left.columns if c != key] + \
             [F.col(f"r.{c}") for c in right.columns if c != key]
    return joined.select(F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key), *others)


def macro_monthly(dim_turnover: DataFrame, dim_labour: DataFrame,
                  build_time: Column | None = None) -> DataFrame:
    """Two national turnover indicators (mean over industries and price adjustments) and
    four national labour indicators (maximum over age groups), aligned by month. Unit
    multipliers are carried in the source and not applied."""
    turnover = pivot_measures(select_slice(dim_turnover, NATIONAL_SLICE), TURNOVER_INDICATORS, "mean")
    labour = pivot_measures(select_slice(dim_labour, LABOUR_SLICE), LABOUR_INDICATORS, "max")
    return (align_series(turnover, labour)
            .select("period_month", *MACRO_INDICATORS)
            .withColumn("mart_loaded_at", build_stamp(build_time)))


def portfolio_with_macro(portfolio: DataFrame, macro: DataFrame,
                         build_time: Column | None = None) -> DataFrame:
    """Each portfolio month beside the macro row of the same month; macro-only months are
    dropped and the NULL issue month never matches.

    Both sides are month aggregates computed by shuffles, so the join strategy is left
    to adaptive execution: it measures the materialized macro side and broadcasts it
    when small, else sort-merges, without computing the macro mart twice for a check."""
    m = macro.select(F.col("period_month"), *MACRO_INDICATORS)
    joined = portfolio.select("issue_month", *PORTFOLIO_METRICS).join(
        m, F.col("issue_month") == F.col("period_month"), "left")
    return joined.select("issue_month", *PORTFOLIO_METRICS, *MACRO_INDICATORS,
                         build_stamp(build_time).alias("mart_loaded_at"))


def industry_annual(structure: DataFrame, turnover: DataFrame) -> DataFrame:
    """Businesses and persons employed per industry and survey year, all sizes and innovation
    statuses together, beside the year's mean seasonally adjusted turnover index (NULL when
    there is none). Both inputs are curated tables; only national figures count."""
    measures = {"business_count": "Number of businesses", "persons_employed": "Persons employed"}
    survey = (structure.where((F.col("region_label") == "Australia") & (F.col("employment_size_label") == "Total")
                              & (F.col("innovation_status_label") == "Total") & F.col("period_year").isNotNull()
                              & F.col("measure_label").isin(*measures.values()))
              .groupBy("industry_code", "period_year")
              .agg(F.min("industry_label").alias("industry_label"),
                   *(F.max(F.when(F.col("measure_label") == label, F.col("obs_value"))).alias(name)
                     for name, label in measures.items())))
    index = (turnover.where((F.col("region_label") == "Australia") & (F.col("adjustment_type_label") == "Seasonally Adjusted")
                            & (F.col("freq_code") == "M") & (F.col("measure_label") == "Business Turnover Index"))
             .groupBy("industry_code", "period_year").agg(F.avg(F.col("obs_value").cast("double")).alias("turnover_index")))
    return survey.join(index, ["industry_code", "period_year"], "left").select(
        "industry_code", "industry_label", "period_year", *measures, "turnover_index")

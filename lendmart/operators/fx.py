"""Exchange rates and the USD-to-AUD loan conversion.

Daily quotes are reduced to one row per month before the join, so every loan row meets
at most one rate row and the loan count cannot change. The monthly table is bounded by
the calendar span of the rate history (twelve rows a year), so it is always broadcast and
the loan fact is scanned once with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import month_start
from lendmart.sources.tables import LOAN_COLUMNS, RATE_SERIES

MATCHED = "ACTUAL_RBA_RATE_USED"
MISSING = "MISSING_EXCHANGE_RATE"

# Loan amounts converted to AUD (annual income is deliberately left in USD).
CONVERTED_AMOUNTS = {
    "loan_amount_aud": "loan_amount_usd",
    "estimated_revenue_aud": "estimated_revenue_usd",
    "estimated_risk_amount_aud": "estimated_risk_amount_usd",
}


def build_stamp(build_time: Column | None) -> Column:
    """The audit stamp of one table build: the given value, else the query's start time
    (``current_timestamp`` is evaluated once per query, so every row gets one value)."""
    return (build_time if build_time is not None else F.current_timestamp()).cast("timestamp")


def inverse_rate(rate: Column, what: str) -> Column:
    """``1 / rate`` as a double; NULL for NULL; a zero rate fails the job, because a NULL
    here would pass silently as a converted amount."""
    return (F.when(rate == 0, F.raise_error(F.lit(f"zero {what} cannot be inverted")))
             .otherwise(F.lit(1.0) / rate.cast("double")))


def stage_rates(fx_daily: DataFrame, build_time: Column | None = None) -> DataFrame:
    """Daily rates with the daily inverse USD quote and the rate month; every row of the
    input stays, repeated dates included."""
    return fx_daily.select(
        "rate_date",
        "aud_to_usd",
        inverse_rate(F.col("aud_to_usd"), "aud_to_usd").alias("usd_to_aud"),
        *[c for c in RATE_SERIES if c != "aud_to_usd"],
        month_start(F.col("rate_date")).alias("rate_month"),
        build_stamp(build_time).alias("staged_at"),
    )


def monthly_mean_rate(rates: DataFrame, rate_col: str = "aud_to_usd") -> DataFrame:
    """One row per month with at least one rate row: the mean of the month's non-NULL
    quotes (each row counted, so a date delivered twice counts twice) and the reciprocal
    of that mean, which is not the mean of the daily inverses."""
    mean = F.avg(F.col(rate_col).cast("double"))
    return (rates.groupBy(month_start(F.col("rate_date")).alias("rate_month"))
                 .agg(mean.alias("aud_to_usd"))
                 .withColumn("usd_to_aud", inverse_rate(F.col("aud_to_usd"), "monthly mean rate")))


def enrich_loans(loans: DataFrame, fx_daily: DataFrame, build_time: Column | None = None) -> DataFrame:
    """Every loan row with its issue month's mean rate and reciprocal, AUD amounts and a
    match status.

    The join key is the loan's ``issue_month`` as delivered: a NULL or mid-month date is
    not truncated and therefore finds no rate. A month whose quotes are all NULL still
    matches, with NULL rates and amounts.
    """
    monthly = monthly_mean_rate(fx_daily)
    joined = loans.select(*LOAN_COLUMNS).join(F.broadcast(monthly), F.col("issue_month") == F.col("rate_month"), "left")
    usd_to_aud = F.col("usd_to_aud")
    return joined.select(
        *LOAN_COLUMNS,
        "aud_to_usd",
        "usd_to_aud",
        *[(F.col(usd).cast("double") * usd_to_aud).alias(aud) for aud, usd in CONVERTED_AMOUNTS.items()],
        F.when(F.col("rate_month").isNotNull(), F.lit(MATCHED)).otherwise(F.lit(MISSING)).alias("fx_match_status"),
        build_stamp(build_time).alias("fx_enriched_at"),
    )


def rate_gap_months(fx_daily: DataFrame, loans: DataFrame) -> DataFrame:
    """Months between the first and last month of the rate history that have no rate
    row at all, with the loans issued on the first of each such month (those loans are
    flagged missing because of the gap, not because they fall outside the history).

    The calendar of months is generated from one aggregate row (bounded by the history's
    span); loans are counted per month with partial aggregation before being joined."""
    months = fx_daily.select(month_start(F.col("rate_date")).alias("month")).distinct()
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("gap_month"))
    gaps = calendar.join(months, calendar["gap_month"] == months["month"], "left_anti")
    per_month = (loans.filter(F.col("issue_month").isNotNull())
                      .groupBy("issue_month").agg(F.count(F.lit(1)).cast("bigint").alias("loan_count")))
    return (gaps.join(per_month, gaps["gap_month"] == per_month["issue_month"], "left")
                .select("gap_month", F.coalesce("loan_count", F.lit(0)).cast("bigint").alias("loan_count")))


def portfolio_by_currency(portfolio: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """The monthly AUD totals of ``portfolio`` in every quoted currency but USD, at the mean
    of the currency's quotes in the issue month; one row per month and currency.

    A month without quotes has NULL rates and totals, and so has an issue month that is NULL
    or isn't the first of a month. No rate is taken from another month."""
    currencies = [c for c in RATE_SERIES if c not in ("aud_to_usd", "aud_twi_index")]
    monthly = fx_daily.groupBy(month_start(F.col("rate_date")).alias("rate_month")).agg(
        *(F.avg(F.col(c).cast("double")).alias(c) for c in currencies))
    rates = F.array(*(F.struct(F.lit(c.removeprefix("aud_to_").upper()).alias("currency"), F.col(c).alias("mean_rate"))
                      for c in currencies))
    totals = ("total_loan_amount", "total_estimated_revenue", "total_estimated_risk_amount")
    return (portfolio.join(monthly, F.col("issue_month") == F.col("rate_month"), "left")
            .select("issue_month", *(f"{t}_aud" for t in totals), F.inline(rates))
            .select("issue_month", "currency", "mean_rate",
                    *((F.col(f"{t}_aud") * F.col("mean_rate")).alias(t) for t in totals)))

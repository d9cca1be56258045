"""Loan checks, borrower history, currencies and the annual industry mart on literal rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from lendmart.operators import fx, quality, series
from lendmart.plans import jobs
from lendmart.sources.tables import FX_DAILY_SCHEMA, RATE_SERIES


def test_faults_of_a_loan(spark):
    rows = [(1, date(2015, 1, 1), 1, True, []), (2, None, None, None, ["missing_issue_month"]),
            (3, date(2015, 1, 2), 0, None, ["issue_month_not_first_day", "default_fields_disagree"]),
            (4, date(2015, 1, 1), 7, False, ["unknown_default_flag"]),
            (5, date(2015, 1, 1), None, False, ["default_fields_disagree"])]
    loans = spark.createDataFrame(
        rows, "loan_key long, issue_month date, default_flag int, is_defaulted boolean, expected array<string>")
    for r in loans.withColumn("reasons", quality.loan_faults()).collect():
        assert r.reasons == r.expected, r.loan_key


def test_quarantine_splits_all_loans(spark, sf001):
    quarantined = jobs.quarantine_loans(spark, sf001)
    both = spark.table("staging.loans_accepted").union(quarantined.drop("reasons"))
    loans = spark.read.parquet(f"{sf001}/loans.parquet")
    assert both.count() == loans.count() and both.exceptAll(loans.select(both.columns)).isEmpty()


def test_totals_in_other_currencies(spark):
    def quote(day, eur):
        return (day, *(eur if name == "aud_to_eur" else None for name in RATE_SERIES))

    quotes = spark.createDataFrame([quote(date(2015, 1, 5), Decimal("0.5")), quote(date(2015, 1, 5), Decimal("0.5")),
                                    quote(date(2015, 1, 9), Decimal("0.8")), quote(date(2015, 1, 12), None)], FX_DAILY_SCHEMA)
    portfolio = spark.createDataFrame(
        [(date(2015, 1, 1), 100.0, 10.0, None), (date(2015, 1, 5), 100.0, 10.0, 1.0), (None, 1.0, 1.0, 1.0)],
        "issue_month date, total_loan_amount_aud double, total_estimated_revenue_aud double, total_estimated_risk_amount_aud double")
    rows = fx.portfolio_by_currency(portfolio, quotes).collect()
    assert len(rows) == 3 * 21 and {"USD", "AUD_TWI_INDEX"}.isdisjoint(r.currency for r in rows)
    known = [r for r in rows if r.mean_rate is not None]
    assert [(r.issue_month, r.currency) for r in known] == [(date(2015, 1, 1), "EUR")]
    assert abs(known[0].total_loan_amount - 60) < 1e-9 and known[0].total_estimated_risk_amount is None


def test_annual_industry_mart(spark):
    keys = ("Australia", "Total", "Total")
    structure = spark.createDataFrame(
        [("A", "Farms", 2020, "Number of businesses", 5, *keys), ("A", "Farms", 2020, "Number of businesses", 9, *keys),
         ("A", "Farms", 2020, "Persons employed", 70, *keys), ("B", "Mines", 2020, "Persons employed", 3, *keys),
         ("B", "Mines", 2020, "Number of businesses", 8, "Tasmania", "Total", "Total"),
         ("A", "Farms", None, "Persons employed", 1, *keys)],
        "industry_code string, industry_label string, period_year int, measure_label string, obs_value int, "
        "region_label string, employment_size_label string, innovation_status_label string")
    turnover = spark.createDataFrame([("A", 2020, v, f) for v, f in ((1, "M"), (2, "M"), (2, "M"), (90, "A"))] + [("C", 2020, 1, "M")],
                                     "industry_code string, period_year int, obs_value int, freq_code string").withColumns({
        "region_label": F.lit("Australia"), "adjustment_type_label": F.lit("Seasonally Adjusted"),
        "measure_label": F.lit("Business Turnover Index")})
    found = {r.industry_code: tuple(r[2:]) for r in series.industry_annual(structure, turnover).collect()}
    assert found == {"A": (2020, 9, 70, 5 / 3), "B": (2020, None, 3, None)}

"""The three statistics extracts, declared as data."""

from __future__ import annotations

from lendmart.operators.conform import StatisticsDataset

BUSINESS_STRUCTURE = StatisticsDataset(
    name="business_structure",
    raw_table="business_structure_raw",
    leading_pairs=(
        ("measure", "measure", "measure_2"),
        ("employment_size", "it_emp_size", "employment_size"),
        ("industry", "anzsic_2006", "industry"),
        ("innovation_status", "innov_status", "innovation_status"),
        ("region", "asgs_2016", "region"),
        ("freq", "frequency", "frequency_2"),
    ),
    trailing_pairs=(
        ("unit_measure", "unit_measure", "unit_of_measure"),
        ("obs_status", "obs_status", "observation_status"),
    ),
    monthly_year=False,  # an annual survey: its staging derives no year for monthly rows
)

BUSINESS_TURNOVER = StatisticsDataset(
    name="business_turnover",
    raw_table="business_turnover_raw",
    leading_pairs=(
        ("measure", "measure", "measure_2"),
        ("price_adjustment", "price_adjustment", "price_adjustment_2"),
        ("adjustment_type", "tsest", "adjustment_type"),
        ("industry", "industry", "industry_2"),
        ("region", "region", "region_2"),
        ("freq", "freq", "frequency"),
    ),
    trailing_pairs=(
        ("unit_measure", "unit_measure", "unit_of_measure"),
        ("unit_multiplier", "unit_mult", "unit_of_multiplier"),
        ("obs_status", "obs_status", "observation_status"),
    ),
)

LABOUR_FORCE = StatisticsDataset(
    name="labour_force",
    raw_table="labour_force_raw",
    leading_pairs=(
        ("measure", "measure", "measure_2"),
        ("sex", "sex", "sex_2"),
        ("age", "age", "age_2"),
        ("adjustment_type", "tsest", "adjustment_type"),
        ("region", "region", "region_2"),
        ("freq", "freq", "frequency"),
    ),
    trailing_pairs=(
        ("unit_measure", "unit_measure", "unit_of_measure"),
        ("unit_multiplier", "unit_mult", "unit_of_multiplier"),
        ("obs_status", "obs_status", "observation_status"),
    ),
    closing_pairs=(("decimals", "decimals", "decimals_2"),),
)

# In build order.
DATASETS = (BUSINESS_STRUCTURE, BUSINESS_TURNOVER, LABOUR_FORCE)

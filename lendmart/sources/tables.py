"""Reading the warehouse's source tables (Parquet) with declared schemas.

Tables are read by name from a data folder. Only the columns a query selects are read:
Catalyst prunes the Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Exchange-rate series quoted per 1 AUD, in the order of the raw rate table.
RATE_SERIES = (
    "aud_to_usd", "aud_twi_index", "aud_to_cny", "aud_to_jpy", "aud_to_eur", "aud_to_krw",
    "aud_to_gbp", "aud_to_sgd", "aud_to_inr", "aud_to_thb", "aud_to_nzd", "aud_to_twd",
    "aud_to_myr", "aud_to_idr", "aud_to_vnd", "aud_to_aed", "aud_to_pgk", "aud_to_hkd",
    "aud_to_cad", "aud_to_zar", "aud_to_chf", "aud_to_php", "aud_to_sdr",
)

RATE_TYPE = T.DecimalType(18, 6)
MONEY_TYPE = T.DecimalType(18, 2)

FX_DAILY_SCHEMA = T.StructType(
    [T.StructField("rate_date", T.DateType())]
    + [T.StructField(name, RATE_TYPE) for name in RATE_SERIES]
)

LOAN_SCHEMA = T.StructType([
    T.StructField("loan_key", T.LongType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("issue_month", T.DateType()),
    T.StructField("loan_purpose_key", T.IntegerType()),
    T.StructField("borrower_profile_key", T.LongType()),
    T.StructField("annual_income_usd", MONEY_TYPE),
    T.StructField("debt_to_income_ratio", T.DecimalType(9, 2)),
    T.StructField("loan_amount_usd", MONEY_TYPE),
    T.StructField("fico_score", T.IntegerType()),
    T.StructField("is_defaulted", T.BooleanType()),
    T.StructField("default_flag", T.IntegerType()),
    T.StructField("estimated_risk_amount_usd", MONEY_TYPE),
    T.StructField("estimated_revenue_usd", MONEY_TYPE),
    T.StructField("source_system", T.StringType()),
])
LOAN_COLUMNS = tuple(f.name for f in LOAN_SCHEMA.fields)

SHEET_CELL = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("is_number", T.BooleanType()),
])
SHEET_GRID_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(SHEET_CELL)),
])

STATISTICS_TABLES = ("labour_force_raw", "business_turnover_raw", "business_structure_raw")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one source table. A declared schema is applied when given, so a file that
    drifts from it fails loudly instead of silently changing types downstream."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans", LOAN_SCHEMA)


def read_fx_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_daily", FX_DAILY_SCHEMA)


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_sheet_rows", SHEET_GRID_SCHEMA)


def read_statistics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three all-text raw statistics tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in STATISTICS_TABLES}

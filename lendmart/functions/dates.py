"""Date helpers: month keys and the mixed-format dates of report sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.numbers import strip_space

# Day-first text date patterns tried in order; the first one that gives a real date wins.
SHEET_DATE_PATTERNS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "d-MMM-yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "d MMM yyyy",
)

# Spreadsheet day serials count days from this date; valid serials lie in 1..2958465.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN = 1
SERIAL_MAX = 2958465


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(d, "month")


def month_from_parts(year: Column, month: Column) -> Column:
    """First day of year-month; NULL when either part is NULL or the month is outside
    1-12, instead of the error ``make_date`` raises under ANSI mode."""
    valid = year.isNotNull() & month.between(1, 12)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def serial_to_date(number_text: Column) -> Column:
    """A spreadsheet day serial (whole part, time fraction ignored) to a date."""
    n = number_text.try_cast("double")
    ok = (n >= SERIAL_MIN) & (n <= SERIAL_MAX)
    return F.when(ok, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(n).cast("int")))


def parse_text_date(text: Column, patterns=SHEET_DATE_PATTERNS) -> Column:
    """Trimmed text parsed with the first pattern that yields a real date, else NULL."""
    t = strip_space(text)
    return F.coalesce(*[F.try_to_date(t, p) for p in patterns])


def parse_sheet_date(text: Column, is_number: Column, patterns=SHEET_DATE_PATTERNS) -> Column:
    """The date in a sheet cell: numeric cells are day serials, text cells are day-first
    dates. Text that merely looks like a serial ('41641') is not a date."""
    return F.when(is_number, serial_to_date(text)).otherwise(parse_text_date(text, patterns))

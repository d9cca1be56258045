"""Text-to-number parsing shared by staging, inspection and sheet cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optionally a point followed by digits.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Surrounding white space: spaces, tabs, line breaks, form feeds.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of every kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_plain_number(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number; NULL for NULL input."""
    return strip_space(text).rlike(PLAIN_NUMBER_PATTERN)


def plain_decimal(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """Parse text as ``decimal(precision, scale)``: NULL when absent, not a plain
    decimal number, or too large for the type. Surrounding white space is ignored."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN),
                  trimmed.try_cast(f"decimal({precision},{scale})"))


def plain_double(text: Column) -> Column:
    """Parse text as a double when it is a plain decimal number, else NULL."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed.try_cast("double"))


def whole_number_preview(text: Column) -> Column:
    """Parse text as a whole number the way a scale-less numeric parse does: the value
    is rounded half up, so '12.5' gives 13."""
    return strip_space(text).try_cast("decimal(38,0)")

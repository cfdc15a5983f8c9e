"""Numeric parsing and handling of NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "1d", "0x1p3" and "NaN".
_NUMBER_PATTERN = (
    r"(?i)\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?) *+\z"
)


def parse_number(text: Column) -> Column:
    """Parse a decimal, scientific notation or infinity, allowing surrounding spaces; null if invalid."""
    return (
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
        # Spark's JSON reader wraps infinite number tokens in quotes.
        .when(text == '"Infinity"', math.inf).when(text == '"-Infinity"', -math.inf)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse like ``parse_number`` and truncate to a bigint, returning null on overflow."""
    is_integer = text.rlike(r"\A *+[+-]?\d++ *+\z")
    return F.when(is_integer, text.try_cast("long")).otherwise(
        parse_number(text).try_cast("long")
    )


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def round_to_significant_digits(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` significant digits to hide floating-point noise from distributed sums."""
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")

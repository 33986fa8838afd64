"""Expressions for parsing numbers and boolean flags from text, and for null-safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.fields import remove_quotes

_PADDING = r"[\x00- ]*+"
_BLANK = r'\A[\x00- "]*+\z'
# A cast alone would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_KEY = r"\A[0-9]{1,18}\z"


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text consists of digits with an optional minus sign and fractional part."""
    return text.rlike(_PLAIN_DECIMAL)


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number, allowing a sign, exponent and padding."""
    return text.rlike(rf"\A{_PADDING}{_DECIMAL_NUMBER}{_PADDING}\z")


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double, returning null if invalid."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def parse_key(text: Column) -> Column:
    """Parse a key of up to 18 digits as a bigint, returning null if invalid."""
    return F.when(text.rlike(_INTEGER_KEY), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite number as a double, returning null if invalid.

    Accepts a decimal point or comma and an optional exponent, and ignores double quotes and
    padding. Most values are plain decimals and take a fast path that skips normalization.
    """
    normalized = F.replace(remove_quotes(text), F.lit(","), F.lit("."))
    number = parse_plain_decimal(text).when(
        is_number(normalized), normalized.try_cast("double")
    )
    # The remainder is NaN only for infinities. A comparison would repeat the parsing expression.
    return F.nanvl(number % math.inf, F.lit(None))


def default_missing_measure(raw: Column) -> Column:
    """Return 0 if the measure is null or blank (only quotes and padding), otherwise null."""
    return F.when(raw.isNull() | raw.rlike(_BLANK), 0.0)


def parse_measure(raw: Column) -> Column:
    """Parse an exported measure as a double, returning 0 if blank or null, and null if invalid."""
    return F.coalesce(parse_number(raw), default_missing_measure(raw))


def truncate_to_long(number: Column) -> Column:
    """Truncate toward zero to a bigint, returning null on overflow."""
    return number.try_cast("double").try_cast("bigint")


def parse_flag(text: Column) -> Column:
    """Parse "1" as true and "0" as false, returning null for anything else."""
    return F.when(text == "1", True).when(text == "0", False)


def sum_or_zero(measure: Column | str) -> Column:
    """Sum a measure, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(measure), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division loses precision. Division by zero returns null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

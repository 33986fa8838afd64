"""Strict date parsing and date arithmetic, independent of the session time zone.

Each parser validates the format with a regex and the date itself with a cast. Spark's
pattern-based parsers depend on a legacy policy setting and can throw on slightly malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR = r"(?!0000)[0-9]{4}"


def parse_iso_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def parse_day(text: Column) -> Column:
    """Parse a strict yyyyMMdd or yyyy-MM-dd date, returning null if invalid."""
    matches_format = text.rlike(rf"\A{_YEAR}(?:[0-9]{{4}}|-[0-9]{{2}}-[0-9]{{2}})\z")
    with_dashes = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    normalized = F.when(F.octet_length(text) == 8, with_dashes).otherwise(text)
    return F.when(matches_format, normalized.try_cast("date"))


def parse_us_day(text: Column) -> Column:
    """Parse a month/day/year date with a four-digit year, returning null if invalid."""
    matches_format = text.rlike(rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}\z")
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    normalized = F.concat_ws("-", F.substring_index(text, "/", -1), month_day)
    return F.when(matches_format, normalized.try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def epoch_minute(date: Column, minute_of_day: Column) -> Column:
    """Return the wall-clock minutes since 1970-01-01 00:00."""
    return F.unix_date(date).cast("bigint") * MINUTES_PER_DAY + minute_of_day


def epoch_minute_to_timestamp(minutes: Column) -> Column:
    """Convert an ``epoch_minute`` value to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '1' MINUTE") * minutes


def epoch_microsecond(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to wall-clock microseconds since 1970-01-01 00:00."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(20,6)") * 10**6).cast("bigint")


def epoch_microsecond_to_timestamp(microseconds: Column) -> Column:
    """Convert an ``epoch_microsecond`` value to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * microseconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two TIMESTAMP_NTZ values, including fractions."""
    return (end - start).cast("decimal(18,6)").cast("double")

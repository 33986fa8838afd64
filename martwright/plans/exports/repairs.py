"""Recover values from lines in which unquoted commas have shifted the fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.fields import split_and_clean, split_fields
from martwright.functions.numbers import parse_plain_decimal
from martwright.operators.cleaning import (
    drop_header_rows,
    drop_malformed_rows,
    project_fields,
)
from martwright.sources.layouts import LOCATIONS, RETAIL
from martwright.sources.lines import PROMPT
from martwright.sources.tables import Source, read_export


def repair_location_export(spark: SparkSession, source: Source) -> DataFrame:
    """Recover the coordinates of locations that were exported with unquoted decimal commas.

    A line with 10 fields is "ok". With 12 fields, both coordinates were split at the decimal comma,
    and the line is "repaired" by concatenating the parts as strings, which preserves the sign of
    "-0" and the leading zero of "05". With 11 fields it is ambiguous which coordinate was split, so
    the line is "malformed", as is any other line whose coordinates cannot be parsed.

    Returns one row per line: ``line_no``, ``location_id``, ``city``, ``main_language``,
    ``longitude``, ``latitude`` and ``status``.
    """
    line = F.col("line_text")
    lines = read_export(spark, source, LOCATIONS).filter(~line.startswith(PROMPT))
    coordinate_positions = {
        f"piece_{n}": LOCATIONS.positions["longitude"] + n for n in range(4)
    }
    rows = project_fields(
        lines,
        split_and_clean(line),
        location_id=1,
        city=2,
        main_language=-1,
        **coordinate_positions,
    )
    rows = drop_malformed_rows(rows, len(LOCATIONS.types), "location_id")
    rows = drop_header_rows(rows, "location_id", LOCATIONS.header)

    is_intact = F.col("n_fields") == len(LOCATIONS.types)
    is_split = F.col("n_fields") == len(LOCATIONS.types) + 2
    longitude = parse_plain_decimal(
        F.when(is_intact, F.col("piece_0")).when(
            is_split, F.concat_ws(".", "piece_0", "piece_1")
        )
    )
    latitude = parse_plain_decimal(
        F.when(is_intact, F.col("piece_1")).when(
            is_split, F.concat_ws(".", "piece_2", "piece_3")
        )
    )
    is_parsable = longitude.isNotNull() & latitude.isNotNull()
    return rows.select(
        "line_no",
        "location_id",
        "city",
        "main_language",
        F.when(is_parsable, longitude).alias("longitude"),
        F.when(is_parsable, latitude).alias("latitude"),
        F.when(~is_parsable, "malformed")
        .when(is_intact, "ok")
        .otherwise("repaired")
        .alias("status"),
    )


def project_fields_from_ends(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the raw keys from the start of each retail line and the raw measures from its end.

    Use this to recover measures from a file whose quoting is too broken for ``load_retail_csv``.
    It does not rely on quoting, and commas in the middle fields do not shift the extracted ones.

    Returns ``line_no`` and, as raw strings, ``order_id``, ``order_date``, ``sales``,
    ``quantity`` and ``profit``.
    """
    positions = {
        "order_id": 2,
        "order_date": 3,
        "sales": -4,
        "quantity": -3,
        "profit": -1,
    }
    lines = read_export(spark, source, RETAIL)
    rows = project_fields(lines, split_fields(F.col("line_text"), ","), **positions)
    rows = drop_header_rows(
        drop_malformed_rows(rows, len(RETAIL.types)), "order_id", "Order ID"
    )
    return rows.select("line_no", *positions)

"""Cleaned dimension lookups and date helpers for the subscription mart."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.dimensions import get_known_attribute
from martwright.sources.tables import Source, read_table

DAY_ZERO = datetime.date(2022, 12, 31)
# Maps each reporting attribute to its (dimension table, join key).
ATTRIBUTE_SOURCES = {
    "offer_type": ("offer_dim", "offer_id"),
    "continent": ("region_dim", "region_id"),
    "age_band": ("segment_dim", "segment_id"),
}


def billing_day() -> Column:
    """Convert ``day_no`` to a date, where day 1 is 2023-01-01."""
    return F.date_add(F.lit(DAY_ZERO), "day_no")


def dimensions(
    spark: SparkSession, source: Source, *attributes: str
) -> list[tuple[DataFrame, str]]:
    """Return each attribute's known dimension members and join key, for use with ``join_star``."""
    lookups = []
    for attribute in attributes:
        table, key = ATTRIBUTE_SOURCES[attribute]
        lookups.append(
            (get_known_attribute(read_table(spark, source, table), key, attribute), key)
        )
    return lookups

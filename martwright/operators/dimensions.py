"""Deduplicate exported dimension tables to one row per key.

Uses aggregations instead of window functions so partial aggregation reduces hot keys before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.fields import clean_field
from martwright.operators.cleaning import drop_nulls, drop_unknown_members


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")


def get_latest_value(dimension: DataFrame, key: str, column: str) -> DataFrame:
    """Return the latest non-null raw value of ``column`` for each non-null key."""
    non_null_df = drop_nulls(dimension, key, column)
    return non_null_df.groupBy(key).agg(F.max_by(column, "line_no").alias(column))


def get_latest_attribute(dimension: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return the latest attribute value for each key, with quotes and padding stripped."""
    latest_df = get_latest_value(dimension, key, attribute)
    return latest_df.withColumn(attribute, clean_field(F.col(attribute)))


def get_known_attribute(dimension: DataFrame, key: str, attribute: str) -> DataFrame:
    """Like ``get_latest_attribute``, but drop keys whose latest value is the unknown sentinel."""
    return drop_unknown_members(
        get_latest_attribute(dimension, key, attribute), attribute
    )

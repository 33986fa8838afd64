"""Exact medians that, unlike Spark's ``median``, never collect a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.scratch import materialize


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the count ``n`` of each ``value`` of a column per group, including null.

    The counts are materialized, so medians, means and totals can all be derived from one scan of
    the input. ``extra_aggs`` are additional aggregates to compute alongside them.
    """
    by_value = df.groupBy(*keys, F.col(value_col).alias("value"))
    return materialize(by_value.agg(F.count("*").alias("n"), *extra_aggs))


def exact_median(
    counts_df: DataFrame, keys: Sequence[str], output_col: str, bucket_width: int = 256
) -> DataFrame:
    """Compute the median per group of non-null keys from ``count_values`` of a decimal column.

    Counts per value bucket (``band``) locate the two middle ranks, and only those buckets are
    searched. For a decimal(9,2) column the default width limits a group to 78,126 buckets of
    25,600 values, regardless of its row count. Groups with only null values are omitted.
    """
    value = F.col("value")
    bucketed_df = counts_df.filter(value.isNotNull()).withColumn(
        "band", F.floor(value / bucket_width)
    )
    group_window = Window.partitionBy(*keys)
    total = F.sum("n").over(group_window)
    buckets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "before": F.sum("n").over(group_window.orderBy("band")) - F.col("n"),
                "lower_place": F.shiftright(total + 1, 1),
                "upper_place": F.shiftright(total, 1) + 1,
            }
        )
    )
    contains_middle_rank = (F.col("before") < F.col("upper_place")) & (
        F.col("before") + F.col("n") >= F.col("lower_place")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    middle_values_df = (
        bucketed_df.join(
            buckets_df.filter(contains_middle_rank).drop("n"), [*keys, "band"]
        )
        .withColumn(
            "before", F.col("before") + F.sum("n").over(bucket_window) - F.col("n")
        )
        .filter(contains_middle_rank)
    )
    median = (F.min("value") + F.max("value")).cast("double") / 2
    return middle_values_df.groupBy(*keys).agg(median.alias(output_col))

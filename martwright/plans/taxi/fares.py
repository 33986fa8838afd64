"""Taxi fare statistics: tips, averages and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_divide, sum_or_zero
from martwright.operators.cleaning import drop_nulls
from martwright.operators.joins import union_by_name
from martwright.operators.medians import count_values, exact_median
from martwright.sources.tables import Source, read_table

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Cap the scan tasks: each emits one quantile sketch per zone, and one task merges all of a zone's.
_MAX_SUMMARIES_PER_ZONE = 20_000


def trip_tip_percent(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total tips as a percentage of total fares, over trips where both are non-null.

    Uses a ratio of sums rather than a mean of ratios so tips on tiny fares do not skew the result.

    Returns one row: ``n_trips``, ``total_tip``, ``total_fare`` and ``tip_percent``.
    """
    totals_df = drop_nulls(read_table(spark, source, "taxi_trips"), "tip", "fare").agg(
        F.count("*").alias("n_trips"),
        F.sum("tip").cast("double").alias("total_tip"),
        F.sum("fare").cast("double").alias("total_fare"),
    )
    return totals_df.withColumn(
        "tip_percent", safe_divide(100 * F.col("total_tip"), F.col("total_fare"))
    )


def trip_fare_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and exact median of all non-null fares.

    Outliers inflate the mean, so the median better represents a typical fare.

    Returns one row: ``n_trips``, ``avg_fare`` and ``median_fare``.
    """
    fare_counts_df = count_values(
        drop_nulls(read_table(spark, source, "taxi_trips"), "fare"), [], "fare"
    )
    return union_by_name(
        fare_counts_df, exact_median(fare_counts_df, [], "median_fare")
    ).agg(
        sum_or_zero("n").alias("n_trips"),
        safe_divide(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias("avg_fare"),
        F.max("median_fare").alias("median_fare"),
    )


def approx_fare_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 4000
) -> DataFrame:
    """Estimate the 50th, 90th and 99th fare percentiles for each pickup zone.

    These show typical and worst-case fares. Each estimate is an observed fare from the zone, with a
    rank error of at most ``n_trips / accuracy``. Only compact quantile sketches are shuffled,
    regardless of a zone's trip volume.

    Returns ``pickup_zone``, the exact ``n_trips``, ``p50``, ``p90`` and ``p99``.
    """
    fare = F.col("fare").cast("double")
    quantiles = F.percentile_approx(fare, list(_QUANTILES.values()), accuracy)
    return (
        drop_nulls(read_table(spark, source, "taxi_trips"), "pickup_zone", "fare")
        .coalesce(_MAX_SUMMARIES_PER_ZONE)
        .groupBy("pickup_zone")
        .agg(
            F.count("*").alias("n_trips"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )

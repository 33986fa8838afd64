"""Taxi demand by time, zone and trip attributes. Timestamps are in local time, as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_divide
from martwright.operators.cleaning import drop_nulls
from martwright.operators.ranking import top_k, top_k_per_group
from martwright.sources.tables import Source, read_table

DISPUTED_PAYMENT = 4


def trip_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the hours of the day by pickup count.

    Counts are aggregated across all days to support shift planning.

    Returns ``hour``, ``n_trips`` and ``rank``; ties are broken by earliest hour.
    """
    counts_df = _count_trips(_read_trips_with_day_hour(spark, source), "hour")
    return top_k(counts_df, [F.desc("n_trips"), "hour"], 24).select(
        "hour", "n_trips", "rank"
    )


def trip_busiest_days(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Rank the k days with the most pickups.

    These peak days determine the required fleet capacity.

    Returns ``rank``, ``day`` and ``n_trips``; ties are broken by earliest day.
    """
    return top_k(
        _count_trips(_read_trips_with_day_hour(spark, source), "day"),
        [F.desc("n_trips"), "day"],
        k,
    )


def trip_top_payment_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent payment type for each day, breaking ties by lowest code.

    A change in the top payment type may indicate a card terminal outage.

    Returns ``day``, ``payment_type`` and ``n_trips`` for that payment type.
    """
    trips_df = drop_nulls(_read_trips_with_day_hour(spark, source), "payment_type")
    counts_df = _count_trips(trips_df, "day", "payment_type")
    return top_k_per_group(
        counts_df, ["day"], [F.desc("n_trips"), "payment_type"], 1
    ).drop("rank")


def trip_disputes_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count disputed trips for each day with at least one trip.

    Days without disputes are reported as 0 to distinguish them from days without data.

    Returns ``day`` and ``n_disputes``.
    """
    n_disputes = F.count_if(F.col("payment_type") == DISPUTED_PAYMENT)
    return (
        _read_trips_with_day_hour(spark, source)
        .groupBy("day")
        .agg(n_disputes.alias("n_disputes"))
    )


def trip_top_zones(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Rank the top k pickup zones and top k drop-off zones by trip count in a single scan.

    Differences between the two rankings indicate where taxis must return empty.

    Returns ``side`` (pickup or dropoff), ``rank``, ``zone`` and ``n_trips``.
    """
    zones_df = read_table(spark, source, "taxi_trips").select(
        F.col("pickup_zone").alias("pickup"), F.col("dropoff_zone").alias("dropoff")
    )
    unpivoted_df = drop_nulls(
        zones_df.unpivot([], ["pickup", "dropoff"], "side", "zone"), "zone"
    )
    counts_df = _count_trips(unpivoted_df, "side", "zone")
    top_df = top_k_per_group(counts_df, ["side"], [F.desc("n_trips"), "zone"], k)
    return top_df.select("side", "rank", "zone", "n_trips")


def trip_two_passenger_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of trips with exactly two passengers and whether it is a majority.

    Useful for choosing vehicle sizes. Null passenger counts are excluded; zeros are included.

    Returns one row: ``n_trips``, ``n_two``, their ``share`` and ``is_majority``.
    """
    counts_df = read_table(spark, source, "taxi_trips").agg(
        F.count("passengers").alias("n_trips"),
        F.count_if(F.col("passengers") == 2).alias("n_two"),
    )
    return counts_df.withColumns(
        {
            "share": safe_divide(F.col("n_two"), F.col("n_trips")),
            "is_majority": 2 * F.col("n_two") > F.col("n_trips"),
        }
    )


def trip_avg_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean trip distance, ignoring nulls.

    Implausible distances are included; ``trip_quality_audit`` reports how many there are.

    Returns one row: ``n_trips`` and ``avg_distance``, in miles.
    """
    return read_table(spark, source, "taxi_trips").agg(
        F.count("distance").alias("n_trips"),
        safe_divide(F.sum("distance"), F.count("distance")).alias("avg_distance"),
    )


def _read_trips_with_day_hour(spark: SparkSession, source: Source) -> DataFrame:
    trips_df = drop_nulls(read_table(spark, source, "taxi_trips"), "pickup_ts")
    return trips_df.withColumns(
        {"day": F.to_date("pickup_ts"), "hour": F.hour("pickup_ts")}
    )


def _count_trips(trips_df: DataFrame, *keys: str) -> DataFrame:
    return trips_df.groupBy(*keys).agg(F.count("*").alias("n_trips"))

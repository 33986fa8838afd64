"""Concurrent taxi trip metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import epoch_microsecond, epoch_microsecond_to_timestamp
from martwright.operators.joins import union_by_name
from martwright.scratch import materialize
from martwright.sources.tables import Source, read_table

_MICROS_PER_HOUR = 3600 * 10**6
_HOURS_PER_CHUNK = 10_000


def trips_in_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the peak and time-weighted average number of concurrent trips per clock hour.

    The peak is the fleet size required for that hour. Each trip is active over the half-open
    interval [pickup, drop-off), with no duration limit. Trips are aggregated to net deltas per
    timestamp, so row counts are bounded by distinct timestamps even for long trips or busy hours.

    Returns one row per hour with an active trip: ``hour_start``, ``n_trips`` overlapping the hour,
    ``peak_trips``, ``peak_ts`` (when the peak is first reached) and ``avg_trips``.
    """
    trips_df = read_table(spark, source, "taxi_trips").filter(
        F.col("dropoff_ts") > F.col("pickup_ts")
    )
    trip_events = F.posexplode(F.array("dropoff_ts", "pickup_ts")).alias(
        "is_start", "time"
    )
    deltas_df = materialize(
        trips_df.select(trip_events)
        .groupBy("time")
        .agg(
            F.sum("is_start").alias("n_starts"),
            F.sum(2 * F.col("is_start") - 1).alias("change"),
        )
        .withColumn("time", epoch_microsecond(F.col("time")))
        .withColumn("hour", F.col("time") - F.pmod("time", F.lit(_MICROS_PER_HOUR)))
    )
    time = F.col("time")
    hour = F.col("hour")
    concurrency = F.col("level")
    hour_window = Window.partitionBy("hour").orderBy("time")
    concurrency_df = union_by_name(
        deltas_df, _count_active_trips_at_hour_start(deltas_df)
    ).withColumns(
        {
            "level": F.sum("change").over(hour_window),
            "lasts": F.coalesce(
                F.lead("time").over(hour_window), hour + _MICROS_PER_HOUR
            )
            - time,
        }
    )
    n_later_pickups = F.sum(F.when(time > hour, F.col("n_starts")).otherwise(0))
    peak = F.max(F.struct("level", (-time).alias("earliness")))
    return (
        concurrency_df.groupBy("hour")
        .agg(
            epoch_microsecond_to_timestamp(hour).alias("hour_start"),
            (F.min_by("level", "time") + n_later_pickups).alias("n_trips"),
            peak["level"].alias("peak_trips"),
            epoch_microsecond_to_timestamp(-peak["earliness"]).alias("peak_ts"),
            F.sum(concurrency * (F.col("lasts") / _MICROS_PER_HOUR)).alias("avg_trips"),
        )
        .filter(F.col("n_trips") > 0)
        .drop("hour")
    )


def _count_active_trips_at_hour_start(deltas_df: DataFrame) -> DataFrame:
    """Count the active trips carried over from earlier hours at the start of each hour."""
    # This unpartitioned window is bounded by the date range: one row per hour with a trip event.
    global_window = Window.orderBy("hour")
    span_start = F.col("hour")
    hourly_df = deltas_df.groupBy("hour").agg(F.sum("change").alias("net"))
    spans_df = hourly_df.withColumn(
        "after", F.sum("net").over(global_window)
    ).withColumn(
        "last",
        F.when(
            F.col("after") > 0, F.lead("hour").over(global_window) - _MICROS_PER_HOUR
        ).otherwise(span_start),
    )
    # Fill hours without events in chunks, since a mistyped year can produce millions of them.
    chunk_micros = _HOURS_PER_CHUNK * _MICROS_PER_HOUR
    chunk_end = F.least(F.col("stretch") + (chunk_micros - _MICROS_PER_HOUR), "last")
    current_hour_delta = F.when(F.col("time") == span_start, F.col("net")).otherwise(0)
    return (
        spans_df.withColumn(
            "stretch", F.explode(F.sequence(span_start, "last", F.lit(chunk_micros)))
        )
        .withColumn(
            "time", F.explode(F.sequence("stretch", chunk_end, F.lit(_MICROS_PER_HOUR)))
        )
        .withColumn("change", F.col("after") - current_hour_delta)
        .select("time", "change", F.col("time").alias("hour"))
    )

"""Tram and bus service levels by station. Timestamps are in local time, as stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import seconds_between
from martwright.operators.cleaning import drop_nulls
from martwright.operators.ranking import top_k
from martwright.sources.tables import Source, read_table

MAIN_INTERCHANGE = "OCCITANIE"
MODES = ("tram", "bus")
# Output labels for low, medium and high traffic.
LOW, MEDIUM, HIGH = "faible", "moyen", "fort"


def station_line_hourly(
    spark: SparkSession, source: Source, *, station: str = MAIN_INTERCHANGE
) -> DataFrame:
    """Count the trams and buses that call at one station, per line and hour of the day.

    Aggregates across all days to give a service summary for display at the stop.

    Returns ``line_name``, ``hour`` and ``n_vehicles``; the result is empty for an unknown station.
    """
    calls = drop_nulls(_read_calls(spark, source, *MODES), "line_name", "departure_ts")
    return (
        calls.filter(F.col("station") == station)
        .groupBy("line_name", F.hour("departure_ts").alias("hour"))
        .agg(F.count("*").alias("n_vehicles"))
    )


def station_daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the trams and the buses that call at each station on each calendar day.

    Highlights days with reduced service. Calls after midnight count toward the new day.

    Returns ``station``, ``day``, ``n_tram`` and ``n_bus``.
    """
    return _count_calls_by_mode(spark, source, F.to_date("departure_ts").alias("day"))


def station_traffic_level(
    spark: SparkSession, source: Source, *, low: int = 4, high: int = 10
) -> DataFrame:
    """Classify tram and bus traffic per station and hour of the day, aggregated across all days.

    Three levels are easier to show on a map than raw counts. Fewer than ``low`` calls are "faible",
    ``high`` or more are "fort", and the rest "moyen".

    Returns ``station``, ``hour``, ``n_tram``, ``n_bus``, ``tram_level`` and ``bus_level``.
    """

    def classify(n_calls: Column) -> Column:
        return F.when(n_calls < low, LOW).when(n_calls >= high, HIGH).otherwise(MEDIUM)

    counts = _count_calls_by_mode(spark, source, F.hour("departure_ts").alias("hour"))
    return counts.withColumns(
        {f"{mode}_level": classify(F.col(f"n_{mode}")) for mode in MODES}
    )


def top_stations_tram(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Rank the top k stations by number of tram calls.

    Delays at these stations affect the most trams.

    Returns ``rank``, ``station`` and ``n_calls``. Ties are broken by station name in byte order.
    """
    return _top_stations_by_calls(_read_calls(spark, source, "tram"), k)


def top_stations_bus(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Rank the top k stations by number of bus calls.

    These stations need the most bus bays.

    Returns ``rank``, ``station`` and ``n_calls``. Ties are broken by station name in byte order.
    """
    return _top_stations_by_calls(_read_calls(spark, source, "bus"), k)


def top_stations_all(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Rank the top k stations by combined number of tram and bus calls.

    These are the hubs of the network. Other modes, such as shuttles, are excluded.

    Returns ``rank``, ``station`` and ``n_calls``. Ties are broken by station name in byte order.
    """
    return _top_stations_by_calls(_read_calls(spark, source, *MODES), k)


def line_headways(spark: SparkSession, source: Source) -> DataFrame:
    """Compute headways (gaps between consecutive departures) per line, direction and station.

    Headways reflect passenger waiting time better than vehicle counts. The window is partitioned by
    day to exclude overnight gaps, which also limits each sort to one day's distinct departure
    times, however busy a stop is.

    Returns one row per ``line_name``, ``direction`` and ``station`` with at least one gap:
    ``n_gaps``, ``avg_gap_sec`` and ``max_gap_sec``.
    """
    stop_keys = ["line_name", "direction", "station"]
    calls = drop_nulls(
        read_table(spark, source, "transit_calls"), *stop_keys, "departure_ts"
    )
    day_window = Window.partitionBy(*stop_keys, F.to_date("departure_ts")).orderBy(
        "departure_ts"
    )
    gap = seconds_between(F.lag("departure_ts").over(day_window), F.col("departure_ts"))
    gaps = calls.select(*stop_keys, "departure_ts").distinct().withColumn("gap", gap)
    return (
        drop_nulls(gaps, "gap")
        .groupBy(*stop_keys)
        .agg(
            F.count("*").alias("n_gaps"),
            F.avg("gap").alias("avg_gap_sec"),
            F.max("gap").alias("max_gap_sec"),
        )
    )


def _read_calls(spark: SparkSession, source: Source, *modes: str) -> DataFrame:
    """Read calls of the given modes that have a station, adding a trimmed, lowercase ``mode``."""
    calls = drop_nulls(read_table(spark, source, "transit_calls"), "station")
    mode = F.lower(F.trim("vehicle_mode"))
    return calls.filter(mode.isin(*modes)).withColumn("mode", mode)


def _count_calls_by_mode(
    spark: SparkSession, source: Source, period: Column
) -> DataFrame:
    calls = drop_nulls(_read_calls(spark, source, *MODES), "departure_ts")
    counts = (F.count_if(F.col("mode") == mode).alias(f"n_{mode}") for mode in MODES)
    return calls.groupBy("station", period).agg(*counts)


def _top_stations_by_calls(calls: DataFrame, k: int) -> DataFrame:
    counts = calls.groupBy("station").agg(F.count("*").alias("n_calls"))
    return top_k(counts, [F.desc("n_calls"), "station"], k)

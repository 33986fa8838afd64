"""Earliest-arrival routing over the timetable."""

from __future__ import annotations

import datetime
import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.cleaning import drop_nulls
from martwright.operators.joins import union_by_name
from martwright.operators.skew import standing_side
from martwright.scratch import checkpoint, materialize
from martwright.sources.tables import Source, read_table

_CALL_COLUMNS = ["run_id", "stop_seq", "station", "departure_ts"]


def station_earliest_arrival(
    spark: SparkSession,
    source: Source,
    *,
    start: str = "OCCITANIE",
    start_time: datetime.datetime = datetime.datetime(2024, 3, 4, 8),
) -> DataFrame:
    """Find the earliest arrival at each station from a start station, and the fewest rides for it.

    Measures reachability including waiting time. A ride goes from one stop to any later stop of
    the same run whose timestamp is not earlier; transfers take no time. Each iteration adds one
    ride from the stations improved by the previous iteration, until none improves. The calls are
    partitioned once, so each iteration shuffles only its boardings.

    Returns ``station``, ``arrival_ts`` and ``n_rides``; the last two are null if unreachable.
    """
    calls = drop_nulls(read_table(spark, source, "transit_calls"), *_CALL_COLUMNS)
    calls = materialize(calls.select(_CALL_COLUMNS).distinct())
    initial_journey = _journey_struct(
        F.lit(start_time.isoformat()).cast("timestamp_ntz"), 0
    )
    stations = calls.select("station").distinct()
    best = stations.withColumn(
        "best", F.when(F.col("station") == start, initial_journey)
    )
    with standing_side(calls, "station") as join_on_station, standing_side(
        calls, "run_id"
    ) as join_on_run:
        for n_rides in itertools.count(1):
            best = checkpoint(best)
            frontier = best.filter(F.col("best.n_rides") == n_rides - 1)
            if frontier.isEmpty():
                return best.select("station", "best.*")
            boardings = join_on_station(frontier).filter(
                "departure_ts >= best.arrival_ts"
            )
            arrivals = join_on_run(_split_runs_at_boardings(boardings)).filter(
                "stop_seq > after_seq AND stop_seq <= through_seq AND departure_ts >= boarded_ts"
            )
            candidates = arrivals.groupBy("station").agg(
                _journey_struct(F.min("departure_ts"), n_rides)
            )
            best = (
                union_by_name(best, candidates)
                .groupBy("station")
                .agg(F.min("best").alias("best"))
            )


def _journey_struct(arrival_ts: Column, n_rides: int) -> Column:
    """Build a journey struct that sorts by arrival time, then by number of rides."""
    return F.struct(
        arrival_ts.alias("arrival_ts"), F.lit(n_rides).alias("n_rides")
    ).alias("best")


def _split_runs_at_boardings(boardings: DataFrame) -> DataFrame:
    """Split runs into segments at boarding stops, each with the earliest boarding time so far."""
    run_window = Window.partitionBy("run_id").orderBy("stop_seq")
    stops = boardings.groupBy("run_id", "stop_seq").agg(
        F.min("departure_ts").alias("boarded_ts")
    )
    return stops.select(
        "run_id",
        F.col("stop_seq").alias("after_seq"),
        F.lead("stop_seq", default=2**31 - 1).over(run_window).alias("through_seq"),
        F.min("boarded_ts").over(run_window).alias("boarded_ts"),
    )

"""Graph analysis of the timetable: reachability and station centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.cleaning import drop_nulls
from martwright.operators.graphs import connected_components, shortest_path_lengths
from martwright.operators.joins import balanced_join
from martwright.operators.page_rank import page_rank
from martwright.plans.transit.service import MAIN_INTERCHANGE
from martwright.scratch import materialize, materialize_result
from martwright.sources.tables import Source, read_table


def station_fewest_lines(
    spark: SparkSession, source: Source, *, start: str = MAIN_INTERCHANGE
) -> DataFrame:
    """Find the minimum number of rides from a start station to every station.

    Shows which parts of the network take many transfers to reach. A ride connects any two stations
    on the same line, regardless of time or direction.

    Returns ``station`` and ``n_rides``, which is 0 for the start and null if unreachable.
    """
    return shortest_path_lengths(_read_station_line_pairs(spark, source), start).toDF(
        "station", "n_rides"
    )


def transit_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Group stations into networks: the connected components of the station-line graph.

    More than one network means that some stations are unreachable from others. Each network is
    named after its first station in byte order.

    Returns each ``station`` with its ``network`` and that network's ``n_stations``.
    """
    components = materialize_result(
        connected_components, _read_station_line_pairs(spark, source)
    )
    networks = components.groupBy("component").agg(
        F.min("member").alias("network"), F.count("*").alias("n_stations")
    )
    return balanced_join(components, networks, "component").select(
        F.col("member").alias("station"), "network", "n_stations"
    )


def station_importance(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each station's PageRank, using consecutive scheduled stops as edges.

    Unlike a count of calls, this favours stations with inbound edges from busy stations. The scores
    sum to 1, and each is within the relative ``tolerance`` of its exact value.

    Returns ``station`` and ``score``.
    """
    join_keys = ["run_id", "stop_seq"]
    calls = drop_nulls(
        read_table(spark, source, "transit_calls"), *join_keys, "station"
    )
    stops = materialize(calls.select(*join_keys, "station").distinct())
    departures = stops.withColumnRenamed("station", "node")
    arrivals = stops.selectExpr(
        "run_id", "stop_seq - 1L AS stop_seq", "station AS target"
    )
    scores = materialize_result(
        page_rank, departures, arrivals, join_keys, damping, tolerance
    )
    return scores.toDF("station", "score")


def _read_station_line_pairs(spark: SparkSession, source: Source) -> DataFrame:
    calls = drop_nulls(
        read_table(spark, source, "transit_calls"), "station", "line_name"
    )
    return calls.select("station", "line_name").distinct().toDF("member", "group")

"""Origin-destination flows between taxi zones, and coordinates for the busiest zones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_divide
from martwright.operators.cleaning import UNKNOWN, drop_nulls
from martwright.operators.joins import balanced_join
from martwright.operators.medians import count_values, exact_median
from martwright.plans.taxi.demand import trip_top_zones
from martwright.scratch import checkpoint
from martwright.sources.tables import Source, has_table, read_table

_ROUTE_KEYS = ["pickup_zone", "dropoff_zone"]


def trip_zone_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Build the origin-destination table: trip count, origin share, distance and median fare.

    Shows planners where passengers from each zone travel and what they pay. The trips table is
    scanned once.

    Returns one row per ``pickup_zone`` and ``dropoff_zone``: ``n_trips``, ``origin_share``,
    ``avg_distance`` and the exact ``median_fare``.
    """
    trips = drop_nulls(read_table(spark, source, "taxi_trips"), *_ROUTE_KEYS)
    distance_aggs = [
        F.sum("distance").alias("miles"),
        F.count("distance").alias("n_measured"),
    ]
    fare_counts = count_values(trips, _ROUTE_KEYS, "fare", *distance_aggs)
    routes = fare_counts.groupBy(*_ROUTE_KEYS).agg(
        F.sum("n").alias("n_trips"),
        safe_divide(F.sum("miles"), F.sum("n_measured")).alias("avg_distance"),
    )
    origin_totals = fare_counts.groupBy("pickup_zone").agg(
        F.sum("n").alias("n_from_origin")
    )
    route_stats = routes.join(
        exact_median(fare_counts, _ROUTE_KEYS, "median_fare"), _ROUTE_KEYS, "left"
    )
    origin_share = (F.col("n_trips") / F.col("n_from_origin")).alias("origin_share")
    return balanced_join(route_stats, origin_totals, "pickup_zone").select(
        *_ROUTE_KEYS, "n_trips", origin_share, "avg_distance", "median_fare"
    )


def trip_zone_map(
    spark: SparkSession, source: Source, *, k: int = 10, gazetteer: str | None = None
) -> DataFrame:
    """Add map coordinates to the k busiest pickup zones and drop-off zones.

    The optional ``taxi_zones`` table provides each zone's ``zone_name``, ``district``, and last
    valid exported ``longitude`` and ``latitude``. A ``gazetteer`` (a CSV file of zone, longitude
    and latitude, with a header) can be used instead.

    Zones missing from the lookup still get relative coordinates estimated from median trip
    distances: ``x_miles`` and ``y_miles`` are road miles from the busiest zone. Their orientation
    is arbitrary, and they are null for zones that no trips connect to the busiest zone.

    Returns the rows of ``trip_top_zones`` with those coordinates.
    """
    top_zones = checkpoint(trip_top_zones(spark, source, k=k))
    # At most 2 * k zones, and therefore at most 2 * k^2 distances, are collected to the driver.
    ranked = sorted(top_zones.collect(), key=lambda row: (-row.n_trips, row.zone))
    zones = list(dict.fromkeys(row.zone for row in ranked))
    edges = (
        read_table(spark, source, "taxi_trips")
        .filter(F.col("pickup_zone").isin(zones) & F.col("dropoff_zone").isin(zones))
        .filter(
            (F.col("pickup_zone") != F.col("dropoff_zone")) & (F.col("distance") > 0)
        )
        .select(
            F.least(*_ROUTE_KEYS).alias("one"),
            F.greatest(*_ROUTE_KEYS).alias("other"),
            "distance",
        )
    )
    edge_keys = ["one", "other"]
    medians = exact_median(
        count_values(edges, edge_keys, "distance"), edge_keys, "miles"
    )
    distances = np.full((len(zones), len(zones)), np.inf)
    for zone_a, zone_b, median in medians.collect():
        row, column = zones.index(zone_a), zones.index(zone_b)
        distances[row, column] = distances[column, row] = median
    points = {
        zones[index]: list(point)
        for index, point in compute_mds_coordinates(distances).items()
    }
    coords_by_zone = F.map_from_arrays(
        F.lit(list(points)), F.lit(list(points.values()))
    )
    coords = F.try_element_at(coords_by_zone.cast("map<bigint,array<double>>"), "zone")
    enriched = top_zones.withColumns({"x_miles": coords[0], "y_miles": coords[1]})
    if gazetteer:
        schema = "zone bigint, longitude double, latitude double"
        points = spark.read.csv(
            gazetteer, schema, header=True, mode="FAILFAST"
        ).groupBy("zone")
        centroids = points.agg(
            *(F.avg(name).alias(name) for name in ("longitude", "latitude"))
        )
        enriched = enriched.join(centroids, "zone", "left")
    elif has_table(spark, source, "taxi_zones"):
        enriched = enriched.join(
            _zone_centres(read_table(spark, source, "taxi_zones")), "zone", "left"
        )
    return enriched.select(*dict.fromkeys(top_zones.columns + enriched.columns))


def _zone_centres(zones: DataFrame) -> DataFrame:
    """Return each ``zone`` with its last known name and district and last valid coordinates."""

    def get_last_valid(value: Column, is_valid: Column) -> Column:
        return F.max_by(value, F.when(is_valid, F.col("line_no")))

    has_valid_coords = F.col("longitude").between(-180, 180) & F.col(
        "latitude"
    ).between(-90, 90)
    return zones.groupBy(F.col("zone_id").alias("zone")).agg(
        *(
            get_last_valid(F.col(n), F.col(n) != UNKNOWN).alias(n)
            for n in ("zone_name", "district")
        ),
        *(
            get_last_valid(F.col(n).cast("double"), has_valid_coords).alias(n)
            for n in ("longitude", "latitude")
        ),
    )


def compute_mds_coordinates(distances: np.ndarray) -> dict[int, tuple[float, float]]:
    """Compute 2D coordinates that approximate a small distance matrix, with point 0 at the origin.

    Uses classical multidimensional scaling (MDS). Missing distances, given as infinity, are imputed
    with shortest-path distances. Points unreachable from point 0 are omitted.
    """
    if not distances.size:
        return {}
    shortest = distances.copy()
    np.fill_diagonal(shortest, 0)
    for via in range(len(shortest)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    reachable = np.flatnonzero(np.isfinite(shortest[0]))
    squared = (
        np.where(np.isfinite(distances), distances, shortest)[
            np.ix_(reachable, reachable)
        ]
        ** 2
    )
    centring_matrix = np.eye(len(reachable)) - 1 / len(reachable)
    eigenvalues, eigenvectors = np.linalg.eigh(
        -0.5 * centring_matrix @ squared @ centring_matrix
    )
    points = (eigenvectors * np.sqrt(eigenvalues.clip(min=0)))[:, ::-1][:, :2]
    points = np.pad(points - points[0], ((0, 0), (0, 2 - points.shape[1])))
    # Reflections fit equally well; orient each axis so its largest-magnitude value is positive.
    points *= np.where(points.max(axis=0) >= -points.min(axis=0), 1, -1)
    return {
        int(index): (float(x), float(y))
        for index, (x, y) in zip(reachable, points + 0.0)
    }

"""Segment listeners by the genres that they play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import join_path
from martwright.operators.cleaning import drop_nulls
from martwright.operators.joins import balanced_join
from martwright.operators.learning import cluster_points
from martwright.operators.skew import join_facts
from martwright.plans.listening.lookups import read_genres
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.tables import Source, read_table, write_table


def listener_taste_clusters(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    k: int = 12,
    min_plays: int = 10,
) -> DataFrame:
    """Group active listeners into k clusters by their share of plays in each genre.

    This lets editors curate for a few audience segments. An active listener has at least
    ``min_plays`` plays with a known genre. ``distance`` is the Euclidean distance from a listener's
    genre shares to their cluster's centroid. Each cluster's size and centroid are written to
    ``<output>/clusters``.

    Returns ``user_id``, ``n_plays``, a ``cluster`` from 0 to k - 1, and ``distance``.
    """
    output = output or new_scratch_path(spark, "tastes")
    plays = drop_nulls(read_table(spark, source, "play_facts"), "user_id")
    enriched_plays = join_facts(plays, {"content_id": [read_genres(spark, source)]})
    counts = enriched_plays.groupBy("user_id", "genre").count()
    active_users = (
        counts.groupBy("user_id")
        .agg(F.sum("count").alias("n_plays"))
        .filter(F.col("n_plays") >= min_plays)
    )
    shares = materialize(
        balanced_join(counts, active_users, "user_id").select(
            "user_id",
            "n_plays",
            "genre",
            (F.col("count") / F.col("n_plays")).alias("share"),
        )
    )
    members = cluster_points(shares, "user_id", "genre", "share", k)
    clustered = balanced_join(shares, members, "user_id")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n_users"))
    centroids = (
        clustered.groupBy("cluster", "genre")
        .agg(F.sum("share").alias("total"))
        .join(sizes, "cluster")
        .selectExpr("cluster", "n_users", "genre", "total / n_users AS mean_share")
    )
    return _centroid_distances(
        clustered, write_table(centroids, join_path(output, "clusters"))
    )


def _centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each listener's Euclidean distance to their cluster's centroid.

    Uses ``|x - m|^2 = |m|^2 + sum(x * (x - 2m))``, which needs only the genres they have played.
    """
    norms = centroids.groupBy("cluster").agg(
        F.sum(F.col("mean_share") ** 2).alias("squared_length")
    )
    centroids_with_norms = balanced_join(centroids, norms, "cluster")
    user_term = F.sum(F.col("share") * (F.col("share") - 2 * F.col("mean_share")))
    squared_distance = F.greatest(F.first("squared_length") + user_term, F.lit(0.0))
    return (
        balanced_join(clustered, centroids_with_norms, ["cluster", "genre"])
        .groupBy("user_id", "n_plays", "cluster")
        .agg(F.sqrt(squared_distance).alias("distance"))
    )

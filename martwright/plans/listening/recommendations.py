"""Recommend content played by listeners with similar taste.

Listeners are clustered on their plays alone, the whole catalog is ranked per cluster, and each
listener gets their cluster's top unheard items. Cost is linear in plays and catalog size: no step
cross joins users with items or self-joins a user's items.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.cleaning import drop_nulls
from martwright.operators.joins import balanced_join
from martwright.operators.learning import with_clusters
from martwright.operators.ranking import validate_k, with_row_number_in_group
from martwright.scratch import materialize
from martwright.sources.tables import Source, read_table

_AXES = [f"axis_{n}" for n in range(24)]
# Prior weight, in listeners, that smooths each cluster's scores toward global popularity.
_PRIOR_LISTENERS = 5


def content_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    before: datetime.date = datetime.date(2024, 10, 1),
    k: int = 10,
    taste_groups: int = 24,
    smoothing_passes: int = 1,
) -> DataFrame:
    """Recommend k unheard items to each listener, training on plays loaded before a cutoff date.

    A listener with fewer than k unheard items gets all of them. ``score`` estimates the share of
    the listener's cluster that has played the item.

    Returns ``user_id``, ``rank``, ``content_id`` and ``score``.
    """
    plays = drop_nulls(read_table(spark, source, "play_facts"), "user_id", "content_id")
    history = materialize(
        plays.filter(F.col("loaded_on") < before)
        .select("user_id", "content_id")
        .distinct()
    )
    clusters = with_clusters(
        build_taste_vectors(history, smoothing_passes), "user_id", taste_groups
    )
    item_counts = history.groupBy("user_id").agg(F.count("*").alias("n_heard"))
    members = materialize(clusters.join(item_counts, "user_id"))
    history = balanced_join(history, members, "user_id")
    rankings = materialize(rank_items_by_cluster(history, members))
    return top_k_unheard(rankings, history, members, validate_k(k))


def build_taste_vectors(history: DataFrame, n_passes: int) -> DataFrame:
    """Build an embedding, ``numbers``, per ``user_id``; similar plays give nearby vectors.

    Uses iterated random projection. Each item is initialized to a hypercube vertex derived from its
    hash. User and item vectors are then alternately set to the normalized sum of their neighbors.
    User vectors are mean-centered on each pass so that popular items do not make them all converge.
    """
    initial_vector = [
        f"getbit(xxhash64(content_id), {bit}) - 0.5d AS {axis}"
        for bit, axis in enumerate(_AXES)
    ]
    users = _mean_center(
        _sum_and_normalize(history.selectExpr("user_id", *initial_vector), "user_id")
    )
    for _ in range(n_passes):
        items = _sum_and_normalize(
            balanced_join(history, users, "user_id"), "content_id"
        )
        users = _mean_center(
            _sum_and_normalize(balanced_join(history, items, "content_id"), "user_id")
        )
    return users.select("user_id", F.array(*_AXES).alias("numbers"))


def _sum_and_normalize(vectors: DataFrame, key: str) -> DataFrame:
    """Sum the vectors per key and L2-normalize the result."""
    sums = vectors.groupBy(key).sum(*_AXES).toDF(key, *_AXES)
    norm = F.expr(f"sqrt({' + '.join(f'{axis} * {axis}' for axis in _AXES)}) + 1e-9")
    return sums.withColumn("length", norm).selectExpr(
        key, *(f"{axis} / length AS {axis}" for axis in _AXES)
    )


def _mean_center(users: DataFrame) -> DataFrame:
    users = materialize(users)
    means = users.groupBy().avg(*_AXES).fillna(0.0).first()
    return users.withColumns(
        {axis: F.col(axis) - mean for axis, mean in zip(_AXES, means)}
    )


def rank_items_by_cluster(history: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the ``score`` and rank (``place``) of every item in every ``cluster``."""
    sizes = dict(members.groupBy("cluster").count().collect())
    size_map = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))
    per_item = (
        history.groupBy("content_id", "cluster")
        .count()
        .groupBy("content_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cluster", "count"))).alias(
                "listeners"
            ),
            (F.sum("count") / max(sum(sizes.values()), 1)).alias("popularity"),
        )
    )
    n_listeners = F.coalesce(F.try_element_at("listeners", "cluster"), F.lit(0))
    score = (n_listeners + _PRIOR_LISTENERS * F.col("popularity")) / (
        F.col("size") + _PRIOR_LISTENERS
    )
    scores = per_item.select(
        "*", F.explode(size_map.cast("map<int,bigint>")).alias("cluster", "size")
    ).select("cluster", "content_id", score.alias("score"))
    return with_row_number_in_group(
        scores, "cluster", [F.desc("score"), "content_id"], "place"
    )


def top_k_unheard(
    rankings: DataFrame, history: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unheard items, at any depth in their cluster's ranking.

    If a user's n-th heard item is at position p, then p - n unheard items precede it. So the r-th
    unheard item is at position r plus the number of heard items for which p - n < r.
    """
    heard_positions = (
        balanced_join(history, rankings, ["cluster", "content_id"])
        .filter(F.col("place") < F.col("n_heard") + k)
        .select("user_id", "place")
    )
    unheard_before = F.col("place") - F.col("nth")
    skip_counts = (
        with_row_number_in_group(heard_positions, "user_id", ["place"], "nth")
        .filter(unheard_before < k)
        .select(
            "user_id", F.explode(F.sequence(unheard_before + 1, F.lit(k))).alias("rank")
        )
        .groupBy("user_id", "rank")
        .agg(F.count("*").alias("n_skipped"))
    )
    unheard_positions = (
        members.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .join(skip_counts, ["user_id", "rank"], "left")
        .withColumn("place", F.col("rank") + F.coalesce("n_skipped", F.lit(0)))
    )
    return balanced_join(unheard_positions, rankings, ["cluster", "place"]).select(
        "user_id", "rank", "content_id", "score"
    )

"""Breadth-first search and connected components, implemented as iterative joins.

Both take a bipartite membership graph of distinct, non-null (``member``, ``group``) rows, where all
members of a group are neighbors. Traversal goes from members to groups and back, which avoids
materializing the pairs within a group. Each algorithm runs to convergence and truncates its
lineage by checkpointing to the shared directory.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import balanced_join
from martwright.operators.skew import standing_side
from martwright.scratch import checkpoint, materialize


def shortest_path_lengths(memberships: DataFrame, start: str) -> DataFrame:
    """Return each ``member`` with its distance from ``start``, or null if unreachable.

    The distance, ``hops``, is the minimum number of groups traversed.
    """
    memberships = materialize(memberships)
    members = memberships.select("member").distinct()
    levels = [
        checkpoint(
            members.filter(F.col("member") == start).withColumn("hops", F.lit(0))
        )
    ]
    with (
        standing_side(memberships, "member") as lookup_groups,
        standing_side(memberships, "group") as lookup_members,
    ):
        while not levels[-1].isEmpty():
            hops = len(levels)
            frontier_groups = lookup_groups(levels[-1]).select("group").distinct()
            neighbors = lookup_members(frontier_groups).select("member", F.lit(hops))
            # The graph is undirected, so any visited neighbor is in one of the last two levels.
            distances = _min_hops(*levels[-2:], neighbors)
            levels.append(checkpoint(distances.filter(F.col("hops") == hops)))
    return _min_hops(*levels, memberships.select("member", F.lit(None)))


def _min_hops(*distance_dfs: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, distance_dfs)
        .groupBy("member")
        .agg(F.min("hops").alias("hops"))
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with its connected ``component``.

    Groups that share a member are merged by randomized contraction (Bögeholz, Brand and
    Todor, 2020). Each iteration is expected to remove a constant fraction of the groups, so even a
    long chain converges in a logarithmic number of iterations over a shrinking edge set.
    """
    memberships = materialize(memberships)
    initial_labels = memberships.groupBy("member").agg(
        F.min("group").alias("component")
    )
    edges = _distinct_edges(
        balanced_join(memberships, initial_labels, "member"), "group", "component"
    )
    leader_mappings = []
    for seed in itertools.count():
        if edges.isEmpty():
            break
        leaders = materialize(_choose_leaders(edges, seed))
        leader_mappings.append(leaders)
        for endpoint in ("one", "other"):
            edges = balanced_join(
                edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
            )
        edges = _distinct_edges(edges, "one_leader", "other_leader")
    # Compose the mappings starting from the last (smallest), so the members are joined only once.
    return reduce(_propagate_components, reversed([initial_labels, *leader_mappings]))


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        F.least(src_col, dst_col).alias("one"),
        F.greatest(src_col, dst_col).alias("other"),
    ]
    return checkpoint(
        df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the lowest seeded hash among itself and its neighbors."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("component"),
        )
        for endpoint in ("one", "other")
    ]
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["component"].alias("component")
    )


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Update an earlier iteration's ``component`` labels using a later iteration's mapping."""
    joined = balanced_join(
        earlier, later.toDF("component", "merged"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )

"""PageRank over a graph whose edges are defined by steps.

Every node that departs in a step has an edge of weight 1 to every other node that arrives in it.
Nearly all steps have low fan-out, and their edges are enumerated and aggregated once. The edges of
a high-fan-out step are never enumerated: its mass is routed through a virtual hub node instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import safe_divide
from martwright.operators.joins import balanced_join, union_by_name
from martwright.scratch import materialize

MAX_DIRECT_ARRIVALS = 8
_ITERATIONS_PER_CHECK = 6
# Factor by which momentum may lag the guaranteed convergence of plain power iteration.
_MOMENTUM_SLACK = 4


def page_rank(
    departures: DataFrame,
    arrivals: DataFrame,
    step: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return the ``score`` of each ``node``, within a relative ``tolerance`` of the exact solution.

    Both inputs hold distinct rows of the ``step`` columns, with ``node`` in ``departures`` and
    ``target`` in ``arrivals``. Every node must have a departure, even if in a step with no arrivals.

    The loop solves ``mass = 1 + damping * inflow``. Dangling nodes distribute their score
    uniformly, as teleportation does, so they only scale the solution, and the final normalization
    accounts for them. Once no node's residual exceeds ``e``, every mass is within a relative error
    ``e`` of its limit; normalization can double the error.

    When edges are mostly bidirectional, momentum roughly halves the iterations. Directed cycles can
    make it overshoot, so it is disabled once it converges clearly slower than plain iteration would.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    transitions = _build_transitions(departures, arrivals, step)
    nodes_df = transitions[0].select("node").distinct()
    masses = nodes_df.withColumns(
        dict.fromkeys(["mass", "previous"], F.lit(1 / (1 - damping)))
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    residual_limit = math.inf
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            masses = _run_iteration(masses, transitions, damping, momentum)
        masses = materialize(masses)
        residual = F.abs(F.col("estimate") - F.col("previous"))
        max_residual, total_mass = masses.agg(
            F.max(residual), F.sum("estimate")
        ).first()
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            return masses.select(
                "node", (F.col("estimate") / F.lit(total_mass)).alias("score")
            )
        residual_limit = min(
            residual_limit * damping**_ITERATIONS_PER_CHECK,
            _MOMENTUM_SLACK * max_residual,
        )
        if max_residual > residual_limit:
            momentum = 0.0


def _run_iteration(
    masses: DataFrame, transitions: Sequence[DataFrame], damping: float, momentum: float
) -> DataFrame:
    """Return each node's new ``estimate``, momentum-adjusted ``mass`` and ``previous`` mass."""
    inflow_df = reduce(
        _propagate_mass, transitions, masses.withColumn("flow", F.col("mass"))
    )
    estimate = 1 + damping * F.col("flow")
    return inflow_df.select(
        "node",
        estimate.alias("estimate"),
        (estimate + momentum * (estimate - F.col("previous"))).alias("mass"),
        F.col("mass").alias("previous"),
    )


def _propagate_mass(masses: DataFrame, transfer: DataFrame) -> DataFrame:
    """Propagate ``flow`` through one transition table. Self-loops preserve each node's state."""
    return (
        balanced_join(masses, transfer, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("sum(flow * share) AS flow"),
            F.expr("max(mass) FILTER (WHERE is_loop) AS mass"),
            F.expr("max(previous) FILTER (WHERE is_loop) AS previous"),
        )
    )


def _build_transitions(
    departures: DataFrame, arrivals: DataFrame, step: Sequence[str]
) -> list[DataFrame]:
    """Build transition tables of the ``share`` that each ``node`` sends to each ``target``.

    An iteration applies the tables in order. Without high-fan-out steps there is only one.
    Otherwise the first routes mass into the hubs and a second distributes it to their targets.
    """
    hubs_df = materialize(
        arrivals.groupBy(*step)
        .agg(F.count("*").alias("reach"))
        .filter(F.col("reach") > MAX_DIRECT_ARRIVALS)
    )
    # A zero-weight self-loop keeps every node in the result, even if it has no inflow.
    self_loops_df = departures.withColumn("target", F.col("node"))
    direct_edges_df = balanced_join(
        departures, balanced_join(arrivals, hubs_df, step, "left_anti"), step
    )
    edges_df = (
        union_by_name(direct_edges_df, self_loops_df)
        .groupBy("node", "target", (F.col("node") == F.col("target")).alias("is_loop"))
        .agg(
            F.count_if(F.col("node") != F.col("target")).alias("weight"),
            F.lit(1).alias("reach"),
        )
    )
    if hubs_df.isEmpty():
        return [_normalize_weights(edges_df)]

    hub_in_edges_df = balanced_join(departures, hubs_df, step).withColumn(
        "weight", F.lit(1)
    )
    hub_out_edges_df = balanced_join(arrivals, hubs_df, step, "left_semi")
    # A node must not receive its own mass through a hub, so a negative-weight edge cancels it.
    corrections_df = balanced_join(
        self_loops_df, hub_out_edges_df, [*step, "target"], "left_semi"
    ).selectExpr("node", "target", "-1 AS weight", "1 AS reach")
    # Between the two transitions, flow is keyed by either a node or a step's hub.
    first_hop_df = union_by_name(edges_df, hub_in_edges_df, corrections_df).withColumn(
        "target", F.struct(F.col("target").alias("node"), *step)
    )
    passthrough_df = edges_df.filter("is_loop").select("node", "target", "is_loop")
    second_hop_df = union_by_name(passthrough_df, hub_out_edges_df).select(
        F.struct("node", *step).alias("node"),
        "target",
        "is_loop",
        F.lit(1.0).alias("share"),
    )
    return [_normalize_weights(first_hop_df), materialize(second_hop_df)]


def _normalize_weights(edges_df: DataFrame) -> DataFrame:
    """Divide each ``weight`` by its node's total outgoing weight; a hub counts once per target."""
    edges_df = materialize(edges_df)
    totals_df = edges_df.groupBy("node").agg(
        F.sum(F.col("weight") * F.col("reach")).alias("total")
    )
    share = F.coalesce(safe_divide(F.col("weight"), F.col("total")), F.lit(0.0)).alias(
        "share"
    )
    transition_df = balanced_join(edges_df, totals_df, "node").select(
        "node", "target", "is_loop", share
    )
    return materialize(transition_df)

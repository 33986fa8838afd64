"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

A source's target gives each of its documents the same fractional number of copies. Rounding them
independently would miss the target by many documents. Pivotal sampling instead randomly transfers
mass between two documents until one has an integer count (Deville and Tillé, 1998; Srinivasan,
2001). Each step preserves both expected counts and the pair's total word count, so the only
rounding error is each source's final residual.

Uses only DataFrame functions and scans the text once, to count words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import WORD, let, uniform, unused_column_names
from martwright.operators.ranking import with_row_number
from martwright.operators.skew import join_facts
from martwright.scratch import materialize

# Number of inputs (documents or residuals from child nodes) per node of the reduction tree.
_FAN_IN = 64


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit(list(weight_cycle))[(F.col("position") - 1) % len(weight_cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    ``budget`` times the total word count is allocated to sources by ``weight``. Each source is
    capped at ``max_epochs`` times its own word count, and any excess is redistributed to the
    others. A source's sampled word count is within half of one of its documents of its target.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (words sampled). Other columns are ignored. The
    result is deterministic for the same rows and seed, regardless of row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight get no copies, and
    duplicate weight entries are summed. A null or empty text has size 0 and is rounded down. Long
    documents are never split. Rows with the same source and id, including nulls, are rounded
    together as one document. Empty input produces an empty plan.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", _source_key(), size.alias("size"))
    )
    sources = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    doc_rates = join_facts(doc_sizes, {"key": [sources]})
    fraction = F.col("rate") - F.floor("rate")
    candidates = (
        doc_rates.filter((fraction > 0) & (F.col("size") > 0))
        .groupBy("key", "doc_id", "rate", "n_docs")
        .agg(F.sum("size").alias("size"))
        .withColumn("mass", F.col("size") * fraction)
    )
    max_docs = sources.agg(F.max("n_docs")).first()[0] or 0
    selected = _tree_pivotal_sample(candidates, max_docs, seed)
    join_cond = (F.col("key") == F.col("winner_key")) & F.col("doc_id").eqNullSafe(
        F.col("winner_id")
    )
    copies = F.floor("rate") + F.col("winner_key").isNotNull().cast("long")
    return doc_rates.join(selected, join_cond, "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, dropping rows with zero copies."""
    doc_id, source, copies = unused_column_names(docs, "doc_id", "source", "copies")
    copy_counts = (
        plan.filter(F.col("copies") > 0).select("doc_id", "source", "copies").distinct()
    )
    join_cond = F.col("doc_id").eqNullSafe(F.col(doc_id)) & F.col("source").eqNullSafe(
        F.col(source)
    )
    return (
        docs.join(copy_counts.toDF(doc_id, source, copies), join_cond)
        .withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
        .drop(doc_id, source, copies)
    )


def _source_key() -> Column:
    """Build a non-null join key from the source."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute ``n_docs``, ``source_size``, ``target`` and the sampling ``rate`` per ``key``."""
    totals = doc_sizes.groupBy("key").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(totals.join(source_weights, "key", "left").hint("rebalance"))
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * float(max_epochs)

    # Water-filling: words per unit of weight increase monotonically until no new source is capped.
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > limit
        count, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if count == n_capped or not remaining_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        n_capped = count

    target = F.least(weight * words_per_weight, limit)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate}).drop("weight")


def _tree_pivotal_sample(candidates: DataFrame, max_docs: int, seed: int) -> DataFrame:
    """Return the ``winner_key`` and ``winner_id`` of documents whose copy count is rounded up.

    Documents are hashed into leaves of about ``_FAN_IN`` each, regardless of source size. Each node
    rounds all but one of its candidates and passes that residual to its parent. The residual at
    the root is rounded to the nearest integer.
    """
    leaf = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("n_docs") / _FAN_IN))
    pending = candidates.select(
        "key", leaf.alias("node"), F.struct("size", "doc_id", "mass").alias("entrant")
    )
    # Pair similar sizes, largest first, to preserve the length distribution and leave a small residual.
    sorted_candidates = F.sort_array(F.collect_list("entrant"), asc=False).alias(
        "line_up"
    )
    selected = []
    while not selected or _FAN_IN ** len(selected) < max_docs:
        outcome = _sequential_pivotal_sample(
            F.col("line_up"), F.xxhash64(F.lit([seed, len(selected)]), "key")
        )
        grouped = pending.groupBy("key", "node").agg(sorted_candidates)
        nodes = materialize(grouped.select("key", "node", outcome.alias("outcome")))
        selected.append(nodes.select("key", F.explode("outcome.winners")))
        parent = F.floor(F.col("node") / _FAN_IN).alias("node")
        pending = nodes.select("key", parent, F.col("outcome.holder").alias("entrant"))
    rounded_up = pending.filter(2 * F.col("entrant.mass") >= F.col("entrant.size"))
    selected.append(rounded_up.select("key", "entrant.doc_id"))
    return reduce(DataFrame.union, selected).toDF("winner_key", "winner_id")


def _sequential_pivotal_sample(candidates: Column, salt: Column) -> Column:
    """Reduce candidates to the selected ids (``winners``) and one residual candidate (``holder``).

    A candidate's ``mass`` is its fractional copy count times its ``size``. Each step transfers as
    much mass as possible to one of a pair, chosen with a probability that preserves expected mass.
    """

    def make_state(residual: Column, selected: Column) -> Column:
        return F.struct(residual.alias("holder"), selected.alias("winners"))

    def pivotal_step(acc: Column, candidate: Column) -> Column:
        residual, selected = acc["holder"], acc["winners"]
        total = residual["mass"] + candidate["mass"]
        gain = F.least(residual["size"] - residual["mass"], candidate["mass"])
        loss = F.least(candidate["size"] - candidate["mass"], residual["mass"])
        residual_gains = uniform(salt, candidate["doc_id"]) * (gain + loss) < loss

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            rounded_up = make_state(
                donor.withField("mass", total - recipient["size"]),
                F.concat(selected, F.array(recipient["doc_id"])),
            )
            rounded_down = make_state(recipient.withField("mass", total), selected)
            return F.when(total >= recipient["size"], rounded_up).otherwise(
                rounded_down
            )

        pair = F.when(residual_gains, F.array(residual, candidate)).otherwise(
            F.array(candidate, residual)
        )
        return let(pair, transfer_mass)

    initial_state = make_state(candidates[0], F.slice(candidates["doc_id"], 1, 0))
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )

"""Exact co-occurrence counts for item pairs, without enumerating every pair in every basket.

Three optimizations keep the cost close to the output size without affecting the result:

* Apriori pruning: an item in fewer than ``min_support`` baskets cannot be in a frequent pair.
* Prefix filtering, as in set-similarity joins: a frequent pair still appears after each item is
  pruned from its ``min_support - 1`` largest baskets. A very large basket therefore generates no
  candidate pairs and is only probed for candidates from other baskets.
* Blocking: the remaining items of a large basket are split into blocks, and each pair of blocks
  gets its own join key, so no single task processes a whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import balanced_join
from martwright.operators.ranking import top_k_per_group
from martwright.scratch import materialize

BLOCK_SIZE = 256
_PAIR = ["item_a", "item_b"]


def item_support(basket_items: DataFrame) -> DataFrame:
    """Count the baskets that contain each ``item``, as ``support``."""
    return basket_items.groupBy("item").agg(F.count("*").alias("support"))


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` in at least ``min_support`` baskets, with their ``support``.

    ``basket_items`` must contain distinct, non-null (``basket``, ``item``) rows. It is scanned
    multiple times.
    """
    frequent_items = item_support(basket_items).filter(F.col("support") >= min_support)
    sized_baskets = _with_basket_sizes(
        balanced_join(basket_items, frequent_items, "item", "left_semi")
    )
    large_baskets = sized_baskets.filter(F.col("size") > block_size)
    if min_support < 2 or large_baskets.isEmpty():
        pairs = _count_pairs(sized_baskets, block_size)
    else:
        largest_baskets = top_k_per_group(
            large_baskets, ["item"], [F.desc("size"), "basket"], min_support - 1
        )
        pruned_items = materialize(largest_baskets.select("basket", "item"))
        prefix_items = balanced_join(
            sized_baskets.drop("size"), pruned_items, ["basket", "item"], "left_anti"
        )
        candidate_pairs = materialize(
            _count_pairs(_with_basket_sizes(prefix_items), block_size)
        )
        pairs = _add_pruned_basket_support(candidate_pairs, pruned_items, large_baskets)
    return pairs.filter(F.col("support") >= min_support)


def _with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Add the basket ``size`` to each row and drop single-item baskets."""
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return materialize(
        balanced_join(basket_items, sizes.filter(F.col("size") > 1), "basket")
    )


def _count_pairs(sized_baskets: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs by joining each block of a basket with itself and every later block."""
    n_blocks = F.ceil(F.col("size") / block_size)
    blocks = sized_baskets.withColumns(
        {"last_block": n_blocks - 1, "block": F.pmod(F.xxhash64("item"), n_blocks)}
    )
    left = blocks.select(
        "basket",
        F.col("item").alias("one"),
        F.col("block").alias("low"),
        F.explode(F.sequence("block", "last_block")).alias("high"),
    )
    right = blocks.select(
        "basket",
        F.col("item").alias("other"),
        F.explode(F.sequence(F.lit(0), "block")).alias("low"),
        F.col("block").alias("high"),
    )
    # Force a sort-merge join: a broadcast join would build a basket's pairs in the task reading it.
    return (
        left.join(right.hint("merge"), ["basket", "low", "high"])
        .filter((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.count("*").alias("support"))
    )


def _add_pruned_basket_support(
    pairs: DataFrame, pruned_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add the support from baskets that contain both items of a pair but had either one pruned."""
    probes = [
        balanced_join(
            pairs, pruned_items.withColumnRenamed("item", pruned_col), pruned_col
        ).select(*_PAIR, "basket", F.col(other_col).alias("item"))
        for pruned_col, other_col in (_PAIR, reversed(_PAIR))
    ]
    matches = balanced_join(
        probes[0].union(probes[1]), large_baskets, ["basket", "item"], "left_semi"
    )
    extra_support = (
        matches.select(*_PAIR, "basket")
        .distinct()
        .select(*_PAIR, F.lit(1).alias("support"))
    )
    return (
        pairs.unionByName(extra_support)
        .groupBy(*_PAIR)
        .agg(F.sum("support").alias("support"))
    )

"""Find the hot keys of a fact table, and join raw facts to dimensions with those keys salted.

Adaptive query execution (AQE) detects skew by compressed partition size. Duplicate rows compress
to almost nothing, so many can end up in one task undetected. This module counts rows instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.cleaning import drop_nulls
from martwright.scratch import checkpoint
from martwright.session import fits_broadcast, get_shuffle_partitions

# A key with fewer rows is never worth splitting.
MIN_HOT_ROWS = 5_000
_MIN_SAMPLE_HITS = 50
# Salts are hash-partitioned, so using more salts with fewer rows each reduces skew from collisions.
_SALTS_PER_SPLIT = 4


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = MIN_HOT_ROWS,
    n_tasks: int | None = None,
) -> dict[str, DataFrame]:
    """Find the values of each key column that would fill more than half a shuffle partition.

    ``_pieces`` is the number of half-partition splits that a value's rows fill. Each result has
    fewer rows than twice the shuffle partition count, regardless of input size, so it is safe to
    broadcast. ``n_tasks`` overrides the session's shuffle partition count.

    Key frequencies are estimated from a sample. They only affect partitioning, never which rows
    are included.
    """
    n_splits = 2 * (n_tasks or get_shuffle_partitions(df.sparkSession))
    sample_df = df.select(*keys).sample(min(_MIN_SAMPLE_HITS / min_rows, 1.0), seed=0)
    if len(keys) > 1:
        sample_df = checkpoint(sample_df)
    n_sampled = F.max("count").over(Window.partitionBy())
    hot_keys = {}
    for key in keys:
        # The rollup adds a grand total row, so the maximum count is the sample size.
        counts_df = (
            sample_df.rollup(key)
            .count()
            .filter(F.col("count") >= min(_MIN_SAMPLE_HITS, min_rows))
        )
        top_keys_df = counts_df.orderBy(F.desc("count")).limit(n_splits)
        splits_df = top_keys_df.select(
            key, F.ceil(F.col("count") * n_splits / n_sampled).alias("_pieces")
        )
        hot_keys[key] = checkpoint(
            drop_nulls(splits_df, key).filter(F.col("_pieces") > 1)
        )
    return hot_keys


def join_facts(
    facts_df: DataFrame,
    dimensions: Mapping[str, Sequence[DataFrame]],
    keep_unmatched: bool = False,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join facts that cannot be pre-aggregated to the dimensions of each join key.

    Dimensions below Spark's broadcast threshold are joined without a shuffle. Larger ones with the
    same join key are combined, so the facts are shuffled once per key, with its hot values salted.

    Each task buffers its fact partition to sort it. For wide facts, ``rows_per_task`` limits the
    partition size: rows are counted first, and the partition count exceeds the session's if needed.
    """
    how = "left" if keep_unmatched else "inner"
    if not keep_unmatched:
        facts_df = drop_nulls(facts_df, *dimensions)
    shuffle_keys = [
        key
        for key, tables in dimensions.items()
        if not all(map(fits_broadcast, tables))
    ]
    n_tasks = get_shuffle_partitions(facts_df.sparkSession)
    if shuffle_keys and rows_per_task:
        n_tasks = max(n_tasks, math.ceil(facts_df.count() / rows_per_task))
    hot_keys = (
        find_hot_keys(facts_df, shuffle_keys, n_tasks=n_tasks) if shuffle_keys else {}
    )
    # Unlike a random salt, a row's input partition ID is stable across task retries.
    joined_df = facts_df.withColumn("_origin", F.spark_partition_id())
    for key, tables in dimensions.items():
        if key in hot_keys:
            dimension_join_type = "full" if keep_unmatched else "inner"
            combined_df = reduce(
                lambda acc, df: acc.join(df, key, dimension_join_type), tables
            )
            joined_df = _salted_join(
                joined_df, combined_df, key, hot_keys[key], how, n_tasks
            )
        else:
            joined_df = reduce(
                lambda rows, df: rows.join(df, key, how), tables, joined_df
            )
    return joined_df.drop("_origin")


def join_all_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, salting keys by the number of pairs they produce.

    For each hot key, the side with more rows is split across salts and the other is replicated.
    """
    n_splits = 2 * get_shuffle_partitions(left.sparkSession)
    key_counts = [df.groupBy(key).count() for df in (left, right)]
    pair_counts_df = (
        key_counts[0].toDF(key, "n_left").join(key_counts[1].toDF(key, "n_right"), key)
    )
    pair_counts_df = checkpoint(
        pair_counts_df.withColumn("n_pairs", F.col("n_left") * 1.0 * F.col("n_right"))
    )
    total_pairs, max_pairs = pair_counts_df.agg(
        F.sum("n_pairs"), F.max("n_pairs")
    ).first()
    pairs_per_split = max((total_pairs or 0) / n_splits, MIN_HOT_ROWS)
    if (max_pairs or 0) <= pairs_per_split:
        return left.join(right, key)
    # Fewer than n_splits keys can exceed this threshold, which bounds the broadcast.
    hot_keys_df = checkpoint(
        pair_counts_df.filter(F.col("n_pairs") > pairs_per_split).select(
            key,
            F.ceil(F.col("n_pairs") / pairs_per_split).alias("_pieces"),
            (F.col("n_left") >= F.col("n_right")).alias("_deals_left"),
        )
    )

    def salt_side(df: DataFrame, is_split_side: Column) -> DataFrame:
        tagged_df = df.withColumn("_origin", F.spark_partition_id())
        row_salt = F.array(F.pmod(F.xxhash64(*tagged_df.columns), _n_salts()))
        return _add_salt(
            tagged_df,
            key,
            hot_keys_df,
            F.when(is_split_side, row_salt).otherwise(_all_salts()),
        )

    is_left_split = F.col("_deals_left")
    salted_left = salt_side(left, is_left_split)
    salted_right = salt_side(right, ~is_left_split)
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt", "_origin")


@contextmanager
def standing_side(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly joining the same distinct ``rows`` to other DataFrames.

    ``rows`` is partitioned by the join key once, with hot keys salted, and persisted until the
    context exits; each join shuffles only the other side. ``rows`` should be read from files, so
    that its partitions can be recomputed if an executor is lost.
    """
    hot_keys_df = find_hot_keys(rows, [key])[key]
    row_salt = F.array(F.pmod(F.xxhash64(*rows.columns), _n_salts()))
    cached_df = (
        _add_salt(rows, key, hot_keys_df, row_salt)
        .sortWithinPartitions(key, "_salt")
        .persist()
    )

    def join(other_df: DataFrame) -> DataFrame:
        return cached_df.join(
            _add_salt(other_df, key, hot_keys_df, _all_salts()), [key, "_salt"]
        ).drop("_salt")

    try:
        yield join
    finally:
        cached_df.unpersist()


def _salted_join(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hot_keys_df: DataFrame,
    how: str,
    n_tasks: int,
) -> DataFrame:
    """Join with each hot key's facts split across salts and its dimension rows replicated."""
    partition_id = F.col("_origin")
    # Null keys never match, so they can go to any partition.
    row_salt = F.array(
        F.when(F.col(key).isNull(), partition_id).otherwise(partition_id % _n_salts())
    )
    left = _add_salt(facts_df, key, hot_keys_df, row_salt, n_tasks)
    right = _add_salt(dimension_df, key, hot_keys_df, _all_salts(), n_tasks)
    return left.join(right, [key, "_salt"], how).drop("_salt")


def _add_salt(
    df: DataFrame,
    key: str,
    hot_keys_df: DataFrame,
    salts: Column,
    n_tasks: int | None = None,
) -> DataFrame:
    """Explode the ``salts`` array into ``_salt``, and repartition by join key and salt.

    The partition count is explicit to stop AQE from coalescing a hot key's partitions again.
    """
    joined_df = df.join(F.broadcast(hot_keys_df), key, "left")
    salted_df = joined_df.select(*df.columns, F.explode(salts).alias("_salt"))
    return salted_df.repartition(
        n_tasks or get_shuffle_partitions(df.sparkSession), key, "_salt"
    )


def _n_salts() -> Column:
    return F.coalesce(F.col("_pieces") * _SALTS_PER_SPLIT, F.lit(1))


def _all_salts() -> Column:
    return F.sequence(F.lit(0), _n_salts() - 1)

"""Skew-tolerant equi-joins, and unions that tag each row with its source.

Only a bounded-size bitmap has a broadcast hint here. Spark broadcasts any other join side only
if its size is below ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.

These joins are for aggregated or deduplicated rows. For raw facts, which may contain duplicates,
see ``skew.join_facts``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.cleaning import drop_nulls

# The bitmap of duplicate hashes has at most 2 ** 20 rows, each a 64-bit word.
_WORD_INDEX_BITS = 20


def balanced_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that lets Spark split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly
    from the join's own shuffle and nothing downstream relies on that partitioning. A dimension
    that was just reduced to one row per key is already partitioned, so a plain join silently
    skips the optimization. Joining on a copy of the key forces dedicated shuffles, at the cost
    of shuffling the dimension again. Broadcast joins are unaffected.
    """
    join_keys = {key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [
        _opaque_key_copy(key) == _opaque_key_copy(right_key)
        for key, right_key in join_keys.items()
    ]
    if how in ("inner", "left_semi"):
        left = drop_nulls(left, *join_keys)
    right = drop_nulls(right, *join_keys).withColumnsRenamed(join_keys)
    return left.join(right, conditions, how).drop(*join_keys.values())


def _opaque_key_copy(key: str) -> Column:
    """Return the key's value as an expression the planner treats as distinct from the column."""
    return F.greatest(key, key)


def join_star(
    totals_df: DataFrame, dimensions: Iterable[tuple[DataFrame, str]]
) -> DataFrame:
    """Inner-join aggregated facts to each dimension, given as a (DataFrame, join key) pair."""
    for dimension_df, key in dimensions:
        totals_df = balanced_join(totals_df, dimension_df, key)
    return totals_df


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tagged(
    dfs_by_name: Mapping[str, DataFrame], tag_col: str = "source"
) -> DataFrame:
    """Union like ``union_by_name``, prepending a column with each row's source name."""
    return union_by_name(
        *(
            df.select(F.lit(name).alias(tag_col), "*")
            for name, df in dfs_by_name.items()
        )
    )


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing_df``, using null-safe equality.

    Equivalent to ``subtract``, but most rows are shuffled only as an 8-byte hash. An incoming row
    with a unique hash is new and needs no shuffle. Duplicate hashes are recorded in a bitmap, and
    rows that match it are compared in full, with partial aggregation deduplicating them before the
    shuffle. A hash or bitmap collision therefore costs an extra comparison but never drops a row.
    """
    columns = incoming_df.columns
    combined_df = stack_tagged(
        {"delivered": incoming_df, "known": existing_df}, "_side"
    )
    combined_df = combined_df.withColumn("_digest", F.xxhash64(*columns))
    word_index = F.shiftrightunsigned("_digest", 64 - _WORD_INDEX_BITS)
    mask = F.expr("shiftleft(1L, int(_digest & 63))")
    duplicate_hashes_df = (
        combined_df.groupBy("_digest").count().filter(F.col("count") > 1)
    )
    bitmap_df = F.broadcast(
        duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    in_bitmap = (word_index == F.col("_word")) & F.col("_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    is_incoming = F.col("_side") == "delivered"
    unique_df = combined_df.filter(is_incoming).join(bitmap_df, in_bitmap, "left_anti")
    # Each row matches at most one word. A semi join would be pushed down to both sides of the
    # union, and the constant hash of an empty side would then trigger a separate bitmap and scan.
    verified_new_df = (
        combined_df.join(bitmap_df, in_bitmap)
        .groupBy(*columns)
        .agg(F.every(is_incoming).alias("_is_new"))
        .filter("_is_new")
    )
    return union_by_name(unique_df.select(*columns), verified_new_df.select(*columns))

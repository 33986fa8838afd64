"""Split a corpus into shards of nearly equal byte size using sample-based range partitioning.

Each row is hashed to a 64-bit key. Split points from a size-weighted sample divide the key space
into many more ranges than shards. Range sizes are then computed exactly, oversized ranges are
resampled and split, and consecutive ranges are grouped into shards. Balance therefore does not
depend on sampling error, and no task has to hold a whole shard. Ranges are limited by row count as
well as bytes, so that a large number of tiny duplicates does not end up in a single task.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from martwright.filesystem import PathLike
from martwright.llm.columns import count_below, uniform, unused_column_names
from martwright.operators.ranking import with_row_number
from martwright.scratch import materialize
from martwright.session import get_shuffle_partitions

# A key's low bits come from the id hash and its high bits from the group hash.
_ID_MASK = 2**24 - 1
_SAMPLES_PER_RANGE = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: str = "text",
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and a consecutive zero-based ``slot`` within the shard.

    The size is the text's UTF-8 bytes plus 1 for a separator, so a null or empty text has size 1.
    Shard sizes differ from the mean by at most ``tolerance`` times the mean or the size of the
    largest document, whichever is greater. With few or no documents, some shards are empty.

    Row order is pseudorandom and depends only on the seed. Rows with the same ``group_by`` value
    (null is treated as empty) are contiguous in one shard unless they exceed a range's byte limit.
    Such groups are split by id, and rows that also share an id, including null, are split by row
    number. Each duplicate row gets its own slot. Existing output columns are overwritten and other
    columns are preserved.

    Rows are shuffled once, or twice if split by row number. The amount of data collected and
    broadcast is bounded by the number of ranges, which is derived from ``n_shards``, ``tolerance``
    and ``spark.sql.shuffle.partitions``.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive")
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    group = F.coalesce(F.col(group_by).cast("string"), F.lit(""))
    group_hash, id_hash = (
        F.xxhash64(F.lit(seed), column) for column in (group, "doc_id")
    )
    sort_key = group_hash.bitwiseAND(~_ID_MASK).bitwiseOR(id_hash.bitwiseAND(_ID_MASK))
    n_ranges = max(
        math.ceil(2 * n_shards / tolerance), 4 * get_shuffle_partitions(spark)
    )
    split_points, ranges = _compute_range_bounds(
        docs.select(sort_key.alias("key"), size.alias("size")), n_ranges
    )

    key_col, range_col, shard_col, first_slot_col = unused_column_names(
        docs, "key", "range", "shard", "first_slot"
    )
    keyed_df = docs.withColumns({key_col: sort_key, "size": size})
    keyed_df = keyed_df.withColumn(range_col, count_below(split_points, F.col(key_col)))
    keyed_df, ranges = _split_hot_key_ranges(
        keyed_df, key_col, range_col, ranges, n_ranges
    )
    schema = f"{range_col} int, {shard_col} int, {first_slot_col} long"
    assignments = spark.createDataFrame(
        _assign_ranges_to_shards(ranges, n_shards, n_ranges), schema
    )
    row_offset = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id"))
        - 1
    )
    return (
        keyed_df.join(F.broadcast(assignments), range_col, "left")
        .withColumns(
            {"shard": F.col(shard_col), "slot": F.col(first_slot_col) + row_offset}
        )
        .drop(key_col, range_col, shard_col, first_slot_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: PathLike) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by shard."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(
        os.fspath(output_dir), mode="errorifexists", partitionBy="shard"
    )


def _compute_range_bounds(
    keyed_df: DataFrame, n_ranges: int
) -> tuple[list[int], list[Row]]:
    """Return the split points (inclusive upper bounds) and statistics for the non-empty ranges.

    Only single-key ranges can still exceed twice the target byte size or row count.
    """
    keyed_df = materialize(keyed_df)
    split_points: list[int] = []
    for attempt in itertools.count():
        ranges = _collect_range_stats(
            keyed_df.withColumn("number", count_below(split_points, F.col("key")))
        )
        oversized = [r for r in _oversized_ranges(ranges, n_ranges) if r.low < r.high]
        if not oversized:
            return split_points, ranges
        target_bytes, target_rows = _target_range_size(ranges, n_ranges)
        # Use the mean row size as a minimum weight so quantiles balance rows as well as bytes.
        weighted_df = keyed_df.withColumn(
            "size", F.greatest("size", F.lit(target_bytes / target_rows))
        )
        quantiles = _sample_quantiles(
            weighted_df.filter(_is_in_ranges(oversized)), target_bytes, attempt
        )
        split_points = sorted(
            {*split_points, *_choose_split_points(oversized, quantiles)}
        )


def _collect_range_stats(keyed_df: DataFrame) -> list[Row]:
    """Collect each range's ``number``, ``size``, ``n_rows``, and ``low`` and ``high`` keys."""
    stats_df = keyed_df.groupBy("number").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("n_rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(stats_df.collect())


def _target_range_size(ranges: list[Row], n_ranges: int) -> tuple[float, float]:
    """Return the byte size and row count per range under an even distribution."""
    return (
        sum(r.size for r in ranges) / n_ranges,
        sum(r.n_rows for r in ranges) / n_ranges,
    )


def _oversized_ranges(ranges: list[Row], n_ranges: int) -> list[Row]:
    target_bytes, target_rows = _target_range_size(ranges, n_ranges)
    return [
        r for r in ranges if r.size > 2 * target_bytes or r.n_rows > 2 * target_rows
    ]


def _split_hot_key_ranges(
    keyed_df: DataFrame, key_col: str, range_col: str, ranges: list[Row], n_ranges: int
) -> tuple[DataFrame, list[Row]]:
    """Split oversized single-key ranges and return the updated rows and range statistics.

    Split points cannot separate rows with the same key, so these rows are numbered, preserving the
    input parallelism, and split by row number. New ranges get negative numbers to avoid collisions.
    """
    hot_ranges = {
        r.number: r for r in _oversized_ranges(ranges, n_ranges) if r.n_rows > 1
    }
    if not hot_ranges:
        return keyed_df, ranges
    target_bytes, target_rows = _target_range_size(ranges, n_ranges)
    split_points, row_offset = [], 0
    for r in hot_ranges.values():
        rows_per_range = max(1, int(min(target_rows, r.n_rows * target_bytes / r.size)))
        split_points += range(row_offset, row_offset + r.n_rows, rows_per_range)
        row_offset += r.n_rows

    is_hot = F.col(range_col).isin(*hot_ranges)
    row = F.col("row")
    hot_df = (
        keyed_df.filter(is_hot)
        .select(key_col, "size", F.struct("*"))
        .toDF("key", "size", "row")
    )
    numbered_df = with_row_number(hot_df, ["key", F.xxhash64(row.cast("string"))])
    split_df = numbered_df.withColumn(
        "number", -count_below(split_points, F.col("position"))
    )
    ranges = [r for r in ranges if r.number not in hot_ranges] + _collect_range_stats(
        split_df
    )
    reassigned_df = split_df.select(
        row.withField(range_col, F.col("number")).alias("row")
    ).select("row.*")
    return keyed_df.filter(~is_hot).union(reassigned_df), sorted(
        ranges, key=lambda r: r.low
    )


def _is_in_ranges(ranges: list[Row]) -> Column:
    n_started = count_below([r.low for r in ranges], F.col("key"), inclusive=True)
    return n_started > count_below([r.high for r in ranges], F.col("key"))


def _sample_quantiles(
    keyed_df: DataFrame, target_bytes: float, seed: int
) -> np.ndarray:
    """Return keys about ``target_bytes`` of data apart, estimated from a size-weighted sample."""
    sample_weight = F.greatest(F.col("size"), F.lit(target_bytes / _SAMPLES_PER_RANGE))
    sampled_df = keyed_df.filter(
        uniform(F.lit(seed), "key") * sample_weight < F.col("size")
    )
    sample = (
        sampled_df.groupBy("key")
        .agg(F.sum(sample_weight).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    bucket_ids = np.cumsum(sample["weight"].to_numpy()) // target_bytes
    return sample["key"].to_numpy()[np.diff(bucket_ids, prepend=0) > 0]


def _choose_split_points(oversized: list[Row], quantiles: np.ndarray) -> list[int]:
    """Return split points around each quantile's group, or around its key in a single-group range.

    Also split around each range's lowest key to guarantee progress when the sample is empty.
    """
    split_points = []
    for r in oversized:
        mask = 0 if (r.low | _ID_MASK) == (r.high | _ID_MASK) else _ID_MASK
        start = quantiles.searchsorted(r.low)
        end = quantiles.searchsorted(r.high, "right")
        for key in (r.low, *quantiles[start:end].tolist()):
            split_points += [
                bound
                for bound in ((key & ~mask) - 1, key | mask)
                if r.low <= bound < r.high
            ]
    return split_points


def _assign_ranges_to_shards(
    ranges: list[Row], n_shards: int, n_ranges: int
) -> list[tuple[int, int, int]]:
    """Return (range number, shard, first slot) for each range.

    Each group of colocated ranges is assigned to the shard that contains its byte midpoint.
    """
    total_bytes = sum(r.size for r in ranges)
    assignments = []
    byte_offset = 0
    n_slots = [0] * n_shards
    for group in _group_colocated_ranges(ranges, 2 * total_bytes / n_ranges):
        group_bytes = sum(r.size for r in group)
        shard = (2 * byte_offset + group_bytes) * n_shards // (2 * total_bytes)
        byte_offset += group_bytes
        for r in group:
            assignments.append((r.number, shard, n_slots[shard]))
            n_slots[shard] += r.n_rows
    return assignments


def _group_colocated_ranges(ranges: list[Row], max_bytes: float) -> Iterator[list[Row]]:
    """Yield a group's ranges together if it was split only for row count, otherwise one by one."""
    for _, group_iter in itertools.groupby(ranges, lambda r: r.low | _ID_MASK):
        group = list(group_iter)
        yield from (
            [group] if sum(r.size for r in group) <= max_bytes else ([r] for r in group)
        )

"""Global sorts, consecutive row numbers and top-k, without moving a table to a single partition."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import balanced_join
from martwright.scratch import checkpoint
from martwright.session import get_shuffle_partitions

log = logging.getLogger(__name__)

Order = Sequence[Column | str]
# Spark pads part-file numbers to five digits, so any more files would not sort correctly by name.
MAX_RANGES = 100_000


def validate_k(k: int) -> int:
    """Return ``k`` clamped to a minimum of 1. Raise ``TypeError`` if it is not an integer."""
    if operator.index(k) < 1:
        log.warning("k must be at least 1, got %d; using 1", k)
        return 1
    return k


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(validate_k(k))
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    For ``k`` up to 1000 Spark also applies the limit before the shuffle, so a task emits at most
    ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= validate_k(k))


def key_order(keys: Sequence[str], descending: bool = False) -> list[Column]:
    """Build ascending or descending sort expressions, with strings in byte order and nulls last."""
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    return [direction(key) for key in keys]


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort a DataFrame globally.

    Range partitioning cannot split equal keys, so the input partition ID is the final sort key:
    a large run of ties then spreads over as many tasks as it came from. The partition count is
    explicit because ties compress to almost nothing and AQE would coalesce their partitions again.
    """
    sort_keys = [*order_by, "_origin"]
    n_partitions = min(get_shuffle_partitions(df.sparkSession), MAX_RANGES)
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return (
        tagged_df.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
    )


def with_row_number(
    df: DataFrame, order_by: Order, name: str = "position"
) -> DataFrame:
    """Sort a DataFrame globally and number its rows from 1; the result keeps that order.

    Rows are numbered within each sorted partition, then offset by the row count of earlier ones.
    The checkpoint pins the sampled range boundaries, so counting and numbering use the same ones.
    """
    numbered_df = checkpoint(
        sort_rows(df, order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, which bounds both the window and the broadcast.
    partition_stats_df = numbered_df.groupBy("_range").agg(
        F.min("_serial").alias("first_serial"), F.count("*").alias("n_rows")
    )
    rows_before = F.sum("n_rows").over(Window.orderBy("_range")) - F.col("n_rows")
    offsets_df = partition_stats_df.select(
        "_range", (rows_before + 1 - F.col("first_serial")).alias("_shift")
    )
    row_number = (F.col("_serial") + F.col("_shift")).alias(name)
    return numbered_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number
    )


def with_running_total(
    df: DataFrame, order_by: Order, value_col: str, name: str
) -> DataFrame:
    """Add a column's cumulative sum, including the current row. The order must have no ties."""
    partitioned_df = df.repartitionByRange(*order_by)
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    # One row per shuffle partition, which bounds both the window and the broadcast.
    totals_df = partitioned_df.groupBy("_range").agg(F.sum(value_col).alias("total"))
    offset = F.sum("total").over(Window.orderBy("_range")) - F.col("total")
    joined_df = partitioned_df.join(
        F.broadcast(totals_df.select("_range", offset.alias("_shift"))), "_range"
    )
    local_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    return joined_df.select(*df.columns, (local_sum + F.col("_shift")).alias(name))


def with_row_number_in_group(
    df: DataFrame, key: str, order_by: Order, name: str
) -> DataFrame:
    """Number the rows of each non-null key from 1. Unlike a window, a group may span many tasks."""
    numbered_df = with_row_number(df, [key, *order_by], name)
    group_starts_df = numbered_df.groupBy(key).agg(F.min(name).alias("_start"))
    group_row_number = F.col(name) - F.col("_start") + 1
    return (
        balanced_join(numbered_df, group_starts_df, key)
        .withColumn(name, group_row_number)
        .drop("_start")
    )

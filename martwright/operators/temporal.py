"""As-of joins, validity periods and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.cleaning import compute_once, drop_nulls
from martwright.operators.joins import balanced_join
from martwright.operators.skew import MIN_HOT_ROWS, find_hot_keys
from martwright.scratch import materialize


def join_as_of(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    valid_from_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each fact from its key's latest version on or before its date, or null.

    Both sides are unioned into one timeline per key and the value is forward-filled, so each fact
    matches at most one version. Both must have at most one row per key and day: aggregate the
    facts first. The number of days then bounds the window partition of even the hottest key.
    """
    changes_df = versions_df.select(
        key,
        F.col(valid_from_col).alias(date_col),
        F.struct(value_col).alias("_version"),
    )
    timeline_df = facts_df.unionByName(changes_df, allowMissingColumns=True)
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_value = F.last("_version", ignorenulls=True).over(window)[value_col]
    return (
        timeline_df.withColumn(value_col, as_of_value)
        .filter(F.col("_version").isNull())
        .drop("_version")
    )


def validity_periods(
    versions_df: DataFrame, key: str, valid_from_col: str, value_col: str
) -> DataFrame:
    """Merge consecutive versions with equal values, and add ``valid_to`` and the ``previous`` value.

    ``versions_df`` must have at most one row per key and day, with a non-null value.
    """
    window = Window.partitionBy(key).orderBy(valid_from_col)
    return (
        versions_df.withColumn("previous", F.lag(value_col).over(window))
        .filter(~F.col("previous").eqNullSafe(F.col(value_col)))
        .withColumn("valid_to", F.lead(valid_from_col).over(window))
    )


def sessionize(
    events_df: DataFrame,
    key: str,
    time_col: str,
    item_col: str,
    gap: int,
    min_hot_events: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Split each key's events into sessions where the integer ``time_col`` jumps by over ``gap``.

    Returns the key, ``first_time``, ``last_time``, ``n_events`` and the distinct item count
    ``n_items``. Events with a null key or time are ignored.

    A regular key is sorted within one task, which takes a single shuffle. The events of a hot
    key are never collected in one task.
    """
    events_df = drop_nulls(events_df, key)
    hot_keys = [
        row[key]
        for row in find_hot_keys(events_df, [key], min_hot_events)[key].collect()
    ]
    valid_df = drop_nulls(
        compute_once(events_df, **{time_col: F.col(time_col)}), time_col
    )
    regular_sessions_df = (
        valid_df.filter(~F.col(key).isin(hot_keys))
        .transform(_with_session_start, key, time_col, time_col, gap)
        .groupBy(key, "first_time")
        .agg(
            F.max(time_col).alias("last_time"),
            F.count("*").alias("n_events"),
            F.count_distinct(item_col).alias("n_items"),
        )
    )
    if not hot_keys:
        return regular_sessions_df
    hot_events_df = valid_df.filter(F.col(key).isin(hot_keys))
    return regular_sessions_df.unionByName(
        _sessionize_by_time_bucket(hot_events_df, key, time_col, item_col, gap)
    )


def _sessionize_by_time_bucket(
    events_df: DataFrame, key: str, time_col: str, item_col: str, gap: int
) -> DataFrame:
    """Sessionize using one row per time bucket, so the time range bounds the rows a task sorts.

    A bucket is too short to contain a session gap, so all its events belong to the same session.
    """
    time_bounds = [F.min("since").alias("since"), F.max("until").alias("until")]
    item_counts_df = materialize(
        events_df.withColumns({"since": F.col(time_col), "until": F.col(time_col)})
        .groupBy(key, F.floor(F.col(time_col) / (gap + 1)).alias("stretch"), item_col)
        .agg(*time_bounds, F.count("*").alias("n_events"))
    )
    buckets_df = (
        item_counts_df.groupBy(key, "stretch")
        .agg(*time_bounds)
        .transform(_with_session_start, key, "since", "until", gap)
        .select(key, "stretch", "first_time")
    )
    return (
        balanced_join(item_counts_df, buckets_df, [key, "stretch"])
        .groupBy(key, "first_time")
        .agg(
            F.max("until").alias("last_time"),
            F.sum("n_events").alias("n_events"),
            F.count_distinct(item_col).alias("n_items"),
        )
    )


def _with_session_start(
    spans: DataFrame, key: str, since: str, until: str, gap: int
) -> DataFrame:
    """Add each time interval's session start as ``first_time``. Intervals must not overlap."""
    window = Window.partitionBy(key).orderBy(since)
    is_same_session = F.col(since) - F.lag(until).over(window) <= gap
    marked_df = spans.withColumn(
        "opens_at", F.when(is_same_session, None).otherwise(F.col(since))
    )
    return marked_df.withColumn("first_time", F.max("opens_at").over(window)).drop(
        "opens_at"
    )

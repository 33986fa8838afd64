"""Listener engagement metrics: sessions, retention and reach."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import join_path
from martwright.functions.dates import (
    epoch_minute_to_timestamp,
    month_number,
    month_start,
)
from martwright.operators.cleaning import drop_nulls
from martwright.operators.dimensions import get_latest_value
from martwright.operators.temporal import sessionize
from martwright.plans.listening.lookups import dated_plays, play_start
from martwright.scratch import new_scratch_path
from martwright.sources.tables import Source, read_table, write_table

# 2^14 registers take about 16 kB a day and give a standard error of 0.8%.
_SKETCH_BITS = 14


def listening_sessions(
    spark: SparkSession, source: Source, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's plays, splitting where start times are over ``gap_minutes`` apart.

    Sessions capture listening patterns, whereas play counts only capture volume. A session may span
    midnight. Plays without a user id or a valid start time are excluded.

    Returns one row per session: ``user_id``, the start times of its first and last play as
    ``session_start`` and ``session_end``, ``n_plays`` and the distinct ``n_contents``.
    """
    if gap_minutes < 0:
        raise ValueError("gap_minutes must not be negative")
    plays = read_table(spark, source, "play_facts")
    events = plays.select("user_id", play_start().alias("start"), "content_id")
    return sessionize(events, "user_id", "start", "content_id", gap_minutes).select(
        "user_id",
        epoch_minute_to_timestamp(F.col("first_time")).alias("session_start"),
        epoch_minute_to_timestamp(F.col("last_time")).alias("session_end"),
        F.col("n_events").alias("n_plays"),
        F.col("n_items").alias("n_contents"),
    )


def listener_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for each sign-up cohort, starting from its sign-up month.

    Comparing cohorts at the same age shows whether new listeners stay longer than earlier ones did.
    Users with no plays still count toward the cohort size.

    Returns one row per ``cohort_month`` and ``months_since`` with a play: ``n_active``,
    ``cohort_size`` and their ratio, ``retention``.
    """
    signups = get_latest_value(
        read_table(spark, source, "user_static_dim"), "user_id", "signup_date"
    )
    cohorts = signups.select(
        "user_id", month_start("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        dated_plays(read_table(spark, source, "play_facts"))
        .select("user_id", month_number("play_day").alias("month"))
        .distinct()
    )
    return (
        active_months.join(cohorts, "user_id")
        .withColumn("months_since", F.col("month") - month_number("cohort_month"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("n_active"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def approx_distinct_listeners(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct listeners per day and over a trailing 28-day window.

    One HyperLogLog sketch per day is stored in ``<output>/sketches``. The estimates use only these
    sketches, and ``estimate_listeners_between`` can query any other date range without rescanning
    the plays.

    Returns ``play_day``, the exact ``n_plays``, ``daily_listeners`` and ``listeners_28d``.
    """
    output = output or new_scratch_path(spark, "daily-listeners")
    sketch = F.hll_sketch_agg("user_id", _SKETCH_BITS)
    daily_sketches = (
        dated_plays(drop_nulls(read_table(spark, source, "play_facts"), "user_id"))
        .groupBy("play_day")
        .agg(F.count("*").alias("n_plays"), sketch.alias("sketch"))
    )
    stored_sketches = write_table(daily_sketches, join_path(output, "sketches"))
    is_same_day = F.col("days_later") == 0
    return (
        stored_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(27)))
        )
        .groupBy(F.date_add("play_day", "days_later").alias("play_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_plays"))).alias("n_plays"),
            F.max(F.when(is_same_day, _estimate_cardinality(F.col("sketch")))).alias(
                "daily_listeners"
            ),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("listeners_28d"),
        )
        .filter(F.col("n_plays").isNotNull())
    )


def estimate_listeners_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Estimate distinct ``listeners`` over an inclusive date range from stored sketches."""
    sketches_in_range = sketches.filter(F.col("play_day").between(start_date, end_date))
    return sketches_in_range.agg(
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("listeners")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Return a cardinality estimate that is stable across reruns and duplicate plays.

    By default, a sketch's estimate also depends on insertion order. Taking the union of the sketch
    with itself removes that dependency.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

"""Streaming jobs that update the listening and subscription marts.

The target table holds the state, and each micro-batch runs as a regular batch query. A batch can
therefore be pre-aggregated before it is joined or compared with existing data, so a hot user key
or a burst of duplicates is reduced to a few rows before any shuffle. Dimensions are reloaded for
each batch, so a long-running job picks up dimension members added after it started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_day
from martwright.functions.numbers import safe_divide, sum_or_zero
from martwright.operators.joins import join_star, find_new_rows
from martwright.plans.listening.lookups import read_listener_dimensions
from martwright.plans.listening.reports import revenue_by_profile
from martwright.plans.subscriptions.lookups import dimensions
from martwright.scratch import checkpoint, new_scratch_path
from martwright.session import fits_broadcast
from martwright.sources.tables import Source
from martwright.sources.versioned import Partitions, VersionedTable
from martwright.streaming.runner import StreamRun

REVENUE_SCHEMA = "country string, age_band string, n_plays bigint, revenue double, avg_revenue double"
CHURN_SCHEMA = "offer_type string, continent string, n_rows bigint, cancellations bigint, last_day_no int"


def stream_revenue_by_country_age(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the average revenue per play by country and age band.

    Produces the same metrics as ``avg_revenue_by_country_age`` without reprocessing earlier plays.

    Returns the current report: ``country``, ``age_band``, ``n_plays`` and ``avg_revenue``. Each
    batch is committed to ``<output>/table``, and a run with the same ``output`` resumes.
    """
    run = StreamRun(
        spark, source, output or new_scratch_path(spark, "revenue-stream"), poll_seconds
    )
    report_table = run.table(REVENUE_SCHEMA)

    def aggregate_revenue(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("country", "age_band").agg(
            F.sum("n_plays").alias("n_plays"),
            F.sum("revenue").alias("revenue"),
            safe_divide(F.sum("revenue"), F.sum("n_plays")).alias("avg_revenue"),
        )

    def write_batch(batch_name: str, plays_df: DataFrame) -> None:
        report_table.merge(
            batch_name,
            revenue_by_profile(plays_df, read_listener_dimensions(spark, source)),
            aggregate_revenue,
        )

    stream_df = run.read("play_facts").select("user_id", "revenue_usd")
    run.feed(stream_df, "append", write_batch)
    return report_table.read().drop("revenue")


def stream_churn_totals(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update cancellation totals by offer type and continent.

    A spike in cancellations is visible after the next batch instead of the next full report.

    Returns the current table: ``offer_type``, ``continent``, ``n_rows``, ``cancellations`` and
    ``last_day_no``. Each batch is committed to ``<output>/table``, and a run with the same
    ``output`` resumes.
    """
    run = StreamRun(
        spark, source, output or new_scratch_path(spark, "churn-stream"), poll_seconds
    )
    group_cols = ["offer_type", "continent"]
    totals_table = run.table(CHURN_SCHEMA)
    measures = [
        F.sum("n_rows").alias("n_rows"),
        sum_or_zero("cancellations").alias("cancellations"),
        F.max("last_day_no").alias("last_day_no"),
    ]

    def write_batch(batch_name: str, facts_df: DataFrame) -> None:
        aggregated_df = facts_df.groupBy("offer_id", "region_id").agg(*measures)
        updates_df = join_star(aggregated_df, dimensions(spark, source, *group_cols))
        totals_table.merge(
            batch_name, updates_df, lambda df: df.groupBy(*group_cols).agg(*measures)
        )

    stream_df = run.read("subscription_facts").selectExpr(
        "offer_id", "region_id", "1 AS n_rows", "cancellations", "day_no AS last_day_no"
    )
    run.feed(stream_df, "append", write_batch)
    return totals_table.read()


def stream_dedupe_plays(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate and store incoming plays, regardless of how often or how late they are resent.

    Source systems resend plays, which would otherwise be counted and paid for twice. Rows that
    differ only in their load date are duplicates. Duplicates share a play date and minute, so each
    batch reads only the day partitions it affects. Only candidate duplicates are shuffled for
    comparison; the other plays in the batch are shuffled once, to write their day partition.

    Returns the stored plays, with every column except ``loaded_on``. Each batch is committed to
    ``<output>/table``, and a run with the same ``output`` resumes.
    """
    run = StreamRun(
        spark, source, output or new_scratch_path(spark, "play-stream"), poll_seconds
    )
    stream_df = run.read("play_facts").drop("loaded_on")
    plays_table = run.table(stream_df.schema, part=parse_day(F.col("play_date")))

    def write_batch(batch_name: str, plays_df: DataFrame) -> None:
        days, existing_df = _get_batch_days_and_existing_plays(plays_table, plays_df)
        # Rebalance to write few files per day while still splitting oversized partitions.
        new_plays_df = find_new_rows(plays_df, existing_df).withColumn(
            "day", plays_table.part
        )
        plays_table.append(
            batch_name, new_plays_df.hint("rebalance", "day").drop("day"), parts=days
        )

    run.feed(stream_df, "append", write_batch)
    return plays_table.read()


def _get_batch_days_and_existing_plays(
    plays_table: VersionedTable, plays_df: DataFrame
) -> tuple[Partitions, DataFrame]:
    """Return the batch's day partitions and the existing plays it may duplicate.

    Scans the batch once. If the table has no commits, skips the scan and returns None (all days).
    """
    if not plays_table.batches():
        return None, plays_table.read()
    start_times_df = plays_df.select("play_date", "play_minute").distinct().cache()
    try:
        days = plays_table.parts_of(start_times_df)
        existing_df = plays_table.read(days)
        # Filtering by minute is only worthwhile if it does not shuffle the existing plays.
        if fits_broadcast(start_times_df):
            # Spark does not reuse exchanges above a cache and would repeat the comparison shuffles.
            checkpointed_df = checkpoint(start_times_df.coalesce(1))
            join_conditions = [
                existing_df[name].eqNullSafe(checkpointed_df[name])
                for name in start_times_df.columns
            ]
            existing_df = existing_df.join(
                F.broadcast(checkpointed_df), join_conditions, "left_semi"
            )
        return days, existing_df
    finally:
        start_times_df.unpersist()

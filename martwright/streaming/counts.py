"""Stateful streaming counts, published as a changelog of the rows updated by each micro-batch.

Write volume therefore scales with the size of the batch rather than the full result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import tokenize_whitespace
from martwright.operators.cleaning import drop_nulls
from martwright.plans.taxi.demand import DISPUTED_PAYMENT
from martwright.plans.text.words import count_tokens, filter_by_min_count
from martwright.scratch import new_scratch_path
from martwright.sources.tables import Source
from martwright.streaming.runner import StreamRun


def stream_word_count(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    min_count: int = 2,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain running counts of repeated whitespace-separated words as text arrives.

    A word is published once its total count across all batches reaches ``min_count``.

    Returns the current counts: ``word`` and ``n``. Each batch is committed to ``<output>/table``,
    and rerunning with the same ``output`` resumes from the checkpoint.
    """
    run = StreamRun(
        spark, source, output or new_scratch_path(spark, "word-stream"), poll_seconds
    )
    documents = run.read("documents")
    counts = filter_by_min_count(
        count_tokens(documents, tokenize_whitespace(F.col("text"))), min_count
    )
    return _publish_counts(run, counts, ["word"])


def stream_zone_demand(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count trips and disputes per pickup zone in 60-minute windows sliding every 30 minutes.

    Lets dispatchers monitor rising demand. A late-arriving trip still updates both of its
    windows.

    Returns the current counts: ``pickup_zone``, ``window_start``, ``n_trips`` and ``n_disputes``.
    Each batch is committed to ``<output>/table``, and rerunning with the same ``output`` resumes
    from the checkpoint.
    """
    run = StreamRun(
        spark, source, output or new_scratch_path(spark, "demand-stream"), poll_seconds
    )
    trips = drop_nulls(run.read("taxi_trips"), "pickup_ts", "pickup_zone")
    demand = (
        trips.withColumn("period", F.window("pickup_ts", "60 minutes", "30 minutes"))
        .groupBy("pickup_zone", F.col("period.start").alias("window_start"))
        .agg(
            F.count("*").alias("n_trips"),
            F.count_if(F.col("payment_type") == DISPUTED_PAYMENT).alias("n_disputes"),
        )
    )
    return _publish_counts(run, demand, ["pickup_zone", "window_start"])


def current_counts(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce a changelog to current counts by taking the max per key, as counts never decrease."""
    count_cols = [name for name in changes.columns if name not in keys]
    return changes.groupBy(*keys).agg(*(F.max(name).alias(name) for name in count_cols))


def _publish_counts(
    run: StreamRun, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    changelog = run.table(counts.schema)
    get_current_counts = partial(current_counts, keys=keys)
    run.feed(counts, "update", partial(changelog.append, combine=get_current_counts))
    return get_current_counts(changelog.read())

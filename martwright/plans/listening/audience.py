"""Audience metrics per artist and shared account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.cleaning import (
    compute_once,
    drop_nulls,
    drop_unparsable_measure,
)
from martwright.operators.dimensions import get_latest_rows
from martwright.operators.skew import join_facts
from martwright.plans.listening.lookups import play_start
from martwright.sources.tables import Source, read_table


def artist_audience(
    spark: SparkSession, source: Source, *, skip_seconds: int = 30
) -> DataFrame:
    """Compute each artist's reach, completion rate and skip rate.

    Stream counts alone cannot distinguish popular content from content that is promoted and then
    skipped. Each item's artist and length come from its latest row that has both. Plays with a
    missing, unparsable or negative duration are excluded.

    Returns one row per ``artist``: ``n_plays``, the distinct ``n_listeners``, ``completion`` (the
    mean fraction played, capped at 1 per play) and ``skip_share`` (plays under ``skip_seconds``).
    """
    content = drop_nulls(read_table(spark, source, "content_dim"), "artist").filter(
        "length_sec > 0"
    )
    catalog = get_latest_rows(
        content.select("content_id", "artist", "length_sec", "line_no"), ["content_id"]
    )
    plays = drop_nulls(read_table(spark, source, "play_facts"), "duration_sec")
    duration = F.col("duration")
    valid_plays = drop_unparsable_measure(plays, "duration_sec", "duration").filter(
        duration >= 0
    )
    return (
        join_facts(valid_plays, {"content_id": [catalog]})
        .groupBy("artist")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct("user_id").alias("n_listeners"),
            F.avg(F.least(duration / F.col("length_sec"), F.lit(1.0))).alias(
                "completion"
            ),
            F.avg((duration < skip_seconds).cast("int")).alias("skip_share"),
        )
    )


def shared_accounts(
    spark: SparkSession, source: Source, *, slot_minutes: int = 10, min_slots: int = 3
) -> DataFrame:
    """Find accounts that repeatedly start plays from multiple locations at nearly the same time.

    These accounts are probably shared, which distorts per-listener metrics. Plays are bucketed
    into time slots of ``slot_minutes``. A slot is shared if the account's plays in it come from
    more than one distinct location, so duplicate plays do not cause false positives.

    Returns each ``user_id`` with at least ``min_slots`` shared slots: ``n_slots`` with a play,
    ``n_shared_slots`` and ``max_locations``, the highest location count in any slot.
    """
    if slot_minutes < 1:
        raise ValueError("slot_minutes must be at least 1")
    plays = drop_nulls(read_table(spark, source, "play_facts"), "user_id")
    plays_with_location = plays.filter(F.col("location_id") != "")
    plays_with_slot = drop_nulls(
        compute_once(plays_with_location, slot=F.floor(play_start() / slot_minutes)),
        "slot",
    )
    return (
        plays_with_slot.groupBy("user_id", "slot")
        .agg(F.count_distinct("location_id").alias("n_locations"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_slots"),
            F.count_if(F.col("n_locations") > 1).alias("n_shared_slots"),
            F.max("n_locations").alias("max_locations"),
        )
        .filter(F.col("n_shared_slots") >= min_slots)
    )

"""Cleaned views of plays, listeners and content shared by the listening jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import MINUTES_PER_DAY, epoch_minute, parse_day
from martwright.operators.cleaning import compute_once, drop_nulls
from martwright.operators.dimensions import get_known_attribute
from martwright.sources.tables import Source, read_table


def dated_plays(plays: DataFrame) -> DataFrame:
    """Parse ``play_date`` into ``play_day``, dropping plays with a missing or unparsable date."""
    return drop_nulls(
        compute_once(plays, play_day=parse_day(F.col("play_date"))), "play_day"
    )


def play_start() -> Column:
    """Return a play's start as an ``epoch_minute``, or null if its date or minute is invalid."""
    minute = F.col("play_minute")
    start = epoch_minute(parse_day(F.col("play_date")), minute)
    return F.when(minute.between(0, MINUTES_PER_DAY - 1), start)


def read_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``country`` of each ``user_id``, where known."""
    return get_known_attribute(
        read_table(spark, source, "user_static_dim"), "user_id", "country"
    )


def read_age_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``age_band`` of each ``user_id``, where known."""
    return get_known_attribute(
        read_table(spark, source, "user_dynamic_dim"), "user_id", "age_band"
    )


def read_listener_dimensions(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Return both user dimensions, each with one row per ``user_id``."""
    return [read_countries(spark, source), read_age_bands(spark, source)]


def read_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``genre`` of each ``content_id``, where known."""
    return get_known_attribute(
        read_table(spark, source, "content_dim"), "content_id", "genre"
    )


def read_play_dimensions(
    spark: SparkSession, source: Source
) -> dict[str, list[DataFrame]]:
    """Return the genre, country and age band dimensions by join key, for ``join_facts``."""
    return {
        "content_id": [read_genres(spark, source)],
        "user_id": read_listener_dimensions(spark, source),
    }

"""Publish the cleaned listening tables."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.filesystem import PathLike, escape_glob
from martwright.functions.dates import month_start, parse_day
from martwright.functions.numbers import parse_measure, sum_or_zero
from martwright.operators.cleaning import drop_nulls
from martwright.operators.skew import join_facts
from martwright.plans.listening.lookups import dated_plays, read_play_dimensions
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.deliveries import Deliveries, Delivery
from martwright.sources.quarantine import ACCEPTED, OK, write_with_quarantine
from martwright.sources.tables import Source, read_table
from martwright.sources.versioned import (
    VersionedTable,
    list_completed_versions,
    next_version_folder,
)

# The quarantine reason to record when each of these columns is null.
REJECTION_REASONS = {
    "play_day": "bad_date",
    "duration": "bad_duration",
    "revenue": "bad_revenue",
    "country": "unknown_country",
    "age_band": "unknown_age_band",
    "genre": "unknown_genre",
}
MART_COLUMNS = [
    "play_day",
    "user_id",
    "content_id",
    "country",
    "age_band",
    "genre",
    "duration",
    "revenue",
]
# The join keeps all play columns for the quarantine; each row takes ~250 bytes in a task's sort.
PLAYS_PER_TASK = 500_000


def build_listening_mart(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish and return the plays as a typed table, denormalized with their dimensions.

    Reports on this table need no parsing or joins. Invalid plays are quarantined with the reason
    as ``status`` and the source row as ``original``. Each run writes a full new version under
    ``output``, and readers use the latest completed version, so a rerun or an interrupted run
    never exposes partial or mixed data.

    Returns the accepted plays: ``play_day``, both ids, ``country``, ``age_band``, ``genre``,
    ``duration`` and ``revenue``. Use ``read_listening_mart`` to read them back later.
    """
    plays = read_table(spark, source, "play_facts")
    dimensions = read_play_dimensions(spark, source)
    enriched = join_facts(
        plays, dimensions, keep_unmatched=True, rows_per_task=PLAYS_PER_TASK
    )
    parsed = enriched.withColumns(
        {
            "play_day": parse_day(F.col("play_date")),
            "duration": parse_measure(F.col("duration_sec")),
            "revenue": parse_measure(F.col("revenue_usd")),
        }
    )
    null_checks = (
        F.when(F.col(name).isNull(), reason)
        for name, reason in REJECTION_REASONS.items()
    )
    validated = parsed.withColumn("status", F.coalesce(*null_checks, F.lit(OK))).select(
        *MART_COLUMNS,
        "status",
        F.when(F.col("status") != OK, F.struct(*plays.columns)).alias("original"),
        F.when(F.col("status") == OK, month_start("play_day")).alias("month"),
    )
    version_folder = next_version_folder(
        spark, output or new_scratch_path(spark, "listening-mart"), "build"
    )
    written = write_with_quarantine(validated, version_folder, partition_by=["month"])
    return written.filter(F.col("outcome") == ACCEPTED).select(*MART_COLUMNS)


def read_listening_mart(
    spark: SparkSession, output: PathLike, outcome: str = ACCEPTED
) -> DataFrame:
    """Read the accepted or quarantined plays from the latest completed version of the mart."""
    versions = list_completed_versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"no mart has been built in {output}")
    return spark.read.parquet(escape_glob(versions[-1].folder)).filter(
        F.col("outcome") == outcome
    )


def incremental_daily_plays(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally update and return the stored daily totals per content item.

    Deliveries not yet recorded as loaded are merged in, one calendar quarter per batch. Each batch
    reads only its own plays and rewrites only the affected month partitions, so late-arriving plays
    update past days. New files are loaded regardless of their date; a file modified after it was
    loaded fails the job.

    Returns one row per ``play_day`` and ``content_id``: ``n_plays``, ``n_streams`` and
    ``last_loaded_on``, the date of the latest delivery that changed it.
    """
    totals = VersionedTable(
        spark,
        output or new_scratch_path(spark, "daily-plays"),
        _aggregate_daily_totals(
            _to_daily_increments(read_table(spark, source, "play_facts"))
        ).schema,
        part=month_start("play_day"),
    )
    deliveries = Deliveries(spark, source, "play_facts")
    loaded = totals.loaded()
    for _, quarter_deliveries in groupby(
        sorted(deliveries.pending(loaded), key=_delivery_quarter), _delivery_quarter
    ):
        batch = list(quarter_deliveries)
        loaded |= {delivery.name: delivery.size for delivery in batch}
        changes = materialize(
            _aggregate_daily_totals(_to_daily_increments(deliveries.read(batch)))
        )
        batch_id = (
            f"{len(loaded)}-through-{max(delivery.loaded_on for delivery in batch)}"
        )
        totals.merge(
            batch_id, changes, _aggregate_daily_totals, totals.parts_of(changes), loaded
        )
    return totals.read()


def play_delivery_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count plays by the delay in days between play date and delivery.

    ``share_delivered`` is the cumulative share delivered within that delay, which shows how long
    late-arriving data keeps changing a day's totals.

    Returns ``delay_days``, ``n_plays`` and ``share_delivered``.
    """
    delays = (
        dated_plays(read_table(spark, source, "play_facts"))
        .groupBy(F.datediff("loaded_on", "play_day").alias("delay_days"))
        .agg(F.count("*").alias("n_plays"))
    )
    # Unpartitioned windows are safe here: there is only one row per distinct delay in days.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    play_count = F.sum("n_plays")
    return delays.withColumn(
        "share_delivered",
        play_count.over(cumulative_window) / play_count.over(total_window),
    )


def _delivery_quarter(delivery: Delivery) -> tuple[int, int]:
    return delivery.loaded_on.year, (delivery.loaded_on.month - 1) // 3


def _to_daily_increments(plays: DataFrame) -> DataFrame:
    """Map each play to an increment row with the same columns as the daily totals."""
    return dated_plays(drop_nulls(plays, "content_id")).select(
        "play_day",
        "content_id",
        F.lit(1).alias("n_plays"),
        F.col("nb_stream").alias("n_streams"),
        F.col("loaded_on").alias("last_loaded_on"),
    )


def _aggregate_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("play_day", "content_id").agg(
        F.sum("n_plays").alias("n_plays"),
        sum_or_zero("n_streams").alias("n_streams"),
        F.max("last_loaded_on").alias("last_loaded_on"),
    )

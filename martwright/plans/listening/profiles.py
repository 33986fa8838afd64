"""Maintain the user and content dimensions: current records, plan history and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import PathLike, join_path
from martwright.operators.cleaning import drop_nulls
from martwright.operators.dimensions import get_latest_rows
from martwright.operators.joins import stack_tagged
from martwright.operators.skew import join_all_pairs
from martwright.operators.temporal import validity_periods
from martwright.scratch import new_scratch_path
from martwright.sources.deliveries import Deliveries
from martwright.sources.layouts import USER_VERSIONS
from martwright.sources.tables import Source, is_text_source, read_table, write_table
from martwright.sources.versioned import VersionedTable

_VERSION_COLUMNS = ["user_id", "line_no", "valid_from", "plan_name", "age_band"]


def dedupe_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the content dimension to the last exported row per id, and flag conflicts.

    Duplicate ids would fan out plays in a join. Conflicting attributes should be reported to the
    source system.

    Returns one row per ``content_id``: the latest ``line_no``, ``title``, ``artist`` and ``genre``,
    the source row count ``n_rows``, and whether those rows are ``conflicting``.
    """
    attributes = F.struct("title", "artist", "genre")
    return (
        drop_nulls(read_table(spark, source, "content_dim"), "content_id")
        .groupBy("content_id")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by(attributes, "line_no").alias("last"),
            F.count("*").alias("n_rows"),
            (F.min(attributes) != F.max(attributes)).alias("conflicting"),
        )
        .select("content_id", "line_no", "last.*", "n_rows", "conflicting")
    )


def plan_versions(user_versions: DataFrame) -> DataFrame:
    """Return the last exported ``plan_name`` for each ``user_id`` and ``valid_from``."""
    return (
        drop_nulls(user_versions, "user_id", "valid_from", "plan_name")
        .groupBy("user_id", "valid_from")
        .agg(F.max_by("plan_name", "line_no").alias("plan_name"))
    )


def user_plan_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write each user's plan history as an SCD Type 2 table with no gaps or overlaps.

    Exported versions can be late, duplicated or unchanged, so they cannot be joined by date
    directly. ``valid_to`` is exclusive, and null for the current plan.

    Returns the written periods: ``user_id``, ``valid_from``, ``valid_to``, ``plan_name`` and
    ``previous_plan``.
    """
    versions = plan_versions(read_table(spark, source, "user_dynamic_dim"))
    periods = validity_periods(versions, "user_id", "valid_from", "plan_name").select(
        "user_id",
        "valid_from",
        "valid_to",
        "plan_name",
        F.col("previous").alias("previous_plan"),
    )
    return write_table(periods, output or new_scratch_path(spark, "plan-history"))


def apply_user_changes(changes: DataFrame, batch_id: str, output: PathLike) -> None:
    """Upsert one batch of profile versions into ``<output>/current``.

    Only the batch's latest version of each user is appended, so cost scales with the batch size.
    ``read_user_profiles`` deduplicates on read, and the table is compacted periodically. Rows with
    a null user or date go to ``<output>/rejected``. That write comes first and is idempotent, so a
    failure between the two writes loses no data.
    """
    spark = changes.sparkSession
    changes = changes.select(*_VERSION_COLUMNS)
    is_valid = F.col("user_id").isNotNull() & F.col("valid_from").isNotNull()
    rejected = VersionedTable(spark, join_path(output, "rejected"), changes.schema)
    rejected.append(
        batch_id,
        changes.filter(~is_valid).join(rejected.read(), "line_no", "left_anti"),
    )
    current = VersionedTable(spark, join_path(output, "current"), changes.schema)
    current.append(
        batch_id, _get_latest_versions(changes.filter(is_valid)), _get_latest_versions
    )


def read_user_profiles(spark: SparkSession, output: PathLike) -> DataFrame:
    """Read each user's latest stored version by ``valid_from``, even if an older one came late."""
    return _get_latest_versions(
        VersionedTable(spark, join_path(output, "current")).read()
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_rows(versions, ["user_id"], ["valid_from", "line_no"])


def _ingest_versions(
    spark: SparkSession, landing_dir: PathLike, output: PathLike
) -> DataFrame:
    """Ingest new files from a landing directory and return all versions with stable line numbers.

    New rows are appended to ``<output>/received``, numbered on from the last ingested line.
    """
    schema = f"line_no bigint, {USER_VERSIONS.schema}"
    received = VersionedTable(spark, join_path(output, "received"), schema)
    deliveries = Deliveries(spark, landing_dir, USER_VERSIONS.table)
    loaded = received.loaded()
    if new_files := deliveries.pending(loaded):
        loaded |= {file.name: file.size for file in new_files}
        offset = int((received.last_mark("through-line-") or "0").partition("-")[0])
        rows = deliveries.read(new_files).withColumn(
            "line_no", F.col("line_no") + offset
        )
        batch_id = f"through-line-{offset + deliveries.count_lines(new_files)}-file-{len(loaded)}"
        received.append(batch_id, rows, loaded=loaded)
    return received.read()


def upsert_user_dimension(
    spark: SparkSession, source: Source, *, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally upsert profile versions into the current user table, and return it.

    Lines after the last committed batch are split into ``batches`` ranges of line numbers, so a
    rerun resumes from the high-water mark and picks up newly exported rows. Each text file is
    ingested once, in arrival order, regardless of its name or date.

    Returns the same columns as ``read_user_profiles``: each ``user_id`` with the ``line_no``,
    ``valid_from``, ``plan_name`` and ``age_band`` of its latest version. Invalid rows go to
    ``<output>/rejected``.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    output = output or new_scratch_path(spark, "user-profiles")
    if is_text_source(spark, source, USER_VERSIONS.table):
        changes = _ingest_versions(spark, source, output).select(*_VERSION_COLUMNS)
    else:
        changes = read_table(spark, source, USER_VERSIONS.table).select(
            *_VERSION_COLUMNS
        )
    current = VersionedTable(spark, join_path(output, "current"), changes.schema)
    if high_water_mark := current.last_mark("through-line-"):
        changes = changes.filter(F.col("line_no") > int(high_water_mark))
    first, last = changes.agg(F.min("line_no"), F.max("line_no")).first()
    if first is not None:
        bounds = sorted(
            {first - 1 + (last - first + 1) * n // batches for n in range(batches + 1)}
        )
        for lower, upper in zip(bounds, bounds[1:]):
            batch = changes.filter(F.col("line_no").between(lower + 1, upper))
            apply_user_changes(batch, f"through-line-{upper}", output)
    return _get_latest_versions(current.read())


def union_tagged(spark: SparkSession, source: Source) -> DataFrame:
    """Union plays, sign-ups and profile versions into one activity table, tagged by source.

    Filtering it by user returns all of that user's records. No rows are cleaned or dropped.

    Returns ``source``, ``user_id`` and ``record_date``, with ``content_id``, ``country`` or
    ``age_band`` where the source has it.
    """
    columns_by_table = {
        "play_facts": ("loaded_on", "content_id"),
        "user_static_dim": ("signup_date", "country"),
        "user_dynamic_dim": ("valid_from", "age_band"),
    }
    return stack_tagged(
        {
            table: read_table(spark, source, table).select(
                "user_id", F.col(date_col).alias("record_date"), detail_col
            )
            for table, (date_col, detail_col) in columns_by_table.items()
        }
    )


def join_many_to_many(spark: SparkSession, source: Source) -> DataFrame:
    """Join every play to every recorded version of its listener's profile.

    Use the result to evaluate rules for attributing a play to a version;
    ``revenue_by_plan_as_of`` applies one such rule without the join fan-out.

    Returns the play's ``user_id``, ``content_id`` and ``play_date`` with the version's
    ``version_line``, ``valid_from`` and ``plan_name``.
    """
    plays = read_table(spark, source, "play_facts").select(
        "user_id", "content_id", "play_date"
    )
    versions = read_table(spark, source, "user_dynamic_dim").select(
        "user_id", F.col("line_no").alias("version_line"), "valid_from", "plan_name"
    )
    return join_all_pairs(plays, versions, "user_id")

"""Compare the outputs of successive runs of a report."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import PathLike, join_path, find
from martwright.functions.numbers import parse_number
from martwright.operators.joins import union_by_name
from martwright.scratch import new_scratch_path
from martwright.sources.reports import ReportFormat, scan_kv, sink_kv
from martwright.sources.tables import write_table

_HISTORY = "report string, run bigint, report_key string, value double, previous double"
_CHANGE_TOLERANCE = 1e-9


def compare_result_folders(
    spark: SparkSession, source: PathLike, *, previous: str
) -> DataFrame:
    """Diff two word<TAB>count reports to find added, removed and changed words.

    Use it to review how a change in logic or input affected a result. ``source`` is the newer
    report's folder and ``previous`` the older one's. Lines with a non-integer value are
    skipped; use ``report_history`` for reports with decimal values.

    Returns one row per ``word`` in either report: ``n_old``, ``n_new`` and a ``status`` of added,
    removed, changed or same.
    """
    old_counts, new_counts = (
        scan_kv(spark, folder)
        .select(
            F.col("key").alias("word"), F.col("value").try_cast("bigint").alias(name)
        )
        .dropna()
        for folder, name in ((previous, "n_old"), (source, "n_new"))
    )
    status = (
        F.when(F.col("n_old").isNull(), "added")
        .when(F.col("n_new").isNull(), "removed")
        .when(F.col("n_old") == F.col("n_new"), "same")
        .otherwise("changed")
    )
    return old_counts.join(new_counts, "word", "full").withColumn("status", status)


def publish_and_compare(
    old_counts: DataFrame, new_counts: DataFrame, output: PathLike
) -> DataFrame:
    """Write two DataFrames of ``word`` and ``n`` as reports under ``output``, then diff them."""
    report_format = ReportFormat(("word",), ("n",))
    old_folder = sink_kv(old_counts, report_format, join_path(output, "old"))
    new_folder = sink_kv(new_counts, report_format, join_path(output, "new"))
    return compare_result_folders(
        new_counts.sparkSession, new_folder, previous=old_folder
    )


def report_history(
    spark: SparkSession, source: PathLike, *, output: str | None = None
) -> DataFrame:
    """Build a run-over-run change history table from all report runs in a folder.

    A run is a folder named ``<report>-<number>``; the CLI uses epoch seconds as the number. Lines
    whose value is not a finite number are skipped. Duplicate keys within a run are summed. Values
    are compared with a relative tolerance of 1e-9.

    Returns the table as written to ``output``: for each ``report``, ``run`` and ``report_key`` in
    that run or the previous one, the ``value``, the ``previous`` value, and a ``status`` of added,
    removed, same or changed.
    """
    matches = (
        re.fullmatch(r".*/(.+)-([0-9]{1,18})", path)
        for path in find(spark, source, "*-*")
    )
    runs = sorted((match[1], int(match[2]), match[0]) for match in matches if match)
    value = F.col("value")
    previous = F.col("previous")
    entries = [spark.createDataFrame([], _HISTORY).limit(0)]
    for (report, run, folder), next_run in zip(runs, [*runs[1:], (None,)]):
        # Emit each line for its own run, and as the previous value for the report's next run.
        target_runs = [run, next_run[1]] if next_run[0] == report else [run]
        lines = scan_kv(spark, folder).withColumn("value", parse_number(value)).dropna()
        entries.append(
            lines.withColumn("run", F.explode(F.lit(target_runs))).select(
                F.lit(report).alias("report"),
                "run",
                F.col("key").alias("report_key"),
                F.when(F.col("run") == run, value).alias("value"),
                F.when(F.col("run") != run, value).alias("previous"),
            )
        )
    history = union_by_name(*entries).groupBy("report", "run", "report_key")
    history = history.agg(
        F.sum(value).alias("value"), F.sum(previous).alias("previous")
    )
    is_same = F.abs(value - previous) <= _CHANGE_TOLERANCE * F.greatest(
        F.abs(value), F.abs(previous)
    )
    status = (
        F.when(previous.isNull(), "added")
        .when(value.isNull(), "removed")
        .when(is_same, "same")
        .otherwise("changed")
    )
    output = output or new_scratch_path(spark, "report-history")
    return write_table(history.withColumn("status", status), output)

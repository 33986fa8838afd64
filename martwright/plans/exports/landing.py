"""Initial inventory and completeness checks for a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.filesystem import join_path
from martwright.functions.fields import remove_quotes
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.delimited import scan_untyped
from martwright.sources.layouts import LANDING_LAYOUTS
from martwright.sources.lines import (
    FOOTER_SUFFIX,
    MART_HEADER_START,
    PROMPT,
    is_blank,
    line_kind,
)
from martwright.sources.tables import Source, read_table, write_tables


def split_export_folder(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write one table per known export file, and count each file's noise, header and data lines.

    Run this first on a delivery to verify that no lines are lost between files and tables. The
    tables keep every data line, as untyped named fields with the file name and line number.
    Unrecognized files are counted but not written to a table.

    Returns one row per ``file_name``: whether it is ``known``, and ``n_noise``, ``n_header`` and
    ``n_data``, which sum to its line count.
    """
    output = output or new_scratch_path(spark, "landing")
    is_known = F.col("file_name").isin([layout.file_name for layout in LANDING_LAYOUTS])
    route = F.when(is_known & (F.col("kind") == "data"), F.col("file_name")).otherwise(
        "nowhere"
    )
    # Scan the source once and partition by route, so each table reads only its own partition.
    lines_df = read_table(spark, source, "export_lines")
    classified_df = lines_df.withColumn("kind", line_kind(F.col("line_text")))
    routed_df = materialize(
        classified_df.withColumn("route", route), partition_by="route"
    )
    write_tables(
        {
            join_path(output, layout.table): scan_untyped(
                routed_df.filter(routed_df.route == layout.file_name), layout
            )
            for layout in LANDING_LAYOUTS
        }
    )
    count_aggs = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
        for kind in ("noise", "header", "data")
    ]
    return routed_df.groupBy("file_name", is_known.alias("known")).agg(*count_aggs)


def spool_row_count_check(
    spark: SparkSession, source: Source, *, lines_per_chunk: int = 2**16
) -> DataFrame:
    """Reconcile each spooled query's row count with the count reported by the SQL client.

    A truncated spool file still parses, and would silently understate every report. A block
    runs from one ``SQL> SELECT`` prompt to the next. It is "complete" if its last footer matches
    its number of data lines, a "mismatch" if not, and "no_footer" if it has no footer.

    One file may hold most of the data, so lines are sorted only within chunks of line numbers. A
    chunk's leading lines are then assigned to a block using one summary row per earlier chunk.

    Returns one row per block: ``file_name``, ``start_line``, ``n_data``, ``n_claimed`` and
    ``status``.
    """
    line = F.col("line_text")
    is_footer = line.rlike(rf"\A[0-9]{{1,18}}{FOOTER_SUFFIX}")
    is_header = remove_quotes(line).startswith(MART_HEADER_START)
    reported_count = (
        F.substring_index(line, " ", 1).try_cast("bigint").alias("n_claimed")
    )
    classified_df = read_table(spark, source, "export_lines").select(
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / lines_per_chunk).alias("chunk"),
        F.when(line.startswith(f"{PROMPT} SELECT"), F.col("line_no")).alias(
            "start_line"
        ),
        F.when(is_footer, F.struct("line_no", reported_count)).alias("footer"),
        (~(is_blank(line) | is_footer | is_header | line.startswith(PROMPT))).alias(
            "is_data"
        ),
    )
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    fragments_df = (
        classified_df.withColumn("start_line", F.max("start_line").over(chunk_window))
        .groupBy("file_name", "chunk", "start_line")
        .agg(F.count_if("is_data").alias("n_data"), F.max("footer").alias("footer"))
    )
    status = (
        F.when(F.col("n_claimed").isNull(), "no_footer")
        .when(F.col("n_claimed") == F.col("n_data"), "complete")
        .otherwise("mismatch")
    )
    return (
        fragments_df.unionByName(_resolve_leading_fragments(fragments_df))
        .filter(F.col("start_line").isNotNull())
        .groupBy("file_name", "start_line")
        .agg(
            F.sum("n_data").alias("n_data"),
            F.max("footer")["n_claimed"].alias("n_claimed"),
        )
        .withColumn("status", status)
    )


def _resolve_leading_fragments(fragments_df: DataFrame) -> DataFrame:
    """Assign the fragment before each chunk's first prompt to the last block of earlier chunks."""
    is_leading = F.col("start_line").isNull()
    preceding_chunks_window = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments_df.groupBy("file_name", "chunk")
        .agg(
            F.max("start_line").alias("start_line"),
            *(
                F.max(F.when(is_leading, F.col(name))).alias(name)
                for name in ("n_data", "footer")
            ),
        )
        .withColumn("start_line", F.max("start_line").over(preceding_chunks_window))
    )

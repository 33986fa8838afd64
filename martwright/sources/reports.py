"""I/O for ``key<TAB>value`` reports and sorted CSV listings. Output is never overwritten."""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import PathLike, escape_glob
from martwright.functions.fields import split_fields
from martwright.functions.labels import composite_label, format_report
from martwright.operators.cleaning import project_fields
from martwright.operators.ranking import sort_rows
from martwright.sources.lines import ROW_INDEX_BITS

# Escape quotes by doubling them, as other tools expect, and preserve surrounding whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class ReportFormat:
    """Columns, formatting and sort order of a report.

    The ``keys`` are joined with " - " and the ``values`` fill the ``template``. Lines are sorted by
    key in byte order, unless ``ranked_by`` specifies a sort column.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    template: str = "%s"
    ranked_by: str | None = None


def timestamped_folder(prefix: PathLike) -> str:
    """Append the current epoch seconds to the prefix so each run gets its own directory."""
    return f"{os.fspath(prefix).rstrip('/')}-{int(time.time())}"


def sink_kv(df: DataFrame, report_format: ReportFormat, output_dir: PathLike) -> str:
    """Write a report, globally sorted across files in name order, and return its directory."""
    key = composite_label(*report_format.keys)
    value = format_report(report_format.template, *report_format.values)
    lines = df.withColumns({"_key": key, "_value": value})
    sorted_df = sort_rows(
        lines,
        [report_format.ranked_by] if report_format.ranked_by else ["_key", "_value"],
    )
    text_df = sorted_df.select(
        _guard_byte_order_mark(F.concat_ws("\t", "_key", "_value"))
    )
    text_df.write.mode("errorifexists").text(os.fspath(output_dir))
    return os.fspath(output_dir)


def _guard_byte_order_mark(line: Column) -> Column:
    """Prepend an extra BOM if a file's first line starts with U+FEFF, since readers strip one."""
    is_first_line = F.monotonically_increasing_id() % 2**ROW_INDEX_BITS == 0
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )


def scan_kv(spark: SparkSession, report_dir: PathLike) -> DataFrame:
    """Read a report into ``key`` and ``value`` columns, keeping lines with exactly two fields.

    Lines with an empty value are skipped.
    """
    lines = spark.read.text(escape_glob(report_dir)).toDF("line_text")
    fields_df = project_fields(
        lines, split_fields(F.col("line_text"), "\t"), key=1, value=2
    )
    return fields_df.filter((F.col("n_fields") == 2) & (F.col("value") != "")).select(
        "key", "value"
    )


def sink_listing(sorted_df: DataFrame, output_dir: PathLike) -> str:
    """Write headerless CSV, preserving row order, and return the output directory."""
    sorted_df.write.csv(os.fspath(output_dir), mode="errorifexists", **CSV_OPTIONS)
    return os.fspath(output_dir)

"""Locate export files in a landing directory and parse them into tables.

An export such as ``orders.tbl`` consists of every file with that name, plain or compressed, and all
part files in every directory with that name, at any depth under the landing directory. Retail, taxi
trip and timetable files have no fixed name: they match any CSV that belongs to no other export.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.filesystem import PathLike
from martwright.functions.fields import null_if_empty
from martwright.sources.delimited import scan_csv, scan_play_csv, scan_retail_csv
from martwright.sources.layouts import (
    ALL_LAYOUTS,
    PLAYS,
    RETAIL,
    SUBSCRIPTIONS,
    TAXI_TRIPS,
    TIMETABLE,
)
from martwright.sources.lines import uri_encode_name, add_line_numbers, scan_text
from martwright.sources.pipe_tables import (
    PIPE_LAYOUTS,
    check_pipe_lines,
    get_loadable_rows,
)
from martwright.sources.quarantine import fail_on_bad_lines
from martwright.sources.schemas import TABLE_SCHEMAS
from martwright.sources.typed_csv import check_timetable_lines, check_typed_lines

_CUSTOM_FILE_NAME_LAYOUTS = (RETAIL, TAXI_TRIPS, TIMETABLE)
_LAYOUT_BY_TABLE = {
    layout.table: layout for layout in (*ALL_LAYOUTS, *_CUSTOM_FILE_NAME_LAYOUTS)
} | PIPE_LAYOUTS
# Optional suffix after the export name: a compression extension or a nested path.
_PATH_SUFFIX_PATTERN = r"(?:\.gz|\.bz2|/.*)?$"


class FileSelector(NamedTuple):
    """Selects the files at or under ``path`` whose URI matches the regex ``pattern``."""

    path: str
    pattern: str


def get_table_files(landing_dir: PathLike, table_name: str) -> FileSelector:
    """Return a selector for a table's candidate files in a landing directory."""
    if table_name in ("documents", "export_lines"):
        return FileSelector(os.fspath(landing_dir), "")
    if table_name not in _LAYOUT_BY_TABLE:
        raise FileNotFoundError(f"{landing_dir} has no {table_name}.parquet")
    layout = _LAYOUT_BY_TABLE[table_name]
    if layout not in _CUSTOM_FILE_NAME_LAYOUTS:
        return FileSelector(os.fspath(landing_dir), _path_pattern([layout.file_name]))
    exclude_pattern = _path_pattern(
        other.file_name for other in _LAYOUT_BY_TABLE.values() if other is not layout
    )
    return FileSelector(
        os.fspath(landing_dir),
        rf"^(?!.*{exclude_pattern}).*\.csv{_PATH_SUFFIX_PATTERN}",
    )


def scan_export(
    spark: SparkSession, landing_dir: PathLike, file_name: str, numbered: bool
) -> DataFrame:
    """Read the lines of one export, adding ``line_no`` if ``numbered`` is true."""
    lines = scan_text(spark, landing_dir, _path_pattern([file_name]))
    lines = lines.withColumn("file_name", F.lit(file_name))
    return add_line_numbers(lines) if numbered else lines


def parse_table(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse raw lines into the named table. Document and fact tables also accept streaming input."""
    if table_name == "documents":
        return lines.select(F.concat("line_text", F.lit("\n")).alias("text"))
    if table_name == "export_lines":
        export_pattern = _path_pattern(layout.file_name for layout in ALL_LAYOUTS)
        export_name = null_if_empty(F.regexp_extract("file_path", export_pattern, 1))
        return add_line_numbers(
            lines.withColumn("file_name", F.coalesce(export_name, "file_name"))
        )
    layout = _LAYOUT_BY_TABLE[table_name]
    if table_name in _FACT_PARSERS:
        return _FACT_PARSERS[table_name](lines).select(
            *StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
        )
    if table_name != "orders":
        lines = add_line_numbers(lines.withColumn("file_name", F.lit(layout.file_name)))
    if table_name in PIPE_LAYOUTS:
        return get_loadable_rows(check_pipe_lines(lines, table_name), table_name)
    return scan_csv(lines, layout).select("line_no", *layout.types)


_FACT_PARSERS = {
    RETAIL.table: scan_retail_csv,
    PLAYS.table: scan_play_csv,
    SUBSCRIPTIONS.table: lambda lines: scan_csv(lines, SUBSCRIPTIONS),
    TAXI_TRIPS.table: lambda lines: fail_on_bad_lines(
        check_typed_lines(lines, TAXI_TRIPS)
    ),
    TIMETABLE.table: lambda lines: fail_on_bad_lines(check_timetable_lines(lines)),
}


def _path_pattern(file_names: Iterable[str]) -> str:
    """Build a regex that matches file URIs of the given exports and captures the export name."""
    return f"/({'|'.join(re.escape(uri_encode_name(name)) for name in file_names)}){_PATH_SUFFIX_PATTERN}"

"""Round-trip typed tables through CSV, with quoted strings and nulls written as empty fields."""

from __future__ import annotations

import os
from contextlib import closing
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampNTZType

from martwright.filesystem import PathLike, find, resolve_hadoop_path
from martwright.functions.dates import parse_iso_day
from martwright.functions.fields import is_csv_record, unquote, remove_quotes
from martwright.operators.cleaning import compute_once
from martwright.sources.delimited import with_fields
from martwright.sources.layouts import TIMETABLE, Layout
from martwright.sources.lines import ROW_INDEX_BITS
from martwright.sources.quarantine import OK

_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
)
_CLOCK_PATTERN = r"\A([0-9]{1,8}):([0-5][0-9]):([0-5][0-9])\z"
# Captures the last date in the name of a file or its parent directory.
_PATH_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*+(?:/[^/]*+)?\z"


def csv_fields(df: DataFrame) -> dict[str, Column]:
    """Format columns as CSV fields. Line breaks become spaces; timestamps truncate to seconds."""

    def format_field(name: str, data_type: DataType) -> Column:
        text = F.col(name).cast("string")
        if isinstance(data_type, StringType):
            escaped = F.replace(
                F.regexp_replace(text, r"[\r\n]", " "), F.lit('"'), F.lit('""')
            )
            return F.concat(F.lit('"'), escaped, F.lit('"'))
        return (
            F.substring_index(text, ".", 1)
            if isinstance(data_type, TimestampNTZType)
            else text
        )

    return {
        field.name: F.coalesce(format_field(field.name, field.dataType), F.lit(""))
        for field in df.schema
    }


def sink_csv(
    df: DataFrame, header: str, output_dir: PathLike, line: Column | None = None
) -> None:
    """Write CSV to a new directory, preserving row order, with a header in every part file.

    Each row is written as its comma-joined ``csv_fields`` unless a ``line`` expression is given.
    """
    line = F.concat_ws(",", *csv_fields(df).values()) if line is None else line
    is_first_line = F.monotonically_increasing_id() % 2**ROW_INDEX_BITS == 0
    lines = df.select(F.concat_ws("\n", F.when(is_first_line, header), line))
    lines.write.mode("errorifexists").text(os.fspath(output_dir))
    # Inspect the output files, since calling isEmpty() would rerun the scans and shuffles.
    _add_header_if_empty(df.sparkSession, output_dir, header)


def check_typed_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse data lines into typed columns and a ``status``: ok, malformed or bad_value.

    Empty lines and headers (detected by the first field's name) are skipped. Values are never
    trimmed or rounded: a non-empty field that does not fit its type exactly is a bad_value.
    """
    line = F.col("line_text")
    is_header = F.lower(remove_quotes(F.substring_index(line, ",", 1))) == layout.header
    fields_df = with_fields(lines.filter((line != "") & ~is_header), layout, tidy=None)
    typed_df = compute_once(
        fields_df,
        **{
            name: _parse_typed_field(name, dtype)
            for name, dtype in layout.types.items()
        },
    )
    parse_failures = (
        F.col(name).isNull() & ~F.get("fields", position - 1).isin("", '""')
        for name, position in layout.positions.items()
    )
    status = (
        F.when(~is_csv_record(line, len(layout.types)), "malformed")
        .when(reduce(or_, parse_failures), "bad_value")
        .otherwise(OK)
    )
    return compute_once(typed_df, status=status).drop("fields")


def check_timetable_lines(lines: DataFrame) -> DataFrame:
    """Run ``check_typed_lines`` and add ``service_day`` (from the file path) and ``departure_ts``.

    ``clock`` is an offset from midnight on the service day, so its hours may exceed 23. A non-empty
    ``clock`` is a bad_value if it cannot be parsed or the file path has no date.
    """
    checked_df = check_typed_lines(lines, TIMETABLE)
    service_day = parse_iso_day(F.regexp_extract("file_path", _PATH_DATE_PATTERN, 1))
    hours, minutes, seconds = (
        F.regexp_extract("clock", _CLOCK_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    since_midnight = F.make_dt_interval(F.lit(0), hours, minutes, seconds)
    departure_ts = F.col("service_day").cast("timestamp_ntz") + since_midnight
    departures_df = compute_once(
        compute_once(checked_df, service_day=service_day), departure_ts=departure_ts
    )
    is_invalid_departure = (
        (F.col("status") == OK)
        & (F.col("clock") != "")
        & F.col("departure_ts").isNull()
    )
    return departures_df.withColumn(
        "status", F.when(is_invalid_departure, "bad_value").otherwise(F.col("status"))
    )


def _add_header_if_empty(
    spark: SparkSession, output_dir: PathLike, header: str
) -> None:
    """Write the header to the single empty part file that Spark creates for an empty DataFrame."""
    first_file, *other_files = find(spark, output_dir, "part-*")
    filesystem, part_path = resolve_hadoop_path(spark, first_file)
    if not other_files and filesystem.getFileStatus(part_path).getLen() == 0:
        with closing(filesystem.create(part_path)) as stream:
            stream.write(f"{header}\n".encode())


def _parse_typed_field(name: str, data_type: DataType) -> Column:
    text = unquote(F.col(name))
    if isinstance(data_type, StringType):
        return F.when(F.col(name) != "", text)
    if isinstance(data_type, TimestampNTZType):
        pattern = _TIMESTAMP_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = rf"[+-]?[0-9]*+(?:\.[0-9]{{0,{data_type.scale}}}0*+)?"
    else:
        pattern = "[+-]?[0-9]++"
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

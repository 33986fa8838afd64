"""Load downloaded taxi trips and timetables into warehouse directories for downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.filesystem import PathLike, join_path, require_path_absent
from martwright.operators.joins import union_by_name
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.exports import get_table_files
from martwright.sources.layouts import TAXI_TRIPS, TIMETABLE
from martwright.sources.lines import scan_text
from martwright.sources.quarantine import OK, QUARANTINED
from martwright.sources.tables import table_path, write_table
from martwright.sources.typed_csv import check_timetable_lines, check_typed_lines


def load_taxi_csv(
    spark: SparkSession, source: PathLike, *, output: str | None = None
) -> DataFrame:
    """Load a directory of taxi trip CSV files into a typed table, quarantining invalid lines.

    The taxi jobs then run on ``output``, without reparsing text or failing on an invalid line. A
    line is malformed unless it has 14 fields, and has a bad value if a field does not match its
    column type. Values that are merely implausible, such as negative fares, are loaded.

    Returns each data line's ``status`` and, if it is valid, its trip. Trips are written to
    ``<output>/taxi_trips.parquet``, and rejected lines to ``<output>/quarantined``.
    """
    lines_df = scan_text(spark, *get_table_files(source, TAXI_TRIPS.table))
    output = output or new_scratch_path(spark, "taxi")
    parsed_df = check_typed_lines(lines_df, TAXI_TRIPS)
    trips_df, rejected_df = _write_valid_and_rejected(
        parsed_df, TAXI_TRIPS.table, list(TAXI_TRIPS.types), output
    )
    decimal_cols = [
        name
        for name, dtype in TAXI_TRIPS.types.items()
        if isinstance(dtype, DecimalType)
    ]
    report_df = trips_df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_cols}
    )
    return union_by_name(
        report_df.select(F.lit(OK).alias("status"), "*"), rejected_df.select("status")
    )


def load_timetable_csv(
    spark: SparkSession, source: PathLike, *, output: str | None = None
) -> DataFrame:
    """Load daily timetable CSV files into a typed table of stop calls, quarantining invalid lines.

    The transit jobs then run on ``output``. The file or directory name gives the service day as
    yyyy-MM-dd. A line's last field is the time since that day's midnight, so a call at 24:10:00
    falls on the next calendar date.

    Returns the calls, with ``service_day`` and ``clock`` as the first columns, as written to
    ``<output>/transit_calls.parquet``. Rejected lines go to ``<output>/quarantined``.
    """
    parsed_df = check_timetable_lines(
        scan_text(spark, *get_table_files(source, TIMETABLE.table))
    )
    *other_cols, clock_col = TIMETABLE.types
    columns = ["service_day", clock_col, *other_cols, "departure_ts"]
    output = output or new_scratch_path(spark, "timetable")
    calls_df, _ = _write_valid_and_rejected(parsed_df, TIMETABLE.table, columns, output)
    return calls_df


def _write_valid_and_rejected(
    parsed_df: DataFrame, table_name: str, columns: list[str], output: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and rejected lines from a single parse, and return both as read back."""
    require_path_absent(parsed_df.sparkSession, output)
    error_details = F.when(
        F.col("status") != OK, F.struct("file_name", "file_path", "line_text", "status")
    )
    staged_df = materialize(parsed_df.select(*columns, error_details.alias("fault")))
    rejected_df = staged_df.filter(F.col("fault").isNotNull()).select("fault.*")
    quarantined_df = write_table(rejected_df, join_path(output, QUARANTINED))
    valid_df = staged_df.filter(F.col("fault").isNull()).select(columns)
    return write_table(valid_df, table_path(output, table_name)), quarantined_df

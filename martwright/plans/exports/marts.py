"""Export the two data marts as the CSV files that their reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import join_path, escape_glob, require_path_absent
from martwright.operators.joins import union_by_name
from martwright.operators.ranking import sort_rows
from martwright.scratch import new_scratch_path
from martwright.sources import layouts
from martwright.sources.lines import add_line_numbers, scan_text
from martwright.sources.tables import Source, read_table
from martwright.sources.typed_csv import sink_csv

_FACTS = (layouts.PLAYS, layouts.SUBSCRIPTIONS)
_DIMENSIONS = (
    layouts.USER_SIGNUPS,
    layouts.USER_VERSIONS,
    layouts.CONTENT,
    layouts.OFFERS,
    layouts.REGIONS,
    layouts.SEGMENTS,
)


def export_marts_csv(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Export the facts and dimensions of both marts as CSV to a new landing folder.

    Intended for downstream consumers that need text files. Each export is a folder of part files,
    each with a header. No cleaning is applied and dimensions keep their line order, so the mart
    reports behave the same on the folder as on the tables, except that null strings are read as
    empty strings.

    Returns the data lines as read back: ``file_name``, ``line_text`` and, for dimensions, the
    line's 1-based ``position``.
    """
    output = output or new_scratch_path(spark, "mart-export")
    require_path_absent(spark, output)

    def export_table(layout: layouts.Layout) -> DataFrame:
        table = read_table(spark, source, layout.table)
        ordered = table if layout in _FACTS else sort_rows(table, ["line_no"])
        header = ",".join([layout.header, *list(layout.types)[1:]])
        folder = join_path(output, layout.file_name)
        sink_csv(ordered.select(*layout.types), header, folder)
        lines = scan_text(spark, escape_glob(folder)).withColumn(
            "file_name", F.lit(layout.file_name)
        )
        return lines.filter(F.col("line_text") != header)

    dimensions = add_line_numbers(union_by_name(*map(export_table, _DIMENSIONS)))
    return union_by_name(dimensions, *map(export_table, _FACTS)).select(
        "file_name", F.col("line_no").alias("position"), "line_text"
    )

"""Extract fields from lines, and drop headers, malformed rows and unknown dimension members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.fields import field_at
from martwright.functions.numbers import parse_measure

# Sentinel value that the source systems export for an unknown attribute.
UNKNOWN = "Inconnu"


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown inlines a projected expression at every reference in a filter, which would
    parse each line several times. Spark cannot push filters on a generator's output, so the new
    columns pass through a single-row generator. Filters on other columns are still pushed down to
    the scan.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def project_fields(lines: DataFrame, fields: Column, /, **positions: int) -> DataFrame:
    """Add ``n_fields`` and the fields at the given positions, null where a line is too short.

    Negative positions count from the end, so extra delimiters earlier in a line do not shift them.
    """
    field_cols = {
        name: field_at(F.col("_fields"), position)
        for name, position in positions.items()
    }
    split_df = compute_once(lines, _fields=fields)
    return split_df.withColumns({"n_fields": F.size("_fields"), **field_cols}).drop(
        "_fields"
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def drop_header_rows(df: DataFrame, column: str, *labels: str | None) -> DataFrame:
    """Drop rows whose ``column`` matches a header label, wherever they appear in the input."""
    for label in filter(None, labels):
        df = df.filter(~F.col(column).eqNullSafe(label))
    return df


def drop_malformed_rows(df: DataFrame, min_fields: int, *keys: str) -> DataFrame:
    """Drop rows with too few fields or an empty key from the output of ``project_fields``."""
    for key in keys:
        df = df.filter(F.col(key) != "")
    return df.filter(F.col("n_fields") >= min_fields)


def drop_unparsable_measure(
    df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, treating blanks as 0 and dropping non-numeric rows."""
    return drop_nulls(
        compute_once(df, **{output_col: parse_measure(F.col(input_col))}), output_col
    )


def drop_unknown_members(
    df: DataFrame, *attributes: str, sentinel: str = UNKNOWN
) -> DataFrame:
    """Drop rows where any given attribute is null or the sentinel. Empty strings are valid."""
    for name in attributes:
        df = df.filter(F.col(name) != sentinel)
    return df

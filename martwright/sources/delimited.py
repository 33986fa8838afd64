"""Parse lines of CSV, spool and pipe-delimited files into named columns.

Spark's CSV reader cannot be used here: these files repeat their header mid-file and contain SQL
client output, and the jobs must distinguish missing fields from empty ones and keep line numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from martwright.functions.dates import parse_day
from martwright.functions.fields import (
    clean_field,
    field_at,
    is_csv_record,
    null_if_empty,
    split_outside_quotes,
    split_terminated,
    unquote,
)
from martwright.functions.numbers import (
    is_number,
    is_plain_decimal,
    parse_flag,
    parse_number,
)
from martwright.operators.cleaning import compute_once, drop_header_rows
from martwright.sources.layouts import PLAYS, RETAIL, Layout
from martwright.sources.lines import PROMPT, RETAIL_HEADER_START, is_data
from martwright.sources.quarantine import OK, fail_on_bad_lines

RETAIL_MEASURES = ("sales", "quantity", "discount", "profit")
_UNREADABLE = "unreadable"


def with_fields(
    lines: DataFrame, layout: Layout, tidy: Callable[[Column], Column] | None = unquote
) -> DataFrame:
    """Add the ``fields`` array and one string column per layout field, null where missing.

    ``tidy`` is applied only to comma-separated fields; pipe-delimited files do not use quoting.
    """
    line = F.col("line_text")
    if layout.separator != ",":
        fields = split_terminated(line, layout.separator)
    elif tidy:
        fields = F.transform(split_outside_quotes(line), tidy)
    else:
        fields = split_outside_quotes(line)
    field_cols = {
        name: field_at(F.col("fields"), pos) for name, pos in layout.positions.items()
    }
    return compute_once(lines, fields=fields).withColumns(field_cols)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a string field to the declared type, returning null if it cannot be parsed."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BooleanType):
        return parse_flag(text)
    if isinstance(data_type, DateType):
        return parse_day(clean_field(text))
    if isinstance(data_type, IntegralType | DecimalType):
        # A direct cast keeps precision; the fallback parses decimal commas and truncates fractions.
        return F.coalesce(
            text.try_cast(data_type), parse_number(text).try_cast(data_type)
        )
    if isinstance(data_type, NumericType):
        return parse_number(text).try_cast(data_type)
    return clean_field(text).try_cast(data_type)


def typed_columns(layout: Layout, **overrides: Column) -> dict[str, Column]:
    """Return expressions that cast each string column in the layout to its declared type."""
    return {
        name: (
            overrides[name] if name in overrides else cast_field(F.col(name), data_type)
        )
        for name, data_type in layout.types.items()
    }


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and SQL client output."""
    return lines.filter(is_data(F.col("line_text")))


def scan_untyped(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse data lines into string columns. Fields beyond the layout go to ``extra_fields``."""
    extra_fields = F.slice("fields", len(layout.types) + 1, F.size("fields")).alias(
        "extra_fields"
    )
    return with_fields(lines, layout).select(
        "file_name", "line_no", *layout.types, extra_fields
    )


def scan_csv(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse a mart export permissively: a truncated line keeps the fields that are present.

    IDs are cleaned, and set to null if empty. Fields beyond the layout are ignored.
    """
    return _cast_rows(with_fields(filter_data_lines(lines), layout, tidy=None), layout)


def scan_play_csv(lines: DataFrame) -> DataFrame:
    """Parse plays like ``scan_csv``, handling revenue split in two by an unquoted decimal comma.

    Such rows keep their other fields, and only the revenue is marked unreadable. A line with extra
    fields is dropped only if the field after the revenue is not an integer: the extra comma then
    occurs earlier, so even the IDs are unreliable. ``load_play_export`` reports those lines.
    """
    revenue = F.col("revenue_usd")
    next_field = F.col("nb_valid")
    n_fields = len(PLAYS.types)
    has_extra = F.size("fields") > n_fields
    rows = with_fields(filter_data_lines(lines), PLAYS, tidy=None)
    rows = rows.filter(
        ~has_extra | clean_field(next_field).rlike(r"\A[0-9]*+(?:[eE][+-]?[0-9]++)?\z")
    )
    is_split = (
        has_extra & revenue.rlike(r"\A *+[+-]?[0-9]*+\z") & next_field.rlike(r"\A[0-9]")
    )
    has_trailing_comma = (field_at(F.col("fields"), -1) == "") & next_field.isin(
        "0", "1"
    )
    shifted_field = F.when(
        is_split & ~has_trailing_comma, field_at(F.col("fields"), n_fields + 1)
    )
    repaired_cols = {
        "revenue_usd": F.when(is_split, _UNREADABLE).otherwise(revenue),
        "nb_valid": shifted_field.otherwise(next_field),
    }
    return _cast_rows(rows.withColumns(repaired_cols), PLAYS)


def _cast_rows(rows: DataFrame, layout: Layout) -> DataFrame:
    # Reports use only a few fields. Cleaning each column separately lets Spark prune the rest.
    unquoted_cols = {name: unquote(F.col(name)) for name in layout.types}
    id_cols = {name: null_if_empty(clean_field(F.col(name))) for name in layout.ids}
    typed = rows.withColumns(unquoted_cols | id_cols).withColumns(typed_columns(layout))
    return typed.drop("fields", "line_text")


def scan_tbl(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse non-empty pipe-delimited lines into string columns and add an ``is_complete`` flag."""
    line = F.col("line_text")
    is_complete = (F.size("fields") == len(layout.types)) & line.endswith(
        layout.separator
    )
    return with_fields(lines.filter(line != ""), layout).withColumn(
        "is_complete", is_complete
    )


def scan_spool(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse a SQL spool file, keeping complete, well-formed records with a non-null first field."""
    line = F.col("line_text")
    key = next(iter(layout.types))
    records = lines.filter(
        ~line.startswith(PROMPT) & is_csv_record(line, len(layout.types))
    )
    rows = with_fields(records, layout, _unquote_or_null).filter(F.col(key).isNotNull())
    rows = drop_header_rows(rows, key, layout.header)
    return rows.withColumns(typed_columns(layout)).drop("fields", "line_text")


def check_retail_lines(
    lines: DataFrame, is_valid_measure: Callable[[Column], Column] = is_plain_decimal
) -> DataFrame:
    """Parse retail lines into string columns and add a ``status``: ok, malformed or bad_measure."""
    line = F.col("line_text")
    data_lines = lines.filter((line != "") & ~line.startswith(RETAIL_HEADER_START))
    has_bad_measure = reduce(
        or_, (~is_valid_measure(F.col(name)) for name in RETAIL_MEASURES)
    )
    n_fields = len(RETAIL.types)
    is_malformed = (F.size("fields") != n_fields) | line.contains('"') & ~is_csv_record(
        line, n_fields
    )
    status = (
        F.when(is_malformed, "malformed")
        .when(has_bad_measure, "bad_measure")
        .otherwise(OK)
    )
    return compute_once(
        with_fields(data_lines, RETAIL, _unquote_or_null), status=status
    )


def scan_retail_csv(lines: DataFrame) -> DataFrame:
    """Parse retail lines strictly: a malformed line or a non-numeric measure fails the job.

    A measure may have a sign, an exponent and padding, and keeps 18 decimal places.
    """
    rows = fail_on_bad_lines(check_retail_lines(lines, is_number))
    measures = {name: F.col(name).cast(RETAIL.types[name]) for name in RETAIL_MEASURES}
    return rows.withColumns(typed_columns(RETAIL, **measures)).select(*RETAIL.types)


def _unquote_or_null(field: Column) -> Column:
    return null_if_empty(unquote(field))

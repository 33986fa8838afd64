"""Parse the pipe-delimited exports into typed ``customer`` and ``orders`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import parse_iso_day
from martwright.functions.numbers import parse_key, parse_plain_decimal
from martwright.operators.cleaning import compute_once
from martwright.operators.dimensions import get_latest_rows
from martwright.sources.delimited import scan_tbl, typed_columns
from martwright.sources.layouts import CUSTOMERS, ORDERS
from martwright.sources.quarantine import OK

PIPE_LAYOUTS = {"customer": CUSTOMERS, "orders": ORDERS}
# Parsers for the fields that are required to load a line.
_REQUIRED_FIELD_PARSERS = {
    "customer": {"custkey": parse_key},
    "orders": {
        "orderkey": parse_key,
        "custkey": parse_key,
        "totalprice": parse_plain_decimal,
        "orderdate": parse_iso_day,
    },
}


def check_pipe_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse non-empty lines into table columns and a ``status``: ok, malformed or bad_<field>."""
    layout = PIPE_LAYOUTS[table_name]
    required_cols = {
        name: parse(F.col(name))
        for name, parse in _REQUIRED_FIELD_PARSERS[table_name].items()
    }
    typed_cols = typed_columns(layout, **required_cols)
    parsed_df = compute_once(scan_tbl(lines, layout), **typed_cols)
    field_errors = (
        F.when(F.col(name).isNull(), f"bad_{name}") for name in required_cols
    )
    status = F.coalesce(
        F.when(~F.col("is_complete"), "malformed"), *field_errors, F.lit(OK)
    )
    renamed_cols = (
        F.col(field).alias(name) for field, name in _column_names(table_name).items()
    )
    return parsed_df.select(*lines.columns, *renamed_cols, status.alias("status"))


def get_loadable_rows(checked_df: DataFrame, table_name: str) -> DataFrame:
    """Return the valid rows, keeping all orders but only the latest record for each customer."""
    valid_df = checked_df.filter(F.col("status") == OK)
    columns = list(_column_names(table_name).values())
    if table_name == "customer":
        valid_df = get_latest_rows(valid_df.select(*columns, "line_no"), ["c_custkey"])
    return valid_df.select(columns)


def _column_names(table_name: str) -> dict[str, str]:
    overrides = {"priority": "orderpriority"}
    return {
        field: f"{table_name[0]}_{overrides.get(field, field)}"
        for field in PIPE_LAYOUTS[table_name].types
    }

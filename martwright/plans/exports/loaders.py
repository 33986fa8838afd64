"""Load export files into typed tables.

The fact loaders write valid lines to ``<output>/outcome=accepted`` and invalid lines, with their
raw text and status, to ``<output>/outcome=quarantined``. They return one row per line, as written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_day, parse_iso_day, parse_us_day
from martwright.functions.fields import clean_field, has_unclosed_quote, null_if_empty
from martwright.functions.numbers import (
    is_plain_decimal,
    parse_key,
    parse_measure,
    truncate_to_long,
)
from martwright.operators.cleaning import compute_once, drop_header_rows
from martwright.operators.dimensions import get_latest_rows
from martwright.scratch import new_scratch_path
from martwright.sources import layouts
from martwright.sources.delimited import (
    RETAIL_MEASURES,
    check_retail_lines,
    filter_data_lines,
    scan_spool,
    scan_tbl,
    typed_columns,
    with_fields,
)
from martwright.sources.layouts import Layout
from martwright.sources.lines import PROMPT
from martwright.sources.quarantine import OK, fail_on_bad_lines, write_with_quarantine
from martwright.sources.tables import Source, read_export, write_table


def load_retail_csv(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the quoted retail CSV, quarantining malformed lines and non-numeric measures.

    A line must have 21 properly quoted fields, so a comma in a product name never shifts a measure.
    With ``strict``, the first invalid line fails the job instead. Unparsable dates become null and
    do not invalidate the line.

    Returns each line's ``line_no``, its ``status`` (ok, malformed or bad_measure) and, if it is ok,
    its main fields. Valid lines are written with all their fields to ``<output>/outcome=accepted``,
    and invalid lines with their raw text to ``<output>/outcome=quarantined``.
    """
    rows = check_retail_lines(read_export(spark, source, layouts.RETAIL))
    typed_cols = typed_columns(
        layouts.RETAIL,
        **{name: parse_us_day(F.col(name)) for name in ("order_date", "ship_date")},
        **{name: F.col(name).try_cast("double") for name in RETAIL_MEASURES},
    )
    loaded = _load(
        rows, typed_cols, output or new_scratch_path(spark, "retail"), strict
    )
    result_cols = [
        "order_id",
        "order_date",
        "customer_id",
        "product_name",
        "sales",
        "quantity",
        "profit",
    ]
    return loaded.select("line_no", "status", *result_cols)


def load_pipe_orders(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load pipe-terminated orders, quarantining malformed lines and invalid keys, prices or dates.

    A line must have nine pipe-terminated fields. Keys are cast to integers, so leading zeros do not
    affect downstream joins. With ``strict``, the first invalid line fails the job.

    Returns each line's ``line_no``, its ``status`` (ok, malformed or bad_value) and, if it is ok,
    its main fields. Valid lines are written with all their fields to ``<output>/outcome=accepted``,
    and invalid lines with their raw text to ``<output>/outcome=quarantined``.
    """
    rows = scan_tbl(read_export(spark, source, layouts.ORDERS), layouts.ORDERS)
    typed_cols = typed_columns(
        layouts.ORDERS,
        orderkey=parse_key(F.col("orderkey")),
        custkey=parse_key(F.col("custkey")),
        totalprice=F.col("totalprice").try_cast("double"),
        orderdate=parse_iso_day(F.col("orderdate")),
    )
    has_valid_values = (
        typed_cols["orderkey"].isNotNull()
        & typed_cols["custkey"].isNotNull()
        & typed_cols["orderdate"].isNotNull()
        & is_plain_decimal(F.col("totalprice"))
    )
    rows = compute_once(rows, status=_pipe_status(has_valid_values))
    loaded = _load(
        rows, typed_cols, output or new_scratch_path(spark, "orders"), strict
    )
    result_cols = ["orderkey", "custkey", "totalprice", "orderdate", "comment"]
    return loaded.select("line_no", "status", *result_cols)


def load_pipe_customers(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load pipe-terminated customers, quarantining malformed lines and invalid keys or balances.

    Customer keys are cast to integers as in ``load_pipe_orders``, so the join keys match.

    Returns each line's ``line_no``, its ``status`` (ok, malformed or bad_value) and, if it is ok,
    its main fields. Valid lines are written with all their fields to ``<output>/outcome=accepted``,
    and invalid lines with their raw text to ``<output>/outcome=quarantined``.
    """
    rows = scan_tbl(read_export(spark, source, layouts.CUSTOMERS), layouts.CUSTOMERS)
    typed_cols = typed_columns(layouts.CUSTOMERS, custkey=parse_key(F.col("custkey")))
    has_valid_values = typed_cols["custkey"].isNotNull() & is_plain_decimal(
        F.col("acctbal")
    )
    rows = compute_once(rows, status=_pipe_status(has_valid_values))
    loaded = _load(
        rows, typed_cols, output or new_scratch_path(spark, "customers"), strict
    )
    return loaded.select(
        "line_no", "status", "custkey", "name", "acctbal", "mktsegment"
    )


def load_play_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the spooled plays, quarantining malformed lines, missing user ids and invalid measures.

    Prompts, footers and headers are skipped. A truncated line is valid as long as it has a user
    id. Missing duration and revenue default to 0.

    Returns each line's ``line_no``, its ``status`` (ok, malformed, no_key or bad_measure) and, if
    it is ok, its main fields. Valid lines are written with all their fields to
    ``<output>/outcome=accepted``, and invalid lines with their raw text to
    ``<output>/outcome=quarantined``.
    """
    line = F.col("line_text")
    lines = read_export(spark, source, layouts.PLAYS)
    candidates = lines.filter(line.contains(",") & ~line.startswith(PROMPT))
    rows = with_fields(candidates, layouts.PLAYS, clean_field)
    measures = ["duration_sec", "revenue_usd"]
    rows = drop_header_rows(rows, "user_id", layouts.USER_SIGNUPS.header)
    rows = rows.withColumns({name: parse_measure(F.col(name)) for name in measures})
    rows = compute_once(rows, status=_fact_status(layouts.PLAYS, ["user_id"], measures))
    typed_cols = typed_columns(
        layouts.PLAYS,
        play_date=parse_day(F.col("play_date")),
        **{name: null_if_empty(F.col(name)) for name in layouts.PLAYS.ids},
    )
    renames = {
        "play_date": "play_day",
        "duration_sec": "duration",
        "revenue_usd": "revenue",
    }
    typed_cols = {
        renames.get(name, name): column for name, column in typed_cols.items()
    }
    loaded = _load(rows, typed_cols, output or new_scratch_path(spark, "plays"), strict)
    result_cols = ["play_day", "user_id", "content_id", "duration", "revenue"]
    return loaded.select("line_no", "status", *result_cols)


def load_subscription_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the subscription CSV, quarantining malformed lines, missing ids and invalid measures.

    A truncated line is valid as long as it has all three ids. Missing measures default to 0, and
    fractional subscriber counts are truncated toward zero.

    Returns each line's ``line_no``, its ``status`` (ok, malformed, no_key or bad_measure) and, if
    it is ok, its seven fields. Valid lines are written with all their fields to
    ``<output>/outcome=accepted``, and invalid lines with their raw text to
    ``<output>/outcome=quarantined``.
    """
    layout = layouts.SUBSCRIPTIONS
    measures = ["new_subs", "active_subs", "cancellations"]
    rows = with_fields(
        filter_data_lines(read_export(spark, source, layout)), layout, clean_field
    )
    rows = rows.withColumns(
        {name: truncate_to_long(parse_measure(F.col(name))) for name in measures}
    )
    rows = compute_once(rows, status=_fact_status(layout, layout.ids, measures))
    typed_cols = typed_columns(layout, **{name: F.col(name) for name in measures})
    loaded = _load(
        rows, typed_cols, output or new_scratch_path(spark, "subscriptions"), strict
    )
    return loaded.select("line_no", "status", *layout.types)


def load_spooled_dimension(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    file_name: str = layouts.DEVICES.file_name,
    schema: str = layouts.DEVICES.schema,
    header: str = layouts.DEVICES.header,
) -> DataFrame:
    """Load a spooled dimension (devices by default) into a table with one row per id.

    ``schema`` lists the file's fields as DDL, with the id first, and ``header`` is the id column's
    header. Rows are deduplicated by id, keeping the last complete, well-formed line.

    Returns the table as written to ``output``.
    """
    layout = Layout("dimension", file_name, schema, header)
    records = scan_spool(read_export(spark, source, layout), layout)
    key, *attributes = layout.types
    dimension = get_latest_rows(
        records.select(key, *attributes, "line_no"), [key]
    ).drop("line_no")
    return write_table(dimension, output or new_scratch_path(spark, "dimension"))


def load_spooled_sources(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    schema: str = layouts.PLAY_SOURCES.schema,
) -> DataFrame:
    """Load the spooled play sources into a table with one row per source.

    The written table has every field. The returned DataFrame omits the UI-only fields.
    """
    layout = layouts.PLAY_SOURCES
    sources = load_spooled_dimension(
        spark,
        source,
        output=output,
        file_name=layout.file_name,
        schema=schema,
        header=layout.header,
    )
    return sources.drop("category", "playlist_owner", "page", "action")


def _fact_status(
    layout: Layout, keys: Sequence[str], measures: Sequence[str]
) -> Column:
    """Return a fact row's validation status. Keys must already be cleaned and measures parsed."""
    min_fields = max(layout.positions[key] for key in keys)
    max_fields = len(layout.types)
    is_malformed = has_unclosed_quote(F.col("line_text")) | ~F.size("fields").between(
        min_fields, max_fields
    )
    return (
        F.when(is_malformed, "malformed")
        .when(reduce(or_, (F.col(key) == "" for key in keys)), "no_key")
        .when(reduce(or_, map(F.isnull, measures)), "bad_measure")
        .otherwise(OK)
    )


def _pipe_status(has_valid_values: Column) -> Column:
    return (
        F.when(~F.col("is_complete"), "malformed")
        .when(has_valid_values, OK)
        .otherwise("bad_value")
    )


def _load(
    rows: DataFrame, typed_cols: Mapping[str, Column], output: str, strict: bool
) -> DataFrame:
    """Write the typed columns of valid lines and quarantine the raw text of invalid lines."""
    is_ok = F.col("status") == OK
    validated = (fail_on_bad_lines(rows) if strict else rows).select(
        "line_no",
        *(F.when(is_ok, column).alias(name) for name, column in typed_cols.items()),
        "status",
        F.when(~is_ok, F.col("line_text")).alias("line_text"),
    )
    return write_with_quarantine(validated, output)

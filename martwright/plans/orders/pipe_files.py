"""Reports built directly from the pipe-delimited customer and order files.

Parsing is lenient: fields are extracted even from truncated lines. Join keys are compared as exact
strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.fields import split_terminated
from martwright.functions.numbers import is_plain_decimal
from martwright.operators.cleaning import drop_malformed_rows, project_fields
from martwright.operators.dimensions import get_latest_value
from martwright.operators.skew import join_facts
from martwright.scratch import materialize
from martwright.session import fits_broadcast
from martwright.sources.layouts import CUSTOMERS, ORDERS
from martwright.sources.tables import Source, read_export


def join_customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """List each order's comment with the key and name of its customer.

    Orders contain only a customer key, so the name is added for readability. Duplicate customers
    resolve to the latest name; orders whose customer is missing or has no name are excluded.

    Returns one row per order line: ``custkey``, ``name`` and ``comment``. The CLI writes them as a
    report:

        custkey<TAB>name | comment
    """
    lines = read_export(spark, source, ORDERS, numbered=False)
    orders = _parse_keyed_fields(lines, custkey=2, comment=-1).select(
        "custkey", "comment"
    )
    names = _read_customer_names(spark, source)
    if not fits_broadcast(names):
        # Hot key detection needs an extra scan, so materialize to avoid parsing the text twice.
        orders = materialize(orders)
    return join_facts(orders, {"custkey": [names]}).select("custkey", "name", "comment")


def spend_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the order prices of each named customer, skipping non-numeric prices.

    Orders are aggregated before the customer join, so very large accounts do not cause skew.

    Returns ``custkey``, ``name`` and ``total`` for each customer who has a priced order.
    """
    lines = read_export(spark, source, ORDERS, numbered=False)
    totals = (
        _parse_keyed_fields(lines, custkey=2, price=4)
        .filter(is_plain_decimal(F.col("price")))
        .groupBy("custkey")
        .agg(F.sum(F.col("price").cast("double")).alias("total"))
    )
    return _read_customer_names(spark, source).join(totals, "custkey")


def _read_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Read each customer's last exported name, dropping the customer if it is empty."""
    customers = _parse_keyed_fields(
        read_export(spark, source, CUSTOMERS), custkey=1, name=2
    )
    return get_latest_value(customers, "custkey", "name").filter(F.col("name") != "")


def _parse_keyed_fields(lines: DataFrame, **positions: int) -> DataFrame:
    rows = project_fields(lines, split_terminated(F.col("line_text"), "|"), **positions)
    return drop_malformed_rows(rows, 2, "custkey")

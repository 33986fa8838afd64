"""Joins and named SQL reports over the typed customer, order and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import join_path, escape_glob, require_path_absent
from martwright.operators.joins import balanced_join, union_by_name, stack_tagged
from martwright.operators.skew import join_facts
from martwright.scratch import materialize, new_scratch_path
from martwright.sources.pipe_tables import (
    PIPE_LAYOUTS,
    check_pipe_lines,
    get_loadable_rows,
)
from martwright.sources.quarantine import OK, QUARANTINED
from martwright.sources.tables import (
    Source,
    read_export,
    read_table,
    table_path,
    write_tables,
)

# Salted join of orders to customers. Orders are salted for up to 1,000 hot keys, enough to cover
# every customer with over 0.1% of all orders, and those customer rows are replicated per salt.
_NAMED_ORDERS_CTE = """
    WITH counted AS (
        SELECT o_custkey AS busy_key, count(*) AS n_orders FROM orders GROUP BY o_custkey
    ), busy AS (
        SELECT busy_key, least(ceil(n_orders / 1000), 10000) AS n_pieces
        FROM counted WHERE n_orders > 5000 ORDER BY n_orders DESC, busy_key LIMIT 1000
    ), dealt AS (
        SELECT /*+ BROADCAST(busy) */ orders.*,
            pmod(xxhash64(o_orderkey, spark_partition_id()), coalesce(n_pieces, 1)) AS o_salt
        FROM orders LEFT JOIN busy ON o_custkey = busy_key WHERE o_custkey IS NOT NULL
    ), copied AS (
        SELECT /*+ BROADCAST(busy) */ customer.*,
            explode(sequence(0, coalesce(n_pieces, 1) - 1)) AS c_salt
        FROM customer LEFT JOIN busy ON c_custkey = busy_key
    ), named_orders AS (
        SELECT * FROM dealt JOIN copied ON o_custkey = c_custkey AND o_salt = c_salt
    )
"""
# Total spend per customer. Orders are aggregated before the join to avoid skew from hot keys.
_NAMED_SPEND_CTE = """
    WITH spend AS (SELECT o_custkey, sum(o_totalprice) AS total FROM orders GROUP BY o_custkey),
    named_spend AS (SELECT * FROM spend JOIN customer ON o_custkey = c_custkey)
"""

# Order warehouse queries over the customer and orders views.
WAREHOUSE_REPORTS = {
    "customer_orders": f"""{_NAMED_ORDERS_CTE}
        SELECT c_custkey AS custkey, c_name AS name, o_comment AS comment FROM named_orders
        """,
    "customer_spend": f"""{_NAMED_SPEND_CTE}
        SELECT c_custkey AS custkey, c_name AS name, total FROM named_spend
        """,
}

# Maps each general report to the tables to register as views and the query to run.
REPORTS = {
    "customer_orders": (
        ("customer", "orders"),
        f"""{_NAMED_ORDERS_CTE}
        SELECT CAST(c_custkey AS STRING) AS customer_id, c_name AS name, o_orderpriority AS detail
        FROM named_orders
        """,
    ),
    "customer_spend": (
        ("customer", "orders"),
        f"""{_NAMED_SPEND_CTE}
        SELECT CAST(c_custkey AS STRING) AS customer_id, c_name AS name, total FROM named_spend
        """,
    ),
    "distinct_customers": (
        ("retail_rows",),
        """
        SELECT DISTINCT customer_id, customer_name AS name
        FROM retail_rows WHERE customer_id IS NOT NULL
        """,
    ),
}


def sales_star_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join every order line to its customer and product.

    Gives analysts one denormalized table; lines with no matching order, customer or product are
    excluded. Customers are joined to orders first, so the much larger line item table is shuffled
    only twice.

    Returns ``order_id``, the id and name of customer and product, ``quantity`` and ``amount``.
    """
    line_items = read_table(spark, source, "lineitem").selectExpr(
        "l_orderkey AS order_id",
        "l_partkey AS product_id",
        "l_quantity AS quantity",
        "l_extendedprice AS amount",
    )
    orders = read_table(spark, source, "orders").selectExpr(
        "o_orderkey AS order_id", "o_custkey AS customer_id"
    )
    customers = read_table(spark, source, "customer").selectExpr(
        "c_custkey AS customer_id", "c_name AS customer_name"
    )
    products = read_table(spark, source, "part").selectExpr(
        "p_partkey AS product_id", "p_name AS product_name"
    )
    customer_orders = balanced_join(orders, customers, "customer_id")
    return join_facts(
        line_items, {"product_id": [products], "order_id": [customer_orders]}
    ).select(*customer_orders.columns, *products.columns, "quantity", "amount")


def run_sql_report(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Register a named report's tables as temporary views, and run its query."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    tables, query = REPORTS[name]
    for table in tables:
        read_table(spark, source, table).createOrReplaceTempView(table)
    return spark.sql(query)


def sql_reports(
    spark: SparkSession, source: Source, *, report: str | None = None
) -> DataFrame:
    """Run one SQL report by name, or union all three, tagged by the ``report`` column.

    The reports are customer_orders, customer_spend and distinct_customers. Their tables stay
    registered as views for ad hoc queries. Customers and orders can also be read from the two
    pipe-delimited files; use ``order_warehouse_sql`` to inspect their rejected lines.

    Returns ``report``, ``customer_id`` and ``name``, with an order's priority as ``detail`` or a
    customer's spend as ``total`` where the report has one.
    """
    names = [report] if report else REPORTS
    return stack_tagged(
        {name: run_sql_report(spark, source, name) for name in names}, "report"
    )


def order_warehouse_sql(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Load the two pipe-delimited files into typed tables, and run the SQL join and spend reports.

    ``<output>`` becomes a warehouse directory for ``sql_reports``, and its ``customer`` and
    ``orders`` tables stay registered as views. Keys are compared as numbers, and customers are
    deduplicated to their last valid line. Invalid lines go to ``<output>/quarantined``, with the
    reason in ``status``.

    Returns the requested ``report``, or both: customer_orders, with ``custkey``, ``name`` and each
    order's ``comment``, and customer_spend, with each customer's ``total``.
    """
    if report and report not in WAREHOUSE_REPORTS:
        raise ValueError(
            f"unknown report {report!r}; choose from {', '.join(WAREHOUSE_REPORTS)}"
        )
    output = output or new_scratch_path(spark, "order-warehouse")
    require_path_absent(spark, output)
    is_invalid = F.col("status") != OK
    tables, rejected = {}, []
    for name, layout in PIPE_LAYOUTS.items():
        lines = read_export(spark, source, layout, numbered=name == "customer")
        parsed = check_pipe_lines(lines, name)
        parsed = materialize(
            parsed.withColumn("line_text", F.when(is_invalid, F.col("line_text")))
        )
        tables[table_path(output, name)] = get_loadable_rows(parsed, name)
        rejected.append(
            parsed.filter(is_invalid).select("file_name", "line_text", "status")
        )
    write_tables(tables | {join_path(output, QUARANTINED): union_by_name(*rejected)})
    for name in PIPE_LAYOUTS:
        spark.read.parquet(
            escape_glob(table_path(output, name))
        ).createOrReplaceTempView(name)
    names = [report] if report else WAREHOUSE_REPORTS
    return stack_tagged(
        {name: spark.sql(WAREHOUSE_REPORTS[name]) for name in names}, "report"
    )

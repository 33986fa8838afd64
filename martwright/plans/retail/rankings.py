"""Global sorts and top-k rankings of retail orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import join_path
from martwright.functions.dates import parse_us_day
from martwright.operators.cleaning import drop_nulls
from martwright.operators.ranking import key_order, top_k, with_row_number
from martwright.scratch import new_scratch_path
from martwright.sources.reports import sink_listing
from martwright.sources.tables import Source, read_table


def sort_by_key_desc(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    key: str = "order_id",
    descending: bool = True,
) -> DataFrame:
    """Sort all retail rows by a key column, descending by default, and assign row numbers.

    Strings sort in byte order, nulls sort last, and ``row_id`` breaks ties. If ``output`` is set,
    the full rows are written there as CSV files, globally sorted when read in file name order.

    Returns each row's 1-based ``position``, sort key and ``row_id``.
    """
    retail_df = read_table(spark, source, "retail_rows")
    result_cols = list(dict.fromkeys([key, "row_id"]))
    sort_order = [*key_order([key], descending), F.asc_nulls_last("row_id")]
    sorted_df = with_row_number(
        retail_df if output else retail_df.select(*result_cols), sort_order
    )
    if output:
        sink_listing(sorted_df.drop("position"), output)
    return sorted_df.select("position", *result_cols)


def sort_by_key_asc(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    key: str = "order_id",
) -> DataFrame:
    """Sort all retail rows by a key column in ascending order and assign row numbers.

    Equivalent to ``sort_by_key_desc`` with ``descending=False``.
    """
    return sort_by_key_desc(spark, source, output=output, key=key, descending=False)


def orders_by_ship_date(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Rank orders by ship date in both ascending and descending order.

    Dates are parsed first because month/day/year strings do not sort chronologically. An order with
    two ship dates appears twice, and unparsable dates sort last in both directions. The sorted
    results are written to ``<output>/ascending`` and ``<output>/descending``.

    Returns ``order_id``, ``ship_day``, ``position_asc`` and ``position_desc``.
    """
    output = output or new_scratch_path(spark, "shipments")
    shipments_df = (
        drop_nulls(read_table(spark, source, "retail_rows"), "order_id")
        .select("order_id", parse_us_day(F.col("ship_date")).alias("ship_day"))
        .distinct()
    )
    for direction, position_col in (
        ("ascending", "position_asc"),
        ("descending", "position_desc"),
    ):
        sort_order = [
            *key_order(["ship_day"], descending=direction == "descending"),
            F.asc("order_id"),
        ]
        shipments_df = with_row_number(shipments_df, sort_order, position_col)
        sink_listing(
            shipments_df.select(position_col, "ship_day", "order_id"),
            join_path(output, direction),
        )
    return shipments_df


def customers_by_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by total profit, using each customer's most frequent name.

    Unlike a top-k ranking, this includes the least profitable customers. Null profit totals sort
    last, and ties are broken by ascending ``customer_id``.

    Returns ``position``, ``customer_id``, ``customer_name`` and ``profit``.
    """
    name_totals_df = (
        drop_nulls(read_table(spark, source, "retail_rows"), "customer_id")
        .groupBy("customer_id", "customer_name")
        .agg(F.count("*").alias("n_rows"), F.sum("profit").alias("profit"))
    )
    name_priority = F.struct(
        F.col("customer_name").isNull(), -F.col("n_rows"), "customer_name"
    )
    customers_df = name_totals_df.groupBy("customer_id").agg(
        F.min(name_priority)["customer_name"].alias("customer_name"),
        F.sum("profit").alias("profit"),
    )
    return with_row_number(
        customers_df, [F.desc_nulls_last("profit"), "customer_id"]
    ).select("position", "customer_id", "customer_name", F.col("profit").cast("double"))


def topk_rows_by_profit(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Rank the k most profitable order lines.

    Useful for finding high-value deals or data entry errors. Ties are broken by ascending
    ``row_id``, and ``k`` is clamped to a minimum of 1.

    Returns ``rank``, ``row_id``, ``order_id``, ``product_id`` and ``profit``.
    """
    id_cols = ["row_id", "order_id", "product_id"]
    retail_df = drop_nulls(read_table(spark, source, "retail_rows"), "profit")
    top_df = top_k(
        retail_df.select(*id_cols, "profit"), [F.desc("profit"), *key_order(id_cols)], k
    )
    return top_df.withColumn("profit", F.col("profit").cast("double"))


def topk_customers_by_profit(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Rank the k customers with the highest total profit.

    Identifies key accounts without a global sort. Ties are broken by ascending ``customer_id``, and
    ``k`` is clamped to a minimum of 1.

    Returns ``rank``, ``customer_id`` and ``profit``.
    """
    retail_df = drop_nulls(
        read_table(spark, source, "retail_rows"), "customer_id", "profit"
    )
    totals_df = retail_df.groupBy("customer_id").agg(F.sum("profit").alias("profit"))
    top_df = top_k(totals_df, [F.desc("profit"), "customer_id"], k)
    return top_df.withColumn("profit", F.col("profit").cast("double"))

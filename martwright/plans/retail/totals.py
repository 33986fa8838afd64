"""Aggregations over retail order lines.

Monetary amounts are summed as decimals so totals do not depend on row order, then cast to double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_number, month_start, parse_us_day
from martwright.functions.numbers import safe_divide
from martwright.operators.cleaning import compute_once, drop_nulls
from martwright.sources.tables import Source, read_table


def profit_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Sum profit by customer, treating null customer ids as a separate group.

    Losses are included, so unprofitable customers have negative totals.

    Returns ``customer_id`` and ``profit``, which is null if all of the customer's values are null.
    CLI report format:

        customer_id<TAB>profit
    """
    return _sum_by_keys(
        read_table(spark, source, "retail_rows"), "profit", "customer_id"
    )


def sales_by_date_state(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales by order date and state, grouping on the stored strings.

    This is the daily regional sales report. All rows are kept, including those with a null date or
    state, so the report reconciles with the source total.

    Returns ``order_date``, ``state`` and ``sales``, net of returns. CLI report format:

        order_date - state<TAB>sales
    """
    return _sum_by_keys(
        read_table(spark, source, "retail_rows"), "sales", "order_date", "state"
    )


def sales_by_date_category(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales by order date and product category, grouping on the stored strings.

    This is the daily category sales report. It has the same grand total as
    ``sales_by_date_state``.

    Returns ``order_date``, ``category`` and ``sales``, net of returns. CLI report format:

        order_date - category<TAB>sales
    """
    return _sum_by_keys(
        read_table(spark, source, "retail_rows"), "sales", "order_date", "category"
    )


def order_basket_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distinct product count and total quantity for each order.

    Together these distinguish bulk purchases from mixed baskets. A product on multiple lines of an
    order is counted once, but its quantities are summed.

    Returns ``order_id``, ``distinct_products`` and ``total_quantity``. CLI report format:

        order_id<TAB>Produits Uniques: 2, Total Exemplaires: 5.0
    """
    return (
        read_table(spark, source, "retail_rows")
        .groupBy("order_id")
        .agg(
            F.count_distinct("product_id").alias("distinct_products"),
            F.sum("quantity").cast("double").alias("total_quantity"),
        )
    )


def distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate customers by id and name.

    The retail file repeats customer details on every order line. Keeping one row per spelling
    recovers the customer list and exposes inconsistent names.

    Returns ``customer_id``, which is never null, and ``customer_name``.
    """
    retail_df = drop_nulls(read_table(spark, source, "retail_rows"), "customer_id")
    return retail_df.select("customer_id", "customer_name").distinct()


def category_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly sales, year-to-date sales and year-over-year growth by state and category.

    Sales are seasonal, so the baseline is the same month of the prior year rather than the previous
    month. Growth is null unless the baseline sales are positive.

    Returns one row per ``state``, ``category`` and ``month``: ``sales``, ``sales_ytd`` and
    ``growth``, where 0.1 means a 10% increase.
    """
    retail_df = drop_nulls(
        read_table(spark, source, "retail_rows"), "state", "category", "sales"
    )
    with_month_df = compute_once(
        retail_df, month=month_start(parse_us_day(F.col("order_date")))
    )
    monthly_df = (
        drop_nulls(with_month_df, "month")
        .groupBy("state", "category", "month")
        .agg(F.sum("sales").alias("total"))
    )
    month_window = Window.partitionBy("state", "category").orderBy(
        month_number("month")
    )
    ytd_window = Window.partitionBy("state", "category", F.year("month")).orderBy(
        "month"
    )
    yoy_df = monthly_df.withColumn(
        "year_before", F.sum("total").over(month_window.rangeBetween(-12, -12))
    )
    growth = F.when(
        F.col("year_before") > 0, safe_divide(F.col("total"), F.col("year_before")) - 1
    )
    return yoy_df.select(
        "state",
        "category",
        "month",
        F.col("total").cast("double").alias("sales"),
        F.sum("total").over(ytd_window).cast("double").alias("sales_ytd"),
        growth.alias("growth"),
    )


def _sum_by_keys(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(measure).cast("double").alias(measure))

"""Market-basket analysis of retail orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.baskets import frequent_pairs, item_support
from martwright.operators.cleaning import drop_nulls
from martwright.operators.joins import join_star
from martwright.scratch import materialize
from martwright.sources.tables import Source, read_table


def products_bought_together(
    spark: SparkSession, source: Source, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, and compute their lift.

    These pairs are candidates for bundles and cross-selling. ``lift`` is 1 for products bought
    independently of each other. Orders of every size are included.

    Returns ``product_a`` and ``product_b`` in byte order, their co-occurrence count ``n_orders``,
    and ``lift``.
    """
    rows = drop_nulls(
        read_table(spark, source, "retail_rows"), "order_id", "product_id"
    )
    baskets = materialize(
        rows.select("order_id", "product_id").distinct().toDF("basket", "item")
    )
    n_baskets = baskets.select("basket").distinct().count()
    support = item_support(baskets)
    pairs = join_star(
        frequent_pairs(baskets, min_orders),
        [
            (support.toDF("item_a", "n_a"), "item_a"),
            (support.toDF("item_b", "n_b"), "item_b"),
        ],
    )
    lift = (
        F.col("support")
        * float(n_baskets)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("support").alias("n_orders"),
        lift.alias("lift"),
    )

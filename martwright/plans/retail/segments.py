"""Recency, frequency and monetary value (RFM) scoring for retail customers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_us_day
from martwright.functions.numbers import sum_or_zero
from martwright.operators.cleaning import compute_once, drop_nulls
from martwright.operators.ranking import with_running_total
from martwright.scratch import materialize
from martwright.sources.tables import Source, read_table

_RFM_MEASURES = ("recency", "frequency", "monetary")


def customer_rfm_scores(
    spark: SparkSession, source: Source, *, grades: int = 5
) -> DataFrame:
    """Compute recency, frequency and monetary scores for each customer.

    The scores identify campaign segments, such as lapsed high-value customers. Each measure is
    split into ``grades`` quantile buckets, with 1 the lowest; equal values get the same score.
    Rows with a null customer id or a missing or unparsable order date are dropped.

    Returns one row per ``customer_id``: ``last_order``, ``n_orders`` and ``sales``, and their
    scores ``recency``, ``frequency`` and ``monetary``.
    """
    if not 1 <= grades <= 100:
        raise ValueError("grades must lie between 1 and 100")
    retail_df = drop_nulls(read_table(spark, source, "retail_rows"), "customer_id")
    valid_df = drop_nulls(
        compute_once(retail_df, day=parse_us_day(F.col("order_date"))), "day"
    )
    customers_df = materialize(
        valid_df.groupBy("customer_id").agg(
            F.max("day").alias("last_order"),
            F.count_distinct("order_id").alias("n_orders"),
            sum_or_zero("sales").cast("double").alias("sales"),
        )
    )
    measures = [F.unix_date("last_order"), F.col("n_orders"), F.col("sales")]
    bounds_by_measure = _grade_upper_bounds(customers_df, measures, grades)
    return customers_df.withColumns(
        {
            name: sum(((measure > bound).cast("int") for bound in bounds), F.lit(1))
            for name, measure, bounds in zip(_RFM_MEASURES, measures, bounds_by_measure)
        }
    )


def _grade_upper_bounds(
    customers_df: DataFrame, measures: list[Column], grades: int
) -> list[list[float]]:
    """Return each measure's quantile bucket upper bounds, excluding the top bucket.

    Counting customers per value collapses ties to one row, and all measures share a single sort.
    """
    n_customers = customers_df.count()
    boundary_ranks = [
        math.ceil(n_customers * grade / grades) for grade in range(1, grades)
    ]
    values_df = customers_df.select(
        F.posexplode(F.array(*measures)).alias("measure", "value")
    )
    counts_df = values_df.groupBy("measure", "value").agg(F.count("*").alias("n"))
    cumulative_df = with_running_total(counts_df, ["measure", "value"], "n", "last")
    max_rank = F.col("last") - F.col("measure").cast("bigint") * n_customers
    matching_ranks = F.filter(
        F.lit(boundary_ranks).cast("array<bigint>"),
        lambda rank: (max_rank - F.col("n") < rank) & (rank <= max_rank),
    )
    boundary_rows = cumulative_df.select(
        "measure", "value", F.explode(matching_ranks)
    ).collect()
    return [
        [row.value for row in boundary_rows if row.measure == i]
        for i in range(len(measures))
    ]

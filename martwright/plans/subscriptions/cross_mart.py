"""Jobs that combine the listening and subscription marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.numbers import sum_or_zero
from martwright.operators.cleaning import UNKNOWN, drop_nulls
from martwright.operators.dimensions import get_latest_attribute
from martwright.operators.joins import join_star, stack_tagged
from martwright.plans.listening.lookups import read_age_bands, dated_plays
from martwright.plans.subscriptions.lookups import billing_day, dimensions
from martwright.sources.tables import Source, read_table

# Maps each dimension table to its (fact table, join key, reporting attribute).
MART_LINKS = {
    "user_static_dim": ("play_facts", "user_id", "country"),
    "user_dynamic_dim": ("play_facts", "user_id", "age_band"),
    "content_dim": ("play_facts", "content_id", "genre"),
    "offer_dim": ("subscription_facts", "offer_id", "offer_type"),
    "region_dim": ("subscription_facts", "region_id", "continent"),
    "segment_dim": ("subscription_facts", "segment_id", "age_band"),
}


def listening_vs_churn_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Compare plays, listeners and cancellations by month and age band.

    Shows whether age bands with less listening activity also churn more. The marts are aggregated
    separately and then unioned to avoid join fan-out.

    Returns ``month``, ``age_band``, ``n_plays``, ``n_listeners`` and ``cancellations``, with 0
    where a mart has no data.
    """
    listening_df = (
        dated_plays(read_table(spark, source, "play_facts"))
        .groupBy("user_id", month_start("play_day").alias("month"))
        .agg(F.count("*").alias("n_plays"))
        .join(read_age_bands(spark, source), "user_id")
    )
    segment_totals_df = (
        drop_nulls(read_table(spark, source, "subscription_facts"), "day_no")
        .groupBy("segment_id", month_start(billing_day()).alias("month"))
        .agg(F.sum("cancellations").alias("cancellations"))
    )
    churn_df = join_star(segment_totals_df, dimensions(spark, source, "age_band"))
    return (
        listening_df.unionByName(churn_df, allowMissingColumns=True)
        .groupBy("month", "age_band")
        .agg(
            sum_or_zero("n_plays").alias("n_plays"),
            F.count("user_id").alias("n_listeners"),
            sum_or_zero("cancellations").alias("cancellations"),
        )
    )


def mart_join_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count fact rows and distinct join keys by join outcome for each dimension.

    Reports use inner joins, so a stale dimension silently drops facts from their totals. The
    outcome is "null_key", "no_match" (no attribute found for the key), "unknown" or "matched".

    Returns ``dimension``, ``outcome``, ``n_rows`` and ``n_keys`` (distinct non-null keys).
    """
    outcome_dfs = {}
    for dim_table, (fact_table, join_key, attribute) in MART_LINKS.items():
        key_counts_df = read_table(spark, source, fact_table).groupBy(join_key).count()
        dim_df = get_latest_attribute(
            read_table(spark, source, dim_table), join_key, attribute
        )
        outcome = (
            F.when(F.col(join_key).isNull(), "null_key")
            .when(F.col(attribute).isNull(), "no_match")
            .when(F.col(attribute) == UNKNOWN, "unknown")
            .otherwise("matched")
        )
        outcome_dfs[dim_table] = key_counts_df.join(dim_df, join_key, "left").select(
            outcome.alias("outcome"), "count"
        )
    return (
        stack_tagged(outcome_dfs, "dimension")
        .groupBy("dimension", "outcome")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_if(F.col("outcome") != "null_key").alias("n_keys"),
        )
    )

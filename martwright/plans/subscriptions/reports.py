"""Star-schema subscription reports. Facts are pre-aggregated by key before dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.fields import clean_field, split_fields
from martwright.functions.numbers import safe_divide, sum_or_zero, truncate_to_long
from martwright.operators.cleaning import (
    compute_once,
    drop_header_rows,
    drop_malformed_rows,
    drop_nulls,
    drop_unparsable_measure,
    project_fields,
)
from martwright.operators.dimensions import (
    get_known_attribute,
    get_latest_attribute,
    get_latest_value,
)
from martwright.operators.joins import join_star
from martwright.plans.subscriptions.lookups import billing_day, dimensions
from martwright.sources.layouts import OFFERS, REGIONS, SUBSCRIPTIONS, Layout
from martwright.sources.tables import Source, read_export, read_table


def churn_by_offer_continent(spark: SparkSession, source: Source) -> DataFrame:
    """Sum cancellations by offer type and continent directly from the CSV exports.

    Reports churn without waiting for a table load. Blank or missing cancellation counts are treated
    as 0, and fractions are truncated toward zero. Rows with any other non-numeric count, or with an
    unknown offer or region, are dropped.

    Returns ``offer_type``, ``continent`` and ``cancellations``. CLI report format:

        offer_type - continent<TAB>cancellations
    """
    join_keys = ["offer_id", "region_id"]
    lines_df = read_export(spark, source, SUBSCRIPTIONS, numbered=False)
    facts_df = _parse_raw_fields(lines_df, SUBSCRIPTIONS, *join_keys, "cancellations")
    raw_totals_df = (
        drop_unparsable_measure(facts_df, "cancellations", "cancellations")
        .groupBy(*join_keys)
        .agg(F.sum(truncate_to_long(F.col("cancellations"))).alias("cancellations"))
    )
    lookups = [
        _read_dimension_members(spark, source, OFFERS, "offer_type"),
        _read_dimension_members(spark, source, REGIONS, "continent"),
    ]
    # Header rows and empty keys match no dimension member, so the inner joins drop them.
    totals_df = compute_once(
        raw_totals_df, **{name: clean_field(F.col(name)) for name in join_keys}
    )
    return (
        join_star(totals_df, lookups)
        .groupBy("offer_type", "continent")
        .agg(sum_or_zero("cancellations").alias("cancellations"))
    )


def subscriptions_by_age_band(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscription fact rows by age band, including the unknown band.

    Counts records, not subscribers, giving the sample size behind each band's metrics. Segments
    with the same label are grouped together.

    Returns ``age_band`` and ``n_rows``. CLI report format:

        age_band<TAB>n_rows
    """
    counts_df = (
        read_table(spark, source, "subscription_facts").groupBy("segment_id").count()
    )
    age_bands_df = get_latest_attribute(
        read_table(spark, source, "segment_dim"), "segment_id", "age_band"
    )
    joined_df = counts_df.join(age_bands_df, "segment_id")
    return joined_df.groupBy("age_band").agg(F.sum("count").alias("n_rows"))


def monthly_churn_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly cancellations, net additions and churn rate by offer type.

    The rate is cancellations per active subscriber, which makes large and small offers comparable.
    Null measures are treated as 0.

    Returns one row per ``offer_type`` and ``month``: ``cancellations``, ``net_adds``, the running
    total ``net_adds_to_date`` and ``churn_rate``.
    """
    agg_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("new_subs", "active_subs", "cancellations")
    ]
    facts_df = drop_nulls(read_table(spark, source, "subscription_facts"), "day_no")
    monthly_df = facts_df.groupBy(
        "offer_id", month_start(billing_day()).alias("month")
    ).agg(*agg_exprs)
    joined_df = join_star(monthly_df, dimensions(spark, source, "offer_type"))
    net_adds = F.col("new_subs") - F.col("cancellations")
    cumulative_window = Window.partitionBy("offer_type").orderBy("month")
    return (
        joined_df.groupBy("offer_type", "month")
        .agg(*agg_exprs)
        .select(
            "offer_type",
            "month",
            "cancellations",
            net_adds.alias("net_adds"),
            F.sum(net_adds).over(cumulative_window).alias("net_adds_to_date"),
            safe_divide(F.col("cancellations"), F.col("active_subs")).alias(
                "churn_rate"
            ),
        )
    )


def recurring_revenue_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute new and churned monthly recurring revenue (MRR) by offer and month.

    Subscriber counts weight free and paid plans equally; MRR shows the revenue impact of churn.
    Each offer uses its latest exported monthly price, and offers without a price are excluded.

    Returns one row per ``offer_id`` and ``month``: ``won``, ``lost``, their difference ``net``,
    and its running total per offer, ``net_to_date``.
    """
    facts_df = drop_nulls(read_table(spark, source, "subscription_facts"), "day_no")
    monthly_df = facts_df.groupBy(
        "offer_id", month_start(billing_day()).alias("month")
    ).agg(*(sum_or_zero(name).alias(name) for name in ("new_subs", "cancellations")))
    prices_df = get_latest_value(
        read_table(spark, source, "offer_dim"), "offer_id", "monthly_price"
    )
    new_mrr, churned_mrr = (
        F.col(name) * F.col("monthly_price") for name in ("new_subs", "cancellations")
    )
    net_to_date = F.sum(new_mrr - churned_mrr).over(
        Window.partitionBy("offer_id").orderBy("month")
    )
    amounts = {
        "won": new_mrr,
        "lost": churned_mrr,
        "net": new_mrr - churned_mrr,
        "net_to_date": net_to_date,
    }
    amount_cols = (
        amount.cast("double").alias(name) for name, amount in amounts.items()
    )
    return monthly_df.join(prices_df, "offer_id").select(
        "offer_id", "month", *amount_cols
    )


def subscription_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of sign-ups and cancellations over offer type, continent and age band.

    Dashboards can query any slice without rescanning the fact table. A null attribute marks a
    subtotal across all of its values.

    Returns the three attributes, ``n_rows``, ``new_subs`` and ``cancellations``.
    """
    attributes = ["offer_type", "continent", "age_band"]
    agg_exprs = [
        sum_or_zero(name).alias(name) for name in ("new_subs", "cancellations")
    ]
    totals_df = (
        read_table(spark, source, "subscription_facts")
        .groupBy("offer_id", "region_id", "segment_id")
        .agg(F.count("*").alias("n_rows"), *agg_exprs)
    )
    joined_df = join_star(totals_df, dimensions(spark, source, *attributes))
    return joined_df.cube(*attributes).agg(F.sum("n_rows").alias("n_rows"), *agg_exprs)


def _parse_raw_fields(
    lines_df: DataFrame, layout: Layout, *field_names: str
) -> DataFrame:
    """Split CSV lines on every comma and select the named fields; missing fields are null."""
    positions = {name: layout.positions[name] for name in field_names}
    return project_fields(lines_df, split_fields(F.col("line_text"), ","), **positions)


def _read_dimension_members(
    spark: SparkSession, source: Source, layout: Layout, attribute: str
) -> tuple[DataFrame, str]:
    """Read a dimension's CSV export and return its known members and join key."""
    [join_key] = layout.ids
    dim_df = _parse_raw_fields(
        read_export(spark, source, layout), layout, join_key, attribute
    )
    dim_df = dim_df.withColumn(join_key, clean_field(F.col(join_key)))
    dim_df = drop_header_rows(dim_df, join_key, OFFERS.header, REGIONS.header)
    dim_df = drop_malformed_rows(dim_df, layout.positions[attribute], join_key)
    return get_known_attribute(dim_df, join_key, attribute), join_key

"""Build a star schema from the denormalized retail file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import join_path
from martwright.functions.dates import parse_us_day
from martwright.operators.cleaning import drop_nulls
from martwright.operators.ranking import with_row_number
from martwright.operators.skew import join_facts
from martwright.scratch import new_scratch_path
from martwright.sources.delimited import RETAIL_MEASURES
from martwright.sources.tables import Source, read_table, write_table

UNKNOWN_KEY = 0
DIMENSION_ATTRIBUTES = {
    "customer": ("customer_name", "segment"),
    "product": ("product_name", "category", "sub_category"),
}


def build_retail_star(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``customer_dim``, ``product_dim`` and ``sales_fact``, linked by surrogate keys.

    The star schema deduplicates the flat file's attributes and joins on compact integer keys. Keys
    are assigned from 1 in natural key order, so they are deterministic for a given input. Null ids
    map to the unknown member (key 0), so every fact matches exactly one row in each dimension.

    Returns the written facts, with their ids, ``sales``, ``customer_key`` and ``product_key``.
    """
    output = output or new_scratch_path(spark, "retail-star")
    retail_df = read_table(spark, source, "retail_rows")
    id_cols = ["row_id", "order_id", "customer_id", "product_id"]
    date_cols = [
        parse_us_day(F.col(name)).alias(name) for name in ("order_date", "ship_date")
    ]
    key_lookups = {}
    for dim_name, attributes in DIMENSION_ATTRIBUTES.items():
        natural_key = f"{dim_name}_id"
        surrogate_key = f"{dim_name}_key"
        members_df = _build_dimension(retail_df, natural_key, surrogate_key, attributes)
        dim_df = write_table(members_df, join_path(output, f"{dim_name}_dim"))
        key_lookups[natural_key] = [dim_df.select(natural_key, surrogate_key)]
    key_cols = [f"{dim_name}_key" for dim_name in DIMENSION_ATTRIBUTES]
    joined_df = join_facts(retail_df, key_lookups, keep_unmatched=True).fillna(
        UNKNOWN_KEY, key_cols
    )
    facts_df = joined_df.select(*id_cols, *key_cols, *date_cols, *RETAIL_MEASURES)
    written_df = write_table(facts_df, join_path(output, "sales_fact"))
    return written_df.select(*id_cols, F.col("sales").cast("double"), *key_cols)


def _build_dimension(
    df: DataFrame, natural_key: str, surrogate_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build one row per natural key with its latest non-null attributes, plus an unknown member."""
    latest_values = [
        F.max(F.when(F.col(name).isNotNull(), F.struct("row_id", name)))[name].alias(
            name
        )
        for name in attributes
    ]
    members_df = drop_nulls(df, natural_key).groupBy(natural_key).agg(*latest_values)
    unknown_df = df.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(surrogate_key)
    return unknown_df.unionByName(
        with_row_number(members_df, [natural_key], surrogate_key),
        allowMissingColumns=True,
    )

"""Star-schema reports on plays.

Reports with a single join key pre-aggregate plays by that key before joining the dimension. This
shrinks the shuffle and removes skew from shared accounts and hit tracks. Reports that need both
listener and item would gain little from pre-aggregation, so they join the plays directly and salt
the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import PathLike
from martwright.functions.dates import month_start
from martwright.functions.fields import split_and_clean
from martwright.functions.numbers import safe_divide, sum_or_zero
from martwright.operators.cleaning import (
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
from martwright.operators.joins import balanced_join, join_star
from martwright.operators.ranking import top_k_per_group
from martwright.operators.skew import join_facts
from martwright.operators.temporal import join_as_of
from martwright.plans.listening.lookups import (
    read_age_bands,
    read_countries,
    dated_plays,
    read_genres,
    read_listener_dimensions,
    read_play_dimensions,
)
from martwright.plans.listening.profiles import plan_versions
from martwright.scratch import checkpoint
from martwright.sources.layouts import DEVICES, LOCATIONS, PLAY_SOURCES, Layout
from martwright.sources.lines import MART_HEADER_START, PROMPT
from martwright.sources.reports import ReportFormat, sink_kv
from martwright.sources.tables import Source, read_export, read_table

CONTENT_TOTALS_FORMAT = ReportFormat(("content_id",), ("genre", "n_streams"), "%s,%s")


def revenue_by_profile(plays: DataFrame, user_dimensions: list[DataFrame]) -> DataFrame:
    """Aggregate ``n_plays`` and ``revenue`` by country and age band; additive across batches."""
    per_user = (
        drop_unparsable_measure(plays, "revenue_usd", "revenue")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_plays"), F.sum("revenue").alias("revenue"))
    )
    # All sides are already partitioned by user, so these joins need no extra shuffle.
    for dimension in user_dimensions:
        per_user = per_user.join(dimension, "user_id")
    return per_user.groupBy("country", "age_band").agg(
        F.sum("n_plays").alias("n_plays"), F.sum("revenue").alias("revenue")
    )


def avg_revenue_by_country_age(spark: SparkSession, source: Source) -> DataFrame:
    """Average the revenue per play by the listener's country and age band.

    Shows which markets and age bands earn the most per play. Blank revenue counts as 0. Plays with
    unparsable revenue or an unknown listener are excluded.

    Returns ``country``, ``age_band`` and ``avg_revenue``. The CLI writes them as a report:

        country - age_band<TAB>avg_revenue
    """
    plays = read_table(spark, source, "play_facts")
    return revenue_by_profile(plays, read_listener_dimensions(spark, source)).select(
        "country",
        "age_band",
        safe_divide(F.col("revenue"), F.col("n_plays")).alias("avg_revenue"),
    )


def avg_duration_by_country_age_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Average the play duration in seconds by listener country, age band and genre.

    Shows each audience's engagement with each genre. An empty duration counts as 0, while a null
    one indicates a truncated row, which is excluded.

    Returns ``country``, ``age_band``, ``genre`` and ``avg_duration``. The CLI writes them as a
    report:

        country - age_band - genre<TAB>avg_duration
    """
    plays = drop_nulls(read_table(spark, source, "play_facts"), "duration_sec")
    # Parse after the join so that its hot key detection does not also pay for parsing.
    enriched_plays = join_facts(plays, read_play_dimensions(spark, source))
    return (
        drop_unparsable_measure(enriched_plays, "duration_sec", "duration")
        .groupBy("country", "age_band", "genre")
        .agg(F.avg("duration").alias("avg_duration"))
    )


def streams_by_content(
    spark: SparkSession, source: Source, *, measure: str = "nb_stream"
) -> DataFrame:
    """Sum the streams of each played content item and add its genre, even if marked unknown.

    Shows popularity across the catalog; items with no genre at all are excluded.
    ``measure="nb_valid"`` sums only the streams that count as listened.

    Returns ``content_id``, ``genre`` and ``n_streams``. The CLI writes them as a report:

        content_id<TAB>genre,n_streams
    """
    plays = read_table(spark, source, "play_facts")
    totals = plays.groupBy("content_id").agg(sum_or_zero(measure).alias("n_streams"))
    catalog = get_latest_attribute(
        read_table(spark, source, "content_dim"), "content_id", "genre"
    )
    return catalog.join(totals, "content_id")


def streams_by_genre(
    spark: SparkSession,
    source: Source,
    *,
    side_output: PathLike | None = None,
    measure: str = "nb_stream",
) -> DataFrame:
    """Roll up the per-content stream totals by genre.

    Shows which genres drive usage. With ``side_output`` the per-content totals are first written
    there as a separate report. If that write fails, no genre totals are produced.

    Returns ``genre`` and ``n_streams``. The CLI writes them as a report:

        genre<TAB>n_streams
    """
    per_content = streams_by_content(spark, source, measure=measure)
    if side_output:
        per_content = checkpoint(per_content)
        sink_kv(per_content, CONTENT_TOTALS_FORMAT, side_output)
    return per_content.groupBy("genre").agg(F.sum("n_streams").alias("n_streams"))


def listening_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count plays and distinct listeners by country, age band and genre, with all subtotals.

    Distinct counts are not additive, so every rollup level is precomputed for dashboards. ``depth``
    is the number of attributes that a row is grouped by. A listener may play many genres but has
    one country and one age band, so listener counts can be summed above the genre level.

    Returns ``depth``, ``country``, ``age_band`` and ``genre`` (null beyond the depth), ``n_plays``
    and the exact ``n_listeners``.
    """
    per_user = (
        join_facts(
            read_table(spark, source, "play_facts"),
            {"content_id": [read_genres(spark, source)]},
        )
        .groupBy("user_id", "genre")
        .count()
        .groupingSets([["user_id", "genre"], ["user_id"]], "user_id", "genre")
        .agg(F.sum("count").alias("n_plays"))
    )
    attributes = ["country", "age_band", "genre"]
    profiles = read_countries(spark, source).join(
        read_age_bands(spark, source), "user_id"
    )
    base_totals = (
        balanced_join(per_user, profiles, "user_id")
        .groupBy(*attributes)
        .agg(F.sum("n_plays").alias("n_plays"), F.count("*").alias("n_listeners"))
    )
    depths = F.when(F.col("genre").isNull(), F.lit([0, 1, 2])).otherwise(F.lit([3]))
    group_cols = [
        F.when(F.col("depth") >= depth, F.col(name)).alias(name)
        for depth, name in enumerate(attributes, 1)
    ]
    return (
        base_totals.withColumn("depth", F.explode(depths))
        .groupBy("depth", *group_cols)
        .agg(
            F.sum("n_plays").alias("n_plays"), F.sum("n_listeners").alias("n_listeners")
        )
    )


def top_content_by_country(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Rank the k most streamed content items per country and month, with their titles.

    Uses the listener's sign-up country. Ties are broken by the smaller id, and items missing from
    the catalog are ranked with a null title.

    Returns ``month``, ``country``, ``rank``, ``content_id``, ``title`` and ``n_streams``.
    """
    plays = dated_plays(
        drop_nulls(read_table(spark, source, "play_facts"), "content_id")
    )
    totals = (
        join_facts(plays, {"user_id": [read_countries(spark, source)]})
        .groupBy(month_start("play_day").alias("month"), "country", "content_id")
        .agg(sum_or_zero("nb_stream").alias("n_streams"))
    )
    rankings = top_k_per_group(
        totals, ["month", "country"], [F.desc("n_streams"), "content_id"], k
    )
    titles = get_latest_value(
        read_table(spark, source, "content_dim"), "content_id", "title"
    )
    return rankings.join(titles, "content_id", "left").select(
        "month", "country", "rank", "content_id", "title", "n_streams"
    )


def revenue_by_plan_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly plays and revenue by the listener's plan as of the play date.

    Joining on the current plan would reattribute past revenue on every plan change. Plays without
    a listener, or before the listener's first plan, are grouped under a null plan.

    Returns ``month``, ``plan_name``, ``n_plays`` and ``revenue``.
    """
    plays = dated_plays(read_table(spark, source, "play_facts"))
    per_user_day = (
        drop_unparsable_measure(plays, "revenue_usd", "revenue")
        .groupBy("user_id", "play_day")
        .agg(F.count("*").alias("n_plays"), F.sum("revenue").alias("revenue"))
    )
    versions = plan_versions(read_table(spark, source, "user_dynamic_dim"))
    return (
        join_as_of(
            per_user_day, versions, "user_id", "play_day", "valid_from", "plan_name"
        )
        .groupBy(month_start("play_day").alias("month"), "plan_name")
        .agg(F.sum("n_plays").alias("n_plays"), F.sum("revenue").alias("revenue"))
    )


def plays_by_device_source(spark: SparkSession, source: Source) -> DataFrame:
    """Compare streams, and the share that count as listened, across device and source types.

    A low share suggests that part of the app starts unwanted plays. Both dimensions are read
    directly from their spool files.

    Returns ``device_type``, ``source_type``, ``n_streams``, ``n_valid`` and ``valid_share``.
    """
    aggregations = [
        F.sum("n_streams").alias("n_streams"),
        F.sum("n_valid").alias("n_valid"),
    ]
    per_device_source = (
        read_table(spark, source, "play_facts")
        .groupBy("device_id", "source_id")
        .agg(
            sum_or_zero("nb_stream").alias("n_streams"),
            sum_or_zero("nb_valid").alias("n_valid"),
        )
    )
    dimensions = [
        (_read_spool_attribute(spark, source, DEVICES, "device_type"), "device_id"),
        (
            _read_spool_attribute(spark, source, PLAY_SOURCES, "source_type"),
            "source_id",
        ),
    ]
    return (
        join_star(per_device_source, dimensions)
        .groupBy("device_type", "source_type")
        .agg(*aggregations)
        .withColumn("valid_share", safe_divide(F.col("n_valid"), F.col("n_streams")))
    )


def plays_abroad(spark: SparkSession, source: Source) -> DataFrame:
    """Count the plays in each country that come from listeners who signed up in another.

    The other reports use the sign-up country; this measures how much it differs from where people
    listen. Plays whose location or listener has no known country are excluded.

    Returns ``country``, ``n_plays``, ``n_visitor_plays``, ``n_visitors`` and ``visitor_share``.
    """
    locations = _read_spool_attribute(spark, source, LOCATIONS, "country")
    home_countries = read_countries(spark, source).withColumnRenamed("country", "home")
    per_user = (
        join_facts(
            read_table(spark, source, "play_facts"), {"location_id": [locations]}
        )
        .groupBy("user_id", "country")
        .count()
    )
    visitor_plays = F.when(F.col("home") != F.col("country"), F.col("count"))
    return (
        balanced_join(per_user, home_countries, "user_id")
        .groupBy("country")
        .agg(
            F.sum("count").alias("n_plays"),
            sum_or_zero(visitor_plays).alias("n_visitor_plays"),
            F.count(visitor_plays).alias("n_visitors"),
        )
        .withColumn(
            "visitor_share", safe_divide(F.col("n_visitor_plays"), F.col("n_plays"))
        )
    )


def _read_spool_attribute(
    spark: SparkSession, source: Source, layout: Layout, attribute: str
) -> DataFrame:
    """Read the key and one attribute from a spool file, tolerating malformed later fields."""
    [key], position = layout.ids, layout.positions[attribute]
    line = F.col("line_text")
    lines = read_export(spark, source, layout).filter(~line.startswith(PROMPT))
    rows = project_fields(lines, split_and_clean(line), **{key: 1, attribute: position})
    rows = drop_malformed_rows(rows, position, key).filter(
        ~F.col(key).startswith(MART_HEADER_START)
    )
    return get_known_attribute(rows, key, attribute)

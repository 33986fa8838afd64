"""Catalog of the jobs exposed by the CLI and their output formats."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.filesystem import join_path, require_path_absent
from martwright.plans.exports import (
    downloads,
    landing,
    loaders,
    marts,
    repairs,
    result_runs,
)
from martwright.plans.listening import (
    audience,
    engagement,
    lapses,
    mart,
    profiles,
    recommendations,
    tastes,
)
from martwright.plans.listening import reports as listening
from martwright.plans.orders import pipe_files, warehouse
from martwright.plans.retail import affinity, losses, rankings, segments, star, totals
from martwright.plans.subscriptions import cross_mart, forecast
from martwright.plans.subscriptions import reports as subscriptions
from martwright.plans.taxi import demand, fares, occupancy, quality, quotes, zones
from martwright.plans.text import words
from martwright.plans.transit import journeys, network, service
from martwright.sources.reports import (
    CSV_OPTIONS,
    ReportFormat,
    sink_kv,
    timestamped_folder,
)
from martwright.sources.tables import Source
from martwright.streaming import counts as count_streams
from martwright.streaming import marts as mart_streams

# Supported output formats for result tables, mapped to their writer options.
TABLE_FORMATS = {"parquet": {}, "csv": {**CSV_OPTIONS, "header": True}}


@dataclass(frozen=True)
class Job:
    """A job function and its output configuration.

    With a ``report`` format, the result is written as text to ``<output>-<epoch seconds>``. A
    function with an ``output`` parameter writes its own tables there; if its result is not one of
    them, it is written alongside them as ``result_table``. Any other result is written as a table
    to ``<output>``.
    """

    function: Callable[..., DataFrame]
    report: ReportFormat | None = None
    result_table: str | None = None

    @property
    def parameters(self) -> dict[str, inspect.Parameter]:
        """The job function's keyword-only parameters."""
        signature = inspect.signature(self.function, eval_str=True)
        return {
            name: p
            for name, p in signature.parameters.items()
            if p.kind is p.KEYWORD_ONLY
        }

    @property
    def writes_table(self) -> bool:
        """Whether ``run`` writes the function's result as a table."""
        return bool(self.result_table) or not (
            self.report or "output" in self.parameters
        )

    def run(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        table_format: str = "parquet",
        **options,
    ) -> str:
        """Run the job and return its output folder."""
        folder = timestamped_folder(output) if self.report else output
        if "output" in self.parameters:
            options["output"] = folder
        else:
            require_path_absent(spark, folder)
        if "side_output" in self.parameters:
            options["side_output"] = f"{folder}-details"

        result_df = self.function(spark, source, **options)
        if self.report:
            sink_kv(result_df, self.report, folder)
        elif self.writes_table:
            path = join_path(folder, self.result_table) if self.result_table else folder
            result_df.write.save(
                path, table_format, "errorifexists", **TABLE_FORMATS[table_format]
            )
        return folder


def _report_job(
    function: Callable[..., DataFrame], keys: str, values: str, **options: str
) -> Job:
    """Create a report job from space-separated key and value column names."""
    return Job(
        function, ReportFormat(tuple(keys.split()), tuple(values.split()), **options)
    )


_CATALOG = (
    # Landing folder and exports
    Job(landing.split_export_folder, result_table="line_counts"),
    Job(landing.spool_row_count_check),
    Job(loaders.load_retail_csv),
    Job(loaders.load_pipe_orders),
    Job(loaders.load_pipe_customers),
    Job(loaders.load_play_export),
    Job(loaders.load_subscription_export),
    Job(loaders.load_spooled_dimension),
    Job(loaders.load_spooled_sources),
    Job(repairs.repair_location_export),
    Job(repairs.project_fields_from_ends),
    Job(result_runs.compare_result_folders),
    Job(result_runs.report_history),
    Job(downloads.load_taxi_csv),
    Job(downloads.load_timetable_csv),
    Job(marts.export_marts_csv),
    # Text
    _report_job(words.word_count, "word", "n"),
    _report_job(words.word_count_clean, "word", "n"),
    _report_job(words.topk_words, "word", "n", ranked_by="rank"),
    Job(words.most_frequent_word),
    Job(words.text_profile),
    Job(words.approx_frequent_words),
    # Customers and orders
    _report_job(
        pipe_files.join_customer_orders, "custkey", "name comment", template="%s | %s"
    ),
    Job(pipe_files.spend_by_customer),
    Job(warehouse.sales_star_join),
    Job(warehouse.sql_reports),
    Job(warehouse.order_warehouse_sql, result_table="reports"),
    # Retail
    _report_job(totals.profit_by_customer, "customer_id", "profit"),
    _report_job(totals.sales_by_date_state, "order_date state", "sales"),
    _report_job(totals.sales_by_date_category, "order_date category", "sales"),
    _report_job(
        totals.order_basket_stats,
        "order_id",
        "distinct_products total_quantity",
        template="Produits Uniques: %s, Total Exemplaires: %s",
    ),
    Job(totals.distinct_customers),
    Job(totals.category_monthly_growth),
    Job(rankings.sort_by_key_desc),
    Job(rankings.sort_by_key_asc),
    Job(rankings.orders_by_ship_date),
    Job(rankings.customers_by_profit),
    Job(rankings.topk_rows_by_profit),
    Job(rankings.topk_customers_by_profit),
    Job(segments.customer_rfm_scores),
    Job(star.build_retail_star),
    Job(affinity.products_bought_together),
    Job(losses.loss_making_rows),
    # Listening mart
    _report_job(
        listening.avg_revenue_by_country_age, "country age_band", "avg_revenue"
    ),
    _report_job(
        listening.avg_duration_by_country_age_genre,
        "country age_band genre",
        "avg_duration",
    ),
    Job(listening.streams_by_content, listening.CONTENT_TOTALS_FORMAT),
    _report_job(listening.streams_by_genre, "genre", "n_streams"),
    Job(listening.listening_rollup),
    Job(listening.top_content_by_country),
    Job(listening.revenue_by_plan_as_of),
    Job(listening.plays_by_device_source),
    Job(listening.plays_abroad),
    Job(audience.artist_audience),
    Job(audience.shared_accounts),
    Job(engagement.listening_sessions),
    Job(engagement.listener_retention),
    Job(engagement.approx_distinct_listeners, result_table="estimates"),
    Job(profiles.dedupe_dimension),
    Job(profiles.user_plan_history),
    Job(profiles.upsert_user_dimension),
    Job(profiles.union_tagged),
    Job(profiles.join_many_to_many),
    Job(mart.build_listening_mart),
    Job(mart.incremental_daily_plays),
    Job(mart.play_delivery_delays),
    Job(recommendations.content_recommendations),
    Job(lapses.listener_lapse_prediction),
    Job(tastes.listener_taste_clusters, result_table="listeners"),
    # Subscription mart
    _report_job(
        subscriptions.churn_by_offer_continent, "offer_type continent", "cancellations"
    ),
    _report_job(subscriptions.subscriptions_by_age_band, "age_band", "n_rows"),
    Job(subscriptions.monthly_churn_rate),
    Job(subscriptions.recurring_revenue_movement),
    Job(subscriptions.subscription_cube),
    Job(cross_mart.listening_vs_churn_by_age),
    Job(cross_mart.mart_join_audit),
    Job(forecast.cancellation_forecast),
    # Taxi trips
    Job(demand.trip_peak_hours),
    Job(demand.trip_busiest_days),
    Job(demand.trip_top_payment_by_day),
    Job(demand.trip_disputes_by_day),
    Job(demand.trip_top_zones),
    Job(demand.trip_two_passenger_share),
    Job(demand.trip_avg_distance),
    Job(fares.trip_tip_percent),
    Job(fares.trip_fare_stats),
    Job(fares.approx_fare_quantiles),
    Job(quotes.fare_prediction),
    Job(zones.trip_zone_flows),
    Job(zones.trip_zone_map),
    Job(occupancy.trips_in_progress),
    Job(quality.trip_quality_audit),
    # Transit
    Job(service.station_line_hourly),
    Job(service.station_daily_counts),
    Job(service.station_traffic_level),
    Job(service.top_stations_tram),
    Job(service.top_stations_bus),
    Job(service.top_stations_all),
    Job(service.line_headways),
    Job(network.station_fewest_lines),
    Job(journeys.station_earliest_arrival),
    Job(network.transit_networks),
    Job(network.station_importance),
    # Streaming
    Job(count_streams.stream_word_count),
    Job(count_streams.stream_zone_demand),
    Job(mart_streams.stream_revenue_by_country_age),
    Job(mart_streams.stream_churn_totals),
    Job(mart_streams.stream_dedupe_plays),
)

JOBS = {job.function.__name__: job for job in _CATALOG}

"""File names, formats and schemas of the supported exports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import DataType, StructType

from martwright.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Layout:
    """Record layout of an export file.

    ``schema`` is a DDL string listing the fields in file order. IDs are strings, so "01" and "1"
    are distinct. ``header`` is the first field of the header line; pipe-delimited files have none.
    """

    table: str
    file_name: str
    schema: str
    header: str | None = None
    separator: str = ","

    @cached_property
    def types(self) -> dict[str, DataType]:
        """The data type of each field, in file order."""
        return {field.name: field.dataType for field in StructType.fromDDL(self.schema)}

    @cached_property
    def positions(self) -> dict[str, int]:
        """The 1-based position of each field."""
        return {name: position for position, name in enumerate(self.types, 1)}

    @property
    def ids(self) -> list[str]:
        """The names of the dimension key fields."""
        return [name for name in self.types if name.endswith("_id")]


CUSTOMERS = Layout(
    "pipe_customers",
    "customers.tbl",
    "custkey string, name string, address string, nationkey int, phone string, acctbal double,"
    " mktsegment string, comment string",
    separator="|",
)
ORDERS = Layout(
    "pipe_orders",
    "orders.tbl",
    "orderkey string, custkey string, orderstatus string, totalprice double, orderdate date,"
    " priority string, clerk string, shippriority int, comment string",
    separator="|",
)
RETAIL = Layout(
    "retail_rows",
    "retail.csv",
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string,"
    " customer_id string, customer_name string, segment string, country string, city string,"
    " state string, postal_code string, sales_region string, product_id string, category string,"
    " sub_category string, product_name string, sales decimal(38,18), quantity double,"
    " discount decimal(38,18), profit decimal(38,18)",
    header="Row ID",
)
PLAYS = Layout(
    "play_facts",
    "streams_fact.csv",
    "play_date string, play_minute int, user_id string, location_id string, source_id string,"
    " content_id string, device_id string, duration_sec string, nb_stream int,"
    " revenue_usd string, nb_valid int",
    header="ID_DATE",
)
USER_SIGNUPS = Layout(
    "user_static_dim",
    "utilisateur_statique_dimension.csv",
    "user_id string, user_name string, country string, signup_date date",
    header="ID_UTILISATEUR",
)
USER_VERSIONS = Layout(
    "user_dynamic_dim",
    "utilisateur_dynamique_dimension.csv",
    "user_id string, valid_from date, plan_name string, age_band string",
    header="ID_UTILISATEUR",
)
CONTENT = Layout(
    "content_dim",
    "contenu_dimension.csv",
    "content_id string, title string, artist string, content_kind string, length_sec int,"
    " genre string",
    header="ID_CONTENU",
)
DEVICES = Layout(
    "device_dim",
    "appareil_dimension.csv",
    "device_id string, device_type string, maker string, model string, system string,"
    " client string, client_version string, connection string, group_session boolean,"
    " remote_playback boolean",
    header="ID_APPAREIL",
)
PLAY_SOURCES = Layout(
    "source_dim",
    "source_dimension.csv",
    "source_id string, source_type string, category string, playlist_owner string,"
    " playlist_name string, search_terms string, algorithmic boolean, page string, action string,"
    " autoplay boolean",
    header="ID_SOURCE",
)
LOCATIONS = Layout(
    "location_dim",
    "localisation_dimension.csv",
    "location_id string, city string, region string, country string, country_code string,"
    " continent string, time_zone string, longitude double, latitude double,"
    " main_language string",
    header="ID_LOCALISATION",
)
SUBSCRIPTIONS = Layout(
    "subscription_facts",
    "abonnement_facts.csv",
    "day_no int, offer_id string, region_id string, segment_id string, new_subs bigint,"
    " active_subs bigint, cancellations bigint",
    header="ID_date",
)
OFFERS = Layout(
    "offer_dim",
    "offre_dimension.csv",
    "offer_id string, offer_name string, offer_type string, monthly_price decimal(6,2),"
    " max_accounts int, audiobook_hours int, flag_kids string, flag_ads string,"
    " flag_offline string, flag_lossless string",
    header="ID_offre",
)
REGIONS = Layout(
    "region_dim",
    "region_dimension.csv",
    "region_id string, region_name string, region_code string, country string,"
    " country_code string, time_zone string, continent string, main_language string,"
    " currency string",
    header="ID_region",
)
SEGMENTS = Layout(
    "segment_dim",
    "segment_utilisateurs_dimension.csv",
    "segment_id string, age_band string, age_min int, age_max int, population_pct decimal(4,1),"
    " mean_income decimal(10,2), favorite_genre string, favorite_device string, flag_minor string",
    header="ID_segment",
)
TAXI_TRIPS = Layout(
    "taxi_trips", "taxi_trips.csv", TABLE_SCHEMAS["taxi_trips"], header="pickup_ts"
)
TIMETABLE = Layout(
    "transit_calls",
    "timetable.csv",
    "run_id bigint, line_name string, vehicle_mode string, direction int, stop_seq int,"
    " station string, clock string",
    header="run_id",
)

# Standard landing directory exports. ALL_LAYOUTS adds the dimensions exported only on request.
LANDING_LAYOUTS = (
    CUSTOMERS,
    ORDERS,
    RETAIL,
    PLAYS,
    SUBSCRIPTIONS,
    OFFERS,
    REGIONS,
    DEVICES,
    PLAY_SOURCES,
    LOCATIONS,
)
ALL_LAYOUTS = (*LANDING_LAYOUTS, USER_SIGNUPS, USER_VERSIONS, CONTENT, SEGMENTS)

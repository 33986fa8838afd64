"""Read schemas for the Parquet tables, limited to the columns that the jobs use.

``line_no`` is a row's position in its export. For duplicate dimension IDs, the row with the highest
``line_no`` takes precedence.
"""

TABLE_SCHEMAS = {
    "documents": "text string",
    "export_lines": "line_no bigint, file_name string, line_text string",
    "play_facts": (
        "play_date string, play_minute int, user_id bigint, location_id string, source_id string,"
        " content_id bigint, device_id string, duration_sec string, nb_stream int,"
        " revenue_usd string, nb_valid int, loaded_on date"
    ),
    "user_static_dim": (
        "line_no bigint, user_id bigint, user_name string, country string, signup_date date"
    ),
    "user_dynamic_dim": (
        "line_no bigint, user_id bigint, valid_from date, plan_name string, age_band string"
    ),
    "content_dim": (
        "line_no bigint, content_id bigint, title string, artist string, content_kind string,"
        " length_sec int, genre string"
    ),
    "subscription_facts": (
        "day_no int, offer_id bigint, region_id bigint, segment_id bigint, new_subs bigint,"
        " active_subs bigint, cancellations bigint"
    ),
    "offer_dim": (
        "line_no bigint, offer_id bigint, offer_name string, offer_type string,"
        " monthly_price decimal(6,2), max_accounts int, audiobook_hours int, flag_kids string,"
        " flag_ads string, flag_offline string, flag_lossless string"
    ),
    "region_dim": (
        "line_no bigint, region_id bigint, region_name string, region_code string, country string,"
        " country_code string, time_zone string, continent string, main_language string,"
        " currency string"
    ),
    "segment_dim": (
        "line_no bigint, segment_id bigint, age_band string, age_min int, age_max int,"
        " population_pct decimal(4,1), mean_income decimal(10,2), favorite_genre string,"
        " favorite_device string, flag_minor string"
    ),
    "retail_rows": (
        "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string,"
        " customer_id string, customer_name string, segment string, country string, city string,"
        " state string, postal_code string, sales_region string, product_id string,"
        " category string, sub_category string, product_name string, sales decimal(14,4),"
        " quantity int, discount decimal(4,2), profit decimal(14,4)"
    ),
    "customer": "c_custkey bigint, c_name string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderpriority string",
    "part": "p_partkey bigint, p_name string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    "transit_calls": (
        "run_id bigint, line_name string, vehicle_mode string, direction int, stop_seq int,"
        " station string, departure_ts timestamp_ntz"
    ),
    "taxi_trips": (
        "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passengers int, distance decimal(9,2),"
        " rate_code int, held_flag string, pickup_zone bigint, dropoff_zone bigint,"
        " payment_type int, fare decimal(9,2), extra decimal(9,2), tip decimal(9,2),"
        " tolls decimal(9,2), total decimal(9,2)"
    ),
    "taxi_zones": (
        "line_no bigint, zone_id bigint, zone_name string, district string,"
        " longitude decimal(9,6), latitude decimal(9,6)"
    ),
}

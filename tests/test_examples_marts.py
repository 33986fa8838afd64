"""Test ties, nulls and duplicates on synthetic mart and retail rows with hand-computed results."""

from datetime import date
from decimal import Decimal

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
COUNTRIES = [
    "user_id country",
    (1, "X"),
    (1, ' "North" '),
    (1, None),
    (2, "North"),
    (3, "Inconnu"),
]
AGES = ["user_id age_band", (1, "young"), (2, ""), (3, "young")]
GENRES = ["content_id genre", (7, "Pop"), (8, "pop")]
OFFERS = [
    "offer_id offer_type monthly_price",
    (1, "Solo", Decimal(2)),
    (2, "Inconnu", None),
]
REGIONS = ["region_id continent", (1, "Asia"), (2, "")]
SEGMENTS = ["segment_id age_band", (1, "young"), (2, "young")]
SUBSCRIPTION_FACTS = [
    "day_no offer_id region_id segment_id new_subs active_subs cancellations",
    *[(31, 1, 1, 1, 5, 10, 1)] * 2,
    (32, 1, 2, 2, None, 0, 3),
    (None, 2, 9, None, 1, 1, 1),
]


def make_export_lines(**files):
    rows = [
        (f"{name}_dimension.csv", line)
        for name, lines in files.items()
        for line in lines
    ]
    return ["file_name line_text", *rows]


def test_rollup_subtotals_count_multi_genre_listener_once(result):
    plays = [
        "user_id content_id",
        (1, 7),
        (1, 7),
        (1, 8),
        (2, 7),
        (3, 7),
        (None, 7),
        (1, 9),
    ]
    dimensions = {
        "user_static_dim": COUNTRIES,
        "user_dynamic_dim": AGES,
        "content_dim": GENRES,
    }
    assert result("listening_rollup", play_facts=plays, **dimensions) == [
        (0, None, None, None, 4, 2),
        (1, "North", None, None, 4, 2),
        (2, "North", "", None, 1, 1),
        (2, "North", "young", None, 3, 1),
        (3, "North", "", "Pop", 1, 1),
        (3, "North", "young", "Pop", 2, 1),
        (3, "North", "young", "pop", 1, 1),
    ]


def test_as_of_join_includes_plan_start_date_and_uses_last_row_on_ties(result):
    versions = [(1, FEBRUARY, "replaced"), (1, FEBRUARY, "Duo"), (1, MARCH, None)]
    plays = [(1, "20230131", "1"), (1, "2023-02-01", '"0,5"'), (1, "20230201", None)]
    plays += [
        (1, "20230301", "2"),
        (1, "20230301", "n/d"),
        (None, "20230301", "4"),
        (1, "", "8"),
    ]
    assert result(
        "revenue_by_plan_as_of",
        play_facts=["user_id play_date revenue_usd", *plays],
        user_dynamic_dim=["user_id valid_from plan_name", *versions],
    ) == [
        (JANUARY, None, 1, 1),
        (FEBRUARY, "Duo", 2, 0.5),
        (MARCH, "Duo", 1, 2),
        (MARCH, None, 1, 4),
    ]


def test_cohort_includes_users_without_plays(result):
    signups = [(1, MARCH), (1, date(2023, 1, 31)), (1, None), (2, JANUARY), (3, None)]
    plays = [
        (1, "20221231"),
        (1, "20230101"),
        (1, "20230301"),
        (1, "20230302"),
        (3, "20230101"),
    ]
    assert result(
        "listener_retention",
        play_facts=["user_id play_date", *plays],
        user_static_dim=["user_id signup_date", *signups],
    ) == [(JANUARY, 0, 1, 2, 0.5), (JANUARY, 2, 1, 2, 0.5)]


def test_top_content_includes_untitled_items_and_breaks_ties_by_lowest_id(result):
    streams = [(1, 10, 2), (1, 9, 1), (2, 9, 1), (1, 8, None), (3, 8, 50)]
    assert result(
        "top_content_by_country",
        {"k": 2},
        play_facts=[
            "user_id content_id nb_stream play_date",
            *((*row, "20230105") for row in streams),
        ],
        user_static_dim=COUNTRIES,
        content_dim=["content_id title", (10, "Ten"), (10, None)],
    ) == [(JANUARY, "North", 1, 9, None, 2), (JANUARY, "North", 2, 10, "Ten", 2)]


def test_exported_dimensions_join_on_string_ids_and_keep_last_row(result):
    lines = make_export_lines(
        appareil=['"1","old"', '"1","car"', "2,Inconnu"], source=["1,radio", "2,list"]
    )
    plays = [("1", "1", 3, 1), ("1", "1", 1, None), ("01", "1", 9, 9), ("2", "1", 9, 9)]
    play_facts = [
        "device_id source_id nb_stream nb_valid",
        *plays,
        ("1", "2", None, None),
    ]
    expected = [("car", "list", 0, 0, None), ("car", "radio", 4, 1, 0.25)]
    assert (
        result("plays_by_device_source", play_facts=play_facts, export_lines=lines)
        == expected
    )


def test_plays_abroad_counts_distinct_visitors(result):
    lines = make_export_lines(localisation=["n,,,North,,,,,,", "s,,,South,,,,,,"])
    plays = ["user_id location_id", (1, "n"), (1, "s"), (1, "s"), (3, "s"), (2, "x")]
    actual = result(
        "plays_abroad", play_facts=plays, export_lines=lines, user_static_dim=COUNTRIES
    )
    assert actual == [("North", 1, 0, 0, 0), ("South", 2, 2, 1, 1)]


def test_play_completion_is_capped_at_content_length(result):
    play_rows = [(1, 7, "900"), (1, 7, "25"), (2, 7, "-1"), (3, 7, None)]
    plays = ["user_id content_id duration_sec", *play_rows]
    catalog = ["content_id artist length_sec", (7, "Ada", 100), (7, "Bo", 0)]
    audience = result("artist_audience", play_facts=plays, content_dim=catalog)
    assert audience == [("Ada", 2, 1, 0.625, 0.5)]


def test_shared_accounts_require_distinct_locations(result):
    play_rows = [
        (1, 0, "a"),
        (1, 9, "b"),
        (1, 10, "c"),
        (2, 0, "a"),
        (2, 0, "a"),
        (2, 0, ""),
    ]
    plays = [
        "user_id play_minute location_id play_date",
        *((*row, "20230101") for row in play_rows),
    ]
    assert result("shared_accounts", {"min_slots": 1}, play_facts=plays) == [
        (1, 2, 1, 2)
    ]


def test_delay_distribution_covers_all_plays_with_valid_dates(result):
    days = ["20230201"] * 3 + ["2023-01-30", "20230230"]
    plays = ["play_date loaded_on", *((day, FEBRUARY) for day in days)]
    assert result("play_delivery_delays", play_facts=plays) == [(0, 3, 0.75), (2, 1, 1)]


def test_many_to_many_join_matches_duplicates_but_not_null_keys(result):
    users = ["user_id", [1], [1], [None]]
    joined_rows = result(
        "join_many_to_many", play_facts=[*users, [2]], user_dynamic_dim=[*users, [3]]
    )
    assert [(row[0], row[3]) for row in joined_rows] == [(1, 1), (1, 1), (1, 2), (1, 2)]


def test_union_keeps_duplicates_and_null_ids(result):
    assert result(
        "union_tagged",
        play_facts=["user_id content_id loaded_on", *[(None, 7, MARCH)] * 2],
        user_static_dim=["user_id country", (1, " x")],
        user_dynamic_dim=["user_id valid_from age_band", (1, JANUARY, "Inconnu")],
    ) == [
        *[("play_facts", None, MARCH, 7, None, None)] * 2,
        ("user_dynamic_dim", 1, JANUARY, None, None, "Inconnu"),
        ("user_static_dim", 1, None, None, " x", None),
    ]


def test_dedupe_keeps_null_from_last_row_and_flags_conflict(result):
    catalog = ["content_id title", (1, "a"), (1, None), (2, "b"), (2, "b"), (None, "c")]
    expected = [(1, 2, None, None, None, 2, True), (2, 4, "b", None, None, 2, False)]
    assert result("dedupe_dimension", content_dim=catalog) == expected


def test_join_audit_assigns_each_fact_one_outcome_per_dimension(result):
    assert result(
        "mart_join_audit",
        play_facts=["user_id content_id", (2, 7), (2, 9), (3, None)],
        user_static_dim=COUNTRIES,
        user_dynamic_dim=AGES,
        content_dim=GENRES,
        subscription_facts=SUBSCRIPTION_FACTS,
        offer_dim=OFFERS,
        region_dim=REGIONS,
        segment_dim=SEGMENTS,
    ) == [
        ("content_dim", "matched", 1, 1),
        ("content_dim", "no_match", 1, 1),
        ("content_dim", "null_key", 1, 0),
        ("offer_dim", "matched", 3, 1),
        ("offer_dim", "unknown", 1, 1),
        ("region_dim", "matched", 3, 2),
        ("region_dim", "no_match", 1, 1),
        ("segment_dim", "matched", 3, 2),
        ("segment_dim", "null_key", 1, 0),
        ("user_dynamic_dim", "matched", 3, 2),
        ("user_static_dim", "matched", 2, 1),
        ("user_static_dim", "unknown", 1, 1),
    ]


def test_cube_grouping_sets_sum_to_same_total(result):
    dimensions = {"offer_dim": OFFERS, "region_dim": REGIONS, "segment_dim": SEGMENTS}
    totals_by_continent = {"": (1, 0, 3), "Asia": (2, 10, 2), None: (3, 10, 5)}
    assert result(
        "subscription_cube", subscription_facts=SUBSCRIPTION_FACTS, **dimensions
    ) == [
        (offer, continent, age, *totals)
        for offer in ("Solo", None)
        for continent, totals in totals_by_continent.items()
        for age in ("young", None)
    ]


def test_monthly_running_totals_and_null_churn_rate_without_subscribers(result):
    tables = {"subscription_facts": SUBSCRIPTION_FACTS, "offer_dim": OFFERS}
    expected_churn = [
        ("Solo", JANUARY, 2, 8, 8, 0.1),
        ("Solo", FEBRUARY, 3, -3, 5, None),
    ]
    assert result("monthly_churn_rate", **tables) == expected_churn
    expected_revenue = [(1, JANUARY, 20, 4, 16, 16), (1, FEBRUARY, 0, 6, -6, 10)]
    assert result("recurring_revenue_movement", **tables) == expected_revenue


def test_joining_marts_does_not_fan_out_rows(result):
    assert result(
        "listening_vs_churn_by_age",
        play_facts=[
            "user_id play_date",
            (1, "20230105"),
            (1, "20230105"),
            (3, "20230301"),
        ],
        user_dynamic_dim=AGES,
        subscription_facts=SUBSCRIPTION_FACTS,
        segment_dim=SEGMENTS,
    ) == [
        (JANUARY, "young", 2, 1, 2),
        (FEBRUARY, "young", 0, 0, 3),
        (MARCH, "young", 1, 1, 0),
    ]


SALES = [
    "row_id customer_id customer_name profit",
    (1, "9", "b", Decimal("0.1")),
    (2, "9", "Z", Decimal("0.2")),
    (3, "10", None, Decimal("0.3")),
    (4, "A", "a", None),
    *[(5, None, "x", Decimal("0.3"))] * 2,
]


def test_customer_ranking_uses_exact_sums_and_breaks_ties_in_byte_order(result):
    expected_ranking = [(1, "10", None, 0.3), (2, "9", "Z", 0.3), (3, "A", "a", None)]
    assert result("customers_by_profit", retail_rows=SALES) == expected_ranking
    assert result("topk_customers_by_profit", {"k": 0}, retail_rows=SALES) == [
        (1, "10", 0.3)
    ]
    expected_customers = [("10", None), ("9", "Z"), ("9", "b"), ("A", "a")]
    assert (
        result("distinct_customers", retail_rows=[*SALES, SALES[1]])
        == expected_customers
    )


def test_ascending_sort_compares_keys_as_strings_with_nulls_last(result):
    orders = ["row_id order_id", (1, None), (3, "9"), (2, "9"), (4, "10"), (4, "10")]
    expected = [(1, "10", 4), (2, "10", 4), (3, "9", 2), (4, "9", 3), (5, None, 1)]
    assert result("sort_by_key_asc", retail_rows=orders) == expected


def test_topk_ranks_duplicate_rows_separately(result):
    top_rows = result("topk_rows_by_profit", {"k": 3}, retail_rows=SALES)
    assert [row[:2] for row in top_rows] == [(1, 3), (2, 5), (3, 5)]


def test_star_join_requires_matching_order_customer_and_product(result):
    assert (
        result(
            "sales_star_join",
            lineitem=[
                "l_orderkey l_partkey",
                (1, 5),
                (1, 5),
                (1, None),
                (2, 5),
                (3, 5),
            ],
            orders=["o_orderkey o_custkey", (1, 7), (2, None)],
            customer=["c_custkey c_name", (7, None)],
            part=["p_partkey p_name", (5, "saw")],
        )
        == [(1, 7, None, 5, "saw", None, None)] * 2
    )


def test_comma_in_name_does_not_shift_leading_or_trailing_fields(result):
    lines = ["1,o, d" + "," * 20 + "9.5,2,0,", "1,Order ID" + "," * 19, "1,too,short"]
    export_lines = ["file_name line_text", *(("retail.csv", line) for line in lines)]
    projected_rows = result("project_fields_from_ends", export_lines=export_lines)
    assert projected_rows == [(1, "o", " d", "9.5", "2", "")]


def test_coordinate_repair_preserves_sign_and_leading_zeros(result):
    coordinates = ["1.5,2", "-0,05,48,5", "1,5,2", "x,2"]
    lines = make_export_lines(
        localisation=[f'"1","N??mes",,,,,,{pair},fr' for pair in coordinates]
    )
    assert [
        row[2:] for row in result("repair_location_export", export_lines=lines)
    ] == [
        ("N??mes", "fr", 1.5, 2, "ok"),
        ("N??mes", "fr", -0.05, 48.5, "repaired"),
        *[("N??mes", "fr", None, None, "malformed")] * 2,
    ]

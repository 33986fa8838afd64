"""Test job rules and non-default options on small synthetic inputs with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.jobs import JOBS


def test_indented_line_counts_empty_token_only_with_keep_empty(result):
    documents = ["text", ["  a b \n\n b"], [None]]
    assert result("word_count", documents=documents) == [("a", 1), ("b", 2)]
    assert result("word_count", {"keep_empty": True}, documents=documents)[0] == ("", 2)


def test_cleaned_words_must_meet_min_length_and_frequency(result):
    documents = ["text", ["abc Long, " * 4 + "rare " * 3]]
    assert result("word_count_clean", documents=documents) == [("long", 4)]
    assert result("most_frequent_word", documents=documents) == []


def test_topk_words_breaks_ties_lexicographically(result):
    documents = ["text", ["c c b a"]]
    assert result("topk_words", {"k": 2}, documents=documents) == [
        (1, "c", 2),
        (2, "a", 1),
    ]
    assert len(result("topk_words", {"k": 99}, documents=documents)) == 3


def test_label_separator_in_value_does_not_merge_groups(result):
    sales = [
        "order_date state sales",
        ("a - b", "c", Decimal(1)),
        ("a", "b - c", Decimal(2)),
    ]
    assert result("sales_by_date_state", retail_rows=sales) == [
        ("a", "b - c", 2.0),
        ("a - b", "c", 1.0),
    ]


def test_monthly_growth_is_year_over_year(result):
    amounts = {
        "3/1/2022": 5,
        "1/9/2023": -4,
        "2/1/2023": 10,
        "1/2/2024": 1,
        "02/29/2024": 15,
    }
    sales = [("Ohio", "Tools", day, Decimal(amount)) for day, amount in amounts.items()]
    monthly_growth = result(
        "category_monthly_growth",
        retail_rows=["state category order_date sales", *sales],
    )
    assert [row[4:] for row in monthly_growth] == [
        (5, None),
        (-4, None),
        (6, None),
        (1, None),
        (16, 0.5),
    ]


def test_lift_counts_baskets_rather_than_order_lines(result):
    order_lines = ["order_id product_id", *zip("1112234", "abbabac")]
    pairs = result(
        "products_bought_together", {"min_orders": 2}, retail_rows=order_lines
    )
    assert pairs == [("a", "b", 2, pytest.approx(2 * 4 / (3 * 2)))]


def test_tied_customers_get_equal_rfm_scores(result):
    sales = [
        (name, name, "1/1/2024", Decimal(amount))
        for name, amount in zip("abcd", (1, 5, 5, 9))
    ]
    retail_rows = ["customer_id order_id order_date sales", *sales]
    scores = result("customer_rfm_scores", {"grades": 4}, retail_rows=retail_rows)
    assert [row[4:] for row in scores] == [(1, 1, 1), (1, 1, 2), (1, 1, 2), (1, 1, 4)]


def test_single_sql_report_requires_only_its_own_tables(result):
    spend = result(
        "sql_reports",
        {"report": "customer_spend"},
        customer=["c_custkey c_name", (1, "Ada"), (2, "Bo")],
        orders=["o_custkey o_totalprice", (1, 2.5), (1, None), (3, 9.0)],
    )
    assert spend == [("customer_spend", "1", "Ada", 2.5)]


def test_session_spans_midnight_until_gap_is_exceeded(result):
    plays = [
        "user_id play_date play_minute content_id",
        (1, "2024-01-02", 11, 8),
        (1, "20240101", 1430, 7),
        (1, "20240102", 0, 7),
        (1, "20240102", 9999, 7),
    ]
    assert result("listening_sessions", {"gap_minutes": 10}, play_facts=plays) == [
        (1, datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 0, 0), 2, 1),
        (1, datetime(2024, 1, 2, 0, 11), datetime(2024, 1, 2, 0, 11), 1, 1),
    ]


def test_returning_to_previous_plan_starts_new_period(result):
    days = [date(2024, 1, day) for day in range(1, 5)]
    versions = [
        (1, day, plan) for day, plan in zip(days, ["free", "free", "duo", "free"])
    ]
    exported_newest_first = ["user_id valid_from plan_name", *reversed(versions)]
    assert result("user_plan_history", user_dynamic_dim=exported_newest_first) == [
        (1, days[0], days[2], "free", None),
        (1, days[2], days[3], "duo", "free"),
        (1, days[3], None, "free", "duo"),
    ]


def test_duplicate_play_does_not_flag_account_as_shared(result):
    play_rows = [
        (1, 0, "here"),
        (1, 0, "here"),
        (2, 0, "here"),
        (2, 59, "there"),
        (2, 60, "far"),
    ]
    plays = [
        "play_date user_id play_minute location_id",
        *(("20240101", *row) for row in play_rows),
    ]
    options = {"slot_minutes": 60, "min_slots": 1}
    assert result("shared_accounts", options, play_facts=plays) == [(2, 2, 1, 2)]


def test_custom_station_and_traffic_thresholds(result):
    calls = [
        ("Park", "1", mode, datetime(2024, 3, 4, 8))
        for mode in (" TRAM", "tram", "bus", "x")
    ]
    timetable = ["station line_name vehicle_mode departure_ts", *calls]
    hourly = result("station_line_hourly", {"station": "Park"}, transit_calls=timetable)
    levels = result(
        "station_traffic_level", {"low": 1, "high": 2}, transit_calls=timetable
    )
    assert hourly == [("1", 8, 3)]
    assert levels == [("Park", 8, 2, 1, "fort", "moyen")]


def test_median_fare_is_interpolated_for_even_row_count(result):
    fares = ["fare", [None], *([Decimal(fare)] for fare in (-3, 7, 300, 1000))]
    assert result("trip_fare_stats", taxi_trips=fares) == [(4, 326.0, 153.5)]


@pytest.mark.parametrize(
    "job, options",
    [
        ("approx_frequent_words", {"min_share": 0}),
        ("customer_rfm_scores", {"grades": 0}),
        ("listening_sessions", {"gap_minutes": -1}),
        ("shared_accounts", {"slot_minutes": 0}),
        ("sql_reports", {"report": "nonesuch"}),
        ("station_importance", {"damping": 1}),
        ("upsert_user_dimension", {"batches": 0}),
    ],
)
def test_rejects_invalid_option(spark, empty_dir, job, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        JOBS[job].function(spark, empty_dir, **options)

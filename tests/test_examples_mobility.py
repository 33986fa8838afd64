"""Test ties, nulls and duplicates on synthetic taxi and transit rows with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest


def jan_timestamp(day, hour=0, minute=0):
    return datetime(2018, 1, day, hour, minute)


def jan_date(day):
    return date(2018, 1, day)


def to_decimal_rows(*rows):
    return [
        [None if value is None else Decimal(value) for value in row] for row in rows
    ]


def test_tied_hours_and_days_are_ranked_earliest_first(result):
    pickups = [
        jan_timestamp(4, 23),
        jan_timestamp(4, 23),
        jan_timestamp(3, 5),
        jan_timestamp(2, 5),
        jan_timestamp(1, 0),
        None,
    ]
    trips = ["pickup_ts", *zip(pickups)]
    assert result("trip_peak_hours", taxi_trips=trips) == [
        (0, 1, 3),
        (5, 2, 1),
        (23, 2, 2),
    ]
    expected_days = [(1, jan_date(4), 2), (2, jan_date(1), 1), (3, jan_date(2), 1)]
    assert result("trip_busiest_days", taxi_trips=trips) == expected_days


def test_null_payment_type_is_excluded_from_top_payment_and_disputes(result):
    payments = [
        (jan_timestamp(1), 4),
        (jan_timestamp(1), 2),
        (jan_timestamp(1), None),
    ] * 2 + [(jan_timestamp(2), None), (None, 4)]
    trips = ["pickup_ts payment_type", *payments]
    assert result("trip_top_payment_by_day", taxi_trips=trips) == [(jan_date(1), 2, 2)]
    assert result("trip_disputes_by_day", taxi_trips=trips) == [
        (jan_date(1), 2),
        (jan_date(2), 0),
    ]


def test_null_pickup_and_dropoff_zones_are_filtered_independently(result):
    trips = ["pickup_zone dropoff_zone", (10, None), (9, 5), (None, 6), (None, 6)]
    expected = [("dropoff", 1, 6, 2), ("pickup", 1, 9, 1)]
    assert result("trip_top_zones", {"k": 1}, taxi_trips=trips) == expected


@pytest.mark.parametrize(
    "passengers, expected",
    [
        ([2, 0, None], (2, 1, 0.5, False)),
        ([2, 2, 2, 1], (4, 3, 0.75, True)),
        ([None], (0, 0, None, False)),
    ],
)
def test_majority_requires_more_than_half(result, passengers, expected):
    trips = ["passengers", *zip(passengers)]
    assert result("trip_two_passenger_share", taxi_trips=trips) == [expected]


def test_tip_percent_is_ratio_of_sums_and_negative_values_are_included(result):
    trips = [
        "tip fare",
        *to_decimal_rows((1, 2), (1, 10), (0, -2), (None, 50), (9, None)),
    ]
    assert result("trip_tip_percent", taxi_trips=trips) == [(3, 2, 10, 20)]
    zero_fare_trips = ["tip fare", *to_decimal_rows((1, 0))]
    assert result("trip_tip_percent", taxi_trips=zero_fare_trips) == [(1, 1, 0, None)]
    distances = ["distance", *to_decimal_rows([4], [4], [0], [-2], [None])]
    assert result("trip_avg_distance", taxi_trips=distances) == [(4, 1.5)]


def test_zone_flows_report_share_of_origin_and_interpolated_median_fare(result):
    measures = to_decimal_rows((1, 4), (None, 9), (2, None), (None, None), (7, 7))
    routes = [(1, 2), (1, 2), (1, 2), (1, 1), (1, None)]
    trip_rows = [[*route, *values] for route, values in zip(routes, measures)]
    trips = ["pickup_zone dropoff_zone distance fare", *trip_rows]
    expected = [(1, 1, 1, 0.25, None, None), (1, 2, 3, 0.75, 1.5, 6.5)]
    assert result("trip_zone_flows", taxi_trips=trips) == expected


def test_quality_checks_skip_trips_missing_required_values(result):
    intervals = [
        (jan_timestamp(1, 1), jan_timestamp(1, 2)),
        (jan_timestamp(1, 2), jan_timestamp(1, 1)),
        (jan_timestamp(1, 1), jan_timestamp(1, 9)),
        (None, jan_timestamp(1)),
    ]
    trips = [
        "pickup_ts dropoff_ts distance",
        *((*interval, Decimal(101)) for interval in intervals),
    ]
    audit = {row[0]: row[1:3] for row in result("trip_quality_audit", taxi_trips=trips)}
    assert [audit[check_name] for check_name in ("ends_before_start", "too_fast")] == [
        (3, 1),
        (2, 1),
    ]
    assert [audit[check_name] for check_name in ("no_distance", "negative_fare")] == [
        (4, 0),
        (0, 0),
    ]


def test_back_to_back_trips_do_not_overlap(result):
    adjacent_trips = [(jan_timestamp(1, 0, 30), jan_timestamp(1, 0, 45))] * 2 + [
        (jan_timestamp(1, 0, 45), jan_timestamp(1, 3))
    ]
    invalid_trips = [
        (jan_timestamp(1, 5), jan_timestamp(1, 5)),
        (jan_timestamp(1, 6), jan_timestamp(1, 4)),
        (None, jan_timestamp(1, 9)),
    ]
    trips = [
        "pickup_ts dropoff_ts",
        *adjacent_trips,
        (jan_timestamp(1, 2), jan_timestamp(1, 2, 30)),
        *invalid_trips,
    ]
    assert result("trips_in_progress", taxi_trips=trips) == [
        (jan_timestamp(1, 0), 3, 2, jan_timestamp(1, 0, 30), 0.75),
        (jan_timestamp(1, 1), 1, 1, jan_timestamp(1, 1), 1),
        (jan_timestamp(1, 2), 2, 2, jan_timestamp(1, 2), 1.5),
    ]


CALLS = [
    "station vehicle_mode departure_ts",
    ("b", " TRAM ", jan_timestamp(1, 23, 59)),
    ("b", "bus", jan_timestamp(2)),
    *[("Z", "tram", None)] * 2,
    ("a", "Bus", jan_timestamp(1)),
    *[
        ("a", "shuttle", jan_timestamp(1)),
        ("a", None, jan_timestamp(1)),
        (None, "bus", jan_timestamp(1)),
    ]
    * 3,
]


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("tram", [(1, "Z", 2), (2, "b", 1)]),
        ("bus", [(1, "a", 1), (2, "b", 1)]),
        ("all", [(1, "Z", 2), (2, "b", 2)]),
    ],
)
def test_tied_stations_are_ranked_in_byte_order(result, mode, expected):
    assert result(f"top_stations_{mode}", {"k": 2}, transit_calls=CALLS) == expected


def test_midnight_departure_counts_toward_new_day(result):
    expected = [
        ("a", jan_date(1), 0, 1),
        ("b", jan_date(1), 1, 0),
        ("b", jan_date(2), 0, 1),
    ]
    assert result("station_daily_counts", transit_calls=CALLS) == expected


def test_headways_reset_at_midnight_and_ignore_duplicate_departures(result):
    departures = [
        jan_timestamp(1, 23),
        jan_timestamp(1, 23),
        jan_timestamp(1, 23, 10),
        jan_timestamp(2, 0),
        jan_timestamp(2, 0, 30),
        None,
    ]
    calls = [
        "line_name direction station departure_ts",
        *(("L", 0, "S", ts) for ts in departures),
    ]
    opposite_direction_call = ("L", 1, "S", jan_timestamp(1, 23, 5))
    assert result("line_headways", transit_calls=[*calls, opposite_direction_call]) == [
        ("L", 0, "S", 2, 1200, 1800)
    ]


def test_earliest_arrival_minimizes_arrival_time_then_ride_count(result):
    runs = {
        1: [("home", 7), ("missed", 9)],
        2: [
            ("behind", 8),
            ("home", 8),
            ("hub", 9),
            ("mistimed", 7),
            ("far", 15),
            ("end", 16),
        ],
        3: [("hub", 9), ("far", 10), ("end", 16)],
    }
    calls = [
        (run_id, stop_seq, station, jan_timestamp(1, hour))
        for run_id, stops in runs.items()
        for stop_seq, (station, hour) in enumerate(stops)
    ]
    timetable = [
        "run_id stop_seq station departure_ts",
        *calls,
        *calls,
        (None, 1, "no run", jan_timestamp(1)),
    ]
    options = {"start": "home", "start_time": jan_timestamp(1, 8)}
    assert result("station_earliest_arrival", options, transit_calls=timetable) == [
        ("behind", None, None),
        ("end", jan_timestamp(1, 16), 1),
        ("far", jan_timestamp(1, 10), 2),
        ("home", jan_timestamp(1, 8), 0),
        ("hub", jan_timestamp(1, 9), 1),
        ("missed", None, None),
        ("mistimed", None, None),
    ]

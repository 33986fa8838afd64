"""Test earliest arrivals and trips in progress against pure Python reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from martwright.plans.taxi.occupancy import trips_in_progress
from martwright.plans.transit.journeys import station_earliest_arrival
from martwright.sources.tables import read_table
from tests.support import assert_same_rows, make_source

HOUR = timedelta(hours=1)


def earliest_arrivals(calls):
    calls_by_run = defaultdict(set)
    for run, *call in calls:
        calls_by_run[run].add(tuple(call))
    stations = {station for _, _, station, _ in calls}
    best_arrivals = {
        station: (datetime(2024, 3, 4, 8), 0) for station in stations & {"OCCITANIE"}
    }
    previous_arrivals = None
    while best_arrivals != previous_arrivals:
        previous_arrivals = dict(best_arrivals)
        for run in calls_by_run.values():
            for stop_seq, station, departure_ts in run:
                if (
                    station in previous_arrivals
                    and departure_ts >= previous_arrivals[station][0]
                ):
                    for destination_seq, destination, arrival_ts in run:
                        if destination_seq > stop_seq and arrival_ts >= departure_ts:
                            candidate = (arrival_ts, previous_arrivals[station][1] + 1)
                            best_arrivals[destination] = min(
                                best_arrivals.get(destination, candidate), candidate
                            )
    return [
        (station, *best_arrivals.get(station, (None, None))) for station in stations
    ]


@pytest.mark.parametrize("sample", ["sf0.01", "odd", "empty"])
def test_earliest_arrivals_match_reference(spark, data_dir, odd_dir, empty_dir, sample):
    source = {"odd": odd_dir, "empty": empty_dir}.get(sample, data_dir / sample)
    calls = read_table(spark, source, "transit_calls")
    calls = (
        calls.select("run_id", "stop_seq", "station", "departure_ts").dropna().collect()
    )
    assert_same_rows(
        station_earliest_arrival(spark, source).collect(), earliest_arrivals(calls)
    )


def test_trips_in_progress_match_reference(spark, empty_dir):
    rng = random.Random(1)
    # Synthetic trips around a daylight saving time transition and the Unix epoch.
    timestamps = [
        start + timedelta(minutes=15 * rng.randrange(40), microseconds=rng.randrange(2))
        for start in (datetime(2018, 3, 10, 22), datetime(1969, 12, 31, 20))
        for _ in range(120)
    ]
    trips = [
        *zip(timestamps[::2], timestamps[1::2]),
        (datetime(2017, 1, 1), datetime(2018, 3, 11)),
    ]
    intervals_by_hour = defaultdict(list)
    for pickup, dropoff in trips:
        hour = pickup.replace(minute=0, microsecond=0)
        while max(hour, pickup) < dropoff:
            intervals_by_hour[hour].append(
                (max(pickup, hour), min(dropoff, hour + HOUR))
            )
            hour += HOUR
    expected = []
    for hour, intervals in intervals_by_hour.items():
        concurrency = {
            ts: sum(start <= ts < end for start, end in intervals)
            for ts, _ in sorted(intervals)
        }
        peak_ts = max(concurrency, key=concurrency.get)
        mean_concurrency = sum((end - start) / HOUR for start, end in intervals)
        expected.append(
            (hour, len(intervals), concurrency[peak_ts], peak_ts, mean_concurrency)
        )
    source = make_source(
        spark,
        taxi_trips=[{"pickup_ts": start, "dropoff_ts": end} for start, end in trips],
    )
    assert_same_rows(trips_in_progress(spark, source).collect(), expected)
    assert trips_in_progress(spark, empty_dir).collect() == []

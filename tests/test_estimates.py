"""The sketch-based jobs and the zone map stay within their documented error bounds."""

import bisect
import datetime
import itertools
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from martwright.plans.listening.engagement import (
    approx_distinct_listeners,
    estimate_listeners_between,
)
from martwright.plans.listening.lookups import dated_plays
from martwright.plans.taxi.fares import approx_fare_quantiles
from martwright.plans.taxi.zones import trip_zone_map
from martwright.plans.text.words import approx_frequent_words
from martwright.sources.tables import read_table
from tests.support import collect_sorted_rows, make_source, write_files


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request, data_dir, odd_dir, empty_dir):
    return {"sample": data_dir / "sf0.1", "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_distinct_listeners(spark, source, tmp_path):
    users_by_day = defaultdict(list)
    plays = dated_plays(read_table(spark, source, "play_facts")).filter(
        "user_id IS NOT NULL"
    )
    for day, user in plays.select("play_day", "user_id").collect():
        users_by_day[day].append(user)

    def get_expected_listeners(start_day, end_day):
        distinct_users = {
            user
            for day in users_by_day
            if start_day <= day <= end_day
            for user in users_by_day[day]
        }
        return pytest.approx(len(distinct_users), rel=0.05, abs=2)

    assert collect_sorted_rows(
        approx_distinct_listeners(spark, source, output=str(tmp_path))
    ) == [
        (
            day,
            len(users_by_day[day]),
            get_expected_listeners(day, day),
            get_expected_listeners(day - datetime.timedelta(27), day),
        )
        for day in sorted(users_by_day)
    ]
    date_range = datetime.date(2024, 6, 1), datetime.date(2024, 8, 31)
    sketches = spark.read.parquet(f"{tmp_path}/sketches")
    assert estimate_listeners_between(sketches, *date_range).first()[
        0
    ] == get_expected_listeners(*date_range)


def test_fare_quantiles(spark, source):
    fares_by_zone = defaultdict(list)
    for zone, fare in collect_sorted_rows(
        read_table(spark, source, "taxi_trips"), "pickup_zone", "fare"
    ):
        if zone is not None and fare is not None:
            fares_by_zone[zone].append(float(fare))
    estimates = collect_sorted_rows(approx_fare_quantiles(spark, source))
    assert [row[:2] for row in estimates] == [
        (zone, len(fares)) for zone, fares in fares_by_zone.items()
    ]
    for zone, n_trips, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect.bisect_left(fares_by_zone[zone], value) + 1,
                bisect.bisect(fares_by_zone[zone], value) + 1,
            )
            assert (
                min(abs(rank - probability * n_trips) for rank in ranks)
                <= 0.001 * n_trips + 1
            )


def test_frequent_words(spark, source):
    counts = Counter()
    for (text,) in read_table(spark, source, "documents").collect():
        counts.update(re.findall(r"[^ \t-\r]+", text or ""))
    total = counts.total()
    estimates = collect_sorted_rows(approx_frequent_words(spark, source))
    assert {row[0] for row in estimates} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for word, estimate, total_tokens in estimates:
        assert total_tokens == total
        assert counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


def make_trip(pickup, dropoff, miles):
    return {
        "pickup_zone": pickup,
        "dropoff_zone": dropoff,
        "distance": Decimal(f"{miles:.2f}"),
    }


def test_listener_estimates_are_unaffected_by_duplicates_and_row_order(spark, data_dir):
    plays = read_table(spark, data_dir / "sf0.1", "play_facts")
    baseline, with_duplicates = (
        collect_sorted_rows(
            approx_distinct_listeners(spark, {"play_facts": df}).drop("n_plays")
        )
        for df in (plays, plays.union(plays).repartition(5))
    )
    assert baseline == with_duplicates


def test_zone_map_reconstructs_synthetic_layout(spark, tmp_path):
    true_coords = {1: (0, 0), 2: (3, 0), 3: (0, 4), 4: (6, 5), 5: (-2, 1)}
    zone_pairs = list(itertools.permutations(true_coords, 2))
    trips = [
        make_trip(pickup, dropoff, math.dist(true_coords[pickup], true_coords[dropoff]))
        for pickup, dropoff in zone_pairs
    ]
    source = make_source(
        spark,
        taxi_trips=[
            *trips,
            make_trip(1, 2, 900),
            make_trip(1, 1, 1),
            make_trip(9, 9, 1),
        ],
    )
    write_files(tmp_path, {"zones.csv": ["zone,longitude,latitude", "9,2.5,48.5"]})
    zone_rows = trip_zone_map(
        spark, source, gazetteer=str(tmp_path / "zones.csv")
    ).collect()
    estimated_coords = {row.zone: (row.x_miles, row.y_miles) for row in zone_rows}
    assert (
        len(zone_rows) == 12
        and estimated_coords[1] == (0, 0)
        and estimated_coords[9] == (None, None)
    )
    for pickup, dropoff in zone_pairs:
        true_miles = math.dist(true_coords[pickup], true_coords[dropoff])
        assert math.dist(
            estimated_coords[pickup], estimated_coords[dropoff]
        ) == pytest.approx(true_miles, abs=0.05)
    assert {(row.zone, row.longitude) for row in zone_rows if row.latitude} == {
        (9, 2.5)
    }


def test_zone_map_handles_empty_input_and_single_zone(spark, empty_dir):
    assert trip_zone_map(spark, empty_dir).collect() == []
    zone_map = trip_zone_map(
        spark, make_source(spark, taxi_trips=[make_trip(7, None, 1)])
    )
    assert collect_sorted_rows(zone_map) == [("pickup", 1, 7, 1, 0.0, 0.0)]


def test_zone_map_uses_latest_valid_coordinates(spark):
    zone_versions = [
        ("Port", 1, 2),
        ("Pier", 3, 4),
        ("Inconnu", 999, 5),
        (None, 6, None),
    ]
    zones = [
        {
            "zone_id": 7,
            "zone_name": name,
            "longitude": Decimal(lon),
            "latitude": lat and Decimal(lat),
        }
        for name, lon, lat in zone_versions
    ]
    zone_map = trip_zone_map(
        spark, make_source(spark, taxi_trips=[make_trip(7, 8, 1)], taxi_zones=zones)
    )
    actual = collect_sorted_rows(zone_map, "zone", "zone_name", "longitude", "latitude")
    assert actual == [(7, "Pier", 3, 4), (8, None, None, None)]

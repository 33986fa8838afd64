"""Test the graph jobs on edge-case timetables and compare PageRank with its exact solution."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from martwright.plans.transit.network import (
    station_fewest_lines,
    station_importance,
    transit_networks,
)
from martwright.sources.tables import read_table
from tests.support import collect_sorted_rows, make_source


def make_timetable(spark, lines):
    calls = [
        {"line_name": line, "station": stop} for line in lines for stop in lines[line]
    ]
    return make_source(spark, transit_calls=calls)


def make_line_chain(length):
    return {f"line {n:03}": [f"{n:03}", f"{n + 1:03}"] for n in range(length)}


def exact_page_rank(calls):
    valid_calls = {
        call
        for call in collect_sorted_rows(calls, "run_id", "stop_seq", "station")
        if None not in call
    }
    index = {
        name: n
        for n, name in enumerate(sorted({station for *_, station in valid_calls}))
    }
    stops = defaultdict(list)
    for run_id, stop_seq, station in valid_calls:
        stops[run_id, stop_seq].append(index[station])
    weights = np.zeros((len(index), len(index)))
    for (run_id, stop_seq), sources in stops.items():
        for source, target in itertools.product(
            sources, stops.get((run_id, stop_seq + 1), [])
        ):
            weights[source, target] += source != target
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), 0.15 / len(index))
    return dict(
        zip(index, np.linalg.solve(np.eye(len(index)) - 0.85 * transitions.T, teleport))
    )


def test_fewest_lines_on_long_chain(spark):
    source = make_timetable(spark, make_line_chain(25) | {"island": ["far"]})
    expected = [(f"{n:03}", n) for n in range(26)] + [("far", None)]
    assert (
        collect_sorted_rows(station_fewest_lines(spark, source, start="000"))
        == expected
    )


def test_all_stations_are_unreachable_when_start_is_missing(spark):
    assert collect_sorted_rows(
        station_fewest_lines(spark, make_timetable(spark, make_line_chain(1)))
    ) == [
        ("000", None),
        ("001", None),
    ]


def test_connected_components_span_long_chains_and_distinguish_lines_from_stations(
    spark,
):
    source = make_timetable(spark, make_line_chain(300) | {"005": ["line 007"]})
    expected = [(f"{n:03}", "000", 301) for n in range(301)] + [
        ("line 007", "line 007", 1)
    ]
    assert collect_sorted_rows(transit_networks(spark, source)) == expected


def test_page_rank_approximates_exact_solution(spark, data_dir, odd_dir):
    runs = {1: "ab", 2: "ba", 3: "ca", 4: "d", 5: "ee", 6: "cf"}
    calls = [
        {"run_id": run_id, "stop_seq": stop_seq, "station": station}
        for run_id, stations in runs.items()
        for stop_seq, station in enumerate(stations)
    ]
    for source in (
        data_dir / "sf0.01",
        odd_dir,
        make_source(spark, transit_calls=calls),
    ):
        scores = dict(station_importance(spark, source).collect())
        expected = exact_page_rank(read_table(spark, source, "transit_calls"))
        assert scores == pytest.approx(expected, rel=1e-3)
        assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_converges_on_directed_cycle(spark):
    """Momentum causes divergent oscillation on this graph, so the iteration must disable it."""
    stations = ["depot", "a", "b", "c", "a"]
    calls = [
        {"run_id": 1, "stop_seq": n, "station": name} for n, name in enumerate(stations)
    ]
    source = make_source(spark, transit_calls=calls)
    scores = dict(station_importance(spark, source).collect())
    assert scores == pytest.approx(exact_page_rank(source["transit_calls"]), rel=1e-3)


def test_page_rank_does_not_materialize_edges_for_shared_run_id(spark):
    """The stations form a complete graph, which would expand to 2.5 billion edges."""
    calls = spark.range(100_000).selectExpr(
        "1 AS run_id", "id % 2 AS stop_seq", "string(id DIV 2) AS station"
    )
    scores = station_importance(spark, {"transit_calls": calls}).toPandas().score
    assert len(scores) == 50_000 and np.allclose(scores * 50_000, 1)


def test_page_rank_on_empty_timetable(spark, empty_dir):
    result = station_importance(spark, empty_dir)
    assert result.dtypes == [("station", "string"), ("score", "double")]
    assert result.isEmpty()

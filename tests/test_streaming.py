"""Test that streaming jobs recover from interruptions, skip replays and ingest new files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.tables import read_table
from martwright.sources.versioned import VersionedTable
from martwright.streaming.counts import stream_word_count, stream_zone_demand
from martwright.streaming.marts import (
    CHURN_SCHEMA,
    stream_churn_totals,
    stream_dedupe_plays,
    stream_revenue_by_country_age,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    make_source,
    write_files,
)

STREAMING_JOBS = [
    stream_word_count,
    stream_zone_demand,
    stream_revenue_by_country_age,
    stream_churn_totals,
    stream_dedupe_plays,
]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_recovers_from_unacknowledged_batch(
    spark, data_dir, tmp_path, stop_after, job
):
    source = data_dir / "sf0.001"
    output = str(tmp_path)
    with stop_after(2):
        job(spark, source, output=output)
    resumed_df = job(spark, source, output=output)
    assert VersionedTable(spark, f"{output}/table").batches() == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]
    assert_same_rows(resumed_df.collect(), job(spark, source).collect())


@pytest.mark.parametrize("job", [stream_zone_demand, stream_dedupe_plays])
def test_mid_stream_compaction_preserves_results(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, odd_dir))
    monkeypatch.setattr(VersionedTable, "max_pieces", 1)
    assert collect_sorted_rows(job(spark, odd_dir, output=str(tmp_path))) == expected
    assert list(tmp_path.glob("table/*/whole=*"))


def test_word_counts_accumulate_across_runs(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "counts")
    input_dir.mkdir()
    assert collect_sorted_rows(stream_word_count(spark, input_dir, output=output)) == []
    write_files(input_dir, {"first.txt": ["a a b"]})
    assert collect_sorted_rows(stream_word_count(spark, input_dir, output=output)) == [
        ("a", 2)
    ]
    write_files(input_dir, {"second.txt": ["b c", "a"]})
    assert collect_sorted_rows(stream_word_count(spark, input_dir, output=output)) == [
        ("a", 3),
        ("b", 2),
    ]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "counts")
    stream_word_count(
        spark, write_files(input_dir, {"today.txt": ["a"]}), output=output
    )
    write_files(input_dir, {"restored.txt": ["a"]})
    one_year_ago = time.time() - 365 * 86_400
    os.utime(input_dir / "restored.txt", (one_year_ago, one_year_ago))
    assert collect_sorted_rows(stream_word_count(spark, input_dir, output=output)) == [
        ("a", 2)
    ]


def test_deduplicates_plays_redelivered_in_new_file(spark, odd_dir, tmp_path):
    plays_df = read_table(spark, odd_dir, "play_facts")
    output = str(tmp_path / "plays")
    for batch_df in (plays_df.filter("month(loaded_on) <= 6"), plays_df):
        batch_df.write.parquet(
            str(tmp_path / "inbox" / "play_facts.parquet"), mode="append"
        )
        stored_df = stream_dedupe_plays(spark, tmp_path / "inbox", output=output)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            batch_df.drop("loaded_on").distinct()
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_deduplication_avoids_sort_merge_join_and_shuffles_digests_once(
    spark, tmp_path, monkeypatch, capsys, broadcast_limit
):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "plays")
    original_append = VersionedTable.append
    # Synthetic plays at one-minute intervals.
    plays = [f"20240101,{minute},u1,l,s,c1,d,100,2" for minute in range(100)]
    write_files(input_dir, {"a/streams_fact.csv": plays[:60]})
    stream_dedupe_plays(spark, input_dir, output=output)

    def explain_then_append(table, batch_id, new_df, **options):
        new_df.collect()
        new_df.explain()
        original_append(table, batch_id, new_df, **options)

    monkeypatch.setattr(VersionedTable, "append", explain_then_append)
    write_files(input_dir, {"b/streams_fact.csv": plays[50:]})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert stream_dedupe_plays(spark, input_dir, output=output).count() == 100
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in plan
    assert plan.count("+- Exchange hashpartitioning(_digest") == 1


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_deduplicates_edge_case_plays_without_redundant_scans(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "plays")
    rows_read, original_stop = [], StreamingQuery.stop

    def count_then_stop(query):
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", count_then_stop)
    # Synthetic plays: all nulls, empty date, unparseable date, missing minute and valid start time.
    edge_cases = [{}, {"play_date": ""}, {"play_date": "x"}, {"play_date": "20240101"}]
    edge_cases.append({"play_date": "20240101", "play_minute": 5})
    next_day_plays = [{"play_date": "20240102", "play_minute": 5}] * 2
    for plays, max_scans in (
        (edge_cases * 2, 3),
        (next_day_plays, 4),
        ([*edge_cases, {"device_id": ""}], 4),
        ([], 0),
    ):
        batch_df = make_source(spark, play_facts=plays)["play_facts"].coalesce(1)
        batch_df.write.parquet(str(input_dir / "play_facts.parquet"), mode="append")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            stored_df = stream_dedupe_plays(spark, input_dir, output=output)
        input_df = read_table(spark, input_dir, "play_facts").drop("loaded_on")
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            input_df.distinct()
        )
        assert len(plays) <= rows_read[-1] <= max_scans * len(plays)


def test_polls_landing_directory_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "churn")
    dimensions = {
        "offre_dimension.csv": ["1,a,Solo"],
        "region_dimension.csv": ["7,,,,,,Europe"],
    }
    write_files(input_dir, dimensions)
    totals_table = VersionedTable(spark, f"{output}/table", CHURN_SCHEMA)
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            stream_churn_totals, spark, input_dir, output=output, poll_seconds=1
        )
        try:
            for day in (1, 2):
                staging_dir = tmp_path / f"day{day}"
                # Each batch includes an offer that the running job has not seen before.
                facts, offers = ["ID_date", f"{day},new{day},7,3,0,9,5"], [
                    f"new{day},b,Solo"
                ]
                write_files(staging_dir, {"abonnement_facts.csv": facts})
                write_files(staging_dir, {"offre_dimension.csv": offers})
                staging_dir.rename(input_dir / staging_dir.name)
                deadline = time.monotonic() + 120
                while (
                    collect_sorted_rows(totals_table.read(), "n_rows") != [(day,)]
                    and not job_future.done()
                ):
                    assert time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job_future.result()) == [("Solo", "Europe", 2, 10, 2)]

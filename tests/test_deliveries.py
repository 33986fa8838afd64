"""Reruns and landing directories load each delivery exactly once. All rows are synthetic."""

import datetime
import os
import shutil

import pytest

from martwright.plans.exports.landing import split_export_folder
from martwright.plans.listening.mart import incremental_daily_plays
from martwright.plans.listening.profiles import (
    apply_user_changes,
    upsert_user_dimension,
)
from martwright.plans.orders.pipe_files import join_customer_orders
from martwright.sources.tables import read_table
from martwright.streaming.counts import stream_word_count
from martwright.streaming.marts import stream_dedupe_plays
from tests.support import collect_sorted_rows, make_source, write_files

PLAY_LINE = "20240101,1,u1,l,s,c1,d,100,2"


def test_incremental_load_ingests_new_files_and_skips_touched_or_moved_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "in box"
    output = str(tmp_path / "totals")

    def load_play_counts(source=landing_dir):
        return collect_sorted_rows(
            incremental_daily_plays(spark, source, output=output), "n_plays"
        )

    write_files(landing_dir, {"a/streams_fact.csv": [PLAY_LINE]})
    assert load_play_counts() == [(1,)]
    write_files(
        landing_dir, {"b/streams_fact.csv": [PLAY_LINE] * 2, "notes.txt": [PLAY_LINE]}
    )
    next_year = datetime.datetime.now().timestamp() + 365 * 86_400
    os.utime(landing_dir / "a/streams_fact.csv", (next_year, next_year))
    assert (
        load_play_counts()
        == load_play_counts(shutil.copytree(landing_dir, tmp_path / "moved"))
        == [(3,)]
    )
    write_files(landing_dir, {"a/streams_fact.csv": [PLAY_LINE] * 5})
    with pytest.raises(ValueError, match="a/streams_fact.csv changed"):
        load_play_counts()


def test_incremental_load_ingests_appended_parquet_and_rejects_rewritten_table(
    spark, tmp_path
):
    play = {
        "play_date": "20240101",
        "content_id": 1,
        "loaded_on": datetime.date(2024, 1, 2),
    }
    plays = make_source(spark, play_facts=[play])["play_facts"]
    output = str(tmp_path / "totals")
    for n_files in (1, 2):
        plays.write.parquet(str(tmp_path / "in/play_facts.parquet"), mode="append")
        totals = incremental_daily_plays(spark, tmp_path / "in", output=output)
        assert collect_sorted_rows(totals, "n_plays") == [(n_files,)]
    plays.union(plays).write.parquet(str(tmp_path / "compacted/play_facts.parquet"))
    with pytest.raises(ValueError, match="changed after it was loaded"):
        incremental_daily_plays(spark, tmp_path / "compacted", output=output)


def test_upserting_day10_after_day9_matches_full_reload(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output = str(tmp_path / "profiles")
    deliveries = {
        "day9": ["ID_UTILISATEUR", "u1,2024-01-01,Free", "u2,2024-01-01,Free", ""],
        "day10": ["u1,2024-01-01,Duo", "u3,2024-02-01,Solo"],
    }
    for day, lines in deliveries.items():
        write_files(landing_dir / day, {"utilisateur_dynamique_dimension.csv": lines})
        profiles = upsert_user_dimension(spark, landing_dir, output=output, batches=1)
    assert collect_sorted_rows(profiles, "user_id", "plan_name") == [
        ("u1", "Duo"),
        ("u2", "Free"),
        ("u3", "Solo"),
    ]
    assert collect_sorted_rows(profiles) == collect_sorted_rows(
        upsert_user_dimension(spark, landing_dir, batches=1)
    )


def test_small_change_batch_writes_only_changed_rows(spark, data_dir, tmp_path):
    versions = read_table(spark, data_dir / "sf0.01", "user_dynamic_dim").dropna()
    apply_user_changes(versions, "all", tmp_path)
    apply_user_changes(versions.limit(1), "one", tmp_path)
    assert spark.read.parquet(str(tmp_path / "current/v000002-one")).count() == 1


def test_plays_are_partitioned_by_day(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "inbox",
        {"streams_fact.csv": [PLAY_LINE, PLAY_LINE, "20240102", "bad"]},
    )
    assert (
        stream_dedupe_plays(spark, landing_dir, output=str(tmp_path / "out")).count()
        == 3
    )
    partitions = {path.name for path in tmp_path.glob("out/table/*/added=*")}
    assert partitions == {"added=2024-01-01", "added=2024-01-02", "added=none"}


def test_stream_resume_rejects_changed_single_table_source(spark, tmp_path):
    original_source, changed_source = (
        make_source(spark, documents=[{"text": text}]) for text in ("a a", "b b")
    )
    assert collect_sorted_rows(
        stream_word_count(spark, original_source, output=str(tmp_path))
    ) == [("a", 2)]
    with pytest.raises(ValueError, match="source has changed"):
        stream_word_count(spark, changed_source, output=str(tmp_path))


def test_decimal_comma_in_revenue_does_not_corrupt_other_columns(spark, tmp_path):
    suffixes = [",0.5,1", ",0,015,1", ",0.25,1,", ",5,0.75,1"]
    landing_dir = write_files(
        tmp_path, {"streams_fact.csv": [PLAY_LINE + suffix for suffix in suffixes]}
    )
    plays = read_table(spark, landing_dir, "play_facts")
    assert collect_sorted_rows(
        plays, "revenue_usd", "duration_sec", "nb_stream", "nb_valid"
    ) == [(revenue, "100", 2, 1) for revenue in ("0.25", "0.5", "unreadable")]


def test_reads_mixed_part_files_and_deliveries_at_any_depth(spark, tmp_path):
    paths = ["orders.tbl/p0", "day2/orders.tbl", "day [3]/é%/orders.tbl/more/p0"]
    files = {path: [f"1|9|{path}|"] for path in [*paths, "orders.tbl.bak"]}
    landing_dir = write_files(tmp_path, files | {"customers.tbl": ["9|Bo|"]})
    assert collect_sorted_rows(
        join_customer_orders(spark, landing_dir), "comment"
    ) == sorted(zip(paths))
    assert ("orders.tbl", 3) in collect_sorted_rows(
        split_export_folder(spark, landing_dir), "file_name", "n_data"
    )

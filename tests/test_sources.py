"""Tests for reading text directories and writing reports and versioned tables."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from martwright.operators import ranking
from martwright.scratch import (
    materialize,
    materialize_result,
    new_scratch_path,
    shared_folder,
)
from martwright.sources.lines import add_line_numbers, scan_text
from martwright.sources.reports import ReportFormat, scan_kv, sink_kv
from martwright.sources.tables import read_table
from martwright.sources.versioned import VersionedTable
from tests.support import read_lines, collect_sorted_rows, settings, write_files

WORD_COUNT_FORMAT = ReportFormat(("word",), ("n",))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
def test_line_numbers_continue_across_splits_and_same_named_files(
    spark, tmp_path, broadcast_limit
):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 3001)]
    files = {
        "day1/a b+c.txt": lines[:2000],
        "day2/a b+c.txt": lines[2000:],
        "é%.txt": ["x"],
    }
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "2000"}
    with settings(
        spark,
        small_split_conf | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        numbered = add_line_numbers(scan_text(spark, write_files(tmp_path, files)))
    expected = [("a b+c.txt", n, line) for n, line in enumerate(lines, 1)] + [
        ("é%.txt", 1, "x")
    ]
    assert (
        collect_sorted_rows(numbered, "file_name", "line_no", "line_text") == expected
    )


def test_reads_compressed_text(spark, tmp_path):
    (tmp_path / "poem.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert collect_sorted_rows(read_table(spark, tmp_path, "documents")) == [
        ("one\n",),
        ("two\n",),
    ]


def test_missing_input_raises(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": ["x"]})
    for name in ("play_facts", "retail_rows", "taxi_trips"):
        with pytest.raises(FileNotFoundError):
            read_table(spark, tmp_path, name)


def test_parquet_is_not_read_as_text(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "orders.parquet"))
    with pytest.raises(FileNotFoundError, match="but not documents"):
        read_table(spark, tmp_path, "documents")
    with pytest.raises(ValueError, match="is one table"):
        read_table(spark, tmp_path / "orders.parquet", "documents")


def test_reports_are_sorted_across_files_and_round_trip(spark, tmp_path):
    words = [
        *map(str, range(500)),
        '"q"',
        "back\\slash",
        "\\N",
        "é",
        "\U0001f600",
        "\uff5e",
    ]
    counts = spark.createDataFrame(
        [(word, len(word)) for word in words], "word string, n int"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_dir = sink_kv(counts, WORD_COUNT_FORMAT, tmp_path / "counts")
    assert len(list((tmp_path / "counts").glob("part-*"))) > 1
    assert read_lines(report_dir) == [f"{word}\t{len(word)}" for word in sorted(words)]
    assert collect_sorted_rows(scan_kv(spark, report_dir)) == [
        (word, str(len(word))) for word in sorted(words)
    ]


def test_report_file_count_is_capped_to_preserve_filename_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_RANGES", 3)
    counts = spark.range(100).selectExpr("string(id) AS word", "1 AS n")
    report_dir = sink_kv(counts, WORD_COUNT_FORMAT, tmp_path / "counts")
    assert len(list((tmp_path / "counts").glob("part-*"))) == 3
    assert read_lines(report_dir) == sorted(f"{n}\t1" for n in range(100))


def test_key_with_leading_byte_order_mark_round_trips(spark, tmp_path):
    counts = spark.createDataFrame(
        [("\ufeffa", "1"), ("\ufeffb", "2")], "word string, n string"
    )
    assert collect_sorted_rows(
        scan_kv(spark, sink_kv(counts, WORD_COUNT_FORMAT, tmp_path / "counts"))
    ) == collect_sorted_rows(counts)


def test_report_does_not_overwrite_existing_output(spark, tmp_path):
    write_files(tmp_path, {"part-0": ["kept\t1"]})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sink_kv(
            spark.createDataFrame([("new", 2)], "word string, n int"),
            WORD_COUNT_FORMAT,
            tmp_path,
        )
    assert read_lines(tmp_path) == ["kept\t1"]


def test_scan_kv_skips_malformed_lines(spark, tmp_path):
    report_dir = write_files(tmp_path, {"part-0": ["a\t1", "b", "c\t1\t2", "", "d\t"]})
    assert collect_sorted_rows(scan_kv(spark, report_dir)) == [("a", "1")]


def test_duplicate_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table_dir = tmp_path / "odd [name]"
    table = VersionedTable(spark, table_dir, "id bigint")
    assert collect_sorted_rows(table.read()) == []
    table.append("first", spark.range(2))
    table.append("first", spark.range(9))
    # Simulate a partial file left by an interrupted write.
    write_files(table_dir, {"v000002-second/added=all/part-0.parquet": ["cut off"]})
    assert (table.batches(), collect_sorted_rows(table.read())) == (
        ["first"],
        [(0,), (1,)],
    )
    table.append("second", spark.range(5, 6))
    assert collect_sorted_rows(VersionedTable(spark, table_dir).read()) == [
        (0,),
        (1,),
        (5,),
    ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint", part=F.col("id") % 2)
    for batch, changes in (("first", spark.range(4)), ("second", spark.range(2, 7, 2))):
        table.merge(
            batch,
            changes,
            lambda combined: combined.distinct(),
            table.parts_of(changes),
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,), (4,), (6,)]
    assert [path.name for path in tmp_path.glob("*second/*=*")] == ["whole=0"]


def test_append_compacts_only_fragmented_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint", part=F.col("id") % 2)
    table.max_pieces = 2
    for row_id in (1, 2, 4, 6, 8):
        table.append(
            str(row_id), spark.range(row_id, row_id + 1), parts={str(row_id % 2)}
        )
    assert collect_sorted_rows(VersionedTable(spark, tmp_path).read()) == [
        (1,),
        (2,),
        (4,),
        (6,),
        (8,),
    ]
    assert [folder[-9:] for folder in table.obsolete_folders()] == [
        "v000002-2",
        "v000003-4",
    ]


def test_single_batch_compacts_fragmented_partition_and_appends_to_others(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, "id bigint", part=F.col("id") % 2)
    table.max_pieces = 2
    for batch, (start, end) in {"a": (0, 2), "b": (2, 3), "c": (3, 5)}.items():
        table.append(batch, spark.range(start, end))
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(5)]
    assert {path.name for path in tmp_path.glob("*-c/*=*")} == {"whole=0", "added=1"}


def test_change_log_is_compacted_into_snapshot(spark, tmp_path):
    change_log = VersionedTable(spark, tmp_path, "id bigint")
    change_log.max_pieces = 2
    for batch in range(4):
        change_log.append(
            str(batch),
            spark.range(batch, batch + 2),
            lambda combined: combined.distinct(),
        )
    assert [row[0] for row in collect_sorted_rows(change_log.read())] == [
        0,
        1,
        2,
        3,
        3,
        4,
    ]
    assert [folder[-9:] for folder in change_log.obsolete_folders()] == [
        "v000001-0",
        "v000002-1",
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_result_cleans_up_only_its_own_staging_dirs(spark):
    def list_staging_dirs():
        return set(Path(shared_folder(spark)).glob("martwright/stage-*"))

    def duplicate_rows(df):
        return materialize_result(materialize, materialize(df).union(df))

    input_df = materialize(spark.range(2))
    dirs_before = list_staging_dirs()
    result = materialize_result(duplicate_rows, input_df)
    assert (
        result.count() == 4
        and dirs_before < list_staging_dirs()
        and len(list_staging_dirs() - dirs_before) == 1
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)

"""Test the tables and files written by the loading and publishing jobs."""

import csv
import datetime

import pytest
from pyspark.sql import functions as F

from martwright.plans.exports import loaders
from martwright.plans.exports.landing import split_export_folder, spool_row_count_check
from martwright.plans.exports.result_runs import publish_and_compare
from martwright.plans.listening.mart import (
    build_listening_mart,
    incremental_daily_plays,
    read_listening_mart,
)
from martwright.plans.listening.profiles import (
    apply_user_changes,
    read_user_profiles,
    upsert_user_dimension,
)
from martwright.plans.retail.rankings import orders_by_ship_date
from martwright.plans.retail.star import build_retail_star
from martwright.sources.layouts import LANDING_LAYOUTS
from martwright.sources.quarantine import write_with_quarantine
from martwright.sources.tables import read_table
from martwright.sources.versioned import VersionedTable, list_completed_versions
from tests.support import (
    export_lines,
    read_lines,
    collect_sorted_rows,
    settings,
    make_source,
    write_files,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_split_export_writes_all_data_lines_of_known_files(spark, odd_dir, tmp_path):
    result_df = split_export_folder(spark, odd_dir, output=str(tmp_path))
    data_line_counts = dict(collect_sorted_rows(result_df, "file_name", "n_data"))
    assert {path.name for path in tmp_path.iterdir()} == {
        layout.table for layout in LANDING_LAYOUTS
    }
    for layout in LANDING_LAYOUTS:
        table_df = spark.read.parquet(str(tmp_path / layout.table))
        assert table_df.columns == [
            "file_name",
            "line_no",
            *layout.types,
            "extra_fields",
        ]
        assert table_df.count() == data_line_counts[layout.file_name]


@pytest.mark.parametrize("lines_per_chunk", [1, 7])
def test_spool_blocks_may_span_chunks(spark, odd_dir, lines_per_chunk):
    chunked_df = spool_row_count_check(spark, odd_dir, lines_per_chunk=lines_per_chunk)
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(
        spool_row_count_check(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "load, n_fields",
    [
        (loaders.load_retail_csv, 21),
        (loaders.load_pipe_orders, 9),
        (loaders.load_pipe_customers, 8),
        (loaders.load_play_export, 11),
        (loaders.load_subscription_export, 7),
    ],
)
def test_loaders_quarantine_invalid_lines_or_raise_in_strict_mode(
    spark, odd_dir, output, load, n_fields
):
    result_df = load(spark, odd_dir, output=output)
    accepted_df = spark.read.parquet(f"{output}/outcome=accepted")
    assert len(accepted_df.drop("line_no", "status", "line_text").columns) == n_fields
    assert collect_sorted_rows(accepted_df, *result_df.columns) == collect_sorted_rows(
        result_df.filter("status = 'ok'")
    )
    invalid_df = result_df.filter("status != 'ok'").join(
        read_table(spark, odd_dir, "export_lines"), "line_no"
    )
    columns = ["line_no", "status", "line_text"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/outcome=quarantined"), *columns
    ) == collect_sorted_rows(invalid_df, *columns)
    with pytest.raises(Exception, match=" line in "):
        load(spark, odd_dir, strict=True)


def test_truncated_play_is_loaded_with_zero_measures(spark):
    lines = [
        '"20240105","7","u1"',
        'x,7,""',
        'x,7,"u',
        ",,u,,,,,1,1,0,5,1",
        ',,u,,,,,"1,5"',
    ]
    loaded_df = loaders.load_play_export(
        spark, export_lines(spark, {"streams_fact.csv": lines})
    )
    assert collect_sorted_rows(
        loaded_df, "line_no", "status", "play_day", "duration", "revenue"
    ) == [
        (1, "ok", datetime.date(2024, 1, 5), 0, 0),
        (2, "no_key", None, None, None),
        (3, "malformed", None, None, None),
        (4, "malformed", None, None, None),
        (5, "ok", None, 1.5, 0),
    ]


def test_loads_spooled_dimension_with_custom_schema(spark, tmp_path):
    first_block = [
        "SQL> SELECT a, b, c;",
        "",
        '"CODE","LABEL","SIZE"',
        '"1","old",1',
        '"2","cut',
    ]
    second_block = [
        '"CODE","LABEL","SIZE"',
        '"1","3"" x, y",7',
        ',"no id",1',
        "2 lignes selectionnees.",
    ]
    dimension_df = loaders.load_spooled_dimension(
        spark,
        write_files(tmp_path, {"sizes.lst": first_block + second_block}),
        file_name="sizes.lst",
        schema="code string, label string, size int",
        header="CODE",
    )
    assert collect_sorted_rows(dimension_df) == [("1", '3" x, y', 7)]


def test_publish_and_compare_classifies_changes(spark, output):
    old_df = spark.createDataFrame(
        [("gone", 1), ("kept", 2), ('"\\', 3)], "word string, n bigint"
    )
    new_df = spark.createDataFrame(
        [("new", 1), ("kept", 2), ('"\\', 4)], "word string, n bigint"
    )
    assert collect_sorted_rows(publish_and_compare(old_df, new_df, output)) == [
        ('"\\', 3, 4, "changed"),
        ("gone", 1, None, "removed"),
        ("kept", 2, 2, "same"),
        ("new", None, 1, "added"),
    ]


def test_shipment_listings_are_sorted(spark, odd_dir, output):
    result_df = orders_by_ship_date(spark, odd_dir, output=output)
    for sort_order, position_col in (
        ("ascending", "position_asc"),
        ("descending", "position_desc"),
    ):
        written_rows = csv.reader(read_lines(f"{output}/{sort_order}"))
        assert [
            (int(position), order_id) for position, _, order_id in written_rows
        ] == collect_sorted_rows(result_df, position_col, "order_id")


def test_star_schema_joins_reproduce_source_rows(spark, odd_dir, empty_dir, output):
    columns = [
        "row_id",
        "order_id",
        "customer_id",
        "product_id",
        F.col("sales").cast("double"),
    ]
    expected = collect_sorted_rows(read_table(spark, odd_dir, "retail_rows"), *columns)
    assert (
        collect_sorted_rows(build_retail_star(spark, odd_dir, output=output), *columns)
        == expected
    )
    joined_df = spark.read.parquet(f"{output}/sales_fact").drop(
        "customer_id", "product_id"
    )
    for entity in ("customer", "product"):
        dimension_df = spark.read.parquet(f"{output}/{entity}_dim")
        surrogate_keys, natural_keys = zip(
            *collect_sorted_rows(dimension_df, f"{entity}_key", f"{entity}_id")
        )
        assert list(surrogate_keys) == list(range(len(surrogate_keys))) and list(
            natural_keys
        ) == [None, *sorted(set(natural_keys[1:]))]
        joined_df = joined_df.join(dimension_df, f"{entity}_key")
    assert collect_sorted_rows(joined_df, *columns) == expected
    assert build_retail_star(spark, empty_dir).isEmpty()


def test_mart_reconciles_row_counts_and_ignores_incomplete_version(
    spark, odd_dir, output
):
    first_run_rows = collect_sorted_rows(
        build_listening_mart(spark, odd_dir, output=output)
    )
    # Simulate partial output from an interrupted run.
    write_files(output, {"v000002-build/outcome=accepted/part-0.parquet": ["cut off"]})
    assert read_listening_mart(spark, output).count() == len(first_run_rows)
    assert (
        collect_sorted_rows(build_listening_mart(spark, odd_dir, output=output))
        == first_run_rows
    )
    quarantined_df = read_listening_mart(spark, output, "quarantined")
    assert list_completed_versions(spark, output)[-1].number == 3
    assert quarantined_df.filter(
        "status = 'ok' OR original.loaded_on IS NULL"
    ).isEmpty()
    assert (
        len(first_run_rows) + quarantined_df.count()
        == read_table(spark, odd_dir, "play_facts").count()
    )


def test_task_starts_writing_before_reading_entire_partition(spark, tmp_path):
    table_dir = tmp_path / "table"
    count_files_udf = F.udf(
        lambda row_id: (
            len(list(table_dir.rglob("*.parquet"))) if row_id == 999_999 else None
        ),
        "int",
    )
    validated_df = spark.range(1_000_000, numPartitions=1).select(
        F.expr("if(id % 2 = 0, 'ok', 'bad') AS status"),
        F.expr("id % 3 AS month"),
        count_files_udf("id").alias("files_at_last_row"),
    )
    written_df = write_with_quarantine(validated_df, table_dir, ["month"])
    assert collect_sorted_rows(
        written_df.agg(F.count("*"), F.max("files_at_last_row"))
    ) == [(1_000_000, 6)]


@pytest.mark.parametrize("limit", [None, "2"])
def test_exceeding_concurrent_writer_limit_preserves_rows_and_restores_config(
    spark, output, limit
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    validated_df = spark.range(200, numPartitions=1).selectExpr(
        "id", "'ok' AS status", "id % 40 AS day"
    )
    with settings(spark, {config_key: limit} if limit else {}):
        written_df = write_with_quarantine(validated_df, output, ["day"])
        assert spark.conf.get(config_key, None) == limit
    assert collect_sorted_rows(
        written_df, *validated_df.columns
    ) == collect_sorted_rows(validated_df)


@pytest.mark.parametrize("job", [upsert_user_dimension, incremental_daily_plays])
@pytest.mark.parametrize("n_commits", [2, 3])
def test_batch_loads_resume_after_interruption(
    spark, data_dir, output, stop_after, job, n_commits
):
    source = data_dir / "sf0.001"
    with stop_after(n_commits):
        job(spark, source, output=output)
    expected = collect_sorted_rows(job(spark, source))
    assert collect_sorted_rows(job(spark, source, output=output)) == expected
    assert collect_sorted_rows(job(spark, source, output=output)) == expected


def test_late_arriving_plays_in_same_quarter_update_daily_totals(spark, output):
    def make_play(play_date, loaded_on):
        return {
            "play_date": play_date,
            "content_id": 1,
            "loaded_on": datetime.date(2024, *loaded_on),
        }

    plays = [
        make_play("20240105", (1, 6)),
        make_play("20240205", (2, 6)),
        make_play("2024-01-05", (3, 1)),
    ]
    incremental_daily_plays(
        spark, make_source(spark, play_facts=plays[:2]), output=output
    )
    totals_df = incremental_daily_plays(
        spark, make_source(spark, play_facts=plays[2:]), output=output
    )
    assert collect_sorted_rows(
        totals_df, F.month("play_day"), "n_plays", F.month("last_loaded_on")
    ) == [
        (1, 2, 3),
        (2, 1, 2),
    ]
    batches = VersionedTable(spark, output).batches()
    assert batches == ["2-through-2024-02-06", "3-through-2024-03-01"]


def test_resume_with_different_batch_boundaries_does_not_duplicate_rejected_rows(
    spark, odd_dir, output, stop_after
):
    with stop_after(3):
        upsert_user_dimension(spark, odd_dir, output=output)
    upsert_user_dimension(spark, odd_dir, output=output)
    changes_df = read_table(spark, odd_dir, "user_dynamic_dim")
    invalid_df = changes_df.filter("user_id IS NULL OR valid_from IS NULL")
    rejected_df = VersionedTable(spark, f"{output}/rejected").read()
    assert collect_sorted_rows(rejected_df, "line_no") == collect_sorted_rows(
        invalid_df, "line_no"
    )


def test_apply_user_changes_is_idempotent(spark, odd_dir, output):
    changes_df = read_table(spark, odd_dir, "user_dynamic_dim")
    for batch_id in ("monday", "monday", "monday-again"):
        apply_user_changes(changes_df, batch_id, output)
    profiles_df = read_user_profiles(spark, output)
    rejected_table = VersionedTable(spark, f"{output}/rejected")
    assert collect_sorted_rows(profiles_df) == collect_sorted_rows(
        upsert_user_dimension(spark, odd_dir, batches=5)
    )
    invalid_df = changes_df.filter("user_id IS NULL OR valid_from IS NULL")
    assert collect_sorted_rows(
        rejected_table.read(), *changes_df.columns
    ) == collect_sorted_rows(invalid_df)

"""Test that jobs return the same rows from text files and tables. All sample lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.jobs import JOBS
from martwright.operators.ranking import sort_rows
from martwright.plans.exports.downloads import load_taxi_csv, load_timetable_csv
from martwright.plans.exports.marts import export_marts_csv
from martwright.plans.exports.result_runs import compare_result_folders, report_history
from martwright.plans.orders.warehouse import order_warehouse_sql, sql_reports
from martwright.plans.retail.totals import profit_by_customer
from martwright.sources.schemas import TABLE_SCHEMAS
from martwright.sources.tables import read_table
from martwright.sources.typed_csv import sink_csv
from tests.support import (
    assert_same_rows,
    read_lines,
    collect_sorted_rows,
    make_source,
    write_files,
)

TRIP_LINE = '2018-03-11 02:30:00,2018-03-11 02:45:00,2,1.50,1,"",7,8,1,-9.00,0,0,0,'


def test_trips_round_trip_through_csv(spark, odd_dir, tmp_path):
    trips_df = read_table(spark, odd_dir, "taxi_trips")
    sink_csv(
        trips_df.repartition(3), ",".join(trips_df.columns), tmp_path / "in/january.csv"
    )
    load_taxi_csv(spark, tmp_path / "in", output=str(tmp_path / "out"))
    for subdir in ("in", "out"):
        assert collect_sorted_rows(
            read_table(spark, tmp_path / subdir, "taxi_trips")
        ) == collect_sorted_rows(trips_df)


def test_invalid_trip_lines_are_quarantined_by_loader_and_fail_report(spark, tmp_path):
    invalid_lines = {
        TRIP_LINE[:-1]: "malformed",
        TRIP_LINE.replace("-9.00", "n/d"): "bad_value",
        TRIP_LINE.replace("1.50", "1.505"): "bad_value",
        TRIP_LINE.replace(",2,", ",2.5,"): "bad_value",
        TRIP_LINE.replace("03-11", "02-30"): "bad_value",
    }
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": ['"PICKUP_TS",x', TRIP_LINE, "", TRIP_LINE, *invalid_lines]},
    )
    loaded_df = load_taxi_csv(spark, input_dir, output=str(tmp_path / "out"))
    valid_row = ("ok", datetime(2018, 3, 11, 2, 30), "", -9, None)
    actual = collect_sorted_rows(
        loaded_df, "status", "pickup_ts", "held_flag", "fare", "total"
    )
    assert actual == [
        *((status, *[None] * 4) for status in sorted(invalid_lines.values())),
        valid_row,
        valid_row,
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantined")).filter(
        "file_name = 'a.csv'"
    )
    assert collect_sorted_rows(quarantined_df, "line_text", "status") == sorted(
        invalid_lines.items()
    )
    with pytest.raises(Exception, match="line in a.csv"):
        JOBS["trip_avg_distance"].function(spark, input_dir).collect()


def test_timetable_infers_date_from_path_and_handles_times_past_midnight(
    spark, tmp_path
):
    invalid_lines = ["1,L,bus,0,3,S,25:61:00", "x,L,bus,0,3,S,", "1,L"]
    files = {
        "2024-03-09.csv": [
            "run_id,line",
            '1,"", Tram ,0,2,"Gare, ""Été""",26:30:00',
            "",
            *invalid_lines,
        ],
        "day=2024-03-10/part.csv": ["2,,,,,,00:00:00"],
        "undated/part.csv": ["3,,,,,,", "4,,,,,,08:00:00"],
    }
    input_dir = write_files(tmp_path / "2020-01-01", files)
    output = str(tmp_path / "out")
    overnight_row = (1, "", " Tram ", 0, 2, 'Gare, "Été"', datetime(2024, 3, 10, 2, 30))
    assert collect_sorted_rows(load_timetable_csv(spark, input_dir, output=output)) == [
        (date(2024, 3, 9), "26:30:00", *overnight_row),
        (date(2024, 3, 10), "00:00:00", 2, *[None] * 5, datetime(2024, 3, 10)),
        (None, None, 3, *[None] * 6),
    ]
    assert (
        collect_sorted_rows(read_table(spark, output, "transit_calls"))[0]
        == overnight_row
    )
    assert collect_sorted_rows(
        read_table(spark, f"{input_dir}/day=2024-03-10", "transit_calls"), "run_id"
    ) == [(2,)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantined"), "line_text"
    )
    assert quarantined_rows == sorted(zip([*invalid_lines, "4,,,,,,08:00:00"]))


def test_mart_reports_match_between_csv_exports_and_tables(
    spark, odd_dir, empty_dir, tmp_path
):
    output = str(tmp_path / "export")
    export_marts_csv(spark, odd_dir, output=output)
    filled_tables = {
        name: read_table(spark, odd_dir, name).fillna("") for name in TABLE_SCHEMAS
    }
    for job in (
        "avg_revenue_by_country_age",
        "streams_by_genre",
        "subscriptions_by_age_band",
    ):
        from_text, from_tables = (
            JOBS[job].function(spark, source).collect()
            for source in (output, filled_tables)
        )
        assert_same_rows(from_text, from_tables)
    with pytest.raises(FileExistsError):
        export_marts_csv(spark, empty_dir, output=output)


def test_export_preserves_values_and_dimension_row_order(spark):
    offers = [
        {
            "line_no": 9,
            "offer_id": 1,
            "offer_name": 'a,"b"\r\n',
            "monthly_price": Decimal("0.5"),
        },
        {"line_no": 2, "offer_name": "", "offer_type": " ID_"},
    ]
    source = make_source(spark, **dict.fromkeys(TABLE_SCHEMAS, []))
    source |= make_source(
        spark, offer_dim=offers, play_facts=[{"play_date": "SQL>"}] * 2
    )
    assert collect_sorted_rows(export_marts_csv(spark, source)) == [
        ("offre_dimension.csv", 1, ',""," ID_",,,,,,,'),
        ("offre_dimension.csv", 2, '1,"a,""b""  ",,0.50,,,,,,'),
        *[("streams_fact.csv", None, '"SQL>",,,,,,,,,,')] * 2,
    ]


@pytest.mark.parametrize("is_sorted, n_scans", [(False, 1), (True, 2)])
def test_csv_sink_avoids_redundant_scans(spark, tmp_path, is_sorted, n_scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(number):
        rows_read.add(1)
        return (number,)

    df = spark.sparkContext.parallelize(range(100), 2).map(count_row).toDF("id long")
    sink_csv(sort_rows(df, ["id"]) if is_sorted else df, "ID_", tmp_path / "[a] 100%41")
    lines = read_lines(tmp_path / "[a] 100%41")
    assert [line for line in lines if line != "ID_"] == [
        str(number) for number in range(100)
    ]
    assert all(
        len(part_file.read_text().split()) > 1
        for part_file in tmp_path.glob("*/part-*")
    )
    assert rows_read.value == 100 * n_scans


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_csv_sink_writes_single_header_for_empty_or_all_null_input(
    spark, tmp_path, n_rows
):
    nulls_df = spark.range(0, n_rows, 1, 1).select(
        F.lit(None).cast("string").alias("name")
    )
    sink_csv(sort_rows(nulls_df, ["name"]), "ID_", tmp_path / "out")
    with pytest.raises(Exception, match="already exists"):
        sink_csv(nulls_df, "ID_", tmp_path / "out")
    [part_file] = tmp_path.glob("out/part-*")
    assert part_file.read_text() == "ID_\n" + "\n" * n_rows


def test_sql_reports_match_between_pipe_delimited_files_and_warehouse(spark, tmp_path):
    customers = ["7|Old|||||||", "007|Ada||x||x|||", "7|Cut|", "x|No key|||||||", ""]
    orders = ["1|7|F|1.5|2024-01-01|low||||"] * 2 + ["2|8|F|1|2024-01-01|||||"]
    orders += ["3|7|F|1e3|2024-01-01|||||", "4|7|F|1|2024-02-30|||||"]
    input_dir = write_files(
        tmp_path / "in", {"customers.tbl": customers, "orders.tbl": orders}
    )
    output = str(tmp_path / "out")
    assert collect_sorted_rows(
        order_warehouse_sql(spark, input_dir, output=output)
    ) == [
        *[("customer_orders", 7, "Ada", "", None)] * 2,
        ("customer_spend", 7, "Ada", None, 3),
    ]
    expected_statuses = ["bad_custkey", "bad_orderdate", "bad_totalprice", "malformed"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantined"), "status"
    ) == list(zip(expected_statuses))
    for source in (input_dir, output):
        report_df = sql_reports(spark, source, report="customer_orders")
        assert (
            collect_sorted_rows(report_df)
            == [("customer_orders", "7", "Ada", "low")] * 2
        )


def test_decimal_reports_are_compared_in_numeric_run_order(spark, tmp_path):
    run_files = {
        "mean-99/part-0": ["a\t1.5", "b\t2", "c\t1", "empty\t", "word\tNaN", "x\t1\t2"],
        "mean-100/part-0": ["a\t+15,0000000001e-1", "b\t-2", "d\t0"],
        "mean-101/part-0": [],
        "other-5/part-0": ["a\t7"],
    }
    history = collect_sorted_rows(
        report_history(spark, write_files(tmp_path, run_files))
    )
    assert [row[2:] for row in history if row[1] == 100] == [
        ("a", 1.50000000001, 1.5, "same"),
        ("b", -2, 2, "changed"),
        ("c", None, 1, "removed"),
        ("d", 0, None, "added"),
    ]
    other_run_statuses = [(row[1], row[5]) for row in history if row[1] != 100]
    assert other_run_statuses == [(99, "added")] * 3 + [(101, "removed")] * 3 + [
        (5, "added")
    ]
    diff_df = compare_result_folders(
        spark, tmp_path / "other-5", previous=str(tmp_path / "mean-99")
    )
    assert collect_sorted_rows(diff_df, "word", "status") == [
        ("a", "added"),
        ("b", "removed"),
        ("c", "removed"),
    ]


def test_retail_reports_parse_decimal_formats_without_rounding(spark, tmp_path):
    profits = [".5", "1.0E-4", "+2", *["0.00004"] * 1000]
    lines = [f"1,o,,,,C1{',' * 12}1,1,0,{profit}" for profit in profits]
    assert collect_sorted_rows(
        profit_by_customer(spark, write_files(tmp_path, {"a.csv": lines}))
    ) == [("C1", 2.5401)]

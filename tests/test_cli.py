"""End-to-end CLI tests, from input text files to output reports. All rows are synthetic."""

import csv
import gzip
import re
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

import martwright
from martwright.cli import build_parser, main
from martwright.jobs import JOBS
from martwright.sources import reports
from martwright.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_lines,
    collect_sorted_rows,
    settings,
    write_files,
)

POEM_FILES = {
    "poem.txt": ["  the cat, the École", "", "l'école the cat,"],
    "more/end.txt": ["ÉCOLE b"],
}
LISTENING_FILES = {
    "streams_fact.csv": [
        "SQL> SELECT * FROM streams_fact;",
        '"ID_DATE","ID_TEMPS","ID_UTILISATEUR"',
        '"20240101","1","u1","l","s","c1","d",100,1,3,1',
        '"20240101","1"," u1","l","s","c1","d",,2,,1',
        '"20240101","1","u1","l","s","c2","d",n/d,1,abc,0',
        '"20240101","1","u2","l","s","c2","d","1,5",1,"0,5",1',
        '"20240101","1","u2","l","s","c2","d"',
        '"20240101","1","u3","l","s","c9","d",1,1,1,1',
        "",
        "6 lignes selectionnees.",
    ],
    "utilisateur_statique_dimension.csv": [
        '"ID_UTILISATEUR","NOM","PAYS"',
        '"u1","A","Elsewhere"',
        '"u1","A, jr","North","2024-01-01","more"',
        '"u2","B",""',
        '"u3","C","Inconnu"',
    ],
    "utilisateur_dynamique_dimension.csv": [
        "u1,,,18-25",
        "u2,,,26-35",
        "u3,,,26-35",
        "u2,cut",
    ],
    "contenu_dimension.csv": [
        "ID_CONTENU,a,b,c,d,GENRE",
        "c1,,,,,Pop|Rock",
        "c2,,,,,Jazz",
    ],
    "streams_fact.csv.bak": ['"20240101","1","u1","l","s","c1","d",9,9,9,9'],
}
SUBSCRIPTION_FILES = {
    "abonnement_facts.csv": [
        "ID_date,ID_offre,ID_region,ID_segment,nouveaux,actifs,desabonnements",
        "1,1,7,3,5,100,1.9",
        "1,1,7,3,5,100,1.9",
        "1,01,7,4,5,100,50",
        "1,2,7,4,5",
        "1,2,7",
    ],
    "offre_dimension.csv": ["ID_offre,nom,type", "1,a,Solo", "2,b,Duo"],
    "region_dimension.csv": ["7,,,,,,Europe"],
    "segment_utilisateurs_dimension.csv": ["ID_segment,nom", "3,18-25", "4,66+"],
}
PIPE_FILES = {
    "customers.tbl": ["10|Old|", "10|Ada|x|", "9|Bo|", "8||", "7|No orders|"],
    "orders.tbl": [
        "1|9|F|slow|",
        "2|10|F|fast|",
        "2|10|F|fast|",
        "3|8|F|x|",
        "4|09|F|x|",
        "5",
    ],
}


def make_retail_line(
    row_id, order, product, name="Desk", sales="10.5", quantity="2", profit="-1.25"
):
    prefix = f"{row_id},{order},1/5/2023,1/6/2023,Air,C1,Ada,Home,X,City,Ohio,1,East"
    return f"{prefix},{product},Tools,Saws,{name},{sales},{quantity},0.1,{profit}"


RETAIL_HEADER = "Row ID,Order ID"
RETAIL_FILES = {
    "east.csv": [
        RETAIL_HEADER,
        make_retail_line(1, "9", "P1", '"Saw, 3"" wide"'),
        RETAIL_HEADER,
    ],
    "west.csv": [
        make_retail_line(2, "9", "P2", quantity="3"),
        "",
        make_retail_line(3, "10", "P1"),
    ],
    **SUBSCRIPTION_FILES,
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a job on the given files and return its exit code and printed output directory."""

    def run_job(job, files, *options):
        input_dir = write_files(tmp_path / "input", files)
        exit_code = main(
            [job, "--input", input_dir, "--output", str(tmp_path / "result"), *options]
        )
        return exit_code, capsys.readouterr().out.strip()

    return run_job


@pytest.mark.parametrize(
    "command, files, expected",
    [
        (
            "word_count",
            POEM_FILES,
            ["b\t1", "cat,\t2", "l'école\t1", "the\t3", "ÉCOLE\t1", "École\t1"],
        ),
        ("word_count_clean --min-count 3", POEM_FILES, ["école\t3"]),
        (
            "word_count_clean --min-count 3 --min-length 3",
            POEM_FILES,
            ["the\t3", "école\t3"],
        ),
        ("topk_words --k 3", POEM_FILES, ["the\t3", "cat,\t2", "b\t1"]),
        ("topk_words --k -4", POEM_FILES, ["the\t3"]),
        (
            "join_customer_orders",
            PIPE_FILES,
            ["10\tAda | fast", "10\tAda | fast", "9\tBo | slow"],
        ),
        (
            "avg_revenue_by_country_age",
            LISTENING_FILES,
            [" - 26-35\t0.25", "North - 18-25\t1.5"],
        ),
        (
            "avg_duration_by_country_age_genre",
            LISTENING_FILES,
            [" - 26-35 - Jazz\t1.5", "North - 18-25 - Pop|Rock\t50.0"],
        ),
        ("streams_by_content", LISTENING_FILES, ["c1\tPop|Rock,3", "c2\tJazz,2"]),
        (
            "streams_by_genre --measure nb_valid",
            LISTENING_FILES,
            ["Jazz\t1", "Pop|Rock\t2"],
        ),
        (
            "churn_by_offer_continent",
            SUBSCRIPTION_FILES,
            ["Duo - Europe\t0", "Solo - Europe\t2"],
        ),
        ("subscriptions_by_age_band", SUBSCRIPTION_FILES, ["18-25\t2", "66+\t2"]),
        ("profit_by_customer", RETAIL_FILES, ["C1\t-3.75"]),
        ("sales_by_date_state", RETAIL_FILES, ["1/5/2023 - Ohio\t31.5"]),
        ("sales_by_date_category", RETAIL_FILES, ["1/5/2023 - Tools\t31.5"]),
        (
            "order_basket_stats",
            RETAIL_FILES,
            [
                "10\tProduits Uniques: 1, Total Exemplaires: 2.0",
                "9\tProduits Uniques: 2, Total Exemplaires: 5.0",
            ],
        ),
    ],
)
def test_reports_from_text_files(run, command, files, expected):
    job, *options = command.split()
    exit_code, output_dir = run(job, files, *options)
    assert exit_code == 0 and re.search(r"/result-\d{10}$", output_dir)
    assert read_lines(output_dir) == expected


@pytest.mark.parametrize(
    "options, row_ids",
    [([], "123"), (["--no-descending"], "312"), (["--key", "product_id"], "213")],
)
def test_sorts_retail_files(run, options, row_ids):
    exit_code, output_dir = run("sort_by_key_desc", RETAIL_FILES, *options)
    rows_by_id = {fields[0]: fields for fields in csv.reader(read_lines(output_dir))}
    assert exit_code == 0 and "".join(rows_by_id) == row_ids
    assert len(rows_by_id["1"]) == 21 and rows_by_id["1"][16] == 'Saw, 3" wide'


def test_non_numeric_retail_measure_fails_even_if_not_aggregated(run, caplog):
    exit_code, _ = run(
        "profit_by_customer",
        {"retail.csv": [make_retail_line(1, "9", "P1", sales="n/a")]},
    )
    assert exit_code == 1 and "bad_measure line in retail.csv" in caplog.text


def test_subscription_line_with_trailing_comma_is_counted(run):
    files = SUBSCRIPTION_FILES | {"abonnement_facts.csv": ["1,1,7,3,5,100,2,"]}
    assert read_lines(run("subscriptions_by_age_band", files)[1]) == ["18-25\t1"]


def test_streams_by_genre_also_writes_content_totals(run):
    _, output_dir = run("streams_by_genre", LISTENING_FILES)
    assert read_lines(f"{output_dir}-details") == ["c1\tPop|Rock,3", "c2\tJazz,2"]


@pytest.mark.parametrize("taken", ["result-7", "result-7-details"])
def test_writes_nothing_if_an_output_directory_exists(
    run, tmp_path, monkeypatch, taken
):
    monkeypatch.setattr(reports.time, "time", lambda: 7)
    write_files(tmp_path / taken, {"part-0": ["kept"]})
    assert run("streams_by_genre", LISTENING_FILES)[0] == 1
    assert [path.name for path in tmp_path.glob("result*")] == [taken]
    assert read_lines(tmp_path / taken) == ["kept"]


def test_table_output_defaults_to_parquet(spark, run):
    exit_code, output_dir = run("text_profile", POEM_FILES)
    assert exit_code == 0 and collect_sorted_rows(spark.read.parquet(output_dir)) == [
        (4, 9, 6)
    ]


def test_table_output_supports_csv_and_never_overwrites(run):
    exit_code, output_dir = run("text_profile", POEM_FILES, "--table-format", "csv")
    assert exit_code == 0 and read_lines(output_dir) == [
        "n_lines,n_tokens,n_distinct",
        "4,9,6",
    ]
    assert run("most_frequent_word", POEM_FILES)[0] == 1
    assert read_lines(output_dir)[-1] == "4,9,6"


def test_line_counts_are_written_alongside_split_tables(spark, run):
    _, output_dir = run(
        "split_export_folder", PIPE_FILES | {"notes.txt": ["", "ID_x", "hello"]}
    )
    assert spark.read.parquet(f"{output_dir}/pipe_orders").count() == 6
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/line_counts")) == [
        ("customers.tbl", True, 0, 0, 5),
        ("notes.txt", False, 1, 1, 1),
        ("orders.tbl", True, 0, 0, 6),
    ]


@pytest.mark.parametrize(
    "job",
    [
        "split_export_folder",
        "spool_row_count_check",
        "load_spooled_sources",
        "spend_by_customer",
    ],
)
def test_landing_directory_and_export_lines_table_produce_same_rows(
    spark, odd_dir, tmp_path, job
):
    files = defaultdict(list)
    for _, name, line in collect_sorted_rows(
        read_table(spark, odd_dir, "export_lines")
    ):
        files[name].append(line)
    from_files, from_table = (
        JOBS[job].function(spark, source).drop("start_line").collect()
        for source in (write_files(tmp_path, files), odd_dir)
    )
    assert_same_rows(from_files, from_table)


@pytest.mark.parametrize(
    "job, files",
    [
        ("split_export_folder", PIPE_FILES | SUBSCRIPTION_FILES),
        ("join_customer_orders", PIPE_FILES),
        ("avg_duration_by_country_age_genre", LISTENING_FILES),
        ("churn_by_offer_continent", SUBSCRIPTION_FILES),
        ("stream_churn_totals", SUBSCRIPTION_FILES),
        (
            "profit_by_customer",
            SUBSCRIPTION_FILES | {"retail.csv": RETAIL_FILES["west.csv"]},
        ),
    ],
)
def test_reads_gzipped_and_multipart_exports(spark, tmp_path, job, files):
    plain_dir = write_files(tmp_path / "plain", files)
    parts = {
        f"{name}/{n:02}.csv": [line]
        for name in files
        for n, line in enumerate(files[name])
    }
    gzip_dir = tmp_path / "packed"
    gzip_dir.mkdir()
    for name in files:
        (gzip_dir / f"{name}.gz").write_bytes(
            gzip.compress(Path(plain_dir, name).read_bytes())
        )
    expected = collect_sorted_rows(JOBS[job].function(spark, plain_dir))
    assert expected
    for source in (write_files(tmp_path / "parts", parts), gzip_dir):
        assert collect_sorted_rows(JOBS[job].function(spark, source)) == expected


def test_conf_option_sets_spark_config_from_key_value_pair(spark, run):
    with settings(spark, {"spark.note": "before"}):
        assert run("text_profile", POEM_FILES, "--conf", "spark.note=a=b")[0] == 0
        assert spark.conf.get("spark.note") == "a=b"
    with pytest.raises(SystemExit, match="2"):
        run("text_profile", POEM_FILES, "--conf", "spark.note")


def test_non_integer_k_exits_with_usage_error(tmp_path):
    arguments = ["topk_words", "--input", "in", "--output", str(tmp_path), "--k", "2.5"]
    root = Path(martwright.__file__).parents[1]
    command = [sys.executable, "-m", "martwright", *arguments]
    assert subprocess.run(command, cwd=root, timeout=60).returncode == 2


def test_every_job_is_documented_in_help_and_readme():
    readme = (Path(martwright.__file__).parents[1] / "README.md").read_text("utf-8")
    help_text = build_parser().format_help()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []

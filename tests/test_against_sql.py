"""Tests that each job with a reference ``.sql`` file matches DuckDB's result for that query."""

import pytest

from martwright.jobs import JOBS
from tests.odd_tables import write_edge_case_tables
from tests.support import SQL_FILES, assert_matches_sql, settings

parametrize_sql_files = pytest.mark.parametrize(
    "sql_file", SQL_FILES, ids=lambda path: path.stem
)


def assert_job_matches_sql(spark, sql_file, tables_dir):
    result = JOBS[sql_file.stem].function(spark, str(tables_dir))
    assert_matches_sql(result, sql_file.read_text("utf-8"), tables_dir)


@parametrize_sql_files
def test_matches_sql_on_sample_tables(spark, data_dir, sql_file):
    assert_job_matches_sql(spark, sql_file, data_dir / "sf0.01")


@parametrize_sql_files
def test_matches_sql_on_edge_case_tables(spark, odd_dir, sql_file):
    assert_job_matches_sql(spark, sql_file, odd_dir)


@parametrize_sql_files
def test_matches_sql_on_empty_tables(spark, empty_dir, sql_file):
    assert_job_matches_sql(spark, sql_file, empty_dir)


@pytest.fixture(scope="module")
def skewed_dir(data_dir, tmp_path_factory):
    """Write edge-case tables large enough to trigger hot key handling."""
    tables_dir = tmp_path_factory.mktemp("skewed")
    write_edge_case_tables(data_dir / "sf0.01", tables_dir)
    return tables_dir


@pytest.mark.parametrize(
    "job",
    [
        "avg_duration_by_country_age_genre",
        "build_listening_mart",
        "join_customer_orders",
        "listening_rollup",
        "listening_sessions",
        "sales_star_join",
        "top_content_by_country",
    ],
)
def test_matches_sql_with_hot_keys_and_auto_broadcast_disabled(spark, skewed_dir, job):
    [sql_file] = (path for path in SQL_FILES if path.stem == job)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_job_matches_sql(spark, sql_file, skewed_dir)

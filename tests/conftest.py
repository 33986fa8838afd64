"""Shared fixtures for the Spark session and sample tables."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from martwright.jobs import JOBS
from martwright.session import start_session
from martwright.sources.versioned import VersionedTable
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import collect_sorted_rows, make_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "martwright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "3000",
            # The optimizing JIT and per-session class loaders only slow thousands of tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir / "sf0.001", folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir / "sf0.001", folder)
    return folder


@pytest.fixture
def result(spark):
    """Run a job and return its sorted rows. Pass each table as column names followed by rows."""

    def run_job(job, options=None, **tables):
        records = {
            name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
            for name, (columns, *rows) in tables.items()
        }
        return collect_sorted_rows(
            JOBS[job].function(spark, make_source(spark, **records), **(options or {}))
        )

    return run_job


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that fails a job right after a given number of batch commits."""

    @contextmanager
    def inject_failure(n_commits):
        original_commit = VersionedTable._commit
        commit_counter = itertools.count(1)

        def commit_then_fail(*args):
            original_commit(*args)
            if next(commit_counter) == n_commits:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(VersionedTable, "_commit", commit_then_fail)
            yield

    return inject_failure

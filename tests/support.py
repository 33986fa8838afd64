"""Helpers to build small tables and to compare results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import martwright
from martwright.sources.schemas import TABLE_SCHEMAS

SQL_FILES = sorted(Path(martwright.__file__).parent.rglob("*.sql"))
DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def make_source(spark, **rows_by_table):
    """Build a source from dicts. ``line_no`` defaults to the row number, other columns to null."""
    source = {}
    for name, records in rows_by_table.items():
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        assert all(set(record) <= set(schema.names) for record in records)
        numbered = [
            {"line_no": line_no, **record} for line_no, record in enumerate(records, 1)
        ]
        data = [
            tuple(record.get(column) for column in schema.names) for record in numbered
        ]
        source[name] = spark.createDataFrame(data, schema)
    return source


def export_lines(spark, files):
    """Build a source whose ``export_lines`` table contains the given lines of each file."""
    records = [
        {"file_name": name, "line_text": line}
        for name, lines in files.items()
        for line in lines
    ]
    return make_source(spark, export_lines=records)


def write_files(directory, files):
    """Write each file's lines under the directory and return the directory path as a string."""
    for name, lines in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(directory)


def read_lines(directory):
    """Read the lines of an output directory's part files in filename order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]]


def evaluate(spark, column_fn, texts):
    """Apply a Column function to each text and collect the results."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls last."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(df, sql, tables_dir):
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    conn = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    expected_schema = conn.execute(f"DESCRIBE {sql}").fetchall()
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == [
        tuple(column[:2]) for column in expected_schema
    ]
    assert_same_rows(df.collect(), conn.execute(sql).fetchall())


@contextmanager
def settings(spark, values):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row):
    return [
        (value is None, f"{value:.6g}" if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

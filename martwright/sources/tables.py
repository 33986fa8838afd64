"""Resolve a job's input tables from its ``source``.

A source is one of:

* a warehouse directory containing ``<table>.parquet`` files or directories;
* a landing directory containing text exports, identified by file name;
* a mapping from table names to DataFrames.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import (
    PathLike,
    join_path,
    exists,
    file_size,
    find,
    input_files,
    escape_glob,
)
from martwright.sources.exports import get_table_files, parse_table, scan_export
from martwright.sources.layouts import Layout
from martwright.sources.lines import scan_text
from martwright.sources.schemas import TABLE_SCHEMAS

Source = PathLike | Mapping[str, DataFrame]

_SPLIT_BYTES = 128 * 2**20


def table_path(folder: PathLike, table_name: str) -> str:
    """Return the path of a table in a warehouse directory."""
    return join_path(folder, f"{table_name}.parquet")


def has_table(spark: SparkSession, source: Source, table_name: str) -> bool:
    """Check whether the table exists in a mapping or warehouse directory."""
    if isinstance(source, Mapping):
        return table_name in source
    return exists(spark, table_path(source, table_name))


def is_text_source(spark: SparkSession, source: Source, table_name: str) -> bool:
    """Check whether the table must be parsed from text files in a landing directory."""
    if isinstance(source, Mapping) or exists(spark, table_path(source, table_name)):
        return False
    if os.fspath(source).rstrip("/").endswith(".parquet"):
        raise ValueError(f"{source} is one table; name the folder that holds it")
    if find(spark, source, f"{{{','.join(TABLE_SCHEMAS)}}}.parquet"):
        raise FileNotFoundError(f"{source} holds Parquet tables, but not {table_name}")
    return True


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read the named table from a source."""
    if isinstance(source, Mapping):
        return source[table_name]
    if is_text_source(spark, source, table_name):
        return parse_table(
            scan_text(spark, *get_table_files(source, table_name)), table_name
        )
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        escape_glob(table_path(source, table_name))
    )


def read_export(
    spark: SparkSession, source: Source, layout: Layout, numbered: bool = True
) -> DataFrame:
    """Read the lines of one export from a landing directory or the ``export_lines`` table.

    Pass ``numbered=False`` when line order does not matter, to avoid materializing text input.
    """
    if is_text_source(spark, source, "export_lines"):
        return scan_export(spark, source, layout.file_name, numbered)
    return read_table(spark, source, "export_lines").filter(
        F.col("file_name") == layout.file_name
    )


def write_table(frame: DataFrame, folder: PathLike) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the directory already exists."""
    frame.write.parquet(os.fspath(folder), mode="errorifexists")
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(folder))


def write_tables(tables_by_path: Mapping[str, DataFrame]) -> None:
    """Write new tables to their paths concurrently, so small writes do not leave cores idle."""
    with ThreadPoolExecutor(len(tables_by_path)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(write_table), df, path
            )
            for path, df in tables_by_path.items()
        ]
    for future in futures:
        future.result()


def repartition_small_scan(frame: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small to use them otherwise.

    Only worthwhile before expensive per-row work. Scans with enough files or bytes are not shuffled.
    """
    spark = frame.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = input_files(frame)
    if not 0 < len(files) < parallelism:
        return frame
    is_small = sum(file_size(spark, uri) for uri in files) < parallelism * _SPLIT_BYTES
    return frame.repartition(parallelism) if is_small else frame

"""Read-only path lookups on any file system that Spark supports (local, HDFS, object stores).

PySpark has no public API for these, so this module calls into the JVM.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

PathLike = str | os.PathLike


def join_path(folder: PathLike, *parts: str) -> str:
    """Join path components. Unlike ``pathlib``, this preserves the ``//`` in a URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *parts])


def escape_glob(path: PathLike) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", os.fspath(path))


def resolve_hadoop_path(spark: SparkSession, path: PathLike):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: PathLike) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: PathLike) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def make_relative_path_fn(
    spark: SparkSession, folder: PathLike
) -> Callable[[str], str]:
    """Return a function that converts the URI of a file under ``folder`` to a relative path."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toUri().getPath()
    return lambda uri: unquote(urlsplit(uri).path).removeprefix(root).lstrip("/")


def is_folder(spark: SparkSession, path: PathLike) -> bool:
    """Check whether the path is a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def input_files(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``input_files``."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def find(spark: SparkSession, folder: PathLike, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    statuses = fs.globStatus(hadoop_path)
    if statuses is None:
        return []
    return sorted(
        _java_array_to_strings(
            spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
    )


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to a list of strings, avoiding a Py4J round trip per element."""
    joined = spark._jvm.scala.collection.mutable.ArraySeq.make(java_array).mkString(
        "\0"
    )
    return joined.split("\0") if joined else []

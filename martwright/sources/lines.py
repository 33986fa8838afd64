"""Read text files as DataFrames with ``file_name``, ``line_text`` and optionally ``line_no``."""

from __future__ import annotations

import os
import re
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from martwright.filesystem import PathLike, input_files, escape_glob
from martwright.scratch import materialize
from martwright.session import fits_broadcast

# SQL client output found in spooled exports: the prompt and the row count after each query.
PROMPT = "SQL>"
FOOTER_SUFFIX = r" lignes selectionnees\.\z"
# Header prefixes: an ID column in mart exports, the row counter in the retail file.
MART_HEADER_START = "ID_"
RETAIL_HEADER_START = "Row ID,"

_NOISE_PATTERN = rf" *+\z|{PROMPT}|[0-9]++{FOOTER_SUFFIX}"
# Matches either header prefix, allowing double quotes before each character.
_HEADER_PATTERN = "|".join(
    '"*+'.join(["", *prefix]) for prefix in (MART_HEADER_START, RETAIL_HEADER_START)
)

_SPLIT_KEYS = ("file_path", "file_block_start")
# monotonically_increasing_id() starts at n * 2^33 in partition n.
ROW_INDEX_BITS = 33
# At 128 MB per split, this covers 256 TB of text with a broadcast of about 50 MB.
_MAX_BROADCAST_SPLITS = 2_000_000


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def line_kind(line: Column) -> Column:
    """Classify a line as "noise" (blank, prompt or row count), "header" or "data"."""
    is_noise = line.rlike(rf"\A(?:{_NOISE_PATTERN})")
    return F.when(is_data(line), "data").when(is_noise, "noise").otherwise("header")


def is_data(line: Column) -> Column:
    """Check whether the line is neither a header nor SQL client noise."""
    return ~line.rlike(rf"\A(?:{_NOISE_PATTERN}|{_HEADER_PATTERN})")


def uri_encode_name(file_name: str) -> str:
    """Percent-encode a file name the way Spark does in file URIs."""
    return "".join(
        c if c > "\xa0" else quote(c, safe="!$&'()*+,;=:@") for c in file_name
    )


def load_text_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Recursively read text lines from the paths, with the source file URI as ``file_path``.

    ``loaded_on`` is the source file's last modification date.
    """
    raw_df = reader.text(paths, recursiveFileLookup=True)
    # The file name is percent-encoded except for plus signs, so escape those before decoding.
    encoded_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return raw_df.select(
        F.when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("file_name"),
        F.col("value").alias("line_text"),
        F.to_date("_metadata.file_modification_time").alias("loaded_on"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def list_files(spark: SparkSession, path: PathLike, pattern: str) -> DataFrame:
    """List ``file_path``, ``file_size`` and ``loaded_on`` for non-empty ``scan_text`` inputs."""
    files_df = spark.read.load(os.fspath(path), "binaryFile", recursiveFileLookup=True)
    loaded_on = F.to_date("modificationTime").alias("loaded_on")
    metadata_df = files_df.select(
        "_metadata.file_path", "_metadata.file_size", loaded_on
    )
    return metadata_df.filter(F.col("file_path").rlike(pattern))


def scan_text(spark: SparkSession, path: PathLike, pattern: str = "") -> DataFrame:
    """Read files whose URI matches ``pattern`` using ``load_text_lines``; raise if none match."""
    lines = load_text_lines(spark.read, os.fspath(path))
    all_files = input_files(lines)
    matched_files = [
        escape_glob(unquote(uri)) for uri in all_files if re.search(pattern, uri)
    ]
    if not matched_files:
        raise FileNotFoundError(f"no file matching {pattern!r} in {path}")
    return (
        lines
        if len(matched_files) == len(all_files)
        else load_text_lines(spark.read, matched_files)
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of ``scan_text``, at the cost of materializing it once.

    Numbering continues across files that share a ``file_name``, such as successive deliveries.
    Paths are taken in natural sort order, so ``day9`` comes before ``day10``.
    """
    staged_df = materialize(lines.withColumn("serial", F.monotonically_increasing_id()))
    if fits_broadcast(staged_df):
        # Avoid a join so the optimizer's size estimate for this table stays small.
        file_window = Window.partitionBy("file_name").orderBy(
            *_split_sort_keys(), "serial"
        )
        numbered_df = staged_df.withColumn(
            "line_no", F.row_number().over(file_window).cast("bigint")
        )
    else:
        numbered_df = _number_lines_by_split(staged_df)
    return numbered_df.select("line_no", "file_name", "line_text")


def _split_sort_keys() -> list[Column | str]:
    padded_path = F.regexp_replace("file_path", "[0-9]+", "0" * 20 + "$0")
    return [F.regexp_replace(padded_path, "0*([0-9]{20,})", "$1"), *_SPLIT_KEYS]


def _number_lines_by_split(staged_df: DataFrame) -> DataFrame:
    """Compute ``line_no`` as the position within a split plus the line count of earlier splits.

    Only one summary row per split is sorted, so large files are still read in parallel.
    """
    lines = staged_df.withColumns(
        {
            "task": F.shiftright("serial", ROW_INDEX_BITS),
            "split": F.xxhash64(*_SPLIT_KEYS),
        }
    )
    file_window = Window.partitionBy("file_name").orderBy(*_split_sort_keys())
    lines_before = F.sum("n_lines").over(file_window) - F.col("n_lines")
    offsets_df = materialize(
        lines.groupBy("task", "split", "file_name", *_SPLIT_KEYS)
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("n_lines"))
        .select(
            "task", "split", (lines_before + 1 - F.col("first_serial")).alias("shift")
        )
    )
    if offsets_df.count() <= _MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    joined_df = lines.join(offsets_df, ["task", "split"])
    return joined_df.withColumn("line_no", F.col("serial") + F.col("shift"))

"""Identify the deliveries in a source so that an incremental job loads each exactly once.

A delivery is a text file, or the rows for one ``loaded_on`` date in a Parquet file or DataFrame.
It is identified by its path relative to the source, so touching a file or moving the whole source
has no effect. The driver-side lists grow with the number of files, like Spark's own file listing.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import make_relative_path_fn
from martwright.sources.exports import get_table_files, parse_table
from martwright.sources.lines import list_files, scan_text
from martwright.sources.tables import Source, is_text_source, read_table


class Delivery(NamedTuple):
    """An input batch identified by ``name``. ``size``, in bytes or rows, detects changes."""

    name: str
    size: int
    loaded_on: datetime.date
    file_path: str


class Deliveries:
    """List and read the deliveries of one source table."""

    def __init__(self, spark: SparkSession, source: Source, table: str) -> None:
        self._spark = spark
        self._source = source
        self._table = table
        self._is_text = is_text_source(spark, source, table)
        if self._is_text:
            self._rows = scan_text(spark, *get_table_files(source, table))
        else:
            path = (
                F.lit("")
                if isinstance(source, Mapping)
                else F.col("_metadata.file_path")
            )
            self._rows = read_table(spark, source, table).withColumn("file_path", path)

    def pending(self, loaded: Mapping[str, int]) -> list[Delivery]:
        """Return the deliveries that are not in ``loaded``, a mapping of delivery name to size.

        Raises ``ValueError`` if a loaded delivery has changed, or if a loaded date is now stored in
        different files, because new rows would be indistinguishable from those already processed.
        """
        current = self._list()
        new = [d for d in current if d.name not in loaded]
        changed = [d.name for d in current if loaded.get(d.name, d.size) != d.size]
        if not self._is_text:
            removed_days = {
                name.partition("@")[0]
                for name in set(loaded) - {d.name for d in current}
            }
            changed += [d.name for d in new if str(d.loaded_on) in removed_days]
        if changed:
            raise ValueError(
                f"{changed[0]} changed after it was loaded; deliver a new file"
            )
        return new

    def read(self, deliveries: Collection[Delivery]) -> DataFrame:
        """Read the table's rows for the given deliveries. Other files are not opened."""
        rows = self._in_files_of(deliveries)
        if self._is_text:
            return parse_table(rows, self._table)
        days = [str(d.loaded_on) for d in deliveries]
        delivery_keys = [f"{d.loaded_on}{d.file_path}" for d in deliveries]
        is_requested = F.concat("loaded_on", "file_path").isin(delivery_keys)
        return rows.filter(
            F.col("loaded_on").between(min(days), max(days)) & is_requested
        )

    def count_lines(self, deliveries: Collection[Delivery]) -> int:
        """Count the lines in the given text deliveries, including headers and non-data lines."""
        return self._in_files_of(deliveries).count()

    def _in_files_of(self, deliveries: Collection[Delivery]) -> DataFrame:
        return self._rows.filter(
            F.col("file_path").isin({d.file_path for d in deliveries})
        )

    def _list(self) -> list[Delivery]:
        rows, size = self._rows, F.count("*")
        if self._is_text:
            rows = list_files(self._spark, *get_table_files(self._source, self._table))
            size = F.max("file_size")
        stats = (
            rows.groupBy("file_path", F.col("loaded_on").cast("string"))
            .agg(size)
            .collect()
        )
        to_relative = (
            str
            if isinstance(self._source, Mapping)
            else make_relative_path_fn(self._spark, self._source)
        )
        return [
            Delivery(
                to_relative(path) if self._is_text else f"{day}@{to_relative(path)}",
                size,
                datetime.date.fromisoformat(day),
                path,
            )
            for path, day, size in stats
        ]

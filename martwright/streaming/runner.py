"""Read a source table as a file stream and write a stream to a versioned table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from martwright.filesystem import join_path, input_files, is_folder, escape_glob
from martwright.sources.exports import get_table_files, parse_table
from martwright.sources.lines import load_text_lines
from martwright.sources.tables import Source, is_text_source, read_table, table_path
from martwright.sources.versioned import (
    SUCCESS_MARKER_OPTIONS,
    VersionedTable,
    list_completed_versions,
    next_version_folder,
)

# Split a backlog into at least this many batches so an interrupted run keeps most of its progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_REPLAY_FILES = 4 * BACKLOG_BATCHES


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job, with its source, output path and trigger interval.

    Without ``poll_seconds``, the run stops after processing all available data.
    """

    spark: SparkSession
    source: Source
    output: str
    poll_seconds: int | None = None

    def read(self, table_name: str) -> DataFrame:
        """Read a source table as a streaming DataFrame.

        Landing folders and Parquet folders are monitored in place. A single file or DataFrame is
        static, so it is replayed from a one-time snapshot in ``<output>/replay``. Resuming after
        its rows have changed raises an error.
        """
        spark, source = self.spark, self.source
        if is_text_source(spark, source, table_name):
            folder, pattern = get_table_files(source, table_name)
            lines_df = load_text_lines(
                self._reader(load_text_lines(spark.read, folder)), folder
            )
            return parse_table(
                lines_df.filter(F.col("file_path").rlike(pattern)), table_name
            )
        source_df = read_table(spark, source, table_name)
        if not isinstance(source, Mapping) and is_folder(
            spark, table_path(source, table_name)
        ):
            folder = escape_glob(table_path(source, table_name))
        else:
            folder = escape_glob(self._replay_folder(source_df))
            source_df = spark.read.schema(source_df.schema).parquet(folder)
        return self._reader(source_df).schema(source_df.schema).parquet(folder)

    def table(
        self, schema: StructType | str | None, part: Column | None = None
    ) -> VersionedTable:
        """Return the job's output table."""
        return VersionedTable(self.spark, join_path(self.output, "table"), schema, part)

    def feed(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[str, DataFrame], None],
    ) -> None:
        """Run the stream, passing each uncommitted batch's name and rows to ``write_batch``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"batch-{batch_id}"
            if batch_name in self.table(None).batches():
                # Recompute the already committed batch so the streaming state catches up.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_name, batch_df)

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        query = writer.start(checkpointLocation=join_path(self.output, "progress"))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, backlog_df: DataFrame) -> DataStreamReader:
        files_per_batch = MAX_FILES_PER_BATCH
        if self.poll_seconds is None:
            files_per_batch = min(
                files_per_batch,
                math.ceil(len(input_files(backlog_df)) / BACKLOG_BATCHES) or 1,
            )
        # By default, Spark ignores files modified over a week before the newest file it has seen.
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )

    def _replay_folder(self, source_df: DataFrame) -> str:
        """Return the path to a multi-file snapshot of the source, preserving rows and order."""
        replay_root = join_path(self.output, "replay")
        row_hash = F.xxhash64(*source_df.columns).cast("decimal(20)")
        n_rows, checksum = source_df.agg(F.count("*"), F.sum(row_hash)).first()
        snapshot_name = f"rows-{n_rows}-sum-{checksum}"
        if not list_completed_versions(self.spark, replay_root):
            rows_per_file = math.ceil(n_rows / _REPLAY_FILES)
            writer = source_df.write.options(
                maxRecordsPerFile=rows_per_file, **SUCCESS_MARKER_OPTIONS
            )
            writer.parquet(next_version_folder(self.spark, replay_root, snapshot_name))
        snapshot = list_completed_versions(self.spark, replay_root)[0]
        if snapshot.batch != snapshot_name:
            raise ValueError(
                f"the source has changed since {self.output} was started from it;"
                " deliver new rows as further files in a folder, or choose a new output"
            )
        return snapshot.folder

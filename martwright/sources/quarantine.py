"""Handle invalid rows by quarantining them or failing the job."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.filesystem import PathLike, escape_glob
from martwright.session import default_setting
from martwright.sources.versioned import SUCCESS_MARKER_OPTIONS

OK = "ok"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers one row group, so these two settings bound memory use per write task.
_MAX_OPEN_FILES = 32
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 2**20)}


def fail_on_bad_lines(df: DataFrame) -> DataFrame:
    """Make any action on the DataFrame fail at the first row whose ``status`` is not ok.

    The check is a filter, so it runs even when a query selects none of the invalid columns.
    """
    message = F.format_string("%s line in %s: %s", "status", "file_name", "line_text")
    return df.filter(F.assert_true(F.col("status") == OK, message).isNull())


def write_with_quarantine(
    df: DataFrame, output_dir: PathLike, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new directory, routed by ``status``, and read them all back.

    Valid rows go to ``outcome=accepted`` and invalid rows to ``outcome=quarantined``. A single
    write produces both, so the input is parsed once and the two are committed together.

    Each task keeps one file open per output partition instead of buffering and sorting all its
    rows. If it exceeds the open file limit, Spark sorts the remaining rows, spilling as needed.
    """
    routed_df = df.withColumn(
        "outcome", F.when(F.col("status") == OK, ACCEPTED).otherwise(QUARANTINED)
    )
    spark = df.sparkSession
    writer = routed_df.write.options(**SUCCESS_MARKER_OPTIONS, **_ROW_GROUP_OPTIONS)
    with default_setting(spark, _OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)):
        writer.parquet(
            os.fspath(output_dir),
            "errorifexists",
            partitionBy=["outcome", *partition_by],
        )
    return spark.read.schema(routed_df.schema).parquet(escape_glob(output_dir))

"""Create a Spark session with the settings that the jobs rely on, and inspect its configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SETTINGS = {
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 shuffle partitions Spark tracks only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming counts have no watermark, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, so have Spark generate several smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let Spark clean up checkpoints from earlier loop iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment.

    In local mode, shuffle partitions default to one per core, because Spark's default of 200 slows
    down streaming and iterative jobs. Partition discovery parallelism gets the same default.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    for name in (_SHUFFLE_PARTITIONS, _LISTING_PARALLELISM):
        if is_local(spark) and spark.conf.get(name, None) is None:
            spark.conf.set(name, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the planner puts the frame's size within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )

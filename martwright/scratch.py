"""Persist intermediate results to shared storage so they survive executor loss.

DataFrames are lazy, so most staged data must outlive the call that wrote it: set a retention policy
on the shared directory. Only ``materialize_result`` deletes anything, and only data that it staged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.filesystem import join_path, resolve_hadoop_path
from martwright.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_staged_paths: ContextVar[list[str]] = ContextVar("own_stages")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(shared_folder(spark), "martwright", f"{label}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating lineage but keeping partitions and row order."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return frame.checkpoint()


def materialize(
    frame: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a Parquet staging directory and read it back.

    Unlike a checkpoint, the result gives the planner accurate size statistics, so later joins
    broadcast it exactly when it is small enough, and size estimates do not compound across loop
    iterations.
    """
    spark = frame.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    frame.write.parquet(staging_path, partitionBy=partition_by, compression=compression)
    _staged_paths.get([]).append(staging_path)
    return spark.read.schema(frame.schema).parquet(staging_path)


def materialize_result(build_fn: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize a function's result, then delete the intermediate data that it staged."""
    paths: list[str] = []
    token = _staged_paths.set(paths)
    try:
        result = materialize(build_fn(*args))
    finally:
        _staged_paths.reset(token)
    _staged_paths.get([]).append(paths.pop())
    for path in paths:
        filesystem, hadoop_path = resolve_hadoop_path(result.sparkSession, path)
        filesystem.delete(hadoop_path, True)
    return result

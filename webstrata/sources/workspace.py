"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from webstrata.sources.files import resolve_path
from webstrata.sources.tables import write_table

Stage = Callable[[DataFrame], DataFrame]

_PROCESS_FOLDER_NAME = f"webstrata-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="webstrata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch directory on shared storage, which is deleted on JVM exit."""
    process_dir = f"{_shared_folder(spark)}/{_PROCESS_FOLDER_NAME}"
    file_system, path = resolve_path(spark, process_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{process_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it is computed once and survives executor loss."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table, for use in iterative self-joins.

    A checkpoint retains the size estimate of its source plan, and joins multiply those estimates until
    the planner stalls on the arithmetic. Reading back a table resets the estimate to its actual size.
    """
    with releasing_shuffles(rows.sparkSession):
        return write_table(rows, scratch_path(rows.sparkSession, "staged"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` that writes to a new temporary directory, deleted when the block exits."""
    temp_dir = scratch_path(spark, "temporary")
    try:
        with releasing_shuffles(spark):
            yield lambda rows: write_table(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        file_system, path = resolve_path(spark, temp_dir)
        file_system.delete(path, True)

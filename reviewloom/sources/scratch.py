"""Scratch directories on shared storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reviewloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_root(spark: SparkSession) -> str:
    """Return the directory configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reviewloom-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root whose basename is a valid SQL identifier."""
    return f"{scratch_root(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table that lasts until the application exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table is
    columnar and has accurate size statistics, enabling pruning and join strategy selection.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_folder(spark, "intermediate")
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(scratch_dir)
    _remove_at_exit(spark, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the named aggregate metrics observed during the write."""
    observation = Observation()
    result_df = materialize(
        rows.observe(observation, *(m.alias(n) for n, m in metrics.items()))
    )
    return result_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context for reuse across actions. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files when a query finishes, rather than at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    file_system, path = files.resolve(spark, scratch_dir)
    file_system.deleteOnExit(path)

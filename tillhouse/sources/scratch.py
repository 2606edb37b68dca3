"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import ManagedFolder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _local_temp_folder().name)
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path for a job with no configured output folder."""
    return f"{shared_folder(spark)}/{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that lasts until the application or enclosing scratch scope ends.

    Unlike a checkpoint, this gives Spark accurate size statistics and supports column pruning. Use
    it for the small side of a join with a large table, and between loop iterations.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, _scope.get() or shared_folder(spark), "scratch")
    df.write.parquet(folder.path)
    if not _scope.get():
        folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the ``with`` block on exit."""
    folder = ManagedFolder(spark, shared_folder(spark), "staging")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()

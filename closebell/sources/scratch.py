"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from closebell.sources.files import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet, so downstream reads can prune columns and the planner has
    accurate size statistics when considering a broadcast join.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    return f"{(_scope.get() or _make_folder(spark)).uri}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit so it does not accumulate in long-running jobs."""
    scratch_dir = _make_folder(spark)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.file_system.delete(scratch_dir.handle, True)
        scratch_dir.file_system.cancelDeleteOnExit(scratch_dir.handle)


def _make_folder(spark: SparkSession) -> Folder:
    scratch_dir = Folder(spark, f"{_shared_root(spark)}/closebell-{uuid4().hex}")
    scratch_dir.file_system.mkdirs(scratch_dir.handle)
    scratch_dir.file_system.deleteOnExit(scratch_dir.handle)
    return scratch_dir


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='closebell-')}"

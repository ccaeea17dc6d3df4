"""Stage intermediate results on shared storage so that they survive executor loss.

Everything is written under the folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession

from objectframe.session import is_local
from objectframe.sources.files import Folder, TempFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = Folder(spark, tempfile.gettempdir()).make_temporary("objectframe")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path in the shared folder."""
    return output_folder or f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for files that are deleted on application exit."""
    return f"{_create_staging_folder(spark)}/{uuid.uuid4().hex}"


def stage(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a Parquet table that is deleted on application exit.

    This truncates the lineage. Unlike a checkpoint, the table gives the planner accurate size
    statistics and supports column pruning in downstream reads.
    """
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession), partition_by)


def stage_with_metrics(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage ``frame`` and return it with the named aggregates computed over the staged rows."""
    staged_df = stage(frame)
    (metrics_row,) = staged_df.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).collect()
    return staged_df, metrics_row.asDict()


class IterationStager:
    """Stages a DataFrame on each iteration of a loop, retaining only the latest version."""

    def __init__(self):
        self._folder: TempFolder | None = None

    def stage(self, frame: DataFrame) -> DataFrame:
        """Stage ``frame``, then delete the previous version, which must not be read again."""
        folder = TempFolder(
            frame.sparkSession, _create_staging_folder(frame.sparkSession), "pass"
        )
        staged_df = _write_and_reload(frame, f"{folder.path}/rows")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return staged_df


def checkpoint_partitions(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to keep its partitioning and row order within partitions stable."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for writes within the context. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, clean up each query's shuffle files as soon as it finishes.

    Shuffle files are never read again once a table is staged, but would otherwise occupy disk
    space until a later garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_reload(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@lru_cache(maxsize=8)
def _create_staging_folder(spark: SparkSession) -> str:
    return Folder(spark, get_shared_folder(spark)).make_temporary("staging")

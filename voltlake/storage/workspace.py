"""Intermediate results, persisted to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from voltlake.session import get_parallelism, runs_locally
from voltlake.storage.filesystem import SharedPath

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets a folder for its lifetime."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not runs_locally(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            SharedPath(spark, f"file:{tempfile.gettempdir()}").new_temporary_child()
        )
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/voltlake"


def resolve_work_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a unique path under the shared root."""
    return folder or f"{get_shared_root(spark)}/job-{uuid.uuid4().hex}"


@lru_cache(maxsize=8)
def _create_temp_folder(spark: SparkSession, root: str) -> str:
    return SharedPath(spark, root).new_temporary_child()


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scratch_folder.get() or _create_temp_folder(spark, get_shared_root(spark))


def _write_table(
    parent: str, spark: SparkSession, frame: DataFrame, partition_by: str | None = None
) -> DataFrame:
    folder = f"{parent}/{uuid.uuid4().hex}"
    frame.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet on shared storage and reading it back.

    This truncates the lineage, freezes the results of nondeterministic steps, and gives the
    optimizer accurate size statistics. The result is read with ``spark``, by default the DataFrame's session.
    The files are kept until the innermost ``scratch`` block exits or, outside one, until the application ends.
    Set ``partition_by`` to enable partition pruning on that column.
    """
    spark = spark or frame.sparkSession
    return _write_table(_get_scratch_folder(spark), spark, frame, partition_by)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialized tables are deleted on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, for results needed after the block.
    """
    outer_folder = _get_scratch_folder(spark)
    with SharedPath(spark, outer_folder).passing_child() as folder:
        token = _scratch_folder.set(folder)
        try:
            yield partial(_write_table, outer_folder, spark)
        finally:
            _scratch_folder.reset(token)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse within a block, and delete its files on exit.

    Caching would keep all the rows a task expands from its input in a single partition. Parquet files
    are re-split by size on read, and each action scans only the columns it needs.
    """
    spark = frame.sparkSession
    with SharedPath(spark, _get_scratch_folder(spark)).passing_child() as folder:
        yield _write_table(folder, spark, frame)


def repartition_for_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition rows that are small but expensive to process, as size-based partitioning gives too few tasks."""
    return frame.repartition(get_parallelism(frame.sparkSession))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)

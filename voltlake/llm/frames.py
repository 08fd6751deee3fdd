"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    shiftright,
    struct,
    xxhash64,
)

from voltlake.functions.names import quoted
from voltlake.llm.arrays import CHUNK_BYTES, iter_chunks
from voltlake.session import get_parallelism, session_defaults
from voltlake.storage.workspace import materialize

BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 1 << 22
SCAN_ROWS = 256

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCAN_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
_VECTORED_SETTING = "parquet.hadoop.vectored.io.enabled"

TextFunction = Callable[[pa.Array], pa.Array]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_buffers(spark: SparkSession) -> None:
    """Reduce Arrow and Parquet batch sizes and disable vectored reads, unless already configured in the session.

    Each Arrow batch (64 MB by default) has several off-heap copies, and their memory is not released.
    The same applies to vectored reads, where each thread copies a whole column chunk off-heap.
    Parquet scans decode fewer rows per batch than Spark's default of 4,096, since each may be a whole document.
    """
    if spark.conf.get(_SCAN_SETTING, None) is None:
        spark.conf.set(_SCAN_SETTING, SCAN_ROWS)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    if all(
        spark.conf.get(prefix + _VECTORED_SETTING, None) is None
        for prefix in ("", "spark.hadoop.")
    ):
        spark.conf.set(_VECTORED_SETTING, "false")


def _release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers use the C heap, which glibc only trims automatically from the top.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _run_and_release_memory(
    transform: Callable[[Iterator], Iterator], batches: Iterator
) -> Iterator:
    """Run ``transform``, then release freed memory so that reused workers do not retain their peak allocation."""
    yield from transform(batches)
    _release_memory()


def map_batches(frame: DataFrame, transform: BatchFunction, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with small batches, releasing worker memory after each task."""
    limit_buffers(frame.sparkSession)
    return frame.mapInArrow(partial(_run_and_release_memory, transform), schema)


def map_texts(
    text: Column | str,
    start: Callable[[], TextFunction],
    dtype: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    Each task calls the ``start`` factory once and applies the returned function to chunks of ``size`` bytes.
    """

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start()
        for batch in batches:
            for _, texts in iter_chunks(batch, size):
                yield compute(texts)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _run_and_release_memory(process_chunks, batches)

    limit_buffers(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    return arrow_udf(process_texts, dtype).asNondeterministic()(text)


def store(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame and clean up its upstream shuffle files, which are no longer needed."""
    # Memory from earlier work in this process, such as model fitting, would otherwise add to the job's footprint.
    _release_memory()
    with session_defaults(
        frame.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(frame, partition_by=partition_by)


def broadcast_if_small(lookup: DataFrame, n_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small materialized table of fixed-width entries; larger tables use a shuffle join."""
    n_entries = lookup.count() if n_entries is None else n_entries
    return broadcast(lookup) if n_entries <= BROADCAST_ROWS else lookup


def row_key() -> Column:
    """Return a hash key that identifies a document even when ids are null or duplicated."""
    return xxhash64("doc_id", "text")


def unused_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_group_row_number(
    rows: DataFrame, group_col: str, identity: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by a hash of the ``identity`` columns.

    Each group is bucketed by hash range and rows are numbered within their bucket, so only a group's bucket
    counts are gathered in a single task. The result does not depend on the number of buckets.
    """
    row_hash = xxhash64(*(col(quoted(column)).cast("string") for column in identity))
    hash_range = shiftright(
        row_hash, 64 - (2 * get_parallelism(rows.sparkSession)).bit_length()
    )
    bucket = unused_column_name(rows, "cell")
    offset = unused_column_name(rows, "cell_start")
    bucketed = rows.withColumn(
        bucket, struct(col(group_col).alias("group"), hash_range.alias("part"))
    )
    running_total = F.sum("count").over(
        Window.partitionBy(f"{bucket}.group").orderBy(f"{bucket}.part")
    )
    bucket_offsets = (
        bucketed.groupBy(bucket)
        .count()
        .select(bucket, (running_total - col("count")).alias(offset))
    )
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(row_hash))
    return (
        bucketed.join(bucket_offsets, bucket)
        .withColumn(name, col(offset) + row_number - 1)
        .drop(bucket, offset)
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``, dropping nulls and ids with conflicting labels."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")

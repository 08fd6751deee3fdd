"""Run streaming queries over all available input, applying each batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from voltlake.session import get_parallelism, session_defaults
from voltlake.sources.tables import SCHEMAS
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import scratch

FILES_PER_BATCH_SETTING = "spark.voltlake.stream.filesPerBatch"
_DEFAULT_FILES_PER_BATCH = "100000"

# Late rows must not be dropped, so state is never evicted and must be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Callback that writes a batch. It must make a single commit that includes the given progress.
BatchSink = Callable[[DataFrame, Mapping[str, int]], None]


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits the files per batch, deferring the rest to later batches."""
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, _DEFAULT_FILES_PER_BATCH)
    # By default Spark ignores a new file that is a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, including both existing and newly arriving files at its path."""
    # Use a glob so the path can be either a single file or a directory.
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how late or how often duplicates arrive.

    Spark's streaming deduplication has no map-side step, so each task drops local duplicates before
    the shuffle. This prevents a hot key from overloading a single state partition.
    """
    locally_deduplicated = stream.mapInArrow(
        partial(_drop_local_duplicates, list(keys)), stream.schema
    )
    return locally_deduplicated.dropDuplicates(list(keys))


def _drop_local_duplicates(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.Table.from_batches([batch.select(keys)]).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        yield batch.take(first_indices.combine_chunks())


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    sink: BatchSink,
    output_mode: str = "append",
) -> None:
    """Write all unprocessed input for the stream ``name`` to ``sink``, then stop.

    The batch ID is committed together with the batch's rows, so a batch replayed after a restart is
    detected and not written again. Intermediate tables are cleaned up after each batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.progress(name)
        if last_committed_id is None or batch_id > last_committed_id:
            with scratch(warehouse.spark):
                sink(batch, {name: batch_id})
        else:
            # Force evaluation: stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    state_partition_settings = {
        "spark.sql.shuffle.partitions": str(get_parallelism(warehouse.spark))
    }
    with session_defaults(
        warehouse.spark, _STATE_STORE_SETTINGS | state_partition_settings
    ):
        query = writer.start(checkpointLocation=f"{warehouse.root}/checkpoints/{name}")
    query.awaitTermination()

import os
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from voltlake.llm.frames import limit_buffers, map_batches, map_texts, store


@pytest.mark.parametrize("by_text", [True, False])
def test_worker_releases_freed_memory_after_task(spark, by_text):
    def get_rss_mb(pid):
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            >> 20
        )

    def fragment_heap(_):
        # Keep a few allocations alive after the task so the heap cannot shrink on its own.
        sys.surviving_blocks = [b"x" * 50_000 for _ in range(4000)][99::100]
        return pa.array([[os.getpid(), get_rss_mb(os.getpid())]])

    def fragment_heap_per_batch(batches):
        return (
            pa.record_batch([fragment_heap(batch)], ["worker"]) for batch in batches
        )

    texts = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    if by_text:
        worker_stats = texts.select(
            map_texts("text", lambda: fragment_heap, "array<long>")
        )
    else:
        worker_stats = map_batches(texts, fragment_heap_per_batch, "worker array<long>")
    pid, rss_during_task = worker_stats.collect()[0][0]
    assert get_rss_mb(pid) < rss_during_task - 100


@pytest.mark.parametrize(
    "prefix, expected", [(None, "false"), ("", "true"), ("spark.hadoop.", None)]
)
def test_disables_vectored_reads_unless_configured(spark, prefix, expected):
    session = spark.newSession()
    config_key = "parquet.hadoop.vectored.io.enabled"
    if prefix is not None:
        session.conf.set(prefix + config_key, "true")
    limit_buffers(session)
    assert session.conf.get(config_key, None) == expected


@pytest.mark.parametrize("chosen_rows, n_batches", [(None, 16), (2048, 2)])
def test_limits_parquet_reader_batch_size_unless_configured(
    spark, tmp_path, chosen_rows, n_batches
):
    session = spark.newSession()
    path = str(tmp_path / "texts.parquet")
    if chosen_rows:
        session.conf.set("spark.sql.parquet.columnarReaderBatchSize", chosen_rows)
    limit_buffers(session)
    pq.write_table(pa.table({"text": [f"text {n}" for n in range(4096)]}), path)
    texts = session.read.parquet(path)
    assert len(texts.collect()) == 4096
    columnar_to_row = texts._jdf.queryExecution().executedPlan().child()
    assert columnar_to_row.metrics().apply("numInputBatches").value() == n_batches


def test_driver_releases_freed_memory_when_storing_a_table(spark):
    def get_rss_mb():
        return (
            int(Path("/proc/self/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            >> 20
        )

    surviving_blocks = [b"x" * 50_000 for _ in range(4000)][99::100]
    rss_before = get_rss_mb()
    assert store(spark.range(len(surviving_blocks))).count() == 40
    assert get_rss_mb() < rss_before - 100

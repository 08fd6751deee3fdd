"""Tests for how load jobs distribute documents across partitions."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import doc_rows, session_settings, site, write_tables
from voltlake.ingest import loader
from voltlake.jobs import all_jobs

LOAD_JOBS = [
    "incremental_ingest",
    "ingest_connections",
    "ingest_documents",
    "load_and_serve",
    "replay_runs",
]


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_parsed_documents_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch, name
):
    original_connection_batch = loader.connection_batch
    partition_sizes = []

    def spy_connection_batch(validated_df, *args):
        partition_sizes.extend(
            row["count"]
            for row in validated_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_connection_batch(validated_df, *args)

    monkeypatch.setattr(loader, "connection_batch", spy_connection_batch)
    rng = random.Random(1)
    documents = [
        site(f"s{n}", rng.randbytes(100).hex(), connections=[n + 1]) for n in range(600)
    ]
    data_dir = write_tables(tmp_path, site_docs=doc_rows(*documents))
    with session_settings(
        spark,
        {"parquet.block.size": "16384", "spark.sql.files.maxPartitionBytes": "64k"},
    ):
        all_jobs()[name](spark, data_dir)
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 300

"""Streaming aggregations for monitoring. No watermarks are set, so late rows count in their event-time window."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, isnull, when, window

from voltlake.operators import arrays, extract
from voltlake.operators.upsert import as_changes
from voltlake.schemas import Table
from voltlake.storage.warehouse import Warehouse
from voltlake.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    read_table_stream,
)


def _upsert_streaming_aggregates(
    warehouse: Warehouse, name: str, aggregates: DataFrame, *key_columns: str
) -> DataFrame:
    """Maintain a streaming aggregation as a table, upserting only the groups changed by each batch."""
    table = Table(name, aggregates.schema, key_columns)
    warehouse.create(table)

    def upsert_batch(batch: DataFrame, progress: Mapping[str, int]) -> None:
        warehouse.commit(
            changes=[warehouse.stage(table, as_changes(batch))], progress=progress
        )

    run_available_now(aggregates, warehouse, name, upsert_batch, output_mode="update")
    return warehouse.read(name)


def stream_ingest_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of received, rejected and late documents per country, deduplicating redelivered rows."""
    documents = extract.parse_and_validate(
        read_table_stream(spark, data_dir, "site_docs")
    )
    ingest_events = documents.select(
        "source_file",
        "pos",
        "source_key",
        expr("CAST(fetched_at AS DATE) AS day"),
        expr("reason IS NOT NULL AS rejected"),
        expr("landed_at > fetched_at + INTERVAL 1 HOUR AS late"),
        when(isnull("reason"), array_size(extract.connection_ids())).alias(
            "n_connections"
        ),
    )
    counts = (
        deduplicate_stream(ingest_events, ["source_file", "pos"])
        .groupBy("day", "source_key")
        .agg(
            expr("count(*) AS n_docs"),
            expr("count_if(rejected) AS n_rejected"),
            expr("count_if(late) AS n_late"),
            expr("zeroifnull(sum(n_connections)) AS n_connections"),
        )
    )
    return _upsert_streaming_aggregates(
        Warehouse(spark, work_dir), "daily_ingest_counts", counts, "day", "source_key"
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor source API failures and throttling over one-hour windows that slide every 15 minutes."""
    responses = arrays.classify_responses(
        read_table_stream(spark, data_dir, "responses")
    )
    outcomes = responses.select(
        "fetched_at", "http_status", (~arrays.is_successful()).alias("failed")
    )
    windowed_counts = outcomes.groupBy(
        window("fetched_at", "1 hour", "15 minutes")
    ).agg(
        expr("count(*) AS n_calls"),
        expr("count_if(failed) AS n_failed"),
        expr("count_if(http_status = 429) AS n_throttled"),
    )
    health_metrics = windowed_counts.selectExpr(
        "window.start AS window_start",
        "n_calls",
        "n_failed",
        "n_throttled",
        "n_failed / n_calls AS failure_rate",
    )
    return _upsert_streaming_aggregates(
        Warehouse(spark, work_dir), "fetch_health", health_metrics, "window_start"
    )

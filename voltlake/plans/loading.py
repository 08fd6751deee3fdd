"""Jobs that load documents into the site and connection tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from voltlake.ingest import loader
from voltlake.ingest.file_loader import load_files
from voltlake.ingest.inherited import open_legacy_warehouse
from voltlake.operators import extract, versions
from voltlake.operators.joins import skew_join
from voltlake.operators.upsert import (
    COUNT_NAMES,
    INSERTED,
    SKIPPED,
    UPDATED,
    LoadSequence,
    assign_surrogate_ids,
    plan_upsert,
)
from voltlake.plans.serving import map_page
from voltlake.schemas import CONNECTION_VALUE_COLUMNS, CONNECTIONS, SITES
from voltlake.sources.landing import FILE_KEY, restore_landing_zone
from voltlake.sources.tables import (
    WarehouseOverlay,
    read_table,
    stored_connections,
    read_pending_documents,
)
from voltlake.storage.warehouse import Warehouse, create_empty_df
from voltlake.storage.workspace import materialize, materialized, run_concurrently

# Default load timestamp for new rows, fixed so that results are reproducible.
LOAD_TIME = datetime(2025, 5, 1)


def ingest_documents(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert pending documents into the site and connection tables, writing only changes; return the sites."""
    warehouse = open_legacy_warehouse(spark, data_dir, work_dir)
    site_upsert, _ = loader.load_documents(
        warehouse, read_pending_documents(spark, data_dir), loaded_at=loaded_at
    )
    return site_upsert.outcome(warehouse).drop("payload_hash")


def load_and_serve(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Load pending documents, then serve all map page requests from the updated tables."""
    warehouse = open_legacy_warehouse(spark, data_dir, work_dir)
    loader.load_documents(
        warehouse, read_pending_documents(spark, data_dir), loaded_at=loaded_at
    )
    return map_page(spark, WarehouseOverlay(warehouse.root, data_dir))


def ingest_connections(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert connections from pending documents by site and connection ID, preserving existing surrogate IDs."""
    warehouse = open_legacy_warehouse(spark, data_dir, work_dir)
    lineage_columns = extract.LATEST_RECORD_PRECEDENCE.columns
    with materialized(
        extract.parse_and_validate(
            read_pending_documents(spark, data_dir).select(*lineage_columns, "doc")
        )
    ) as validated:
        staged_rejects, batch = run_concurrently(
            spark,
            partial(loader.stage_rejects, warehouse, validated, lineage_columns),
            partial(
                materialize,
                loader.connection_batch(validated, extract.LATEST_RECORD_PRECEDENCE),
            ),
        )
    upsert = loader.stage_upsert(
        warehouse, CONNECTIONS.name, batch, loaded_at=loaded_at
    )
    loader.commit_upserts(warehouse, upsert, changes=[staged_rejects])
    return upsert.outcome(warehouse).selectExpr(
        "id",
        f"IF(action = '{INSERTED}', NULL, id) AS stored_id",
        *CONNECTIONS.key,
        *CONNECTION_VALUE_COLUMNS,
        "raw_json",
        "action",
    )


def ingest_json_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Load each listed file atomically, oldest first, and report each file's outcome."""
    warehouse = Warehouse(spark, work_dir)
    warehouse.create(SITES)
    warehouse.create(CONNECTIONS)
    listing = read_table(spark, data_dir, "landing_files").select(
        *FILE_KEY, "modified_at"
    )
    return load_files(
        warehouse,
        restore_landing_zone(spark, data_dir, warehouse.root),
        listing,
        loaded_at,
    )


def replay_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Load unprocessed runs, one commit per run, and return the load log for all runs."""
    warehouse = open_legacy_warehouse(spark, data_dir, work_dir)
    loader.load_runs(
        warehouse, read_pending_documents(spark, data_dir), loaded_at=loaded_at
    )
    runs = warehouse.load_log().filter("load_no IS NOT NULL")
    return runs.selectExpr("CAST(load_no AS INT) AS run_no", "table_name", *COUNT_NAMES)


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audit timestamps as if runs were loaded in order, advancing ``updated_at`` only on actual changes.

    A run's load time is the latest ``landed_at`` of its documents.
    """
    load_times = (
        read_table(spark, data_dir, "site_docs")
        .groupBy("run_no")
        .agg(F.max("landed_at").alias("load_time"))
    )
    sites = versions.deduplicate_per_run(
        extract.filter_valid(
            extract.parse_and_validate(read_pending_documents(spark, data_dir))
        )
    )
    batches = skew_join(sites, materialize(load_times), "run_no")
    loads = LoadSequence("run_no", time="load_time")
    changes = plan_upsert(
        create_empty_df(spark, SITES),
        batches,
        SITES,
        loads=loads,
        touch_updated_at=True,
    )
    return (
        changes.filter(col("action") != SKIPPED)
        .groupBy("poi_uuid")
        .agg(
            expr("max_by(created_at, load_no) AS created_at"),
            expr("max_by(updated_at, load_no) AS updated_at"),
            expr(f"count_if(action = '{UPDATED}') AS n_updates"),
        )
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate IDs to new connections, starting after the largest stored ID."""
    stored = stored_connections(spark, data_dir).select("id", *CONNECTIONS.key)
    incoming = extract.extract_connection_keys(
        extract.filter_valid(
            extract.parse_and_validate(read_pending_documents(spark, data_dir))
        )
    )
    added = assign_surrogate_ids(
        stored, materialize(incoming.select(*CONNECTIONS.key).distinct()), CONNECTIONS
    )
    return stored.withColumn("is_new", lit(False)).unionByName(
        added.withColumn("is_new", lit(True))
    )

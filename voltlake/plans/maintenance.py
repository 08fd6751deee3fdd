"""Jobs that create, migrate, repair and prune the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, lit

from voltlake.functions.json_values import Field, parsed, with_fields, with_parsed_json
from voltlake.ingest import inherited, loader
from voltlake.ingest.sync import synchronize
from voltlake.operators import extract, integrity
from voltlake.operators.joins import skew_join
from voltlake.operators.lookups import with_connection_count
from voltlake.operators.upsert import with_action
from voltlake.plans.loading import LOAD_TIME
from voltlake.schemas import CONNECTIONS, SITE_VALUE_COLUMNS, SITES, columns
from voltlake.sources.tables import (
    read_table,
    stored_connections,
    read_stored_sites,
    read_pending_documents,
)
from voltlake.storage.warehouse import StagedWrite, Warehouse
from voltlake.storage.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

BACKFILL_FIELDS = (
    Field("site_id", "ID", "bigint"),
    extract.OPERATOR,
    Field("town", "AddressInfo.Town"),
    Field("is_operational", "StatusType.IsOperational", "boolean"),
    Field("number_of_points", "NumberOfPoints", "int"),
    Field("status_at", "DateLastStatusUpdate", "timestamp_ntz"),
)


def create_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create and populate the site and connection tables if missing, then profile each column with a full scan."""
    warehouse = Warehouse(spark, work_dir)
    warehouse.create(inherited.LEGACY_SITES, read_stored_sites(spark, data_dir))
    warehouse.create(inherited.LEGACY_CONNECTIONS, stored_connections(spark, data_dir))
    return _profile_columns(warehouse, SITES.name).unionByName(
        _profile_columns(warehouse, CONNECTIONS.name)
    )


def _profile_columns(warehouse: Warehouse, table_name: str) -> DataFrame:
    df = warehouse.read(table_name)
    profiles = [
        f"struct('{table_name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, "
        f"'{data_type}' AS data_type, count(*) AS n_rows, count({name}) AS n_filled)"
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def backfill_payload_hashes(
    warehouse: Warehouse,
    legacy_sites: DataFrame,
    documents: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Write sites without ``payload_hash``, add the column, and backfill it by loading ``documents``.

    The first load rewrites every site in the batch because none has a hash. The second verifies the
    migration by skipping them all. Returns each site with its upsert action from both loads.
    """
    warehouse.create(SITES.dropping("payload_hash"), legacy_sites)
    warehouse.add_columns(SITES.name, columns(payload_hash="string"))

    batch = materialize(
        loader.build_site_batch(
            extract.parse_and_validate(documents), extract.LATEST_RECORD_PRECEDENCE
        )
    )
    changes = {}
    for action_column in ("first_action", "second_action"):
        upsert = loader.stage_upsert(warehouse, SITES.name, batch, loaded_at=loaded_at)
        loader.commit_upserts(warehouse, upsert)
        changes[action_column] = upsert.changes.rows
    sites = warehouse.read(SITES.name)
    for action_column, load_changes in changes.items():
        sites = with_action(sites, load_changes, SITES, action_column)
    return sites.selectExpr(
        "poi_uuid", "title", *changes, "payload_hash IS NOT NULL AS has_hash"
    )


def backfill_from_raw_json(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fields: Sequence[Field] = BACKFILL_FIELDS,
) -> DataFrame:
    """Add typed columns extracted from ``raw_json`` to the site table, and return the new columns."""
    warehouse = inherited.open_legacy_warehouse(spark, data_dir, work_dir)
    sites = warehouse.read(SITES.name)
    backfilled = with_fields(
        with_parsed_json(inherited.with_decoded_json(sites, "document"), "document"),
        parsed(),
        fields,
    )
    new_columns = [field.name for field in fields]
    table = (
        warehouse.definition(SITES.name)
        .dropping(*new_columns)
        .adding(backfilled.select(*new_columns).schema)
    )
    return warehouse.write(table, backfilled.select(*table.columns)).select(
        "poi_uuid", *new_columns
    )


def adopt_old_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy loader's tables and return the outcome for each connection.

    Double-encoded JSON and NaN values are repaired. Connections with a null key, no parent site or a
    duplicate of an earlier row's key move to ``dropped_connections``. Every payload hash is recomputed
    with this library's algorithm, so later loads can detect changes without reading ``raw_json``.
    """
    warehouse = inherited.open_legacy_warehouse(spark, data_dir, work_dir)
    connections = warehouse.read(CONNECTIONS.name)
    first_ids = connections.groupBy(*CONNECTIONS.key).agg(F.min("id").alias("first_id"))
    retained_ids = skew_join(
        first_ids, warehouse.read(SITES.name), "poi_uuid", "left_semi"
    )
    outcome = expr("""CASE WHEN connection_id IS NULL THEN 'dropped_no_key'
                WHEN first_id IS NULL THEN 'dropped_no_site'
                WHEN id > first_id THEN 'dropped_repeat'
                WHEN repaired THEN 'repaired'
                ELSE 'clean' END""")
    classified = skew_join(
        inherited.repair_rows(connections), retained_ids, CONNECTIONS.key, "left"
    )
    classified = materialize(
        classified.select(*connections.columns, outcome.alias("outcome"))
    )
    is_dropped = col("outcome").startswith("dropped")

    def stage_migration(table_name: str, df: DataFrame) -> StagedWrite:
        table = replace(warehouse.definition(table_name), foreign_digests=False)
        return warehouse.stage(table, inherited.with_recomputed_digest(df, table))

    *migrated, dropped = run_concurrently(
        spark,
        lambda: stage_migration(
            SITES.name, inherited.repair_rows(warehouse.read(SITES.name))
        ),
        lambda: stage_migration(CONNECTIONS.name, classified.filter(~is_dropped)),
        lambda: warehouse.stage("dropped_connections", classified.filter(is_dropped)),
    )
    warehouse.commit(replacements=migrated, appends=[dropped])
    return classified.select("id", "outcome", "power_kw", "raw_json")


def cascade_delete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete the requested sites and their connections, and return the remaining rows."""
    warehouse = inherited.open_legacy_warehouse(spark, data_dir, work_dir)
    table_names = (SITES.name, CONNECTIONS.name)
    before = [warehouse.read(name) for name in table_names]
    remaining = integrity.delete_sites(
        *before, read_table(spark, data_dir, "poi_deletes")
    )
    sites, connections = after = warehouse.write_all(
        *zip(map(warehouse.definition, table_names), remaining)
    )
    for name, old, new in zip(table_names, before, after):
        log.info("%s: deleted %d rows", name, old.count() - new.count())
    return sites.selectExpr(
        f"'{SITES.name}' AS table_name", "poi_uuid", "CAST(NULL AS BIGINT) AS id"
    ).unionByName(
        connections.selectExpr(f"'{CONNECTIONS.name}' AS table_name", "poi_uuid", "id")
    )


def prune_detached_children(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete stored connections that appear in none of their site's documents from its latest run."""
    valid_records = extract.filter_valid(
        extract.parse_and_validate(read_pending_documents(spark, data_dir))
    )
    connection_runs = valid_records.select(
        "poi_uuid",
        "run_no",
        explode_outer(extract.connection_ids()).alias("connection_id"),
    )
    latest_connection_runs = materialize(
        connection_runs.groupBy(*CONNECTIONS.key).agg(F.max("run_no").alias("run_no"))
    )
    latest_site_runs = latest_connection_runs.groupBy("poi_uuid").agg(
        F.max("run_no").alias("run_no")
    )
    current_keys = skew_join(
        latest_connection_runs, latest_site_runs, ["poi_uuid", "run_no"], "left_semi"
    ).drop("run_no")

    warehouse = inherited.open_legacy_warehouse(spark, data_dir, work_dir)
    flagged = integrity.with_detached(warehouse.read(CONNECTIONS.name), current_keys)
    warehouse.write(
        warehouse.definition(CONNECTIONS.name),
        flagged.filter("NOT detached").drop("detached"),
    )
    return flagged.selectExpr(
        "id", *CONNECTIONS.key, "IF(detached, 'pruned', 'kept') AS action"
    )


def sync_with_deletes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Synchronize both tables with the source: upsert, drop detached connections and apply deletes.

    Returns the remaining sites, each with its ``origin``: ``source`` if it has a document, else ``stored``.
    """
    warehouse = inherited.open_legacy_warehouse(spark, data_dir, work_dir)
    delete_requests = read_table(spark, data_dir, "poi_deletes")
    source_sites = synchronize(
        warehouse, read_pending_documents(spark, data_dir), delete_requests, loaded_at
    )
    origins = source_sites.withColumn("origin", lit("source"))
    sites = (
        warehouse.read(SITES.name)
        .join(origins, "poi_uuid", "left")
        .fillna({"origin": "stored"})
    )
    return with_connection_count(
        sites.select("poi_uuid", *SITE_VALUE_COLUMNS, "origin"),
        warehouse.read(CONNECTIONS.name),
    )

"""Synchronize tables with the source. Unlike a load, a sync also deletes rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from voltlake.ingest.loader import connection_batch
from voltlake.operators import extract
from voltlake.operators.joins import skew_join
from voltlake.operators.ranking import Precedence, keep_first
from voltlake.operators.upsert import plan_upsert
from voltlake.operators.versions import get_latest_site_records
from voltlake.schemas import CONNECTIONS, SITE_VALUE_COLUMNS, SITES
from voltlake.storage.warehouse import StagedWrite, Warehouse
from voltlake.storage.workspace import materialize, run_concurrently


def synchronize(
    warehouse: Warehouse, documents: DataFrame, deletes: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Overwrite both tables in one commit and return the UUIDs of the sites synced from ``documents``.

    A synced site's values and connections are replaced by those of its latest record; retained rows
    keep their ``id`` and audit timestamps. A site in ``deletes`` is removed with its connections, unless
    its latest record was fetched after its last ``requested_at``. Other existing sites are unchanged,
    and orphaned connections are dropped.
    """
    latest_deletes = deletes.groupBy("poi_uuid").agg(
        F.max("requested_at").alias("deleted_at")
    )
    latest_records = get_latest_site_records(
        extract.parse_and_validate(documents), *SITE_VALUE_COLUMNS, "doc", "fetched_at"
    )
    is_active = "deleted_at IS NULL OR fetched_at > deleted_at"
    active_sites = materialize(
        latest_records.join(latest_deletes, "poi_uuid", "left").filter(is_active)
    )
    synced_keys = active_sites.select("poi_uuid")

    def stage_table(
        table_name: str, batch: DataFrame, unchanged: DataFrame
    ) -> StagedWrite:
        table = warehouse.definition(table_name)
        upserted = plan_upsert(
            warehouse.read(table_name),
            batch,
            table,
            loaded_at=loaded_at,
            changed=lit(True),
        )
        if table.serial:
            upserted = keep_first(
                upserted, table.key, Precedence(lowest=(table.serial,))
            )
        return warehouse.stage(table, unchanged.unionByName(upserted.drop("action")))

    affected_keys = synced_keys.union(latest_deletes.select("poi_uuid"))
    unchanged_sites = warehouse.read(SITES.name).join(
        affected_keys, "poi_uuid", "left_anti"
    )
    unchanged_connections = skew_join(
        warehouse.read(CONNECTIONS.name), unchanged_sites, "poi_uuid", "left_semi"
    )
    active_connections = connection_batch(
        extract.parse_and_validate(active_sites), extract.LATEST_RECORD_PRECEDENCE
    )
    staged = run_concurrently(
        warehouse.spark,
        lambda: stage_table(
            SITES.name, extract.with_site_payload(active_sites), unchanged_sites
        ),
        lambda: stage_table(
            CONNECTIONS.name, materialize(active_connections), unchanged_connections
        ),
    )
    warehouse.commit(replacements=staged)
    return synced_keys

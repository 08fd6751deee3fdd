"""Streaming feeds for new site versions, visit lookup results and connection power changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from voltlake.operators import extract, lookups
from voltlake.operators.joins import skew_join
from voltlake.operators.ranking import keep_first
from voltlake.operators.upsert import apply_changes, as_changes, plan_replacement
from voltlake.operators.versions import power_changes
from voltlake.schemas import CONNECTIONS, SITES, Table, columns
from voltlake.sources.tables import stored_connections, read_stored_sites
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import materialize
from voltlake.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    read_table_stream,
)

SITE_VERSIONS = Table(
    "site_versions", SITES.dropping("created_at", "updated_at").schema
)
VISIT_LOOKUP_RESULTS = Table(
    "visit_answers",
    columns(
        visit_id="long",
        visited_at="timestamp_ntz",
        poi_uuid="string",
        found="boolean",
        title="string",
        country="string",
        n_connections="long",
    ),
)
_READING_KEY_TYPES = {
    "poi_uuid": "string",
    "connection_id": "long",
    "run_no": "integer",
}
POWER_READINGS = Table(
    "power_readings",
    columns(**_READING_KEY_TYPES, power_kw="double"),
    key=tuple(_READING_KEY_TYPES),
)
POWER_CHANGES = Table(
    "power_changes",
    columns(
        **_READING_KEY_TYPES, previous_run="integer", old_kw="double", new_kw="double"
    ),
    key=tuple(_READING_KEY_TYPES),
)


def stream_new_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit each distinct version of a site document once. The state store holds one hash per version."""
    warehouse = Warehouse(spark, work_dir)
    warehouse.create(SITE_VERSIONS)

    def append_versions(batch: DataFrame, progress: Mapping[str, int]) -> None:
        warehouse.commit(
            appends=[warehouse.stage(SITE_VERSIONS, batch)], progress=progress
        )

    sites = extract.parse_site_documents(
        read_table_stream(spark, data_dir, "site_docs")
    )
    versions = extract.with_site_payload(sites).select(*SITE_VERSIONS.columns)
    run_available_now(
        deduplicate_stream(versions, ["payload_hash"]),
        warehouse,
        SITE_VERSIONS.name,
        append_versions,
    )
    return warehouse.read(SITE_VERSIONS.name).drop("payload_hash")


def stream_visit_lookups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate page visits and enrich them with site details from the stored tables."""
    warehouse = Warehouse(spark, work_dir)
    warehouse.create(VISIT_LOOKUP_RESULTS)
    sites = read_stored_sites(spark, data_dir)
    connections = stored_connections(spark, data_dir)

    def append_lookup_results(batch: DataFrame, progress: Mapping[str, int]) -> None:
        # Adaptive execution is disabled in a stateful stream's session, so it cannot handle skew from popular sites.
        visits = materialize(batch, spark)
        site_details = lookups.get_site_details(
            lookups.semi_join_on_uuid(sites, visits),
            lookups.semi_join_on_uuid(connections, visits),
        )
        results = skew_join(visits, site_details, "poi_uuid", "left").withColumn(
            "found", isnotnull("n_connections")
        )
        staged = warehouse.stage(
            VISIT_LOOKUP_RESULTS, results.select(*VISIT_LOOKUP_RESULTS.columns)
        )
        warehouse.commit(appends=[staged], progress=progress)

    visits = read_table_stream(spark, data_dir, "page_visits").select(
        "visit_id", "visited_at", "poi_uuid"
    )
    run_available_now(
        deduplicate_stream(visits.filter("poi_uuid IS NOT NULL"), ["visit_id"]),
        warehouse,
        VISIT_LOOKUP_RESULTS.name,
        append_lookup_results,
    )
    return warehouse.read(VISIT_LOOKUP_RESULTS.name)


def stream_power_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each connection's power changes between runs.

    The state store holds the first record per connection and run. Each batch recomputes the changes
    for the affected connections, so a late-arriving run updates or deletes previously reported changes.
    """
    warehouse = Warehouse(spark, work_dir)
    warehouse.create(POWER_READINGS)
    warehouse.create(POWER_CHANGES)
    join_keys = list(CONNECTIONS.key)

    def update_power_changes(batch: DataFrame, progress: Mapping[str, int]) -> None:
        staged_readings = warehouse.stage(POWER_READINGS, as_changes(batch))
        affected_keys = staged_readings.rows.select(*join_keys).distinct()
        stored_readings = warehouse.read_near(POWER_READINGS.name, affected_keys).join(
            affected_keys, join_keys, "left_semi"
        )
        recomputed_changes = power_changes(
            apply_changes(stored_readings, staged_readings.rows, POWER_READINGS)
        )
        stored_changes = warehouse.read_near(POWER_CHANGES.name, affected_keys).join(
            affected_keys, join_keys, "left_semi"
        )
        staged_corrections = warehouse.stage(
            POWER_CHANGES,
            plan_replacement(stored_changes, recomputed_changes, POWER_CHANGES),
        )
        warehouse.commit(
            changes=[staged_readings, staged_corrections], progress=progress
        )

    documents = extract.parse_and_validate(
        read_table_stream(spark, data_dir, "site_docs")
    )
    precedence = extract.FIRST_RECORD_PRECEDENCE.then("child_pos")
    readings = extract.connections_in(extract.filter_valid(documents)).select(
        *POWER_READINGS.columns, *precedence.columns
    )
    first_readings = keep_first(readings, POWER_READINGS.key, precedence).select(
        *POWER_READINGS.columns
    )
    run_available_now(
        first_readings,
        warehouse,
        POWER_CHANGES.name,
        update_power_changes,
        output_mode="update",
    )
    return warehouse.read(POWER_CHANGES.name)

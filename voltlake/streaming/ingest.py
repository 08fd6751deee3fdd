"""Streaming upserts into the site and connection tables.

A narrow origins table tracks the highest-precedence record seen for each key, and only records with
higher precedence are loaded. The result is therefore independent of arrival order and batch
boundaries, and a newer record with unchanged content updates only the origins table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from voltlake.functions.names import COUNTRY_FILE_GLOB, country_from_file_name
from voltlake.functions.times import to_micros
from voltlake.ingest.consolidate import (
    FILE_STATUS_COLUMNS,
    stage_file_report,
    tag_documents,
)
from voltlake.ingest.inherited import open_legacy_warehouse
from voltlake.ingest.loader import Upsert, commit_upserts, split_documents, stage_upsert
from voltlake.operators.extract import LATEST_RECORD_PRECEDENCE
from voltlake.operators.joins import skew_join
from voltlake.operators.lookups import with_connection_count
from voltlake.operators.ranking import Precedence
from voltlake.operators.upsert import (
    SKIPPED,
    content_differs,
    outranks_stored,
    plan_upsert,
)
from voltlake.schemas import (
    CONNECTION_VALUE_COLUMNS,
    CONNECTIONS,
    SITE_VALUE_COLUMNS,
    SITES,
    Table,
    columns,
)
from voltlake.session import session_defaults
from voltlake.sources.landing import FILE_KEY, LandingZone, restore_landing_zone
from voltlake.sources.tables import read_table
from voltlake.storage.warehouse import StagedWrite, Warehouse
from voltlake.storage.workspace import run_concurrently
from voltlake.streaming.runner import (
    run_available_now,
    create_file_stream_reader,
    read_table_stream,
)

LATEST_FILE_PRECEDENCE = Precedence(
    highest="modified_micros", lowest=(*FILE_KEY, "pos")
)


class _OutOfOrderLoader:
    """Loads document batches that may arrive out of order; ``origin`` maps precedence columns to their types."""

    def __init__(self, warehouse: Warehouse, precedence: Precedence, **origin: str):
        self._warehouse = warehouse
        self._precedence = {
            SITES.name: precedence,
            CONNECTIONS.name: precedence.then("child_pos"),
        }
        for table, extra_columns in (
            (SITES, {}),
            (CONNECTIONS, {"connection_id": "long", "child_pos": "integer"}),
        ):
            warehouse.create(table)
            warehouse.create(
                Table(
                    _origins_table_name(table),
                    columns(poi_uuid="string", **extra_columns, **origin),
                    table.key,
                )
            )

    def load(
        self,
        documents: DataFrame,
        progress: Mapping[str, int],
        reports: Sequence[StagedWrite] = (),
    ) -> None:
        """Upsert both tables and commit them with their origins, quarantined records and stream progress."""
        rejected, sites, connections = split_documents(
            self._warehouse, documents, self._precedence[SITES.name]
        )
        origins, upserts = zip(
            *run_concurrently(
                self._warehouse.spark,
                lambda: self._stage(SITES, sites),
                lambda: self._stage(CONNECTIONS, connections),
            )
        )
        commit_upserts(
            self._warehouse,
            *upserts,
            changes=[*origins, rejected],
            appends=reports,
            progress=progress,
        )

    def read(self, table: Table) -> DataFrame:
        """Return the table with its origin columns, which are null for rows the stream has not seen."""
        origins = self._warehouse.read(_origins_table_name(table))
        return skew_join(self._warehouse.read(table.name), origins, table.key, "left")

    def _stage(self, table: Table, batch: DataFrame) -> tuple[StagedWrite, Upsert]:
        origins_table = self._warehouse.definition(_origins_table_name(table))
        has_higher_precedence = outranks_stored(self._precedence[table.name])
        origins_plan = plan_upsert(
            self._warehouse.read_near(origins_table.name, batch),
            batch,
            origins_table,
            changed=has_higher_precedence,
        )
        staged_origins = self._warehouse.stage(
            origins_table, origins_plan.filter(col("action") != SKIPPED)
        )
        newer_records = batch.join(staged_origins.rows, list(table.key), "left_semi")
        # Compare hashes only, so every ingested row gets the source values even if it was edited manually.
        return staged_origins, stage_upsert(
            self._warehouse, table.name, newer_records, changed=content_differs(table)
        )


def _origins_table_name(table: Table) -> str:
    return f"{table.name}_origins"


def incremental_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of landed documents into the stored tables; a late run never overwrites a newer one."""
    warehouse = open_legacy_warehouse(spark, data_dir, work_dir)
    loader = _OutOfOrderLoader(
        warehouse,
        LATEST_RECORD_PRECEDENCE,
        run_no="integer",
        source_file="string",
        pos="integer",
    )
    run_available_now(
        read_table_stream(spark, data_dir, "site_docs"),
        warehouse,
        "document_ingest",
        loader.load,
    )
    sites = loader.read(SITES).select("poi_uuid", *SITE_VALUE_COLUMNS, "run_no")
    return with_connection_count(sites, warehouse.read(CONNECTIONS.name))


def ingest_new_files(
    warehouse: Warehouse, zone: LandingZone, catalogue: DataFrame | None = None
) -> DataFrame:
    """Load each new country file in the landing zone once and return connections with their source files.

    The record from the most recently modified file takes precedence. ``catalogue`` provides the original
    ``modified_at`` for files whose timestamp was reset by a copy or restore. ``file_report`` records the
    status of each file read, and ``zero_byte_files`` lists the empty files that Spark's file source skips.
    """
    origin_types = {
        "modified_micros": "long",
        "file_name": "string",
        "page_no": "long",
        "pos": "integer",
    }
    loader = _OutOfOrderLoader(warehouse, LATEST_FILE_PRECEDENCE, **origin_types)

    def load_batch(new_files: DataFrame, progress: Mapping[str, int]) -> None:
        opened = zone.open(_with_catalogue_modified_times(new_files, catalogue))
        report = stage_file_report(warehouse, opened.files.select(*FILE_STATUS_COLUMNS))
        loader.load(
            tag_documents(opened.elements, *FILE_KEY, "modified_micros"),
            progress,
            [report],
        )

    # By default Spark launches one listing task per file and one read task per 32 files, however small they are.
    small_file_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            zone.spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    with session_defaults(zone.spark, small_file_settings):
        run_available_now(_read_file_stream(zone), warehouse, "file_ingest", load_batch)
    warehouse.write(
        "zero_byte_files", zone.country_files().filter("n_bytes = 0").select(*FILE_KEY)
    )
    return loader.read(CONNECTIONS)


def _read_file_stream(zone: LandingZone) -> DataFrame:
    files = (
        create_file_stream_reader(zone.spark)
        .format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=COUNTRY_FILE_GLOB, recursiveFileLookup=True)
        .load(zone.root)
    )
    file_metadata = files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "try_cast(split_part(path, '/', -2) AS BIGINT) AS page_no",
        "unix_micros(modificationTime) AS modified_micros",
        "length AS n_bytes",
    )
    return file_metadata.filter("page_no IS NOT NULL").withColumn(
        "tag", country_from_file_name("file_name")
    )


def _with_catalogue_modified_times(
    files: DataFrame, catalogue: DataFrame | None
) -> DataFrame:
    if catalogue is None:
        return files
    joined = files.join(
        catalogue.select(*FILE_KEY, "modified_at"), list(FILE_KEY), "left"
    )
    return joined.withColumn(
        "modified_micros", coalesce(to_micros(col("modified_at")), "modified_micros")
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Watch the landing zone, load each new country file once, and return the connection table."""
    warehouse = Warehouse(spark, work_dir)
    zone = restore_landing_zone(spark, data_dir, warehouse.root)
    connections = ingest_new_files(
        warehouse, zone, read_table(spark, data_dir, "landing_files")
    )
    return connections.select(*CONNECTIONS.key, *CONNECTION_VALUE_COLUMNS, *FILE_KEY)

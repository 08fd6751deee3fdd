"""Input tables: ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake.functions.geo import has_valid_coordinates
from voltlake.schemas import CONNECTIONS, SITES, columns
from voltlake.storage.warehouse import Warehouse

# Staged batches and events can have arbitrary columns, so their schemas are inferred from the files.
SCHEMAS = {
    "stored_pois": SITES.schema,
    "stored_connections": CONNECTIONS.schema,
    "site_docs": columns(
        source_key="string",
        source_file="string",
        pos="integer",
        doc="string",
        run_no="integer",
        fetched_at="timestamp_ntz",
        landed_at="timestamp_ntz",
    ),
    "countries": columns(iso_code="string"),
    "fetch_requests": columns(request_id="long", country_code="string", page_no="long"),
    "responses": columns(
        response_id="long",
        source_key="string",
        page_no="long",
        attempt="integer",
        fetched_at="timestamp_ntz",
        http_status="integer",
        body="string",
        error="string",
    ),
    "landing_files": columns(
        file_name="string",
        page_no="long",
        content="binary",
        modified_at="timestamp_ntz",
    ),
    "poi_deletes": columns(poi_uuid="string", requested_at="timestamp_ntz"),
    "page_visits": columns(
        visit_id="long",
        visited_at="timestamp_ntz",
        locale="string",
        search_text="string",
        picked_title="string",
        poi_uuid="string",
        latitude="double",
        longitude="double",
    ),
}

_WAREHOUSE_TABLE_NAMES = {
    "stored_pois": SITES.name,
    "stored_connections": CONNECTIONS.name,
}


class WarehouseOverlay(str):
    """An input directory whose stored sites and connections are overridden by a warehouse's current tables.

    Pass it as the ``data_dir`` of any job that reads sites or connections. If no directory is given,
    only those two tables are available.
    """

    root: str

    def __new__(cls, root: str, data_dir: str | None = None) -> WarehouseOverlay:
        overlay = super().__new__(cls, data_dir or root)
        overlay.root = root
        return overlay


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if isinstance(data_dir, WarehouseOverlay) and name in _WAREHOUSE_TABLE_NAMES:
        return (
            Warehouse(spark, data_dir.root)
            .read(_WAREHOUSE_TABLE_NAMES[name])
            .select(*SCHEMAS[name].names)
        )
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_file_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the schema stored in a table's files, which may differ from its declared schema."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def read_pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed documents that have yet to be loaded, with their source file, position and run number."""
    return read_table(spark, data_dir, "site_docs")


def read_stored_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_pois")


def read_sites_with_valid_coordinates(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the UUID, coordinates and ``extra_columns`` of stored sites whose coordinates are in range."""
    return (
        read_stored_sites(spark, data_dir)
        .filter(has_valid_coordinates())
        .select("poi_uuid", "latitude", "longitude", *extra_columns)
    )


def stored_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_connections")

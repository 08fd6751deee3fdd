"""Load JSON arrays directly from a single file or a flat directory of country files."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from voltlake.functions.names import country_from_file_name
from voltlake.ingest.consolidate import stage_file_report
from voltlake.ingest.loader import (
    Upsert,
    commit_upserts,
    split_documents,
    stage_upserts,
)
from voltlake.operators import arrays
from voltlake.operators.extract import mark_well_formed
from voltlake.operators.lookups import with_connection_count
from voltlake.operators.ranking import Precedence
from voltlake.operators.upsert import as_changes
from voltlake.schemas import CONNECTIONS, SITE_VALUE_COLUMNS, SITES, Table, columns
from voltlake.sources.array_files import open_arrays
from voltlake.sources.task_files import entries, resolve_shared_uri
from voltlake.storage.filesystem import SharedPath
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import scratch

log = logging.getLogger(__name__)

DOWNLOAD_REPORT = "download_report"
SITE_FILES = Table(
    "site_files",
    columns(poi_uuid="string", file_name="string", file_pos="long"),
    key=("poi_uuid",),
)

_FILE_NAME_ORDER = Precedence(lowest=("file_name", "pos"))


def load_path(
    warehouse: Warehouse, path: str, loaded_at: datetime
) -> tuple[Upsert, Upsert]:
    """Upsert the documents at ``path`` in one commit, creating tables if needed. Input files are not modified.

    A single file may have any name and size. For a directory, files named ``pois_CC.json`` are loaded as one
    batch in name order, and their documents are tagged with ``CC``. ``download_report`` records the status of
    each file, and ``site_files`` records the source file and position of each deduplicated site record.
    """
    spark = warehouse.spark
    uri = resolve_shared_uri(warehouse.spark, path)
    for table in (SITES, CONNECTIONS):
        warehouse.create(table)
    with scratch(spark):
        if SharedPath(spark, uri).is_folder():
            files = entries(spark, uri).select(
                col("name").alias("file_name"), "n_bytes"
            )
            array_files = open_arrays(
                uri,
                files.filter(country_from_file_name("file_name").isNotNull()),
                col("file_name"),
            )
            tagged_doc = when(
                arrays.is_object(),
                arrays.tag_with_country_code(country_from_file_name("file_name")),
            ).otherwise(col("doc"))
            documents = array_files.elements.withColumn("doc", tagged_doc)
        else:
            folder, _, file_name = uri.rpartition("/")
            array_files = open_arrays(
                folder,
                spark.range(1).select(lit(file_name).alias("file_name")),
                col("file_name"),
            )
            documents = array_files.elements
        report = stage_file_report(
            warehouse, array_files.files.withColumn("path", lit(uri)), DOWNLOAD_REPORT
        )
        if report.rows.filter("n_docs > 0").isEmpty():
            log.warning("nothing to load at %s", uri)
        rejected, sites, connections = split_documents(
            warehouse, mark_well_formed(documents), _FILE_NAME_ORDER
        )
        upserts = stage_upserts(warehouse, sites, connections, loaded_at=loaded_at)
        site_lineage = as_changes(
            sites.selectExpr("poi_uuid", "file_name", "bigint(pos) AS file_pos")
        )
        commit_upserts(
            warehouse,
            *upserts,
            changes=[rejected, warehouse.stage(SITE_FILES, site_lineage)],
            appends=[report],
        )
    return upserts


def sites_with_files(warehouse: Warehouse) -> DataFrame:
    """Return each site with its latest source file and position, and its connection count."""
    sites = warehouse.read(SITES.name).select("poi_uuid", *SITE_VALUE_COLUMNS)
    sites_with_lineage = sites.join(warehouse.read(SITE_FILES.name), "poi_uuid", "left")
    return with_connection_count(sites_with_lineage, warehouse.read(CONNECTIONS.name))

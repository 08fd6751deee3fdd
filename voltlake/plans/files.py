"""Jobs that read and write landing zone files and JSON datasets.

The landing zone is archived in the ``landing_files`` table; each job first restores it under its ``work_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from voltlake.functions.json_values import parsed, with_parsed_json
from voltlake.functions.names import country_from_file_name
from voltlake.ingest.consolidate import CONSOLIDATED, consolidate
from voltlake.operators import arrays
from voltlake.operators.joins import skew_join
from voltlake.operators.ranking import top_per_key
from voltlake.schemas import Table, columns
from voltlake.sources.array_files import OpenedArrays
from voltlake.sources.landing import FILE_KEY, restore_landing_zone
from voltlake.sources.tables import read_table
from voltlake.sources.web import PAGE_KEY
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import resolve_work_folder

FETCHED_DOCUMENTS = Table(
    "fetched_documents",
    columns(
        source_key="string",
        page_no="long",
        attempt="integer",
        pos="integer",
        doc="string",
    ),
    embedded="doc",
)


def _open_listed_files(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> OpenedArrays:
    zone = restore_landing_zone(spark, data_dir, resolve_work_folder(spark, work_dir))
    return zone.open(read_table(spark, data_dir, "landing_files").select(*FILE_KEY))


def _read_landed_elements(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    zone = restore_landing_zone(spark, data_dir, resolve_work_folder(spark, work_dir))
    return zone.open(zone.country_files()).elements


def _read_fetched_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrays.elements(
        read_table(spark, data_dir, "responses"),
        arrays.successful_response_body(),
        *PAGE_KEY,
        "attempt",
    )


def _build_consolidated(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, work_dir)
    consolidate(warehouse, restore_landing_zone(spark, data_dir, warehouse.root))
    return warehouse.read(CONSOLIDATED.name)


def json_file_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the read status, document count and size of each listed file without ingesting it."""
    files = _open_listed_files(spark, data_dir, work_dir).files
    return files.select(
        *FILE_KEY,
        country_from_file_name("file_name").alias("tag"),
        "status",
        "n_docs",
        "n_bytes",
    )


def json_array_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode each listed JSON array file into one row per element, with its position and JSON text."""
    return _open_listed_files(spark, data_dir, work_dir).elements.select(
        *FILE_KEY, "pos", "doc"
    )


def multi_file_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Discover country files by name and return the file, position and site UUID of each element."""
    return arrays.with_uuid(_read_landed_elements(spark, data_dir, work_dir)).select(
        *FILE_KEY, "pos", "poi_uuid"
    )


def tag_from_filename(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tag each landed document with its file's country code, reporting any tag that is overwritten."""
    objects = _read_landed_elements(spark, data_dir, work_dir).filter(
        arrays.is_object()
    )
    return with_parsed_json(
        objects, expr("nullif(substring(doc, member_start + 1, member_length), '')")
    ).select(
        *FILE_KEY,
        "pos",
        "tag",
        parsed().text().alias("replaced_tag"),
        arrays.tag_with_country_code(col("tag")).alias("doc"),
    )


def merge_country_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consolidate all country files into one JSON dataset of tagged documents, and read it back."""
    return arrays.with_uuid(_build_consolidated(spark, data_dir, work_dir)).select(
        *FILE_KEY, "pos", "tag", "poi_uuid", "doc"
    )


def merged_json_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the consolidated JSON dataset and return its source file and document counts per country."""
    documents = _build_consolidated(spark, data_dir, work_dir)
    return documents.groupBy("tag").agg(
        expr("count(DISTINCT page_no) AS n_files"), expr("count(*) AS n_docs")
    )


def partitioned_json_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write documents from successful responses as JSON Lines partitioned by country, and read them back.

    Unlike JSON array files, JSON Lines files are splittable. Countries without documents get no partition.
    """
    objects = _read_fetched_elements(spark, data_dir).filter(arrays.is_object())
    documents = objects.selectExpr(
        *PAGE_KEY, "attempt", "pos", "doc", "source_key AS country"
    )
    return Warehouse(spark, work_dir).write(
        FETCHED_DOCUMENTS, documents, partition_by=["country"]
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the elements of country files and recorded responses, keeping duplicates.

    Columns specific to one source are null in rows from the other.
    """
    files = read_table(spark, data_dir, "landing_files").withColumn(
        "source_key", country_from_file_name("file_name")
    )
    landed = arrays.elements(
        files.filter("source_key IS NOT NULL"), col("content"), *PAGE_KEY, "modified_at"
    )
    fetched = _read_fetched_elements(spark, data_dir)
    combined = landed.withColumn("origin", lit("file")).unionByName(
        fetched.withColumn("origin", lit("call")), allowMissingColumns=True
    )
    return arrays.with_uuid(combined).select(
        "origin", *PAGE_KEY, "pos", "poi_uuid", "modified_at", "attempt"
    )


def limit_per_key(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    """Keep the first ``n`` landed documents per country and run; ``None`` or 0 keeps all."""
    documents = read_table(spark, data_dir, "site_docs")
    download_key = ["run_no", "source_key"]
    location_key = ["source_file", "pos"]
    # Rank only the key columns to avoid sorting the payloads of rows that are filtered out.
    top_locations = top_per_key(
        documents.select(*download_key, *location_key).distinct(),
        download_key,
        location_key,
        n,
    )
    top_documents = skew_join(
        documents.select(*location_key, "doc"), top_locations, location_key
    )
    return top_documents.select(*download_key, "place", *location_key, "doc").distinct()

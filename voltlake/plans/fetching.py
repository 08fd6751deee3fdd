"""Jobs that fetch from the source API. The recorded ``responses`` table replaces real network calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from voltlake.functions.array_text import OK
from voltlake.functions.names import country_file_name, country_from_file_name
from voltlake.ingest.fetcher import (
    FETCH_REPORT,
    check_codes,
    fetch_pending,
    requested_pages,
)
from voltlake.ingest.inherited import open_legacy_warehouse
from voltlake.ingest.refresh import refresh
from voltlake.operators import arrays
from voltlake.operators.lookups import with_connection_count
from voltlake.schemas import CONNECTIONS, SITE_VALUE_COLUMNS
from voltlake.sources.landing import restore_landing_zone
from voltlake.sources.tables import read_table
from voltlake.sources.web import PAGE_KEY, RecordedTransport, Transport, fetch_pages
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import materialize


def _read_requested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return requested_pages(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "countries"),
    )


def validate_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch request's country code as ``ok``, ``bad_length`` or ``unknown``."""
    validated = check_codes(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "countries"),
    )
    return validated.select("request_id", "country_code", "source_key", "status")


def pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages to fetch next: valid requested pages that have no country file yet."""
    files = read_table(spark, data_dir, "landing_files").filter("content IS NOT NULL")
    landed_pages = files.select(
        country_from_file_name("file_name").alias("source_key"), "page_no"
    )
    valid_pages = _read_requested_pages(spark, data_dir).filter(col("status") == OK)
    return valid_pages.join(landed_pages, list(PAGE_KEY), "left_anti").select(
        *PAGE_KEY, "n_requests"
    )


def fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded response as a success, an empty result or a specific failure type."""
    responses = arrays.classify_responses(read_table(spark, data_dir, "responses"))
    return responses.select("response_id", *PAGE_KEY, "attempt", "status", "n_docs")


def rest_source(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_results: int | None = 10,
    transport: Transport | None = None,
) -> DataFrame:
    """Read up to ``max_results`` documents per page directly from the source API, for all countries.

    Failed requests are written to the ``failed_calls`` table.
    """
    responses = read_table(spark, data_dir, "responses")
    countries = read_table(spark, data_dir, "countries").selectExpr(
        "iso_code AS source_key"
    )
    pages = (
        responses.filter("attempt = 1")
        .join(countries, "source_key", "left_semi")
        .select(*PAGE_KEY)
        .distinct()
    )
    fetched = materialize(
        fetch_pages(pages, transport or RecordedTransport(responses), max_results)
    )
    failed = arrays.classify_responses(fetched).filter(~arrays.is_successful())
    Warehouse(spark, work_dir).write(
        "failed_calls", failed.select(*PAGE_KEY, "status", "http_status", "error")
    )
    elements = arrays.elements(fetched, arrays.successful_response_body(), *PAGE_KEY)
    limited = elements.filter(col("pos") < max_results) if max_results else elements
    doc = when(arrays.is_object(), col("doc")).alias("doc")
    return arrays.with_uuid(limited).select(*PAGE_KEY, "pos", "poi_uuid", doc)


def fetch_and_land(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fetch and save the requested pages missing from the landing zone, and return each page's status."""
    warehouse = Warehouse(spark, work_dir)
    zone = restore_landing_zone(spark, data_dir, warehouse.root)
    transport = RecordedTransport(read_table(spark, data_dir, "responses"))
    return fetch_pending(
        warehouse, zone, _read_requested_pages(spark, data_dir), transport
    ).drop("attempt")


def resume_fetch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_attempts: int = 3
) -> DataFrame:
    """Run ``n_attempts`` fetches, retrying only missing pages, and read back the newly landed documents."""
    warehouse = Warehouse(spark, work_dir)
    zone = restore_landing_zone(spark, data_dir, warehouse.root)
    pages = _read_requested_pages(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    for attempt in range(1, n_attempts + 1):
        fetch_pending(
            warehouse,
            zone,
            pages,
            RecordedTransport(responses, attempt),
            attempt=attempt,
        )

    successes = warehouse.read(FETCH_REPORT).filter(col("status") == OK)
    landed_pages = successes.groupBy(*PAGE_KEY).agg(F.max("attempt").alias("attempt"))
    documents = zone.open(
        landed_pages.withColumn("file_name", country_file_name("source_key"))
    ).elements
    return arrays.with_uuid(documents).select(*PAGE_KEY, "pos", "attempt", "poi_uuid")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch pending pages, consolidate and load all country files, and return each site with its upsert action."""
    warehouse = open_legacy_warehouse(spark, data_dir, work_dir)
    site_upsert, _ = refresh(
        warehouse,
        restore_landing_zone(spark, data_dir, warehouse.root),
        transport or RecordedTransport(read_table(spark, data_dir, "responses")),
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "countries"),
    )
    sites_with_counts = with_connection_count(
        site_upsert.outcome(warehouse), warehouse.read(CONNECTIONS.name)
    )
    return sites_with_counts.select(
        "poi_uuid", *SITE_VALUE_COLUMNS, "n_connections", "action"
    )

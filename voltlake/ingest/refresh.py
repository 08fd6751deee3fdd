"""End-to-end refresh pipeline: fetch, land, consolidate and load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from voltlake.functions.times import utc_now
from voltlake.ingest.consolidate import FILE_ORDER, consolidate
from voltlake.ingest.fetcher import fetch_pending, requested_pages, unfinished_countries
from voltlake.ingest.loader import Upsert, load_documents
from voltlake.schemas import CONNECTIONS, SITES
from voltlake.sources.landing import LandingZone
from voltlake.sources.web import Transport, get_iso_country_codes
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import scratch

log = logging.getLogger(__name__)

UNFINISHED_COUNTRIES = "unfinished_countries"


def refresh(
    warehouse: Warehouse,
    landing_zone: LandingZone,
    transport: Transport,
    requests: DataFrame,
    countries: DataFrame | None = None,
    max_results: int | None = None,
) -> tuple[Upsert, Upsert]:
    """Refresh the site and connection tables from the source and return both upserts.

    ``requests`` has ``country_code`` and ``page_no`` columns. Countries whose last requested page was non-empty
    are logged in a warning and written to ``unfinished_countries``. Landed pages are not refetched and unchanged
    rows are not rewritten, so a refresh is safe to rerun or restart after an interruption.
    """
    if countries is None:
        countries = get_iso_country_codes(warehouse.spark)
    warehouse.create(SITES)
    warehouse.create(CONNECTIONS)
    with scratch(warehouse.spark):
        pages = requested_pages(requests, countries)
        report = fetch_pending(
            warehouse, landing_zone, pages, transport, max_results=max_results
        )
        unfinished = warehouse.write(UNFINISHED_COUNTRIES, unfinished_countries(report))
        if country_codes := sorted(row.source_key for row in unfinished.collect()):
            log.warning(
                "the source may have more pages than were requested for %s",
                " ".join(country_codes),
            )
        return load_documents(
            warehouse,
            consolidate(warehouse, landing_zone),
            FILE_ORDER,
            loaded_at=utc_now(),
        )

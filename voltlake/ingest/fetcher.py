"""Fetch pages that are not yet in the landing zone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, length, lit, upper, when

from voltlake.functions.array_text import OK
from voltlake.functions.names import country_file_name
from voltlake.ingest.reporting import warn_about
from voltlake.operators.arrays import classify_responses
from voltlake.schemas import MAX_COUNTRY_LENGTH
from voltlake.sources.landing import LandingZone
from voltlake.sources.web import PAGE_KEY, Transport, fetch_pages
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import materialize

log = logging.getLogger(__name__)

FETCH_REPORT = "fetch_report"


def check_codes(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``source_key`` (``country_code`` uppercased but not trimmed) and its validation ``status``.

    The status is ``bad_length``, ``unknown`` (no matching ``iso_code`` in ``countries``) or ``ok``.
    """
    normalized = requests.withColumn(
        "source_key", upper(coalesce("country_code", lit("")))
    )
    status = (
        when(length("source_key") != MAX_COUNTRY_LENGTH, "bad_length")
        .when(isnull("iso_code"), "unknown")
        .otherwise(OK)
    )
    joined = normalized.join(
        countries.select("iso_code"), col("source_key") == col("iso_code"), "left"
    )
    return joined.withColumn("status", status).drop("iso_code")


def requested_pages(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per requested page, with its country code ``status`` and ``n_requests``."""
    return (
        check_codes(requests, countries)
        .groupBy(*PAGE_KEY, "status")
        .agg(expr("count(*) AS n_requests"))
    )


def fetch_pending(
    warehouse: Warehouse,
    landing_zone: LandingZone,
    pages: DataFrame,
    transport: Transport,
    *,
    attempt: int = 1,
    max_results: int | None = None,
) -> DataFrame:
    """Request each valid, pending page once, land non-empty responses, and return a report of all pages.

    ``pages`` comes from :func:`requested_pages`. Failed and empty pages produce no file, so the next
    fetch retries them. The report is appended to ``fetch_report`` before any file is written, so even
    after an interruption, a landed page's last ``ok`` row identifies the ``attempt`` that wrote it.
    """
    status = expr(
        f"CASE WHEN status != '{OK}' THEN status WHEN landed THEN 'already_landed' END"
    )
    fetch_plan = materialize(
        landing_zone.with_landed(pages).select(*PAGE_KEY, status.alias("status"))
    )
    responses = classify_responses(
        fetch_pages(fetch_plan.filter("status IS NULL"), transport, max_results)
    )
    fetched = responses.selectExpr(
        *PAGE_KEY, "status", "n_docs", f"IF(status = '{OK}', body, NULL) AS body"
    )
    skipped = fetch_plan.filter("status IS NOT NULL").selectExpr(
        "*", "0L AS n_docs", "NULL AS body"
    )
    results = materialize(fetched.unionByName(skipped))

    report = warehouse.stage(
        FETCH_REPORT, results.drop("body").withColumn("attempt", lit(attempt))
    )
    warehouse.commit(appends=[report])
    files = results.select(
        country_file_name("source_key").alias("file_name"),
        "page_no",
        col("body").cast("binary").alias("content"),
    )
    log.info("attempt %d landed %d pages", attempt, landing_zone.write(files))
    warn_about(report.rows, "status", "pages not landed", OK, "already_landed")
    return report.rows


def unfinished_countries(report: DataFrame) -> DataFrame:
    """Return countries whose last requested page was non-empty, meaning the source may have more pages."""
    last_pages = report.groupBy("source_key").agg(
        expr("max(struct(page_no, status)) AS last")
    )
    return last_pages.filter(col("last.status").isin(OK, "already_landed")).select(
        "source_key", "last.page_no"
    )

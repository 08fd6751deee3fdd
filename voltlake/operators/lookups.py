"""Queries that combine the site and connection tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from voltlake.functions.names import country_from_locale
from voltlake.operators.joins import skew_join
from voltlake.schemas import CONNECTION_VALUE_COLUMNS

SITE_VIEW_COLUMNS = (
    "poi_uuid",
    "title",
    "country_code AS country",
    "latitude",
    "longitude",
)
CONNECTION_VIEW_COLUMNS = ("id", "poi_uuid", "connection_id", *CONNECTION_VALUE_COLUMNS)


def with_connection_count(sites: DataFrame, connections: DataFrame) -> DataFrame:
    """Add ``n_connections``, 0 if none. Aggregating before the join avoids skew from sites with many connections."""
    counts = connections.groupBy("poi_uuid").agg(expr("count(*) AS n_connections"))
    return sites.join(counts, "poi_uuid", "left").fillna({"n_connections": 0})


def semi_join_on_uuid(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose ``poi_uuid`` appears in ``other``, which may contain duplicates."""
    return skew_join(df, other.select("poi_uuid").distinct(), "poi_uuid", "left_semi")


def get_site_details(sites: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the columns shown in the details panel for each site."""
    return with_connection_count(sites.selectExpr(*SITE_VIEW_COLUMNS), connections)


def get_first_site_by(sites: DataFrame, column: str) -> DataFrame:
    """Return the smallest ``poi_uuid`` and the site count ``n_sites`` for each non-null value of ``column``."""
    non_null_sites = sites.filter(col(column).isNotNull())
    return non_null_sites.groupBy(column).agg(
        expr("min(poi_uuid) AS poi_uuid"), expr("count(*) AS n_sites")
    )


def select_initial_site(
    visits: DataFrame, sites: DataFrame, follow_pick: bool = True
) -> DataFrame:
    """Return the initial ``poi_uuid`` for each ``visit_id``, with the selection rule in ``chosen_by``.

    Prefer the first site with the ``picked_title`` (unless ``follow_pick`` is false), then the first in
    the ``locale``'s country, then the first overall. The result is empty if there are no sites.
    """
    title_candidates = sites if follow_pick else sites.limit(0)
    by_title = get_first_site_by(title_candidates, "title").selectExpr(
        "title AS picked_title", "poi_uuid AS by_title"
    )
    by_country = get_first_site_by(sites, "country_code").selectExpr(
        "country_code", "poi_uuid AS by_country"
    )
    visit_keys = visits.select(
        "visit_id", "picked_title", country_from_locale("locale").alias("country_code")
    ).distinct()
    candidates = skew_join(
        skew_join(visit_keys, by_title, "picked_title", "left"),
        by_country,
        "country_code",
        "left",
    )
    initial_sites = candidates.select(
        "visit_id",
        expr(
            "nvl2(by_title, 'title', nvl2(by_country, 'country', 'first')) AS chosen_by"
        ),
        coalesce("by_title", "by_country", sites.agg(F.min("poi_uuid")).scalar()).alias(
            "poi_uuid"
        ),
    )
    return initial_sites.filter("poi_uuid IS NOT NULL")

"""Serving queries for the map page and its search box."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
)

from voltlake.functions.names import ascii_lower, country_from_locale
from voltlake.functions.numbers import finite_or_null
from voltlake.operators import lookups
from voltlake.operators.joins import skew_join
from voltlake.operators.search import find_substring_matches
from voltlake.schemas import CONNECTION_VALUE_COLUMNS, CONNECTIONS, SITES, Table
from voltlake.sources.tables import read_table, stored_connections, read_stored_sites
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import materialize

_COUNTRY_BUCKETS = 32
_IDS_PER_PART = 65_536


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_visits")


def scan_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sites with all their columns."""
    return read_stored_sites(spark, data_dir).select(*SITES.columns)


def scan_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all connections with all their columns."""
    return stored_connections(spark, data_dir).select(*CONNECTIONS.columns)


def pois_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every site's title, country and coordinates, without reading its raw JSON."""
    return read_stored_sites(spark, data_dir).selectExpr(*lookups.SITE_VIEW_COLUMNS)


def connections_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join connections to their sites, omitting the JSON and audit columns."""
    sites = read_stored_sites(spark, data_dir).selectExpr(
        "poi_uuid", "true AS has_site", "title", "country_code AS country"
    )
    connections = stored_connections(spark, data_dir).select(
        *lookups.CONNECTION_VIEW_COLUMNS
    )
    return skew_join(connections, sites, "poi_uuid", "left").fillna({"has_site": False})


def site_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every site with its country, coordinates and number of connections."""
    return lookups.get_site_details(
        read_stored_sites(spark, data_dir), stored_connections(spark, data_dir)
    )


def connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per site, returning 0 for sites with none."""
    return site_details(spark, data_dir).select("poi_uuid", "n_connections")


def pois_with_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each site that has at least one connection."""
    return lookups.semi_join_on_uuid(
        read_stored_sites(spark, data_dir), stored_connections(spark, data_dir)
    )


def poi_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the details of every site that visitors requested by UUID."""
    return lookups.semi_join_on_uuid(
        pois_view(spark, data_dir), _read_visits(spark, data_dir)
    )


def connections_of_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the connections of every site that visitors requested by UUID."""
    connections = stored_connections(spark, data_dir).select(
        *lookups.CONNECTION_VIEW_COLUMNS
    )
    return lookups.semi_join_on_uuid(connections, _read_visits(spark, data_dir))


def pois_by_country(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    codes: Sequence[str | None] = ("DE", "de", None),
) -> DataFrame:
    """Partition sites by country hash bucket, then look up each code; ``None`` matches a null country.

    Each lookup prunes to one of a fixed number of partitions and uses file statistics to skip other
    countries. Unlike partitioning by code, this keeps null, empty and differently cased codes distinct.
    """
    sites = read_stored_sites(spark, data_dir)
    bucketed = sites.withColumn(
        "country_bucket", _country_bucket_id(col("country_code"))
    )
    partitioned = Warehouse(spark, work_dir).write(
        "pois_by_country",
        bucketed,
        partition_by=["country_bucket"],
        sort_by=["country_code"],
    )

    def filter_by_country(code: str | None) -> DataFrame:
        country = lit(code).cast("string")
        predicate = (col("country_bucket") == _country_bucket_id(country)) & col(
            "country_code"
        ).eqNullSafe(country)
        return partitioned.filter(predicate).select(
            country.alias("asked"), *sites.columns
        )

    return reduce(DataFrame.unionByName, map(filter_by_country, codes))


def _country_bucket_id(code: Column) -> Column:
    return pmod(F.hash(code), lit(_COUNTRY_BUCKETS))


def nest_children(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export one JSON record per site with nested connections sorted by ID, and read the records back.

    Connections are sorted in parallel in chunks by ID range, then each site's chunks are concatenated in order.
    Each record is a single row, so it must fit in a task's memory.
    """
    sites = read_stored_sites(spark, data_dir).select(
        "poi_uuid", "title", "country_code"
    )
    connections = lookups.semi_join_on_uuid(stored_connections(spark, data_dir), sites)
    connections = connections.withColumn("power_kw", finite_or_null("power_kw"))
    sorted_chunk = sort_array(
        collect_list(struct("id", "connection_id", *CONNECTION_VALUE_COLUMNS))
    )
    chunks = connections.groupBy(
        "poi_uuid", expr(f"id DIV {_IDS_PER_PART} AS part_no")
    ).agg(sorted_chunk.alias("part"))
    flattened = flatten(sort_array(collect_list(struct("part_no", "part"))).part)
    per_site = chunks.groupBy("poi_uuid").agg(flattened.alias("listed"))
    nested = sites.join(per_site, "poi_uuid", "left").selectExpr(
        *sites.columns, "nvl(listed, array()) AS connections"
    )
    return Warehouse(spark, work_dir).write(
        Table("nested_sites", nested.schema, format="json"), nested
    )


def first_poi_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search box's title list, with the first site and the site count for each title."""
    return lookups.get_first_site_by(read_stored_sites(spark, data_dir), "title")


def locale_to_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country code from each visit's locale."""
    visits = _read_visits(spark, data_dir).select("visit_id", "locale").distinct()
    return visits.withColumn("country_code", country_from_locale("locale"))


def default_poi_for_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each visit's default site: the first in its country, falling back to the first overall."""
    return lookups.select_initial_site(
        _read_visits(spark, data_dir),
        read_stored_sites(spark, data_dir),
        follow_pick=False,
    )


def map_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial site and its details for each map page request."""
    sites = read_stored_sites(spark, data_dir)
    details = lookups.get_site_details(sites, stored_connections(spark, data_dir))
    initial_sites = lookups.select_initial_site(_read_visits(spark, data_dir), sites)
    return skew_join(initial_sites, details, "poi_uuid")


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, return the number of sites whose title contains it and the first match.

    Matching is case-insensitive for ASCII letters; all other characters must match exactly.
    """
    search_terms = (
        _read_visits(spark, data_dir)
        .select("search_text")
        .filter("search_text != ''")
        .distinct()
    )
    searches = search_terms.withColumn("needle", ascii_lower("search_text"))
    titles = materialize(first_poi_by_title(spark, data_dir))
    matches = find_substring_matches(
        titles.withColumn("haystack", ascii_lower("title")), "poi_uuid", searches
    )
    match_stats = (
        skew_join(matches, titles, "poi_uuid")
        .groupBy("needle")
        .agg(
            expr("sum(n_sites) AS n_sites"),
            expr("min(struct(title, poi_uuid)) AS best"),
        )
    )
    results = searches.join(match_stats, "needle", "left")
    return results.selectExpr("search_text", "zeroifnull(n_sites) AS n_sites", "best.*")

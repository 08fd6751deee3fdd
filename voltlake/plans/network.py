"""Network analysis jobs: duplicate sites, charging hubs and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from voltlake.functions.json_values import Field, parsed, with_fields, with_parsed_json
from voltlake.functions.numbers import finite_or_null
from voltlake.ingest.inherited import with_decoded_json
from voltlake.operators import extract, proximity
from voltlake.operators.graph import connected_components
from voltlake.operators.joins import skew_join
from voltlake.operators.lookups import with_connection_count
from voltlake.operators.matching import match_sites
from voltlake.sources.tables import (
    read_sites_with_valid_coordinates,
    stored_connections,
    read_stored_sites,
    read_pending_documents,
)
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import materialize

_MATCH_FIELDS = (extract.OPERATOR, Field("address", "AddressInfo.AddressLine1"))


def duplicate_site_clusters(
    spark: SparkSession, data_dir: str, link_m: float = 50.0
) -> DataFrame:
    """Cluster likely duplicate sites by transitively linking those at most ``link_m`` metres apart."""
    return proximity.distance_clusters(
        read_sites_with_valid_coordinates(spark, data_dir), link_m
    )


def charging_hubs(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 2_000.0,
    min_neighbours: int = 4,
) -> DataFrame:
    """Cluster sites by density to identify charging hubs, their border sites and isolated sites."""
    return proximity.density_clusters(
        read_sites_with_valid_coordinates(spark, data_dir), radius_m, min_neighbours
    )


def legs_to_fast_charging(
    spark: SparkSession, data_dir: str, leg_m: float = 25_000.0, fast_kw: float = 150.0
) -> DataFrame:
    """Find coverage gaps by computing the minimum hops from each site with a connection to a fast charger."""
    is_fast = coalesce(F.max(finite_or_null("power_kw")) >= fast_kw, lit(False)).alias(
        "is_goal"
    )
    fast_flags = stored_connections(spark, data_dir).groupBy("poi_uuid").agg(is_fast)
    sites = read_sites_with_valid_coordinates(spark, data_dir).join(
        fast_flags, "poi_uuid"
    )
    return proximity.min_hops_to_goal(sites, leg_m).withColumnRenamed(
        "goal_uuid", "fast_uuid"
    )


def site_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve site identity across reissued keys by grouping UUIDs that have shared a numeric ID."""
    sites = extract.parse_site_documents(
        read_pending_documents(spark, data_dir), site_id=extract.parse_id(parsed())
    )
    id_pairs = materialize(sites.select("poi_uuid", "site_id").distinct())
    # Linking each UUID to its ID's minimum UUID needs one edge per pair, however many UUIDs share the ID.
    min_uuids = (
        id_pairs.filter("site_id IS NOT NULL")
        .groupBy("site_id")
        .agg(F.min("poi_uuid").alias("holder"))
    )
    edges = skew_join(id_pairs, min_uuids, "site_id", "left")
    components = connected_components(
        edges.filter("poi_uuid != holder").selectExpr(
            "poi_uuid AS src", "holder AS dst"
        )
    )

    id_counts = edges.groupBy("poi_uuid").agg(
        expr("count_if(poi_uuid = holder) AS n_ids_held")
    )
    members = id_counts.join(
        components.toDF("poi_uuid", "component"), "poi_uuid", "left"
    ).withColumn("component", coalesce("component", "poi_uuid"))
    groups = members.groupBy("component").agg(
        expr("min(poi_uuid) AS group_uuid"),
        expr("count(*) AS n_uuids"),
        expr("sum(n_ids_held) AS n_ids"),
    )
    return skew_join(members, groups, "component").select(
        "poi_uuid", "group_uuid", "n_uuids", "n_ids"
    )


def match_duplicate_sites(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match duplicate sites by title, address, operator and distance, and merge them into places.

    Writes ``places``, which takes the UUID and coordinates from the oldest site and fills missing values
    from newer ones, and ``place_connections``, which maps each connection to its place. Returns
    each site with its ``place_uuid``, the match rule in ``matched_by`` and the merged record.
    """
    parsed_sites = with_parsed_json(
        with_decoded_json(read_stored_sites(spark, data_dir), "document"), "document"
    )
    text_columns = ("title", "country_code", "address", "operator")
    connections = stored_connections(spark, data_dir)
    enriched_sites = with_fields(parsed_sites, parsed(), _MATCH_FIELDS)
    sites = materialize(
        enriched_sites.select(
            "poi_uuid", "created_at", "latitude", "longitude", *text_columns
        )
    )
    members = sites.join(match_sites(sites), "poi_uuid", "left").withColumn(
        "place", coalesce("place", "poi_uuid")
    )
    members = materialize(with_connection_count(members, connections))

    # Rows with a null created_at predate all others, which matches the nulls-first ordering.
    sort_key = "struct(created_at, poi_uuid)"
    places = materialize(
        members.groupBy("place").agg(
            expr(f"min_by(poi_uuid, {sort_key}) AS place_uuid"),
            *(
                expr(
                    f"min_by({name}, IF(trim({name}) != '', {sort_key}, NULL)) AS {name}"
                )
                for name in text_columns
            ),
            *(
                expr(f"min_by({name}, {sort_key}) AS {name}")
                for name in ("latitude", "longitude")
            ),
            expr("count(*) AS n_sites"),
            expr("sum(n_connections) AS n_connections"),
        )
    )
    matches = skew_join(
        members.select("poi_uuid", "matched_by", "place"), places, "place"
    ).drop("place")
    _, _, site_matches = Warehouse(spark, work_dir).write_all(
        ("places", places.drop("place")),
        (
            "place_connections",
            skew_join(
                connections,
                matches.select("poi_uuid", "place_uuid"),
                "poi_uuid",
                "left",
            ),
        ),
        ("site_matches", matches),
    )
    return site_matches

"""Jobs that build map layers and run viewport and nearest-neighbour queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from voltlake.functions import geo
from voltlake.operators import spatial
from voltlake.operators.joins import skew_join
from voltlake.operators.lookups import semi_join_on_uuid, with_connection_count
from voltlake.operators.ranking import top_per_key
from voltlake.sources.tables import (
    read_sites_with_valid_coordinates,
    read_table,
    stored_connections,
    read_stored_sites,
)
from voltlake.storage.warehouse import Warehouse


def _read_located_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "page_visits").filter(
        geo.has_valid_coordinates()
    )
    return visits.select("visit_id", "latitude", "longitude").distinct()


def map_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every site as a map point with its position, tooltip and coordinate label."""
    points = read_stored_sites(spark, data_dir).selectExpr(
        "poi_uuid",
        "IF(latitude IS NULL OR longitude IS NULL, NULL, array(longitude, latitude)) AS position",
        r"concat_ws('', title, '\nCountry: ', country_code) AS tooltip",
        "concat(CAST(latitude AS STRING), ', ', CAST(longitude AS STRING)) AS label",
    )
    return Warehouse(spark, work_dir).write("map_points", points)


def map_tiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_zoom: int = 8
) -> DataFrame:
    """Aggregate sites into Web Mercator tiles and write them partitioned by zoom level.

    Sites are aggregated once at ``max_zoom``. Lower zoom levels are rolled up from those tiles.
    """
    sites = with_connection_count(
        read_sites_with_valid_coordinates(spark, data_dir),
        stored_connections(spark, data_dir),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_sites", "n_connections", "latitude", "longitude")
    ]
    max_zoom_tiles = (
        sites.withColumns({**geo.mercator_tile(max_zoom), "n_sites": lit(1)})
        .groupBy("x", "y")
        .agg(*sum_exprs)
    )
    tiles_by_zoom = max_zoom_tiles.withColumn(
        "zoom", expr(f"explode(sequence(0, {max_zoom}))")
    )
    parent_coords = {
        axis: expr(f"shiftright({axis}, {max_zoom} - zoom)") for axis in ("x", "y")
    }
    tiles = (
        tiles_by_zoom.withColumns(parent_coords)
        .groupBy("zoom", "x", "y")
        .agg(*sum_exprs)
    )
    tile_centroids = tiles.withColumns(
        {name: col(name) / col("n_sites") for name in ("latitude", "longitude")}
    )
    return Warehouse(spark, work_dir).write(
        "map_tiles", tile_centroids, partition_by=["zoom"]
    )


def thin_map_points(
    spark: SparkSession, data_dir: str, per_cell: int = 10
) -> DataFrame:
    """Sample up to ``per_cell`` sites per one-degree cell, with weights that sum to the cell's site count.

    Selecting the sites with the lowest UUID hashes makes the sample uniform and deterministic.
    """
    cell_key = ["cell_lat", "cell_lon"]
    sites = read_sites_with_valid_coordinates(spark, data_dir).selectExpr(
        "poi_uuid",
        "int(floor(latitude)) AS cell_lat",
        "int(floor(longitude)) AS cell_lon",
        "latitude",
        "longitude",
    )
    weights = sites.groupBy(*cell_key).agg(
        expr(f"count(*) / least(count(*), {per_cell}) AS weight")
    )
    sampled = top_per_key(sites, cell_key, [xxhash64("poi_uuid"), "poi_uuid"], per_cell)
    return sampled.join(weights, cell_key).select(*sites.columns, "weight")


def sites_in_viewport(
    spark: SparkSession,
    data_dir: str,
    half_height: float = 0.25,
    half_width: float = 0.5,
) -> DataFrame:
    """Count the sites and connections in each visit's viewport. Viewport dimensions are in degrees."""
    visits = _read_located_visits(spark, data_dir)
    sites = with_connection_count(
        read_sites_with_valid_coordinates(spark, data_dir),
        stored_connections(spark, data_dir),
    )
    aggregations = {
        "n_sites": ("sum", "n_sites"),
        "n_connections": ("sum", "n_connections"),
        "first_poi_uuid": ("min", "first_poi_uuid"),
    }
    agg_exprs = [
        expr(f"{function}({name}) AS {name}")
        for function, name in aggregations.values()
    ]
    location_stats = (
        sites.selectExpr("*", "1L AS n_sites", "poi_uuid AS first_poi_uuid")
        .groupBy(*geo.COORDINATE_COLUMNS)
        .agg(*agg_exprs)
    )
    centres = visits.select(*geo.COORDINATE_COLUMNS).distinct()
    viewport_stats = (
        spatial.query_window(
            centres, location_stats, half_height, half_width, aggregations
        )
        .groupBy(*geo.COORDINATE_COLUMNS)
        .agg(*agg_exprs)
    )
    return (
        skew_join(visits, viewport_stats, geo.COORDINATE_COLUMNS, "left")
        .drop(*geo.COORDINATE_COLUMNS)
        .fillna(0)
    )


def nearest_sites(
    spark: SparkSession, data_dir: str, k: int = 5, radius_m: float = 50_000.0
) -> DataFrame:
    """Find the ``k`` nearest sites that have a connection, within ``radius_m`` metres of each visit's map centre."""
    candidates = semi_join_on_uuid(
        read_sites_with_valid_coordinates(spark, data_dir),
        stored_connections(spark, data_dir),
    )
    visits = _read_located_visits(spark, data_dir)
    neighbours = skew_join(
        visits,
        spatial.find_nearest_sites(visits, candidates, k, radius_m),
        geo.COORDINATE_COLUMNS,
    )
    return neighbours.select("visit_id", "place", "poi_uuid", "distance_m")

"""Proximity-based clustering and routing of sites.

Sites with identical coordinates are first aggregated into one *spot*, so any number of them costs
no more than a single site. Distances are great-circle distances in metres.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    lit,
    xxhash64,
)

from voltlake.functions import geo
from voltlake.functions.geo import COORDINATE_COLUMNS
from voltlake.operators.graph import connected_components, find_nearest_origin
from voltlake.operators.joins import skew_join
from voltlake.operators.spatial import (
    BOX_DIAGONAL,
    LEAF_SIZE,
    CARTESIAN_AXES,
    BoxIndex,
    SearchRegion,
    leaf_radius_region,
    radius_region,
)
from voltlake.storage.workspace import materialize

# Cell side as a fraction of the radius, chosen so that the cell's diagonal is just under the radius.
_CLIQUE_SIDE = 0.57
_HOPS_PER_REGION = 16


def _group_by_position(sites: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate sites to one point per position, with the smallest UUID as ``spot`` and the count as ``n_sites``."""
    grouped = sites.groupBy(*COORDINATE_COLUMNS).agg(
        expr("min(poi_uuid) AS spot"), expr("count(*) AS n_sites"), *aggregates
    )
    return grouped.withColumns(geo.to_cartesian())


def _grid_cell_key(cell_size: float) -> Column:
    return concat_ws(",", *(floor(col(axis) / cell_size) for axis in CARTESIAN_AXES))


def _find_points_sharing_cell(
    points: DataFrame, id_col: str, chord: Column, *layer_cols: str
) -> DataFrame:
    """Return ``id_col`` for all points with a same-layer neighbour within ``chord``, plus a few false positives.

    Uses four grids, each shifted by a quarter cell along every axis. At most one grid per axis can separate
    two points less than a quarter cell apart, so any such pair shares a cell in at least one grid.
    """
    scaled = points.withColumns(
        {axis: value / (4.01 * chord) for axis, value in geo.to_cartesian().items()}
    )
    cell_key = xxhash64(
        "grid",
        *layer_cols,
        *(expr(f"floor({axis} + grid / 4)") for axis in CARTESIAN_AXES),
    )
    cells = scaled.withColumn("grid", expr("explode(sequence(0, 3))")).select(
        id_col, cell_key.alias("cube")
    )
    return skew_join(
        cells, cells.groupBy("cube").count().filter("count > 1"), "cube", "left_semi"
    ).select(id_col)


def prune_isolated_sites(sites: DataFrame, within_m: float) -> DataFrame:
    """Drop most sites that have no neighbour within ``within_m``. Sites must have valid coordinates."""
    return sites.join(
        _find_points_sharing_cell(sites, "poi_uuid", lit(geo.chord_m(within_m))),
        "poi_uuid",
        "left_semi",
    )


def prune_isolated_points_by_layer(
    points: DataFrame, layer_col: str, chord: Column
) -> DataFrame:
    """Drop most points with no same-layer neighbour within that layer's ``chord``. Points must have valid coordinates."""
    # Hash collisions can only retain extra spots, never drop any.
    spots = points.withColumn("_spot", xxhash64(layer_col, *COORDINATE_COLUMNS))
    candidates = _find_points_sharing_cell(spots, "_spot", chord, layer_col).distinct()
    return skew_join(spots, candidates, "_spot", "left_semi").drop("_spot")


def _iter_neighbour_masks(
    leaf_pairs: pa.RecordBatch, radius: float
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each leaf pair's slices into the flattened ``points`` and ``others``, and a mask of pairs within ``radius``."""
    sides = []
    for column in leaf_pairs.columns:
        end_offsets = np.cumsum(column.value_lengths().to_numpy()).tolist()
        coords = np.array(
            [column.flatten().field(axis).to_numpy() for axis in CARTESIAN_AXES]
        )
        sides.append((coords, list(map(slice, [0, *end_offsets], end_offsets))))
    (left_coords, left_slices), (right_coords, right_slices) = sides
    for left, right in zip(left_slices, right_slices):
        yield left, right, np.sqrt(
            np.square(left_coords[:, left, None] - right_coords[:, None, right]).sum(
                axis=0
            )
        ) <= radius


def _count_sites_in_range(
    radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spots = batch["points"].flatten().field("spot")
        n_sites = batch["others"].flatten().field("n_sites").to_numpy()
        n_near = np.zeros(len(spots), np.int64)
        for left, right, is_near in _iter_neighbour_masks(batch, radius):
            n_near[left] = is_near @ n_sites[right]
        yield pa.record_batch({"spot": spots, "n_near": n_near}).filter(n_near > 0)


def _find_edges_between_cells(
    radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src, dst = (
            column.flatten().field("node").dictionary_encode()
            for column in batch.columns
        )
        src_codes = src.indices.to_numpy().astype(np.int64) << 32
        dst_codes = dst.indices.to_numpy()
        packed_edges = set()
        for left, right, is_near in _iter_neighbour_masks(batch, radius):
            packed_edges.update(
                np.unique((src_codes[left, None] | dst_codes[right])[is_near]).tolist()
            )
        codes = np.array(list(packed_edges), np.int64)
        yield pa.record_batch(
            {
                "src": src.dictionary.take(codes >> 32),
                "dst": dst.dictionary.take(codes % 2**32),
            }
        )


def cluster_points(index: BoxIndex, radius: float) -> DataFrame:
    """Label each indexed point with its connected ``component``, linking points at most ``radius`` apart.

    All points in a small enough grid cell are within ``radius`` of each other. The graph therefore uses
    cells as nodes, which bounds the number of edges per node regardless of point density.
    """
    layer_cols = [index.layer] if index.layer else []
    points = index.points.withColumn(
        "node", concat_ws("@", *layer_cols, _grid_cell_key(radius * _CLIQUE_SIDE))
    )
    # A box whose diagonal is at most the radius is internally connected, so one edge to it is enough.
    search_region = leaf_radius_region(radius)
    search_region = replace(
        search_region, holds=f"{search_region.holds} AND {BOX_DIAGONAL} <= {radius!r}D"
    )
    leaves, contained_boxes, leaf_pairs = index.over(points).meet_leaves(
        search_region, {"dst": ("max", "node")}, ["node"]
    )
    box_edges = contained_boxes.join(leaves, "leaf").selectExpr(
        "explode(array_distinct(points.node)) AS src", "dst"
    )
    direct_edges = leaf_pairs.mapInArrow(
        partial(_find_edges_between_cells, radius), "src string, dst string"
    )
    components = connected_components(
        direct_edges.union(box_edges).filter("src != dst").distinct()
    )
    labelled = skew_join(points, components, "node", "left")
    return labelled.select(
        *index.points.columns, coalesce("component", "node").alias("component")
    )


def _label_clusters(index: BoxIndex, radius: float) -> DataFrame:
    """Label each indexed spot with its cluster's smallest UUID and site count."""
    spots = cluster_points(index, radius)
    clusters = spots.groupBy("component").agg(
        expr("min(spot) AS chain_uuid"), expr("sum(n_sites) AS chain_size")
    )
    return skew_join(spots, clusters, "component")


def distance_clusters(
    sites: DataFrame, link_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return ``cluster_uuid`` and ``cluster_size`` for each located site, linking sites at most ``link_m`` apart."""
    radius = geo.chord_m(link_m)
    spots = _label_clusters(
        BoxIndex.build(_group_by_position(sites), 4 * radius, leaf_size=leaf_size),
        radius,
    )
    clusters = spots.selectExpr(
        *COORDINATE_COLUMNS, "chain_uuid AS cluster_uuid", "chain_size AS cluster_size"
    )
    return skew_join(sites, clusters, COORDINATE_COLUMNS).select(
        "poi_uuid", "cluster_uuid", "cluster_size"
    )


def density_clusters(
    sites: DataFrame, radius_m: float, min_neighbours: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996) to get each located site's ``role``, ``hub_uuid`` and exact ``n_neighbours``.

    A ``core`` site has at least ``min_neighbours`` other sites within ``radius_m``, and connected core
    sites form hubs. A ``border`` site is assigned the smallest ``hub_uuid`` among its core
    neighbours. All other sites are ``isolated``.
    """
    radius = geo.chord_m(radius_m)
    index = BoxIndex.build(_group_by_position(sites), 2 * radius, leaf_size=leaf_size)
    leaves, contained_boxes, leaf_pairs = index.meet_leaves(
        leaf_radius_region(radius), {"n": ("sum", "n_sites")}, ["spot", "n_sites"]
    )
    box_counts = (
        contained_boxes.groupBy("leaf")
        .agg(expr("sum(n) AS n_near"))
        .join(leaves, "leaf")
    )
    partial_counts = leaf_pairs.mapInArrow(
        partial(_count_sites_in_range, radius), "spot string, n_near long"
    ).union(box_counts.selectExpr("explode(points.spot)", "n_near"))
    neighbour_counts = partial_counts.groupBy("spot").agg(
        expr("sum(n_near) - 1 AS n_neighbours")
    )
    spots = materialize(index.points.join(neighbour_counts, "spot"))

    is_core = col("n_neighbours") >= min_neighbours
    cores = materialize(_label_clusters(index.over(spots.filter(is_core)), radius))
    non_cores = spots.filter(~is_core)
    nearby_hubs = index.over(cores).cover(
        non_cores.select("spot", *CARTESIAN_AXES),
        radius_region(radius),
        {"hub": ("min", "chain_uuid")},
    )
    labelled_non_cores = non_cores.join(
        nearby_hubs.groupBy("spot").agg(expr("min(hub) AS hub_uuid")), "spot", "left"
    )

    roles = cores.selectExpr(
        *COORDINATE_COLUMNS, "'core' AS role", "chain_uuid AS hub_uuid", "n_neighbours"
    ).unionByName(
        labelled_non_cores.selectExpr(
            *COORDINATE_COLUMNS,
            "IF(hub_uuid IS NULL, 'isolated', 'border') AS role",
            "hub_uuid",
            "n_neighbours",
        )
    )
    return skew_join(sites, roles, COORDINATE_COLUMNS).select(
        "poi_uuid", "role", "hub_uuid", "n_neighbours"
    )


def min_hops_to_goal(
    stops: DataFrame, max_hop_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find the minimum number of hops of at most ``max_hop_m`` from each located stop to one with ``is_goal``.

    Returns the hop count as ``n_legs`` and the smallest goal UUID reachable in that many hops as ``goal_uuid``.
    Both are null if there is no route.
    """
    radius = geo.chord_m(max_hop_m)
    hop_region = radius_region(radius)
    spots = _group_by_position(stops, expr("min(IF(is_goal, poi_uuid, NULL)) AS goal"))
    region_key = _grid_cell_key(radius * _HOPS_PER_REGION)
    index = BoxIndex.build(
        spots.withColumn("region", region_key), 2 * radius, leaf_size=leaf_size
    )
    spots = index.points

    # Most stops in dense areas are one hop from a goal. Resolving them first keeps the graph small.
    goal_index = index.over(spots.filter("goal IS NOT NULL"))
    nearby_goals = goal_index.cover(
        spots.select("spot", *CARTESIAN_AXES), hop_region, {"origin": ("min", "goal")}
    )
    one_hop_spots = materialize(
        nearby_goals.groupBy("spot").agg(expr("min(origin) AS origin"))
    )
    unresolved = spots.join(one_hop_spots, "spot", "left_anti").select(
        "spot", "region", *CARTESIAN_AXES
    )

    sources = one_hop_spots.selectExpr(
        "'spot:' || spot AS node", "1 AS distance", "origin"
    )
    routes = spots.join(
        find_nearest_origin(
            _build_incoming_edges(unresolved, index, hop_region), sources
        ),
        expr("node = 'spot:' || spot"),
    )
    return skew_join(stops, routes, COORDINATE_COLUMNS, "left").selectExpr(
        "poi_uuid",
        "IF(is_goal, 0, CAST(distance AS INT)) AS n_legs",
        "IF(is_goal, poi_uuid, origin) AS goal_uuid",
    )


def _build_incoming_edges(
    targets: DataFrame, index: BoxIndex, hop_region: SearchRegion
) -> DataFrame:
    """Build edges into the target spots. A box fully within one hop becomes a node with zero-length edges from its spots."""
    reachable = materialize(
        index.cover(targets, hop_region, {"single": ("min", "spot")}).drop(
            *CARTESIAN_AXES
        )
    )
    hop_edges = reachable.selectExpr(
        "coalesce('box:' || box, 'spot:' || single) AS src",
        "'spot:' || spot AS dst",
        "1 AS length",
        "region",
    )
    box_members = index.points.select("spot", "region", explode("path").alias("box"))
    box_edges = skew_join(
        box_members, reachable.select("box").distinct(), "box", "left_semi"
    ).selectExpr(
        "'spot:' || spot AS src", "'box:' || box AS dst", "0 AS length", "region"
    )
    return hop_edges.unionByName(box_edges)

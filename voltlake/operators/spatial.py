"""Exact range and nearest-neighbour searches that stay efficient on spatially skewed data.

Points are bucketed into grid cells, and dense cells are recursively split into bounding boxes that
fit the leaf size. A search traverses this tree with one equi-join per level. It prunes boxes out of
range and uses one pre-aggregated row for each fully contained box, so individual points are compared
only along the range boundary, and no join key matches more than one leaf's worth of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    struct,
)

from voltlake.functions import geo
from voltlake.operators.joins import skew_join
from voltlake.operators.ranking import top_per_key
from voltlake.storage.workspace import materialize, repartition_for_parallelism

LEAF_SIZE = 256
CARTESIAN_AXES = ("x", "y", "z")

_SPLITS_PER_AXIS = 4
# Allows for floating-point differences between Euclidean and great-circle distance calculations.
_TOLERANCE_M = 1e-4


@dataclass(frozen=True)
class SearchRegion:
    """The search region around a probe, as SQL expressions over probe and bounding box columns.

    A box has ``lo_<axis>`` and ``hi_<axis>`` for each axis, and ``box_<name>`` for each aggregation.

    Attributes:
        centre: the probe's position on each axis.
        reach: the region's maximum extent from that position along any axis.
        touches: predicate for a box that may intersect the region; exact for a single-point box.
        holds: predicate for a box that is fully contained in the region.
        half_sides: the probe's half-extent on each axis, if the probe is itself a box.
    """

    centre: tuple[str, ...]
    reach: float
    touches: str
    holds: str
    half_sides: tuple[str, ...] = ("0D", "0D", "0D")


def _distance_sql(delta_template: str) -> str:
    deltas = [delta_template.format(axis=axis) for axis in CARTESIAN_AXES]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


BOX_DIAGONAL = _distance_sql("(hi_{axis} - lo_{axis})")
_MIN_DISTANCE_TO_BOX = _distance_sql(
    "greatest(lo_{axis} - {axis}, {axis} - hi_{axis}, 0D)"
)
_MAX_DISTANCE_TO_BOX = _distance_sql("greatest({axis} - lo_{axis}, hi_{axis} - {axis})")


def radius_region(radius: float) -> SearchRegion:
    """Return the region within Euclidean distance ``radius`` of a probe's ``x``, ``y`` and ``z``, inclusive."""
    return SearchRegion(
        CARTESIAN_AXES,
        radius,
        f"{_MIN_DISTANCE_TO_BOX} <= {radius!r}D",
        f"{_MAX_DISTANCE_TO_BOX} <= {radius!r}D",
    )


def leaf_radius_region(radius: float) -> SearchRegion:
    """Return a leaf box's region: ``touches`` means within ``radius`` of any of its points, ``holds`` of all of them."""
    min_distance = _distance_sql(
        "greatest(lo_{axis} - own.hi_{axis}, own.lo_{axis} - hi_{axis}, 0D)"
    )
    max_distance = _distance_sql(
        "greatest(own.hi_{axis} - lo_{axis}, hi_{axis} - own.lo_{axis})"
    )
    centre, half_sides = (
        tuple(f"(own.hi_{axis} {sign} own.lo_{axis}) / 2" for axis in CARTESIAN_AXES)
        for sign in "+-"
    )
    return SearchRegion(
        centre,
        radius,
        f"{min_distance} <= {radius!r}D",
        f"{max_distance} <= {radius!r}D",
        half_sides,
    )


@dataclass(frozen=True)
class BoxIndex:
    """A hierarchical spatial index in which each point stores its ``path`` of boxes from grid cell to leaf.

    If a ``layer`` column is given, probes only match points with the same value in that column.
    """

    points: DataFrame
    axes: tuple[str, ...]
    cell_size: float
    depth: int
    layer: str | None = None

    @classmethod
    def build(
        cls,
        points: DataFrame,
        cell_size: float,
        axes: Sequence[str] = CARTESIAN_AXES,
        layer: str | None = None,
        leaf_size: int = LEAF_SIZE,
    ) -> BoxIndex:
        """Index points by their ``axes``. Each level reprocesses only the points in oversized boxes."""
        cell_sql = _cell_name(
            [f"floor({axis} / {cell_size!r}D)" for axis in axes], layer
        )
        pending_df = materialize(
            points.withColumn("path", F.expr(f"array({cell_sql})"))
        )
        indexed_dfs = []
        while True:
            members_df = pending_df.withColumn("box", element_at("path", -1))
            has_extent = " OR ".join(f"hi_{axis} > lo_{axis}" for axis in axes)
            boxes_df = members_df.groupBy("box").agg(
                *map(F.expr, _box_aggregates(axes))
            )
            oversized_df = boxes_df.filter(f"n_points > {leaf_size} AND ({has_extent})")
            if oversized_df.isEmpty():
                all_points_df = reduce(DataFrame.unionByName, indexed_dfs, pending_df)
                return cls(
                    all_points_df, tuple(axes), cell_size, len(indexed_dfs) + 1, layer
                )
            extended_path = F.expr(
                f"IF(n_points IS NULL, path, array_append(path, {_sub_box_name(axes)}))"
            )
            split_df = skew_join(members_df, oversized_df, "box", "left").withColumn(
                "path", extended_path
            )
            split_df = materialize(
                split_df.select(
                    *pending_df.columns, isnull("n_points").alias("_settled")
                )
            )
            indexed_dfs.append(split_df.filter("_settled").drop("_settled"))
            pending_df = split_df.filter("NOT _settled").drop("_settled")

    def over(self, points: DataFrame) -> BoxIndex:
        """Reuse this index for a subset of its points, which may have additional columns."""
        return replace(self, points=points)

    def cover(
        self,
        probes_df: DataFrame,
        region: SearchRegion,
        aggregations: Mapping[str, tuple[str, str]],
    ) -> DataFrame:
        """Join each probe to disjoint groups that together contain exactly the points in its region.

        A group is either a whole ``box`` or a single point with a null ``box``. ``aggregations`` maps each
        output column to an aggregate function (``sum``, ``min`` or ``max``) and its source point column.
        Aggregate the result by probe to get the value for the whole region.
        """
        root_df, *child_levels = self._levels(aggregations)
        output_exprs = {
            "_whole": region.holds,
            **{name: f"box_{name}" for name in aggregations},
        }
        matches_df = self._enter(probes_df, region, root_df, output_exprs)
        for level_df in child_levels:
            matches_df = _descend(
                matches_df, "NOT _whole", level_df, region.touches, output_exprs
            )
        return matches_df.drop("_whole")

    def meet_leaves(
        self,
        region: SearchRegion,
        aggregations: Mapping[str, tuple[str, str]],
        passthrough_cols: Sequence[str],
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Self-join the index using leaf boxes as probes, so that all points in a leaf share one traversal.

        Returns three DataFrames: each ``leaf`` with its ``points``; the ``aggregations`` of the boxes fully
        contained in its region; and its points paired with those of each partially overlapping leaf (``others``).
        """
        layer_cols = [self.layer] if self.layer else []
        by_leaf = self.points.groupBy(element_at("path", -1).alias("leaf"), *layer_cols)
        leaf_bounds = F.expr(f"struct({', '.join(_box_aggregates(self.axes))}) AS own")
        leaves_df = materialize(
            by_leaf.agg(
                leaf_bounds,
                collect_list(struct(*self.axes, *passthrough_cols)).alias("points"),
            )
        )

        root_df, *child_levels, _ = self._levels(aggregations)
        output_exprs = {
            "_whole": region.holds,
            **{name: f"box_{name}" for name in aggregations},
        }
        matches_df = self._enter(
            leaves_df.drop("points"), region, root_df, output_exprs
        )
        for level_df in child_levels:
            matches_df = _descend(
                matches_df, "NOT _whole", level_df, region.touches, output_exprs
            )
        matches_df = materialize(matches_df.select("leaf", "box", *output_exprs))
        partial_df = skew_join(
            matches_df.filter("NOT _whole").select("leaf", "box"),
            leaves_df.select("leaf", "points"),
            "leaf",
        )
        partial_df = skew_join(
            partial_df, leaves_df.selectExpr("leaf AS box", "points AS others"), "box"
        )
        return (
            leaves_df,
            matches_df.filter("_whole").select("leaf", *aggregations),
            repartition_for_parallelism(partial_df.select("points", "others")),
        )

    def nearest_candidates(
        self, probes_df: DataFrame, key_cols: Sequence[str], k: int, radius: float
    ) -> DataFrame:
        """Join each probe, identified by ``key_cols``, to a superset of its ``k`` nearest points within ``radius``.

        The farthest corner of a box with at least ``k`` points bounds the k-th nearest distance, which
        tightens the search radius at each level. Point columns are returned with the prefix ``point_``.
        """
        root_df, *child_levels, _ = self._levels({})
        output_exprs = {
            "_near": _MIN_DISTANCE_TO_BOX,
            "_proven": f"IF(n_points >= {k}, {_MAX_DISTANCE_TO_BOX}, NULL)",
        }
        radius_bound = least(
            "_radius",
            F.min("_proven").over(Window.partitionBy(*key_cols)) + _TOLERANCE_M,
        )

        def prune_boxes(boxes_df: DataFrame) -> DataFrame:
            return boxes_df.withColumn("_radius", radius_bound).filter(
                "_near <= _radius"
            )

        matches_df = prune_boxes(
            self._enter(
                probes_df, radius_region(radius), root_df, output_exprs
            ).withColumn("_radius", lit(radius))
        )
        for level_df in child_levels:
            matches_df = prune_boxes(
                _descend(
                    matches_df,
                    "true",
                    level_df,
                    f"{_MIN_DISTANCE_TO_BOX} <= _radius",
                    output_exprs,
                )
            )

        point_cols = [
            f"point_{name}"
            for name in self.points.columns
            if name not in ("path", *CARTESIAN_AXES)
        ]
        points_df = self.points.toDF(*(f"point_{name}" for name in self.points.columns))
        joined_df = skew_join(
            repartition_for_parallelism(matches_df),
            points_df.withColumn("box", element_at("point_path", -1)),
            "box",
        )
        return joined_df.filter(
            f"{_distance_sql('({axis} - point_{axis})')} <= _radius"
        ).select(*probes_df.columns, *point_cols)

    def _levels(self, aggregations: Mapping[str, tuple[str, str]]) -> list[DataFrame]:
        """Return one DataFrame of boxes per level, followed by the points as zero-extent boxes."""
        members_df = self.points.select("*", posexplode("path").alias("level", "box"))
        agg_exprs = [
            f"{function}({source}) AS box_{name}"
            for name, (function, source) in aggregations.items()
        ]
        by_box = members_df.groupBy(
            "level", F.expr("get(path, level - 1) AS parent"), "box"
        )
        boxes_df = by_box.agg(*map(F.expr, _box_aggregates(self.axes) + agg_exprs))
        if self.depth > 1:
            boxes_df = materialize(boxes_df)
        point_boxes_df = self.points.selectExpr(
            "element_at(path, -1) AS parent",
            "CAST(NULL AS STRING) AS box",
            "1L AS n_points",
            *(
                f"{axis} AS {side}_{axis}"
                for axis in self.axes
                for side in ("lo", "hi")
            ),
            *(f"{source} AS box_{name}" for name, (_, source) in aggregations.items()),
        )
        return [
            boxes_df.filter(col("level") == level).drop("level")
            for level in range(self.depth)
        ] + [point_boxes_df]

    def _enter(
        self,
        probes_df: DataFrame,
        region: SearchRegion,
        cells_df: DataFrame,
        output_exprs: Mapping[str, str],
    ) -> DataFrame:
        """Join each probe to the grid cells (``box``) that intersect its region, and evaluate ``output_exprs``."""
        exploded_df = probes_df
        padded_reach = region.reach * (1 + 1e-6)
        for axis, centre, half_side in zip(self.axes, region.centre, region.half_sides):
            first_cell, last_cell = (
                f"floor(({centre} {sign} ({half_side} + {padded_reach!r}D)) / {self.cell_size!r}D)"
                for sign in "-+"
            )
            exploded_df = exploded_df.selectExpr(
                "*", f"explode(sequence({first_cell}, {last_cell})) AS _cell_{axis}"
            )
        cell_sql = _cell_name([f"_cell_{axis}" for axis in self.axes], self.layer)
        keyed_df = exploded_df.selectExpr(*probes_df.columns, f"{cell_sql} AS box")
        matches_df = skew_join(keyed_df, cells_df, "box").filter(region.touches)
        return matches_df.selectExpr(
            *keyed_df.columns,
            *(f"{expr} AS {name}" for name, expr in output_exprs.items()),
        )


def _descend(
    matches_df: DataFrame,
    expand_condition: str,
    level_df: DataFrame,
    intersect_condition: str,
    output_exprs: Mapping[str, str],
) -> DataFrame:
    """Replace each non-leaf box matching ``expand_condition`` with its children that match ``intersect_condition``."""
    # Broadcast joins would fuse all levels into one generated method, too large for the JVM to compile.
    children_df = level_df.withColumnRenamed("box", "_child").hint("merge")
    # Give unexpanded boxes a non-matching join key; null keys would skew them all into one partition.
    keyed_df = matches_df.selectExpr(
        "*", f"IF({expand_condition}, box, box || ' closed') AS parent"
    )
    joined_df = skew_join(keyed_df, children_df, "parent", "left")
    updated_exprs = {
        name: f"IF(n_points IS NULL, {name}, {expr})"
        for name, expr in {"box": "_child", **output_exprs}.items()
    }
    filtered_df = joined_df.filter(f"n_points IS NULL OR ({intersect_condition})")
    return filtered_df.selectExpr(
        *(f"{updated_exprs.get(name, name)} AS {name}" for name in matches_df.columns)
    )


def _cell_name(index_exprs: Sequence[str], layer: str | None) -> str:
    name_sql = f"concat_ws(',', {', '.join(index_exprs)})"
    return f"concat({layer}, '@', {name_sql})" if layer else name_sql


def _box_aggregates(axes: Sequence[str]) -> list[str]:
    lower_bounds = [f"min({axis}) AS lo_{axis}" for axis in axes]
    upper_bounds = [f"max({axis}) AS hi_{axis}" for axis in axes]
    return ["count(*) AS n_points", *lower_bounds, *upper_bounds]


def _sub_box_name(axes: Sequence[str]) -> str:
    """Build the SQL for a child box's name. Splitting on the points' extent reaches a tight cluster in one step."""
    extent = f"greatest({', '.join(f'hi_{axis} - lo_{axis}' for axis in axes)})"
    bucket_exprs = [
        f"least(floor(({axis} - lo_{axis}) / {extent} * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})"
        for axis in axes
    ]
    return f"concat(box, '/', {', '.join(bucket_exprs)})"


def find_nearest_sites(
    positions_df: DataFrame,
    sites_df: DataFrame,
    k: int,
    max_distance_m: float = geo.HALF_CIRCUMFERENCE_M,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find the ``k`` sites nearest to each distinct position, up to a great-circle distance of ``max_distance_m``.

    Rows in both inputs must have coordinates. The result has the position, a 1-based rank (``place``),
    ``distance_m`` and the site's non-coordinate columns. Ties are broken by ascending ``poi_uuid``.
    """
    radius = geo.chord_m(max_distance_m) + _TOLERANCE_M
    # Among sites with identical coordinates, only the first k can appear in any result.
    eligible_df = top_per_key(sites_df, geo.COORDINATE_COLUMNS, ["poi_uuid"], k).drop(
        "place"
    )
    index = BoxIndex.build(
        eligible_df.withColumns(geo.to_cartesian()), 2 * radius, leaf_size=leaf_size
    )
    probes_df = (
        positions_df.select(*geo.COORDINATE_COLUMNS)
        .distinct()
        .withColumns(geo.to_cartesian())
    )
    candidates_df = index.nearest_candidates(
        probes_df, geo.COORDINATE_COLUMNS, k, radius
    )

    distance = geo.great_circle_m(
        *map(col, ("latitude", "longitude", "point_latitude", "point_longitude"))
    )
    site_cols = [
        col(f"point_{name}").alias(name)
        for name in sites_df.columns
        if name not in geo.COORDINATE_COLUMNS
    ]
    distances_df = candidates_df.select(
        *geo.COORDINATE_COLUMNS, *site_cols, distance.alias("distance_m")
    )
    return top_per_key(
        distances_df, geo.COORDINATE_COLUMNS, ["distance_m", "poi_uuid"], k
    ).filter(col("distance_m") <= max_distance_m)


def query_window(
    probes_df: DataFrame,
    points: DataFrame,
    half_height: float,
    half_width: float,
    aggregations: Mapping[str, tuple[str, str]],
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Run :meth:`BoxIndex.cover` on a window around each probe, sized in degrees and with inclusive bounds.

    A window that crosses the antimeridian is searched a second time, shifted by 360 degrees.
    """
    if not 0 <= half_width < 180:
        raise ValueError("a window must be narrower than the whole map")
    reach = max(half_height, half_width)
    index = BoxIndex.build(
        points, reach or 1.0, geo.COORDINATE_COLUMNS, leaf_size=leaf_size
    )
    offsets_sql = f"IF(abs(longitude) + {half_width!r}D > 179.999, array(0D, IF(longitude > 0, 360D, -360D)), array(0D))"

    def build_predicate(low: str, high: str) -> str:
        return (
            f"{low}_latitude - latitude >= -{half_height!r}D AND {high}_latitude - latitude <= {half_height!r}D AND "
            f"{low}_longitude - longitude + _turn >= -{half_width!r}D AND "
            f"{high}_longitude - longitude + _turn <= {half_width!r}D"
        )

    region = SearchRegion(
        ("latitude", "longitude - _turn"),
        reach,
        touches=build_predicate("hi", "lo"),
        holds=build_predicate("lo", "hi"),
    )
    return index.cover(
        probes_df.withColumn("_turn", explode(F.expr(offsets_sql))),
        region,
        aggregations,
    ).drop("_turn")

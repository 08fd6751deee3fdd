"""Compare spatial and graph results with brute force, on sample data and on skewed data that forces deep indexes."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests import brute_force
from tests.support import doc_rows, read_rows, site, collect_tuples, write_tables
from voltlake.functions import geo
from voltlake.operators import graph, proximity, spatial
from voltlake.plans import maps, network

SITE_SCHEMA = "poi_uuid string, latitude double, longitude double"


def random_points_around(rng, n, latitude, longitude, stddev):
    return [
        (
            min(latitude + rng.gauss(0, stddev), 89.9999),
            (longitude + rng.gauss(0, stddev) + 180) % 360 - 180,
        )
        for _ in range(n)
    ]


def make_skewed_points(seed):
    """Generate a dense cluster, coincident points, clusters at the antimeridian and a pole, and a long chain."""
    rng = random.Random(seed)
    positions = [
        *random_points_around(rng, 250, 48.0, 11.0, 0.02),
        *random_points_around(rng, 40, 48.0, 11.0, 0.00001),
        *[(0.0, 0.0)] * 150,
        *random_points_around(rng, 50, -17.0, 180.0, 0.04),
        *[(89.97 + rng.random() * 0.029, rng.uniform(-180, 180)) for _ in range(30)],
        *[(10.0, 20.0 + step * 0.017) for step in range(150)],
    ]
    return [(f"{rng.getrandbits(48):012x}", *position) for position in positions]


@pytest.fixture(scope="module")
def crowd(spark):
    points = make_skewed_points(1)
    return points, spark.createDataFrame(points, SITE_SCHEMA).cache()


def valid_points(rows, id_column):
    points = {(row[id_column], row["latitude"], row["longitude"]) for row in rows}
    return [
        point
        for point in points
        if None not in point and abs(point[1]) <= 90 and abs(point[2]) <= 180
    ]


@pytest.fixture(scope="module")
def sample_sites(sample_dir):
    return valid_points(read_rows(sample_dir, "stored_pois"), "poi_uuid")


@pytest.fixture(scope="module")
def sample_stops(sample_dir, sample_sites):
    uuids_with_connections = {
        row["poi_uuid"] for row in read_rows(sample_dir, "stored_connections")
    }
    return [point for point in sample_sites if point[0] in uuids_with_connections]


def assert_same_neighbours(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )


def test_distance_clusters_on_skewed_data(crowd):
    points, df = crowd
    assert collect_tuples(
        proximity.distance_clusters(df, 400, leaf_size=12)
    ) == brute_force.distance_clusters(points, 400)


def test_density_clusters_on_skewed_data(crowd):
    points, df = crowd
    actual = collect_tuples(proximity.density_clusters(df, 2000, 4, leaf_size=12))
    assert actual == brute_force.density_clusters(points, 2000, 4)
    assert {row[1] for row in actual} == {"core", "border", "isolated"}


def test_min_hops_on_skewed_data_and_long_chain(crowd):
    points, df = crowd
    goals = {points[n][0] for n in (0, 1, 300, 301, 450, -1)}
    actual = collect_tuples(
        proximity.min_hops_to_goal(
            df.withColumn("is_goal", col("poi_uuid").isin(goals)), 2000, leaf_size=12
        )
    )
    assert actual == brute_force.hops_to_goal(points, goals, 2000)
    assert max(row[1] or 0 for row in actual) == 149


@pytest.mark.parametrize(("k", "within_m"), [(5, 3000), (1, geo.HALF_CIRCUMFERENCE_M)])
def test_nearest_neighbours_on_skewed_data(spark, crowd, k, within_m):
    points, df = crowd
    probes = [
        (probe_id, latitude, longitude + 0.001)
        for probe_id, latitude, longitude in make_skewed_points(2)[::3]
    ]
    probes.append(("far", -60.0, -100.0))
    probes_df = spark.createDataFrame(probes, ["probe", *geo.COORDINATE_COLUMNS])
    nearest_df = probes_df.join(
        spatial.find_nearest_sites(probes_df, df, k, within_m, leaf_size=12),
        list(geo.COORDINATE_COLUMNS),
    )
    assert_same_neighbours(
        collect_tuples(nearest_df, "probe", "place", "poi_uuid", "distance_m"),
        brute_force.nearest_neighbours(probes, points, k, within_m),
    )


def test_window_query_on_skewed_data(crowd):
    points, df = crowd
    probes_df = df.withColumnRenamed("poi_uuid", "probe")
    counts_df = spatial.query_window(
        probes_df,
        df.withColumn("one", lit(1)),
        0.02,
        0.05,
        {"n": ("sum", "one")},
        leaf_size=12,
    )

    def is_in_window(probe, point):
        lon_diff = abs(probe[2] - point[2])
        return (
            abs(probe[1] - point[1]) <= 0.02 and min(lon_diff, 360 - lon_diff) <= 0.05
        )

    expected = [
        (probe[0], sum(is_in_window(probe, point) for point in points))
        for probe in points
    ]
    assert collect_tuples(counts_df.groupBy("probe").sum("n")) == sorted(expected)


def test_radius_query_aggregates_dense_points_by_box_instead_of_pairwise(spark):
    positions = random_points_around(random.Random(3), 3000, 48.0, 11.0, 0.004)
    points_df = spark.createDataFrame(positions, ["latitude", "longitude"]).withColumns(
        {**geo.to_cartesian(), "one": lit(1)}
    )
    index = spatial.BoxIndex.build(points_df, 4000.0, leaf_size=32)
    groups_df = index.cover(
        points_df.select(*spatial.CARTESIAN_AXES),
        spatial.radius_region(2000.0),
        {"n": ("sum", "one")},
    )
    n_rows, n_pairs = groups_df.agg(count("*"), F.sum("n")).first()
    assert n_pairs > 0.9 * 3000**2 and n_rows < n_pairs / 50


def test_connected_components_across_many_small_chunks(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(5001, 5200)),
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    expected = brute_force.connected_components(neighbours)
    actual = dict(
        collect_tuples(
            graph.connected_components(
                spark.createDataFrame(edges, "src int, dst int"), chunk_edges=60
            )
        )
    )
    assert {node: expected[label] for node, label in actual.items()} == expected
    assert len(set(actual.values())) == 4


def test_nearest_origin_across_regions_breaks_ties_by_smallest_origin(spark):
    edges = [
        (a, b, 1, max(a, b) // 3) for n in range(8) for a, b in ((n, n + 1), (n + 1, n))
    ]
    edges += [(4, 9, 0, 0), (10, 0, 1, 0)]
    nearest_df = graph.find_nearest_origin(
        spark.createDataFrame(edges, "src int, dst int, length int, region int"),
        spark.createDataFrame(
            [(0, 0, "z"), (8, 0, "a")], "node int, distance int, origin string"
        ),
        chunk_edges=6,
    )
    assert collect_tuples(nearest_df) == [(n, n, "z") for n in range(4)] + [
        (n, 8 - n, "a") for n in range(4, 9)
    ] + [(9, 4, "a")]


def test_duplicate_site_clusters(spark, sample_dir, sample_sites):
    assert collect_tuples(
        network.duplicate_site_clusters(spark, sample_dir)
    ) == brute_force.distance_clusters(sample_sites, 50)


def test_charging_hubs(spark, sample_dir, sample_sites):
    assert collect_tuples(
        network.charging_hubs(spark, sample_dir)
    ) == brute_force.density_clusters(sample_sites, 2000, 4)


def test_legs_to_fast_charging(spark, sample_dir, sample_stops):
    fast_site_uuids = {
        row["poi_uuid"]
        for row in read_rows(sample_dir, "stored_connections")
        if 150 <= (row["power_kw"] or 0) < math.inf
    }
    assert collect_tuples(
        network.legs_to_fast_charging(spark, sample_dir)
    ) == brute_force.hops_to_goal(sample_stops, fast_site_uuids, 25_000)


def test_nearest_sites(spark, sample_dir, sample_stops):
    visits = valid_points(read_rows(sample_dir, "page_visits"), "visit_id")
    assert_same_neighbours(
        collect_tuples(maps.nearest_sites(spark, sample_dir)),
        brute_force.nearest_neighbours(visits, sample_stops, 5, 50_000),
    )


def test_thinning_preserves_sparse_cells_and_samples_dense_cells_uniformly(
    spark, tmp_path
):
    rng = random.Random(5)
    positions = [(rng.uniform(-5, 5), rng.uniform(-2, 2)) for _ in range(4000)] + [
        (90.0, 180.0),
        (-0.5, 30.0),
    ]
    rows = [
        {"poi_uuid": f"{n:05}", "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(sorted(positions))
    ]
    sampled = collect_tuples(
        maps.thin_map_points(
            spark,
            write_tables(tmp_path / "up", stored_pois=rows + [{"poi_uuid": "nowhere"}]),
        )
    )
    assert sampled == collect_tuples(
        maps.thin_map_points(
            spark, write_tables(tmp_path / "down", stored_pois=rows[::-1])
        )
    )

    cell_counts = Counter((math.floor(lat), math.floor(lon)) for lat, lon in positions)
    assert Counter(row[1:3] for row in sampled) == {
        cell: min(n, 10) for cell, n in cell_counts.items()
    }
    assert all(
        row[5] == cell_counts[row[1:3]] / min(cell_counts[row[1:3]], 10)
        for row in sampled
    )
    lat_offsets = [row[3] % 1 for row in sampled if row[5] > 1]
    assert abs(sum(lat_offsets) / len(lat_offsets) - 0.5) < 1 / math.sqrt(
        len(lat_offsets)
    )


def test_identity_groups_link_shared_ids_transitively(spark, tmp_path):
    pairs = [
        ("c", 1),
        ("b", "1"),
        ("b", 2),
        ("a", 2.0),
        ("a", 2),
        ("B", 3),
        ("x", 0),
        ("y", 0),
        ("y", "abc"),
        ("c", None),
    ]
    rows = doc_rows(
        *(site(uuid, country="DEU", ID=source_id) for uuid, source_id in pairs),
        {"ID": 1},
    )
    assert collect_tuples(
        network.site_identity_groups(spark, write_tables(tmp_path, site_docs=rows))
    ) == [
        ("B", "B", 1, 1),
        *((uuid, "a", 3, 2) for uuid in "abc"),
        ("x", "x", 1, 0),
        ("y", "y", 1, 0),
    ]

"""Check approximate aggregations against exact results and evaluate models on held-out data."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.support import (
    collect_dict,
    doc_rows,
    add_row_numbers,
    read_rows,
    collect_tuples,
    write_tables,
)
from voltlake.plans import extraction, learning, quality, reports


@pytest.fixture(scope="module")
def connections(sample_dir):
    return {row["id"]: row for row in read_rows(sample_dir, "stored_connections")}


def test_approx_distinct_counts_are_within_tolerance(spark, sample_dir):
    def get_group_keys(row):
        source_key, run_no = file_metadata[row.source_file]
        return [
            ("country", source_key, None),
            ("run", None, run_no),
            ("total", None, None),
        ]

    file_metadata = {
        row["source_file"]: (row["source_key"], row["run_no"])
        for row in read_rows(sample_dir, "site_docs")
    }
    site_uuids = defaultdict(list)
    connection_keys = defaultdict(set)
    for row in extraction.extract_pois(spark, sample_dir).collect():
        for group in get_group_keys(row):
            site_uuids[group].append(row.poi_uuid)
    for row in extraction.drop_missing_child_key(spark, sample_dir).collect():
        for group in get_group_keys(row):
            connection_keys[group].add((row.poi_uuid, row.connection_id))

    estimates = {
        row[:3]: row
        for row in reports.approx_distinct_sites(spark, sample_dir).collect()
    }
    assert estimates.keys() == site_uuids.keys()
    for group, row in estimates.items():
        assert row.n_docs == len(site_uuids[group])
        assert row.approx_sites == pytest.approx(
            len(set(site_uuids[group])), rel=0.05, abs=2
        )
        assert row.approx_connections == pytest.approx(
            len(connection_keys[group]), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, connections
):
    power_by_type = defaultdict(list)
    for row in connections.values():
        if row["power_kw"] is not None and math.isfinite(row["power_kw"]):
            power_by_type[row["connection_type"]].append(row["power_kw"])
    rows = reports.approx_power_quantiles(spark, sample_dir).collect()
    assert {row.connection_type: row.n_values for row in rows} == {
        key: len(values) for key, values in power_by_type.items()
    }
    for row in rows:
        values = power_by_type[row.connection_type]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    n_rows, min_support = 12_000, 0.02
    titles = (
        ["Charging Point"] * 4000 + [""] * 240 + ["Just too rare"] * 119 + [None] * 1000
    )
    titles += [f"Site {i}" for i in range(n_rows - len(titles))]
    documents = [
        {"UUID": f"u{i % 10 and i}", "AddressInfo": {"Title": title}}
        for i, title in enumerate(titles)
    ]
    frequent_df = quality.frequent_values(
        spark, write_tables(tmp_path, site_docs=doc_rows(*documents)), min_support
    )
    expected = {
        ("title", "Charging Point"): 4000,
        ("title", ""): 240,
        ("poi_uuid", "u0"): 1200,
    }
    assert {row[:2]: row[2] for row in collect_tuples(frequent_df)} == pytest.approx(
        expected, abs=n_rows * min_support / 4
    )


def test_power_model_halves_median_baseline_error(spark, sample_dir, connections):
    rows = learning.impute_power(spark, sample_dir).collect()
    assert sorted(row.id for row in rows) == sorted(connections)
    assert all(0 < row.predicted_kw < math.inf for row in rows)
    assert all(
        (row.role == "missing")
        != (0 < (connections[row.id]["power_kw"] or 0) < math.inf)
        for row in rows
    )

    median = statistics.median(
        connections[row.id]["power_kw"] for row in rows if row.role == "train"
    )
    test_pairs = [
        (row.predicted_kw, connections[row.id]["power_kw"])
        for row in rows
        if row.role == "test"
    ]
    assert len(test_pairs) > 100
    model_error = sum(
        abs(math.log(predicted / actual)) for predicted, actual in test_pairs
    )
    assert model_error < 0.5 * sum(
        abs(math.log(median / actual)) for _, actual in test_pairs
    )


def test_type_model_beats_majority_class_baseline(spark, sample_dir, connections):
    rows = learning.infer_connection_type(spark, sample_dir).collect()
    class_counts = Counter(
        connections[row.id]["connection_type"] for row in rows if row.role == "train"
    )
    assert len(rows) == len(connections) and {
        row.predicted_type for row in rows
    } <= class_counts.keys() - {None, "Unknown"}

    test_pairs = [
        (row.predicted_type, connections[row.id]["connection_type"])
        for row in rows
        if row.role == "test"
    ]
    ((majority_class, _),) = class_counts.most_common(1)
    assert (
        statistics.mean(
            (predicted == actual) - (majority_class == actual)
            for predicted, actual in test_pairs
        )
        > 0.2
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    base_row = {
        "poi_uuid": "a",
        "connection_type": "Socket",
        "power_kw": 22.0,
        "voltage": 400,
        "amperage": 32,
    }
    held_out_row = base_row | {"connection_type": "Plug", "power_kw": 99.0}
    rows = [
        base_row | {"id": 1},
        *(held_out_row | {"id": 5 * n} for n in range(1, 9)),
        {"id": 2, "poi_uuid": "a", "voltage": -7},
    ]
    data_dir = write_tables(tmp_path, stored_connections=rows)
    assert set(
        collect_dict(
            learning.impute_power(spark, data_dir), "id", "predicted_kw"
        ).values()
    ) == {22.0}
    assert set(
        collect_dict(
            learning.infer_connection_type(spark, data_dir), "id", "predicted_type"
        ).values()
    ) == {"Socket"}


def test_country_model_is_comparable_to_nearest_neighbour_baseline(spark, sample_dir):
    sites = {row["poi_uuid"]: row for row in read_rows(sample_dir, "stored_pois")}
    rows = sorted(learning.infer_country(spark, sample_dir).collect())

    def get_split(role):
        split_sites = [sites[row.poi_uuid] for row in rows if row.role == role]
        return [
            (site["country_code"], site["latitude"], site["longitude"])
            for site in split_sites
        ]

    train = get_split("train")
    test = get_split("test")
    assert {row.predicted_country for row in rows} <= {site[0] for site in train}
    assert (
        all(row.poi_uuid[-1] in "012" for row in rows if row.role == "test")
        and len(test) > 100
    )
    baseline = [
        train[n][0] for n in brute_force.haversine_distances(test, train).argmin(axis=1)
    ]
    predicted = [row.predicted_country for row in rows if row.role == "test"]
    assert (
        statistics.mean(
            (a == site[0]) - (b == site[0])
            for a, b, site in zip(predicted, baseline, test)
        )
        > -0.03
    )


def test_unit_errors_rank_above_rare_valid_values(spark, tmp_path):
    base_row = {
        "poi_uuid": "a",
        "connection_type": "Socket",
        "power_kw": 22.0,
        "voltage": 400,
        "amperage": 32,
    }
    outliers = [
        base_row | {"power_kw": 22_000.0},
        base_row | {"power_kw": 0.0},
        base_row | {"amperage": 3200},
        base_row | {"power_kw": 18.0},
        base_row | {"power_kw": math.nan, "voltage": None},
        {
            "poi_uuid": "a",
            "connection_type": "Rare",
            "power_kw": 350.0,
            "voltage": 920,
            "amperage": 380,
        },
    ]
    data_dir = write_tables(
        tmp_path, stored_connections=add_row_numbers(outliers + [base_row] * 200, "id")
    )
    ranked = collect_tuples(
        learning.flag_implausible_connections(spark, data_dir),
        "place",
        "id",
        "suspect",
        "usual_value",
        "is_implausible",
    )
    assert ranked == [
        (1, 1, "power_kw", "22.0", True),
        (2, 2, "power_kw", "22.0", True),
        (3, 3, "amperage", "32", True),
        (4, 4, "power_kw", "22.0", False),
        *((n, n, None, None, False) for n in range(5, 207)),
    ]


def test_multiple_invalid_values_or_nulls_do_not_mask_anomalies(spark, tmp_path):
    base_row = {
        "poi_uuid": "a",
        "connection_type": "Socket",
        "power_kw": 22.0,
        "voltage": 400,
        "amperage": 32,
    }
    invalid_rows = [
        base_row | {"power_kw": 22_000.0, "voltage": 4, "amperage": 99_999},
        base_row | {"power_kw": 22_000.0, "voltage": 4},
        base_row | {"power_kw": 22_000.0, "voltage": None},
    ]
    valid_rows = [
        base_row | {"power_kw": 11.0, "amperage": 16},
        base_row | {"voltage": None},
        *[base_row] * 200,
    ]
    data_dir = write_tables(
        tmp_path, stored_connections=add_row_numbers(invalid_rows + valid_rows, "id")
    )
    flagged_df = learning.flag_implausible_connections(spark, data_dir).filter(
        "is_implausible"
    )
    assert collect_tuples(flagged_df, "place", "id") == [(1, 1), (2, 2), (3, 3)]

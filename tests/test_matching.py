import json
import random
from datetime import timedelta

from tests.support import (
    T0,
    collect_dict,
    add_row_numbers,
    collect_tuples,
    write_tables,
)
from voltlake.operators.spatial import BoxIndex
from voltlake.plans.network import match_duplicate_sites
from voltlake.storage.warehouse import Warehouse

DEGREES_PER_METRE = 1 / 111_195


def entry(uuid, town_id, offset_m, title=None, address=None, operator=None, age=0):
    """Build a stored site row `offset_m` metres north of the equator, using `town_id` as its longitude."""
    document = {
        "AddressInfo": {"AddressLine1": address},
        "OperatorInfo": {"Title": operator},
    }
    return {
        "poi_uuid": uuid,
        "title": title,
        "latitude": offset_m * DEGREES_PER_METRE,
        "longitude": float(town_id),
        "raw_json": json.dumps(document),
        "created_at": T0 - timedelta(days=age),
    }


def test_stronger_match_rules_allow_greater_distance(spark, tmp_path, work_dir):
    sites = [
        entry("a1", 1, 0, "Größlé Hotel", operator="Volt"),
        entry("a2", 1, 100, " größlé  hotel (2) (2)", address="1 Mill Road", age=9),
        entry("a3", 1, 300, "Größlé Hotel"),
        entry("b1", 2, 0, "Harbour Car Park", "5 Quay St."),
        entry("b2", 2, 450, "Harbour Car Park", "5 quay st"),
        entry("c1", 3, 0, "Town Museum"),
        entry("c2", 3, 70, "Museum, Town 2"),
        entry("c3", 3, 160, "Town Clinic"),
        entry("d1", 4, 0, "Depot"),
        entry("d2", 4, 10),
        entry("d3", 4, 50, "Library"),
        entry("e1", 5, 0, "North", operator="Volt"),
        entry("e2", 5, 40, operator="VOLT"),
        entry("h1", 6, 0, "Town Museum", "1 Mill Road", "Volt"),
        entry("h2", 6, 70, "Town Clinic", "9 Quay Street", "Amp"),
        entry("i1", 7, 0, "Harbour Hotel"),
        entry("i2", 7, 20, "City Library"),
        entry("f1", 0, 0, "Unplaced"),
        entry("f2", 0, 0, "Unplaced"),
        {"poi_uuid": "g"},
    ]
    connections = add_row_numbers(
        [{"poi_uuid": uuid} for uuid in ("a1", "a2", "a2", "nowhere")], "id"
    )
    matches_df = match_duplicate_sites(
        spark,
        write_tables(tmp_path, stored_pois=sites, stored_connections=connections),
        work_dir,
    )

    assert matches_df.count() == len(sites)
    assert collect_tuples(
        matches_df.filter("n_sites > 1"), "poi_uuid", "place_uuid", "matched_by"
    ) == [
        (f"{prefix}{n}", place_uuid, rule)
        for prefix, place_uuid, rule in [
            ("a", "a2", "title"),
            ("b", "b1", "title+address"),
            ("c", "c1", "similar_title"),
            ("d", "d1", "position"),
            ("e", "e1", "operator"),
        ]
        for n in (1, 2)
    ]
    warehouse = Warehouse(spark, work_dir)
    merged_df = warehouse.read("places").filter("place_uuid = 'a2'")
    assert collect_tuples(merged_df, "address", "operator", "n_connections") == [
        ("1 Mill Road", "Volt", 3)
    ]
    assert collect_dict(warehouse.read("place_connections"), "id", "place_uuid") == {
        1: "a2",
        2: "a2",
        3: "a2",
        4: None,
    }


def test_duplicates_merge_without_matching_the_most_complete_record(spark, tmp_path):
    sites = [
        entry("a1", 1, 0, "Harbour Hotel", "5 Quay Street", "Volt"),
        entry("a2", 1, 20, address="12 Station Road"),
        entry("a3", 1, 40, address="12 Staton Road"),
        *(entry(f"c{n}", 3, 110 * n, "Town Museum") for n in (1, 2, 3)),
    ]
    matches_df = match_duplicate_sites(spark, write_tables(tmp_path, stored_pois=sites))
    matched_pairs = collect_tuples(
        matches_df.filter("poi_uuid != place_uuid"), "poi_uuid", "place_uuid"
    )
    assert matched_pairs == [("a3", "a2"), ("c2", "c1"), ("c3", "c1")]


def test_precision_and_recall_on_synthetic_duplicates_among_nearby_sites(
    spark, tmp_path
):
    rng = random.Random(1)

    def generate_name():
        return "".join(rng.choices("bdfgklmnprstaeiou", k=8)).title()

    sites, expected_pairs = [], set()
    for n in range(300):
        town_id, offset_m = n // 20 + 1, n % 20 * 22
        title = (
            "Charging Station" if n % 7 == 0 else f"{generate_name()} Charging Station"
        )
        attributes = [title, f"{n} {generate_name()} Road", rng.choice(["Volt", "Amp"])]
        sites.append(entry(f"{n}", town_id, offset_m, *attributes, age=1))
        if n % 3 == 0:
            attributes[0] = rng.choice([title.upper(), f"{title} (2)", title[1:]])
            attributes[rng.randrange(3)] = None
            sites.append(
                entry(f"{n} again", town_id, offset_m + rng.uniform(0, 40), *attributes)
            )
            expected_pairs.add((f"{n} again", f"{n}"))
    matches_df = match_duplicate_sites(spark, write_tables(tmp_path, stored_pois=sites))
    matched_pairs = set(
        collect_tuples(
            matches_df.filter("poi_uuid != place_uuid"), "poi_uuid", "place_uuid"
        )
    )
    assert len(matched_pairs & expected_pairs) >= 0.95 * len(matched_pairs)
    assert len(matched_pairs & expected_pairs) >= 0.9 * len(expected_pairs)


def test_indexes_only_sites_sharing_a_blocking_key_with_a_nearby_site(
    spark, tmp_path, monkeypatch
):
    original_build = BoxIndex.build
    indexed_uuids = set()

    def spy_build(points_df, *args, **kwargs):
        indexed_uuids.update(row.spot for row in points_df.select("spot").collect())
        return original_build(points_df, *args, **kwargs)

    monkeypatch.setattr(BoxIndex, "build", spy_build)
    isolated_sites = [
        entry(f"lone{n}", 1, 400 * n, address=f"{n} Mill Road", operator="Volt")
        for n in range(30)
    ]
    duplicate_sites = [
        entry(f"{prefix}{town_id}", town_id, 37 * town_id + 24 * n)
        for town_id in range(2, 42)
        for n, prefix in enumerate("ab")
    ]
    matches_df = match_duplicate_sites(
        spark, write_tables(tmp_path, stored_pois=isolated_sites + duplicate_sites)
    )
    expected = {
        row["poi_uuid"]: row["poi_uuid"].replace("b", "a")
        for row in isolated_sites + duplicate_sites
    }
    assert collect_dict(matches_df, "poi_uuid", "place_uuid") == expected
    assert indexed_uuids == {row["poi_uuid"] for row in duplicate_sites}

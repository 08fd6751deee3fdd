import json
import re
from collections import Counter

import pytest

from tests.support import (
    doc_rows,
    normalize_json,
    read_rows,
    site,
    collect_tuples,
    write_tables,
)
from voltlake.functions.json_values import parsed, with_parsed_json
from voltlake.operators import extract, shapes
from voltlake.plans import extraction
from voltlake.storage.warehouse import Warehouse


def documents(spark, *values):
    return spark.createDataFrame(
        [(pos, json.dumps(value)) for pos, value in enumerate(values)],
        "pos int, doc string",
    )


def flatten_values(spark, *values):
    parsed_df = with_parsed_json(documents(spark, *values), "doc")
    return shapes.flatten(
        parsed_df,
        parsed(),
        shapes.discover_leaves(parsed_df, parsed(), ["pos"]),
        ["pos"],
    )


def test_site_fields_are_read_from_address_not_country_tag(spark):
    sites_df = extract.parse_site_documents(
        documents(
            spark,
            site("123", "Test Station"),
            {"UUID": "x", "country_code": "FR"},
            {"AddressInfo": {}},
        )
    )
    assert collect_tuples(
        sites_df, "poi_uuid", "country_code", "title", "latitude", "longitude"
    ) == [
        ("123", "DE", "Test Station", 50.0, 8.0),
        ("x", None, None, None, None),
    ]


def test_connections_keep_array_position_when_other_elements_are_rejected(spark):
    elements = [
        {"ID": 1, "PowerKW": 22},
        {"PowerKW": 22},
        None,
        {"ID": 0},
        {"ID": "0"},
        {"ID": "abc"},
        {"ID": -1},
    ]
    validated_df = extract.parse_and_validate(
        documents(spark, site("a", connections=elements))
    )
    assert collect_tuples(
        extract.connections_in(validated_df),
        "child_pos",
        "poi_uuid",
        "connection_id",
        "power_kw",
    ) == [
        (0, "a", 1, 22.0),
        (4, "a", 0, None),
        (6, "a", -1, None),
    ]
    assert collect_tuples(
        extract.get_rejected_records(validated_df), "child_pos", "reason", "text"
    ) == [
        (1, "blank_child_id", '{"PowerKW":22}'),
        (2, "child_not_object", "null"),
        (3, "blank_child_id", '{"ID":0}'),
        (5, "bad_child_id", '{"ID":"abc"}'),
    ]


def test_digests_match_iff_documents_are_equal(spark, sample_dir):
    raw_docs = {
        (row["source_file"], row["pos"]): row["doc"]
        for row in read_rows(sample_dir, "site_docs")
    }
    rows = extraction.payload_hash(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        {row[:3] for row in extraction.extract_pois(spark, sample_dir).collect()}
    )

    normalized_docs = [
        normalize_json(raw_docs[row.source_file, row.pos]) for row in rows
    ]
    digests = [row.payload_hash for row in rows]
    assert (
        len(set(normalized_docs))
        == len(set(digests))
        == len(set(zip(normalized_docs, digests)))
    )
    assert all(re.fullmatch("[0-9a-f]{64}", digest) for digest in digests)
    doc_counts = Counter(normalized_docs)
    assert [row.n_same for row in rows] == [doc_counts[doc] for doc in normalized_docs]


def test_flatten_discovers_sparse_fields_at_any_depth(spark):
    nested_doc = {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": True}}}}}}}}
    flat_df = flatten_values(
        spark,
        {"ID": 1, "AddressInfo": {"Title": "A", "Latitude": 50.1}, "Tags": []},
        nested_doc,
    )
    assert flat_df.columns == [
        "pos",
        "AddressInfo_Latitude",
        "AddressInfo_Title",
        "ID",
        "Tags",
        "a_b_c_d_e_f_g_h",
    ]
    assert collect_tuples(flat_df) == [
        (0, 50.1, "A", 1, "[]", None),
        (1, None, None, None, None, True),
    ]


def test_schema_discovery_infers_leaf_types_across_pass_boundaries(spark):
    def nest(depth, leaf):
        return leaf if depth == 0 else {f"d{depth}": nest(depth - 1, leaf)}

    flat_df = flatten_values(
        spark,
        nest(5, [{"x": 1}]),
        nest(6, {}),
        nest(6, 1),
        nest(7, 1.5),
        nest(13, "t"),
        [1],
    )
    assert [(name.count("d"), dtype) for name, dtype in flat_df.dtypes[1:]] == [
        (13, "string"),
        (5, "string"),
        (6, "string"),
        (7, "double"),
    ]


def test_flatten_handles_field_with_mixed_scalar_and_object_values(spark):
    flat_df = flatten_values(
        spark, {"a": 5, "x.y": 1}, {"a": {"b": "text"}, "x.y": "1 kW"}, {"a": None}
    )
    assert flat_df.columns == ["pos", "a", "a_b", "x.y"]
    assert collect_tuples(flat_df) == [
        (0, "5", None, "1"),
        (1, None, "text", "1 kW"),
        (2, None, None, None),
    ]


@pytest.mark.parametrize("values", [[], [{}]])
def test_flatten_warns_and_adds_no_columns_for_empty_input(spark, caplog, values):
    assert flatten_values(spark, *values).columns == ["pos"]
    assert "no values to flatten" in caplog.text


def test_column_name_collision_raises_error_with_both_paths(spark):
    with pytest.raises(shapes.ColumnCollisionError, match=r"a\.b.*a_b"):
        flatten_values(spark, {"a": {"b": 1}}, {"a_b": 2})


def test_fields_differing_only_in_case_get_separate_columns(spark):
    flat_df = flatten_values(spark, {"ID": 1, "id": 2, "Pos": 3})
    assert dict(zip(flat_df.columns, flat_df.first())) == {
        "pos": 0,
        "ID": 1,
        "Pos__2": 3,
        "id__2": 2,
    }


def test_flatten_splits_over_ten_thousand_paths_across_tables(
    spark, tmp_path, work_dir
):
    rows = doc_rows(
        {
            "ID": 7,
            "uuid": "other",
            "Map": {f"k{n}": [] for n in range(10_001)},
            "UUID": "a",
        },
        {"ID": 8},
    )
    result_df = extraction.flatten_documents(
        spark, write_tables(tmp_path, site_docs=rows + rows[1:]), work_dir
    )
    assert collect_tuples(result_df, "ID", "UUID", "n_filled") == [
        (7, "a", 10_004),
        (8, None, 1),
        (8, None, 1),
    ]
    warehouse = Warehouse(spark, work_dir)
    mapping = (
        warehouse.read("flat_documents_columns")
        .filter("members = array('uuid')")
        .first()
    )
    assert collect_tuples(warehouse.read(mapping.table_name), mapping.column_name) == [
        (None,),
        (None,),
        ("other",),
    ]


def test_flat_connections_table_includes_all_discovered_columns(
    spark, tmp_path, work_dir
):
    rows = doc_rows(
        {"ID": 100, "Connections": [{"ID": 1}, {"ID": 2, "Rare": {"Note": "x"}}]},
        {"Connections": []},
        {},
    )
    result_df = extraction.flatten_children(
        spark, write_tables(tmp_path, site_docs=rows), work_dir
    )
    assert collect_tuples(result_df, "POI_ID", "ID", "PowerKW", "n_filled") == [
        (100, "1", None, 1),
        (100, "2", None, 2),
    ]
    assert collect_tuples(
        Warehouse(spark, work_dir).read("flat_connections"), "Rare_Note"
    ) == [(None,), ("x",)]


def test_leaf_differences(spark):
    old = {
        "same": 1.0,
        "n": 2,
        "gone": None,
        "grew": 5,
        "list": [1, 2],
        "empty": {},
        "o": {"p": {"q": "{", "r": 1}},
    }
    new = {
        "same": 1,
        "n": "2",
        "grew": {"x": 5},
        "list": [2, 1],
        "o": {"p": {"q": "}", "r": 1}},
    }
    pairs_df = spark.createDataFrame(
        [(1, json.dumps(old), json.dumps(new))], "k int, old string, new string"
    )
    assert collect_tuples(shapes.leaf_differences(pairs_df, ["k"]).drop("k")) == [
        ("gone", "removed", "null", None),
        ("grew", "removed", "5", None),
        ("grew.x", "added", None, "5"),
        ("list", "changed", "[1,2]", "[2,1]"),
        ("n", "changed", "2", '"2"'),
        ("o.p.q", "changed", '"{"', '"}"'),
    ]

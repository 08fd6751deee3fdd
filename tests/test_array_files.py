"""Tests for reading JSON array files of any size and content. The malformed inputs are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    T0,
    collect_dict,
    doc_rows,
    file_row,
    json_value,
    session_settings,
    site,
    collect_tuples,
    write_tables,
)
from voltlake.functions.array_text import ArraySplitter
from voltlake.ingest.downloads import load_path
from voltlake.plans import extraction, files
from voltlake.sources import task_files
from voltlake.sources.array_files import open_arrays
from voltlake.storage.warehouse import Warehouse


def open_array_files(spark, directory, file_names, **options):
    files_df = spark.createDataFrame([(name,) for name in file_names], "name string")
    return open_arrays(f"file:{directory}", files_df, col("name"), **options)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(['"a"', '"\\"]"', *"[[]]{},,: \n1", "null", "NaN"]), max_size=9
    )
)
def test_splitter_matches_strict_json_parser(tokens):
    text = f"[{''.join(tokens)}]"
    splitter = ArraySplitter("a")
    try:
        expected = json.loads(text, parse_constant=int)
    except ValueError:
        expected = None
    status, elements = splitter.split(text.encode())
    assert status == (
        "invalid_json" if expected is None else "ok" if expected else "empty"
    )
    assert [json.loads(element.doc) for element in elements] == (expected or [])


@pytest.mark.parametrize(
    ("core", "status"),
    [
        ('{"a": [], "b": {}}, 1', "ok"),
        ("1,", "invalid_json"),
        ("{1:2}", "invalid_json"),
    ],
)
def test_splitter_handles_deeply_nested_json(core, status):
    nested_json = '[{"k":' * 30_000 + f"[{core}]" + "}]" * 30_000
    assert ArraySplitter().split(nested_json.encode())[0] == status


@pytest.mark.parametrize("range_bytes", [1, 7, 1000])
def test_results_are_independent_of_split_boundaries(spark, tmp_path, range_bytes):
    values = [
        {"a": '\\",[', "b": [1, {"c": "}]\\"}]},
        "é,\\\\",
        [[], [2, 3]],
        None,
        4,
        {},
        '"',
    ]
    valid_json = json.dumps(values, ensure_ascii=False, indent=1).encode()
    payloads_by_status = {
        "ok": [valid_json],
        "invalid_json": [
            valid_json[:-1],
            valid_json + b",5",
            b"[1,,2]",
            b"[1,2,]",
            b"[ ,1]",
            b"[1,2}",
            b"[1,2],[3,4]",
            b"",
        ],
        "unreadable": [b'[1,,"\xe9"]'],
        "not_array": [b'  {"a":[1,2],"b":2}', b'"1,2"'],
        "empty": [b" [ ] "],
    }
    expected = {"folder": "unreadable", "absent": "missing"}
    (tmp_path / "folder").mkdir()
    for status, payloads in payloads_by_status.items():
        for n, payload in enumerate(payloads):
            (tmp_path / f"{status}{n}").write_bytes(payload)
            expected[f"{status}{n}"] = status
    arrays = open_array_files(spark, tmp_path, expected, range_bytes=range_bytes)
    assert collect_dict(arrays.files, "name", "status") == expected
    assert [
        (pos, json.loads(doc))
        for pos, doc in collect_tuples(arrays.elements, "pos", "doc")
    ] == list(enumerate(values))


def test_reads_all_elements_of_array_over_128_mib(spark, tmp_path):
    with open(tmp_path / "large.json", "w") as file:
        file.writelines(
            f'{"," if n else "["}{{"n":{n},"text":"{"x" * 5000}"}}'
            for n in range(28_000)
        )
        file.write("]")
    arrays = open_array_files(spark, tmp_path, ["large.json"])
    assert collect_tuples(
        arrays.files.filter(col("n_bytes") > 2**27), "status", "n_docs"
    ) == [("ok", 28_000)]
    assert (
        arrays.elements.filter("""startswith(doc, '{"n":' || pos || ',')""").count()
        == 28_000
    )


def test_quarantines_only_element_exceeding_parser_limits(spark, tmp_path, work_dir):
    nested_json = '{"UUID":"deep","x":' + "[" * 1100 + "]" * 1100 + "}"
    (tmp_path / "sites").write_text(
        f'[{json.dumps(site("a"))},{nested_json},{{"UUID":"long","x":{"7" * 1100}}}]'
    )
    warehouse = Warehouse(spark, work_dir)
    load_path(warehouse, str(tmp_path / "sites"), T0)
    assert collect_tuples(warehouse.read("pois"), "poi_uuid") == [("a",), ("long",)]
    assert collect_tuples(warehouse.read("quarantine"), "reason", "text") == [
        ("beyond_limits", nested_json)
    ]


def test_preserves_numeric_precision(spark, tmp_path):
    numeric_literals = [
        "1e400",
        "10E+399",
        "2e400",
        '"Infinity"',
        "1" * 43,
        "1" * 42 + "2",
        f"{2**53 + 1}",
        f"{2**53 + 1}e0",
    ]
    elements = [
        f'{{"ID":9007199254740993e0,"x":{number}}}' for number in numeric_literals
    ]
    documents = [
        f'{{"UUID":"a","country_code":1,"Connections":[{element}]}}'
        for element in elements
    ]
    landing_file = file_row("pois_DE.json", f"[{','.join(documents)}]".encode())
    data_dir = write_tables(
        tmp_path, site_docs=doc_rows(*documents), landing_files=[landing_file]
    )

    connections = collect_tuples(
        extraction.extract_connections(spark, data_dir),
        "pos",
        "connection_id",
        "raw_json",
    )
    assert {key for _, key, _ in connections} == {2**53 + 1}
    assert [json_value(text) for _, _, text in connections] == list(
        map(json_value, elements)
    )
    assert [
        n
        for _, n in collect_tuples(
            extraction.payload_hash(spark, data_dir), "pos", "n_same"
        )
    ] == [2, 2, 1, 1, 1, 1, 2, 2]
    merged = [
        json_value(text)
        for _, text in collect_tuples(
            files.merge_country_files(spark, data_dir), "pos", "doc"
        )
    ]
    assert merged == [json_value(text) | {"country_code": "DE"} for text in documents]
    assert merged[0]["Connections"][0]["x"] == Decimal("1e400")


def test_cluster_rejects_local_paths_unless_configured_as_shared(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "runs_locally", lambda _: False)
    with pytest.raises(ValueError, match="local to each machine"):
        task_files.resolve_shared_uri(spark, str(tmp_path / "zone"))
    with session_settings(spark, {task_files.SHARED_MOUNT_SETTING: str(tmp_path)}):
        assert (
            task_files.resolve_shared_uri(spark, str(tmp_path / "zone"))
            == f"file:{tmp_path}/zone"
        )

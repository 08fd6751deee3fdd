from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.support import session_settings, collect_tuples
from voltlake.ingest.loader import upsert_rows
from voltlake.operators.ranking import Precedence
from voltlake.schemas import Table, columns
from voltlake.storage import warehouse as warehouse_module
from voltlake.storage import workspace
from voltlake.storage.warehouse import Warehouse

ARRIVAL_ORDER = Precedence(lowest=("row_no",))
MONDAY = datetime(2025, 5, 5)
TUESDAY = datetime(2025, 5, 6)
PLAIN_TABLE = Table(
    "prices", columns(sku="string", cents="integer", note="string"), key=("sku",)
)
TRACKED_TABLE = PLAIN_TABLE.adding(
    columns(
        created_at="timestamp_ntz", updated_at="timestamp_ntz", payload_hash="string"
    )
)


@pytest.fixture
def warehouse(spark, work_dir):
    return Warehouse(spark, work_dir)


def upsert(warehouse, rows, schema="sku string, cents string", **options):
    batch_df = warehouse.spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], f"row_no int, {schema}"
    )
    counts = upsert_rows(warehouse, "prices", batch_df, ARRIVAL_ORDER, **options).counts
    return counts["inserted"], counts["updated"], counts["skipped"]


def test_only_changed_rows_are_updated(warehouse):
    warehouse.create(TRACKED_TABLE)
    assert upsert(
        warehouse, [("a", "1"), ("a", "9"), ("b", "2"), (None, "3")], loaded_at=MONDAY
    ) == (2, 0, 0)
    assert upsert(
        warehouse, [("a", "1.0"), ("b", None), ("c", "junk")], loaded_at=TUESDAY
    ) == (1, 1, 1)
    assert upsert(warehouse, []) == (0, 0, 0)
    assert collect_tuples(
        warehouse.read("prices"), "sku", "cents", "created_at", "updated_at"
    ) == [
        ("a", 1, MONDAY, MONDAY),
        ("b", None, MONDAY, MONDAY),
        ("c", None, TUESDAY, TUESDAY),
    ]
    assert collect_tuples(warehouse.load_log(), "attempted", "affected", "skipped") == [
        (0, 0, 0),
        (2, 2, 0),
        (3, 2, 1),
    ]


def test_touch_updated_at_applies_only_to_changed_rows(warehouse):
    warehouse.create(TRACKED_TABLE)
    upsert(warehouse, [("a", "1"), ("b", "2")], loaded_at=MONDAY)
    upsert(
        warehouse, [("a", "1"), ("b", "3")], loaded_at=TUESDAY, touch_updated_at=True
    )
    assert collect_tuples(
        warehouse.read("prices"), "sku", "created_at", "updated_at"
    ) == [
        ("a", MONDAY, MONDAY),
        ("b", MONDAY, TUESDAY),
    ]


def test_upsert_without_digest_updates_all_matches_and_preserves_other_columns(
    spark, warehouse, caplog
):
    warehouse.create(
        PLAIN_TABLE, spark.createDataFrame([("a", 1, "kept")], PLAIN_TABLE.schema)
    )
    assert upsert(
        warehouse, [("a", "1", "red")], "sku string, cents string, colour string"
    ) == (0, 1, 0)
    assert collect_tuples(warehouse.read("prices")) == [("a", 1, "kept")]
    assert "colour" in caplog.text


def test_unknown_columns_are_stored_in_raw_json_and_nested_columns_are_serialized(
    warehouse,
):
    warehouse.create(PLAIN_TABLE.adding(columns(raw_json="string")))
    schema = "sku int, note array<string>, size struct<width:int>, raw_json string"
    upsert(warehouse, [(7, ["é", None], (None,), "replaced")], schema)
    assert collect_tuples(warehouse.read("prices")) == [
        ("7", None, '["é",null]', '{"size":{"width":null}}')
    ]


def test_last_write_wins_before_and_after_compaction(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_FOLDERS", 2)
    warehouse.create(TRACKED_TABLE)
    upsert(warehouse, [("a", "1"), ("b", "1")])
    upsert(warehouse, [("a", "2")])
    previous_version = warehouse.version()
    upsert(warehouse, [("a", "3")])
    assert collect_tuples(warehouse.read("prices"), "sku", "cents") == [
        ("a", 3),
        ("b", 1),
    ]
    assert (
        len(
            {Path(file).parent.parent for file in warehouse.read("prices").inputFiles()}
        )
        == 1
    )
    assert collect_tuples(
        warehouse.read("prices", previous_version), "sku", "cents"
    ) == [("a", 2), ("b", 1)]


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, warehouse):
    warehouse.create(TRACKED_TABLE)
    upsert(warehouse, [(f"sku {n}", "1") for n in range(200)])
    warehouse.compact("prices")
    files_before = set(warehouse.read("prices").inputFiles())
    pruned_df = warehouse.read_near(
        "prices", spark.createDataFrame([("sku 7",)], "sku string")
    )
    assert len(files_before) > 20 and len(pruned_df.inputFiles()) == 1

    assert upsert(warehouse, [("sku 7", "2")]) == (0, 1, 0)
    warehouse.compact("prices")
    assert files_before - set(warehouse.read("prices").inputFiles()) == set(
        pruned_df.inputFiles()
    )
    assert collect_tuples(warehouse.read("prices").groupBy("cents").count()) == [
        (1, 199),
        (2, 1),
    ]


def test_scratch_context_deletes_intermediate_tables_but_keeps_result(spark):
    with workspace.scratch(spark) as keep:
        (intermediate_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        result_df = keep(intermediate_df)
    assert not any(
        Path(urlsplit(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3


def test_staged_rows_are_invisible_until_committed(spark, warehouse):
    warehouse.create(PLAIN_TABLE)
    staged = warehouse.stage(
        PLAIN_TABLE, spark.createDataFrame([("a", 1, None)], PLAIN_TABLE.schema)
    )
    assert warehouse.read("prices").isEmpty()
    warehouse.commit(appends=[staged], progress={"batch": 0})
    reopened = Warehouse(spark, warehouse.root)
    assert (
        reopened.read("prices").count(),
        reopened.progress("batch"),
        reopened.definition("prices"),
    ) == (1, 0, PLAIN_TABLE)


def test_add_columns_does_not_rewrite_data_files(spark, warehouse):
    warehouse.create(
        PLAIN_TABLE, spark.createDataFrame([("a", 1, None)], PLAIN_TABLE.schema)
    )
    files = warehouse.read("prices").inputFiles()
    warehouse.add_columns("prices", columns(payload_hash="string"))
    assert warehouse.read("prices").inputFiles() == files
    assert collect_tuples(warehouse.read("prices")) == [("a", 1, None, None)]
    assert [upsert(warehouse, [("a", "1")]) for _ in range(2)] == [(0, 1, 0), (0, 0, 1)]


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, settings):
        assert all(
            str(tmp_path) in file
            for file in workspace.materialize(spark.range(3)).inputFiles()
        )
        assert Warehouse(spark).root.startswith(str(tmp_path))

"""Streaming jobs must converge to the batch result regardless of arrival order, batch boundaries or restarts."""

import os
import random
import time
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    collect_dict,
    doc_rows,
    json_value,
    read_rows,
    session_settings,
    site,
    collect_tuples,
    write_tables,
)
from voltlake.functions.digests import json_digest
from voltlake.plans.extraction import payload_hash
from voltlake.portable_sql import get_job_sql
from voltlake.storage import warehouse as warehouse_module
from voltlake.storage.warehouse import Warehouse
from voltlake.streaming import feeds, ingest, monitors
from voltlake.streaming.runner import FILES_PER_BATCH_SETTING


@pytest.fixture(scope="module")
def odd_rows(tmp_path_factory):
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    return {name: read_rows(edge_case_dir, name) for name in INPUT_TABLES}


def fail_after_first_batch(monkeypatch):
    """Fail between the warehouse commit and the checkpoint commit, so that Spark replays the batch."""
    original_commit = Warehouse.commit

    def commit_then_fail(warehouse, **changes):
        original_commit(warehouse, **changes)
        if list((changes.get("progress") or {}).values()) == [0]:
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(Warehouse, "commit", commit_then_fail)


@pytest.mark.parametrize(
    ("job", "table", "may_repeat"),
    [
        (ingest.incremental_ingest, "site_docs", True),
        (ingest.stream_file_ingest, "landing_files", False),
        (monitors.stream_ingest_counts, "site_docs", True),
        (monitors.stream_fetch_health, "responses", False),
        (feeds.stream_power_changes, "site_docs", True),
        (feeds.stream_visit_lookups, "page_visits", True),
    ],
)
def test_out_of_order_input_matches_batch_after_restart(
    spark, odd_rows, tmp_path, work_dir, monkeypatch, job, table, may_repeat
):
    rows = random.Random(7).sample(odd_rows[table], len(odd_rows[table]))
    early_rows = rows[: len(rows) // 2]
    late_rows = rows[len(rows) // 2 :]
    data_dir = write_tables(tmp_path, **{**odd_rows, table: early_rows})
    fail_after_first_batch(monkeypatch)
    with pytest.raises(Exception, match="stopped for the test"):
        job(spark, data_dir, work_dir)

    write_tables(tmp_path, **{table: late_rows + early_rows * may_repeat})
    old_mtime = time.time() - 1e8
    os.utime(tmp_path / f"{table}.parquet" / "part-1.parquet", (old_mtime, old_mtime))
    assert_matches_sql(
        job(spark, data_dir, work_dir), get_job_sql(job.__name__), data_dir
    )


def test_late_run_does_not_overwrite_newer_run_and_processed_files_are_skipped(
    spark, tmp_path, work_dir
):
    unchanged_doc = site("a", "Same", connections=[1])
    late_doc = site("a", "Late", connections=[{"ID": 1, "Amps": 16}, 2])
    for run_no, document in ((1, unchanged_doc), (3, unchanged_doc), (2, late_doc)):
        data_dir = write_tables(tmp_path, site_docs=doc_rows(document, run_no=run_no))
    for mtime, file in enumerate(
        sorted(Path(data_dir, "site_docs.parquet").iterdir()), start=1
    ):
        os.utime(file, (mtime, mtime))
    with session_settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        sites_df = ingest.incremental_ingest(spark, data_dir, work_dir)
    warehouse = Warehouse(spark, work_dir)
    assert collect_tuples(sites_df, "title", "run_no", "n_connections") == [
        ("Same", 3, 2)
    ]
    assert collect_dict(warehouse.read("connections"), "connection_id", "amperage") == {
        1: None,
        2: None,
    }
    assert collect_tuples(
        warehouse.load_log().groupBy("table_name").sum("affected")
    ) == [("connections", 2), ("pois", 1)]

    version = warehouse.version()
    # Deliberately corrupt the processed files so that reading one again would fail.
    for file in Path(data_dir, "site_docs.parquet").iterdir():
        file.write_text("no longer Parquet")
    ingest.incremental_ingest(spark, data_dir, work_dir)
    assert (warehouse.version(), warehouse.progress("document_ingest")) == (version, 2)


def test_late_run_corrects_and_retracts_emitted_power_changes(
    spark, tmp_path, work_dir
):
    def process_runs(**power_by_run):
        rows = [
            doc_rows(
                site("a", connections=[{"ID": 1, "PowerKW": kw}]), run_no=int(run[3:])
            )
            for run, kw in power_by_run.items()
        ]
        data_dir = write_tables(tmp_path, site_docs=sum(rows, []))
        return collect_tuples(
            feeds.stream_power_changes(spark, data_dir, work_dir),
            "run_no",
            "previous_run",
            "old_kw",
            "new_kw",
        )

    assert process_runs(run1=11, run3=22, run5=None) == [
        (3, 1, 11.0, 22.0),
        (5, 3, 22.0, None),
    ]
    assert process_runs(run2="22.0", run4=50) == [
        (2, 1, 11.0, 22.0),
        (4, 3, 22.0, 50.0),
        (5, 4, 50.0, None),
    ]


def test_each_version_is_emitted_exactly_once_across_restarts(
    spark, tmp_path, work_dir, monkeypatch
):
    original = site("a")
    renamed = site("a", "Renamed")
    tagged = site("a", country_code="FR")
    reformatted = dict(reversed(site("a", latitude=50).items()))
    data_dir = write_tables(
        tmp_path, site_docs=doc_rows(*[original] * 500, renamed, {"UUID": ""}, None)
    )
    fail_after_first_batch(monkeypatch)
    with pytest.raises(Exception, match="stopped for the test"):
        feeds.stream_new_versions(spark, data_dir, work_dir)

    write_tables(
        tmp_path,
        site_docs=doc_rows(reformatted, tagged, site("b", country="DEU"), run_no=2),
    )
    versions = [
        json_value(row.raw_json)
        for row in feeds.stream_new_versions(spark, data_dir, work_dir).collect()
    ]
    assert len(versions) == 4 and all(
        document in versions for document in (original, renamed, tagged)
    )


def test_sample_stream_emits_one_document_per_digest(spark, sample_dir):
    emitted_df = feeds.stream_new_versions(spark, sample_dir).select(
        "poi_uuid", json_digest("raw_json")
    )
    assert collect_tuples(emitted_df) == sorted(
        set(collect_tuples(payload_hash(spark, sample_dir), "poi_uuid", "payload_hash"))
    )


def test_batches_after_compaction_update_rows_and_assign_new_ids(
    spark, tmp_path, work_dir, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_FOLDERS", 0)
    data_dir = write_tables(
        tmp_path, site_docs=doc_rows(*(site(uuid, connections=[1]) for uuid in "abcd"))
    )
    ingest.incremental_ingest(spark, data_dir, work_dir)
    write_tables(
        tmp_path, site_docs=doc_rows(site("a", "New", connections=[1, 2]), run_no=2)
    )
    sites_df = ingest.incremental_ingest(spark, data_dir, work_dir)
    assert collect_dict(sites_df, "poi_uuid", "title") == {
        "a": "New",
        "b": "Depot",
        "c": "Depot",
        "d": "Depot",
    }
    assert collect_tuples(
        Warehouse(spark, work_dir).read("connections"), "id", "poi_uuid"
    ) == list(enumerate("abcda", 1))

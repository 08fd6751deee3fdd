import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import collect_dict, doc_rows, site, collect_tuples, write_tables
from voltlake.ingest import loader
from voltlake.ingest.inherited import open_legacy_warehouse
from voltlake.plans import loading, maintenance
from voltlake.sources.tables import read_pending_documents
from voltlake.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def snapshot_tables(spark, work_dir, table_names=("pois", "connections")):
    """Return each table's rows as a string so that NaN values compare equal."""
    return [
        repr(collect_tuples(Warehouse(spark, str(work_dir)).read(name)))
        for name in table_names
    ]


def fail_before_commit(monkeypatch, fail_on_call):
    """Patch `commit_upserts` to raise before committing on call number `fail_on_call` (1-based)."""
    original_commit, calls = loader.commit_upserts, []

    def commit_or_fail(*args, **kwargs):
        calls.append(args)
        if len(calls) == fail_on_call:
            raise InterruptedError
        original_commit(*args, **kwargs)

    monkeypatch.setattr(loader, "commit_upserts", commit_or_fail)


def test_load_is_atomic_and_idempotent(spark, odd_dir, work_dir, monkeypatch):
    warehouse = open_legacy_warehouse(spark, odd_dir, work_dir)
    initial_snapshot = snapshot_tables(spark, work_dir)
    fail_before_commit(monkeypatch, 1)
    with pytest.raises(InterruptedError):
        loading.ingest_documents(spark, odd_dir, work_dir)
    assert snapshot_tables(spark, work_dir) == initial_snapshot

    upserted_df = loading.ingest_documents(spark, odd_dir, work_dir).filter(
        "action IN ('inserted', 'updated')"
    )
    assert (
        warehouse.read("pois")
        .join(upserted_df, "poi_uuid", "left_semi")
        .filter("payload_hash IS NULL")
        .isEmpty()
    )
    assert (
        len(collect_tuples(warehouse.read("quarantine").select("reason").distinct()))
        == 7
    )
    loaded_snapshot = snapshot_tables(
        spark, work_dir, ("pois", "connections", "quarantine")
    )

    loading.ingest_documents(spark, odd_dir, work_dir)
    assert (
        snapshot_tables(spark, work_dir, ("pois", "connections", "quarantine"))
        == loaded_snapshot
    )
    last_load_df = warehouse.load_log().filter(f"version = {warehouse.version()}")
    assert collect_dict(last_load_df, "table_name", "affected") == {
        "pois": 0,
        "connections": 0,
    }


def test_upsert_updates_changed_connection_and_parent_site_without_deletes(
    spark, tmp_path, work_dir
):
    first_batch = doc_rows(
        site("a", connections=[{"ID": 1, "PowerKW": 22}, 2, 3]),
        site("b", connections=[1]),
    )
    loading.ingest_documents(
        spark, write_tables(tmp_path / "first", site_docs=first_batch), work_dir
    )
    reordered_doc = dict(reversed(site("b", connections=[1]).items()))
    second_batch = doc_rows(
        site("a", connections=[{"ID": 1, "PowerKW": 11}, 2, 4]), reordered_doc
    )
    sites_df = loading.ingest_documents(
        spark, write_tables(tmp_path / "second", site_docs=second_batch), work_dir
    )

    warehouse = Warehouse(spark, work_dir)
    assert collect_dict(sites_df, "poi_uuid", "action") == {
        "a": "updated",
        "b": "skipped",
    }
    assert collect_tuples(
        warehouse.read("connections"), "id", "poi_uuid", "connection_id", "power_kw"
    ) == [
        (1, "a", 1, 11.0),
        (2, "a", 2, None),
        (3, "a", 3, None),
        (4, "b", 1, None),
        (5, "a", 4, None),
    ]


def test_replay_produces_same_tables_and_log_regardless_of_batching(
    spark, odd_dir, tmp_path, monkeypatch
):
    uninterrupted_log = collect_tuples(
        loading.replay_runs(spark, odd_dir, str(tmp_path / "whole"))
    )

    fail_before_commit(monkeypatch, 2)
    with pytest.raises(InterruptedError):
        loading.replay_runs(spark, odd_dir, str(tmp_path / "cut"))
    warehouse = Warehouse(spark, str(tmp_path / "cut"))
    assert warehouse.progress("run_no") == 1
    loader.load_runs(
        warehouse,
        read_pending_documents(spark, odd_dir),
        loaded_at=loading.LOAD_TIME,
        runs_per_pass=2,
    )

    assert (
        collect_tuples(loading.replay_runs(spark, odd_dir, warehouse.root))
        == uninterrupted_log
    )
    names = ("pois", "connections", "quarantine")
    assert snapshot_tables(spark, tmp_path / "cut", names) == snapshot_tables(
        spark, tmp_path / "whole", names
    )


def test_rejected_file_is_not_loaded(spark, odd_dir, work_dir):
    report_df = loading.ingest_json_files(spark, odd_dir, work_dir)
    assert collect_tuples(
        report_df.filter("status = 'refused'"), "file_name", "page_no"
    ) == [("pois_DE.json", 10)]
    warehouse = Warehouse(spark, work_dir)
    loaded_df = warehouse.read("pois").dropna(subset=["raw_json", "payload_hash"])
    assert collect_dict(loaded_df, "poi_uuid", "title") == dict.fromkeys("afi", "Depot")
    assert collect_dict(warehouse.read("connections"), "connection_id", "amperage") == {
        17: 1,
        18: None,
    }


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (maintenance.create_tables, ("pois", "connections")),
        (maintenance.cascade_delete, ("pois", "connections")),
        (maintenance.prune_detached_children, ("connections",)),
        (maintenance.sync_with_deletes, ("pois", "connections")),
    ],
)
def test_maintenance_job_is_idempotent(spark, odd_dir, work_dir, job, names):
    job(spark, odd_dir, work_dir)
    first_snapshot = snapshot_tables(spark, work_dir, names)
    job(spark, odd_dir, work_dir)
    assert snapshot_tables(spark, work_dir, names) == first_snapshot


def test_sync_preserves_ids_and_leaves_no_orphaned_connections(
    spark, odd_dir, work_dir
):
    maintenance.sync_with_deletes(spark, odd_dir, work_dir)
    connections_df = Warehouse(spark, work_dir).read("connections")
    assert collect_tuples(connections_df, "id", "poi_uuid", "connection_id") == [
        (4, "same", 1),
        (6, "same", 2),
        (2**62 + 1, "b", 1),
    ]


def test_migrated_table_digests_match_loader_digests(spark, odd_dir, work_dir):
    maintenance.adopt_old_tables(spark, odd_dir, work_dir)
    warehouse = Warehouse(spark, work_dir)
    assert not warehouse.definition("pois").foreign_digests
    assert (
        warehouse.read("pois")
        .filter("payload_hash IS NULL OR startswith(raw_json, '\"')")
        .isEmpty()
    )
    assert collect_tuples(warehouse.read("dropped_connections"), "id") == [
        (2,),
        (3,),
        (5,),
        (8,),
        (9,),
    ]
    connections_df = loading.ingest_connections(spark, odd_dir, work_dir).filter(
        "poi_uuid = 'same'"
    )
    assert collect_dict(connections_df, "connection_id", "action") == {
        1: "skipped",
        2: "skipped",
        3: "retained",
    }


def test_migrations_preserve_loaded_rows_and_are_idempotent(spark, odd_dir, work_dir):
    loaded_uuids = collect_tuples(
        loading.ingest_documents(spark, odd_dir, work_dir), "poi_uuid"
    )
    for _ in range(2):
        assert (
            collect_tuples(
                maintenance.backfill_from_raw_json(spark, odd_dir, work_dir), "poi_uuid"
            )
            == loaded_uuids
        )
        outcomes_df = maintenance.adopt_old_tables(spark, odd_dir, work_dir)
    assert {row.outcome for row in outcomes_df.collect()} == {"clean"}

    warehouse = Warehouse(spark, work_dir)
    assert collect_dict(
        warehouse.read("pois").dropna(subset="site_id"), "poi_uuid", "site_id"
    ) == {"old": 12, "7": 7}
    assert collect_tuples(warehouse.read("dropped_connections"), "id") == [
        (2,),
        (3,),
        (5,),
        (9,),
    ]

"""Retrying tasks that fail after processing their partition, as on executor loss, must not change results."""

from pathlib import Path

from tests.support import T0, doc_rows, fail_first_attempt, site, collect_tuples
from voltlake.ingest.loader import load_documents
from voltlake.schemas import CONNECTIONS, SITES
from voltlake.sources.landing import LandingZone
from voltlake.sources.tables import SCHEMAS
from voltlake.storage.warehouse import Warehouse


def test_load_with_task_retries_writes_rows_exactly_once_with_contiguous_ids(
    spark, work_dir
):
    uuids = [f"site {i:02}" for i in range(40)]
    docs_df = spark.createDataFrame(
        doc_rows(*(site(uuid, connections=[1]) for uuid in uuids)), SCHEMAS["site_docs"]
    )
    warehouse = Warehouse(spark, work_dir)
    warehouse.create(SITES)
    warehouse.create(CONNECTIONS)
    load_documents(warehouse, fail_first_attempt(docs_df), loaded_at=T0)
    assert collect_tuples(warehouse.read("pois"), "poi_uuid") == [
        (uuid,) for uuid in uuids
    ]
    assert collect_tuples(warehouse.read("connections"), "id", "poi_uuid") == list(
        enumerate(uuids, start=1)
    )


def test_landing_with_task_retries_writes_complete_files(spark, work_dir):
    files = [("pois_DE.json", page_no, b"[%d]" % page_no) for page_no in range(20)]
    zone = LandingZone(spark, work_dir)
    zone.write(
        fail_first_attempt(
            spark.createDataFrame(
                files, "file_name string, page_no bigint, content binary"
            )
        )
    )
    landed = collect_tuples(zone.listing(), "file_name", "page_no")
    assert [
        (name, page_no, Path(work_dir, str(page_no), name).read_bytes())
        for name, page_no in landed
    ] == files

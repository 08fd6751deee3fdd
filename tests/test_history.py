import json

from tests.support import doc_rows, physical_plan, site, collect_tuples, write_tables
from voltlake.operators.shapes import leaf_differences
from voltlake.plans import history


def test_change_preview_does_not_broadcast_documents_even_for_small_files(
    spark, tmp_path, monkeypatch
):
    plans = []

    def spy_leaf_differences(pairs_df, keys):
        plans.append(physical_plan(pairs_df))
        return leaf_differences(pairs_df, keys)

    monkeypatch.setattr(history, "leaf_differences", spy_leaf_differences)
    stored_rows = [{"poi_uuid": "a", "raw_json": json.dumps(site("a", "Old"))}]
    data_dir = write_tables(
        tmp_path,
        stored_pois=stored_rows,
        site_docs=doc_rows(site("a", "New"), site("b")),
    )
    assert collect_tuples(history.change_preview(spark, data_dir)) == [
        ("a", "AddressInfo.Title", "changed", '"Old"', '"New"')
    ]
    assert len(plans) == 1 and "Broadcast" not in plans[0]

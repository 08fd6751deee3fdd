"""Tests that queries avoid unnecessary scans of document text columns."""

import json
import re

from pyspark.sql.functions import col

from tests.support import physical_plan, session_settings, collect_tuples
from voltlake.operators.upsert import as_changes
from voltlake.schemas import Table, columns
from voltlake.sources.array_files import open_arrays
from voltlake.storage.warehouse import Warehouse


def count_column_scans(df, column):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return len(re.findall(rf"ReadSchema: .*\b{column}:", physical_plan(df)))


def test_elements_of_split_and_unsplit_files_are_read_in_one_scan(spark, tmp_path):
    sizes = {"large": 50, "small": 2}
    for name, size in sizes.items():
        (tmp_path / name).write_text(json.dumps(list(range(size))))
    files_df = spark.createDataFrame([(name,) for name in sizes], "name string")
    elements_df = open_arrays(
        f"file:{tmp_path}", files_df, col("name"), range_bytes=32
    ).elements
    assert collect_tuples(elements_df, "name", "pos", "doc") == [
        (name, n, str(n)) for name in sizes for n in range(sizes[name])
    ]
    assert count_column_scans(elements_df, "doc") == 1


def test_merge_on_read_prunes_unselected_columns(spark, work_dir):
    table = Table(
        "sites",
        columns(poi_uuid="string", title="string", raw_json="string"),
        key=("poi_uuid",),
    )
    warehouse = Warehouse(spark, work_dir)
    for rows in ([("a", "Old", "{}"), ("b", "Kept", "{}")], [("a", "New", "{}")]):
        warehouse.commit(
            changes=[
                warehouse.stage(
                    table, as_changes(spark.createDataFrame(rows, table.schema))
                )
            ]
        )
    titles_df = warehouse.read(table.name).select("poi_uuid", "title")
    assert count_column_scans(titles_df, "raw_json") == 0
    assert collect_tuples(titles_df) == [("a", "New"), ("b", "Kept")]

"""Tests for physical plan properties that determine how the jobs scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import physical_plan, session_settings
from voltlake.operators.joins import skew_join
from voltlake.operators.upsert import plan_upsert
from voltlake.plans import extraction, files, maps, serving
from voltlake.schemas import SITES
from voltlake.sources.tables import read_stored_sites
from voltlake.storage.workspace import materialize


@pytest.mark.parametrize(
    "job", [extraction.extract_pois, extraction.extract_connections]
)
def test_extraction_parses_json_once_without_python_udfs(spark, sample_dir, job):
    plan = physical_plan(job(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "job",
    [
        serving.site_details,
        serving.map_page,
        serving.connections_view,
        serving.poi_lookup,
    ],
)
def test_lookups_avoid_raw_json_and_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "raw_json|Cartesian|NestedLoop", physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("job", [files.limit_per_key, maps.thin_map_points])
def test_per_key_limits_apply_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark, how):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, large_table_conf):
        joined_df = skew_join(
            df, df.groupBy("key").agg(F.min("text").alias("first")), "key", how
        )
        results = joined_df.withColumn("task", spark_partition_id()).collect()
    hot_rows_per_task = Counter(row.task for row in results if row.key == 0)
    assert len(results) == 60_000
    assert (
        hot_rows_per_task.total() == 20_000 and max(hot_rows_per_task.values()) < 5_000
    )


def test_small_upsert_shuffles_only_matching_target_rows(spark, sample_dir):
    batch_df = materialize(
        spark.createDataFrame([("a", "1")], "poi_uuid string, payload_hash string")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = physical_plan(
            plan_upsert(read_stored_sites(spark, sample_dir), batch_df, SITES)
        )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*(Filter|Project).*\n)*.*FileScan.*stored_pois",
        plan,
    )


def test_country_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    plan = physical_plan(serving.pois_by_country(spark, sample_dir, codes=["DE"]))
    assert re.search(r"PartitionFilters: \[[^]]*country_bucket#\d+ = \d+", plan)
    assert re.search(r"PushedFilters: \[[^]]*country_code,DE", plan)


def test_zoom_filter_prunes_tile_partitions(spark, sample_dir):
    plan = physical_plan(maps.map_tiles(spark, sample_dir).where("zoom = 3"))
    assert re.search(r"PartitionFilters: \[[^]]*zoom#\d+ = 3", plan)

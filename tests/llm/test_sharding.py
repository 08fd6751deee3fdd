import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import physical_plan, session_settings, collect_tuples
from voltlake.llm import queries
from voltlake.llm.sharding import assign_shards, jump_hash, write_shards


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, n_shards):
    rng = random.Random(0)
    seeds = sorted(
        [
            0,
            -1,
            2**63 - 1,
            -(2**63),
            2**32 - 1,
            *(rng.getrandbits(64) - 2**63 for _ in range(500)),
        ]
    )
    actual_df = spark.createDataFrame(seeds, "long").withColumn(
        "shard", jump_hash(col("value"), n_shards)
    )
    assert collect_tuples(actual_df) == [
        (seed, reference_jump_hash(seed % 2**64, n_shards)) for seed in seeds
    ]


def test_adding_shard_moves_proportional_rows_to_new_shard_only(spark, sample_dir):
    manifest_df = queries.document_shards(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", physical_plan(manifest_df)
    )
    rows = manifest_df.collect()
    target_shards = [row.grown_shard for row in rows if row.grown_shard != row.shard]
    assert set(target_shards) == {8} and len(target_shards) == pytest.approx(
        len(rows) / 9, rel=0.25
    )
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (n, slot) for n in range(8) for slot in range(sizes[n])
    }


def test_skewed_key_slots_are_independent_of_partitioning(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS source")
    expected = collect_tuples(assign_shards(skewed_df, "source", 5))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_tuples(assign_shards(skewed_df.repartition(7), "source", 5))
            == expected
        )


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    sharded_df = assign_shards(
        make_corpus(spark, EDGE_CASE_ROWS, "cell", "shard", "slot"), "doc_id", 1
    )
    assert collect_tuples(sharded_df, "shard", "slot", "cell") == [
        (0, slot, "cell") for slot in range(len(EDGE_CASE_ROWS))
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_tuples(sharded_df)

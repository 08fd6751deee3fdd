import random

import pytest
from pyspark.sql.functions import count, desc, xxhash64

from tests.support import session_settings, collect_tuples
from voltlake.operators.ranking import (
    Precedence,
    hash_sample,
    keep_first,
    number_rows,
    top_per_key,
    with_previous,
)


def test_keep_first_returns_entire_top_ranked_row(spark):
    rows = [
        ("a", 1, 0, "old"),
        ("a", 2, 5, "late"),
        ("a", 2, 3, None),
        (None, -(2**31), 0, "only"),
    ]
    df = spark.createDataFrame(rows, "key string, run int, pos int, value string")
    deduplicated_df = keep_first(
        df, ["key"], Precedence("run", ("pos",)), count("*").alias("n")
    )
    assert collect_tuples(deduplicated_df) == [
        (None, -(2**31), 0, "only", 1),
        ("a", 2, 3, None, 3),
    ]


@pytest.mark.parametrize("n_partitions", ["1", "7"])
def test_row_numbers_are_independent_of_partition_count(spark, n_partitions):
    values = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        row_numbers = dict(number_rows(df, [desc("value")], "n").collect())
    assert row_numbers == {
        value: n for n, value in enumerate(sorted(values, reverse=True), start=1)
    }


@pytest.mark.parametrize("n", [2, 1500, 0, None])
def test_top_per_key_with_small_large_or_no_limit(spark, n):
    group_sizes = {"hot": 2000, None: 3, "rare": 1}
    rows = [(key, value) for key, size in group_sizes.items() for value in range(size)]
    top_df = top_per_key(
        spark.createDataFrame(rows, "key string, value int"), ["key"], ["value"], n
    )
    assert set(collect_tuples(top_df)) == {
        (key, value, value + 1) for key, value in rows if not n or value < n
    }


def test_with_previous_lags_across_block_boundaries(spark):
    steps = sorted(random.Random(2).sample(range(200), 60))
    rows = [(key, step, f"{key}{step}") for key in "ab" for step in steps]
    df = spark.createDataFrame(rows, "key string, step int, value string")
    assert collect_tuples(
        with_previous(df, ["key"], "step", "value", "before", block=5),
        "key",
        "step",
        "before",
    ) == [
        (key, step, None if prev_step is None else f"{key}{prev_step}")
        for key in "ab"
        for prev_step, step in zip([None, *steps], steps)
    ]


def test_hash_sample_returns_lowest_hashes_or_all_rows(spark):
    df = spark.range(5000)
    assert collect_tuples(hash_sample(df, ["id"], 40)) == collect_tuples(
        df.orderBy(xxhash64("id")).limit(40)
    )
    assert hash_sample(df, ["id"], 6000).count() == 5000

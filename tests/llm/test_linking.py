import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tests.support import collect_tuples
from voltlake.llm.linking import build_candidate_buckets


@pytest.mark.parametrize(
    "anchors, n_pairs", [(None, 50), ("node < 10 OR node = 101", 5)]
)
def test_only_tokens_with_more_than_two_postings_are_broadcast(
    spark, monkeypatch, anchors, n_pairs
):
    broadcast_sizes = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    pair_rows = [(node, node // 2) for node in range(100)]
    frequent_rows = [(100, 50), (101, 50), (102, 50)]
    unshared_rows = [(103, 51), (104, 52), (104, 52), (104, 52)]
    postings = spark.createDataFrame(
        pair_rows + frequent_rows + unshared_rows, "node long, token long"
    )
    buckets = build_candidate_buckets(postings, expr(anchors) if anchors else None)
    expected = [(node, node - node % 2) for node in range(2 * n_pairs)] + [
        (100, 100),
        (101, 100),
        (102, 100),
    ]
    assert collect_tuples(buckets) == expected
    assert broadcast_sizes == [1]

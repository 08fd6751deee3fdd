import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    random_text,
    brute_force_components,
    replace_random_words,
    words,
)
from tests.support import physical_plan, collect_tuples
from voltlake.llm import edit_join
from voltlake.llm.edit_distance import edit_distances
from voltlake.llm.frames import store


def test_each_tile_runs_as_one_task_without_a_shuffle(spark, monkeypatch):
    searches = []

    def spy_store(df, **kwargs):
        if df.columns == ["src", "dst"]:
            searches.append((physical_plan(df), df.rdd.getNumPartitions()))
        return store(df, **kwargs)

    monkeypatch.setattr(edit_join, "store", spy_store)
    rng = random.Random(7)
    originals = [random_text(rng, 12) for _ in range(60)]
    rows = [
        (text, len(text), n)
        for n, text in enumerate(originals + [f"{text}q" for text in originals])
    ]
    texts = store(spark.createDataFrame(rows, "text string, size int, label long"))
    edges = edit_join.find_missing_edges(texts, 0.85, block_chars=3000)
    assert collect_tuples(edges.distinct()) == [(n, n + 60) for n in range(60)]
    assert sum(n_tasks for _, n_tasks in searches) > 4
    for plan, n_tasks in searches:
        assert "Exchange" not in plan and n_tasks == plan.count("MapInArrow")


@pytest.mark.parametrize("blocks_per_tile, n_tiles", [(32, 8), (3, 15)])
def test_tile_compares_multiple_blocks_against_one_indexed_block(
    spark, monkeypatch, blocks_per_tile, n_tiles
):
    tile_counts = []

    def spy_store(df, **kwargs):
        tile_counts.append(physical_plan(df).count("MapInArrow"))
        return store(df, **kwargs)

    monkeypatch.setattr(edit_join, "store", spy_store)
    monkeypatch.setattr(edit_join, "_BLOCKS_PER_TILE", blocks_per_tile)
    rng = random.Random(8)
    originals = [random_text(rng, 20)[:60] for _ in range(100)]
    rows = [
        (text, 60, n)
        for n, text in enumerate(originals + [f"{text[1:]}q" for text in originals])
    ]
    texts = store(spark.createDataFrame(rows, "text string, size int, label long"))
    edges = edit_join.find_missing_edges(texts, 0.85, block_chars=3101)
    assert collect_tuples(edges.distinct()) == [(n, n + 100) for n in range(100)]
    assert sum(tile_counts) == n_tiles


@pytest.mark.parametrize("block_comes_first", [True, False])
def test_tile_components_match_brute_force_for_dense_cluster_and_isolated_pairs(
    monkeypatch, block_comes_first
):
    monkeypatch.setattr(edit_join, "_BATCH_TEXTS", 4)
    rng = random.Random(9)
    sources = [words(rng, 16)] * 120 + [words(rng, 16) for _ in range(30)] * 2
    texts = sorted(
        (
            " ".join(replace_random_words(rng, source, rng.randint(1, 2)))
            for source in sources
        ),
        key=len,
    )
    rows = [
        {"text": text, "size": len(text), "label": n, "is_indexed": n < 100}
        for n, text in enumerate(texts)
    ]
    batches = pa.Table.from_pylist(
        rows if block_comes_first else rng.sample(rows, len(rows))
    ).to_batches(7)
    edge_table = pa.Table.from_batches(
        edit_join._find_tile_edges(0.85, 100, True, iter(batches))
    )
    edges = {frozenset(edge.values()) for edge in edge_table.to_pylist()}

    def has_edge(a, b):
        max_edits = 15 * len(texts[max(a, b)]) // 100
        return (
            min(a, b) < 100
            and edit_distances(texts[a], texts[b], anchored=True)[-1] <= max_edits
        )

    expected = brute_force_components(range(len(texts)), has_edge)
    assert 30 < len(set(expected.values())) < 150
    assert (
        brute_force_components(
            range(len(texts)), lambda a, b: frozenset((a, b)) in edges
        )
        == expected
    )


def test_assigns_texts_to_blocks_without_python_workers(spark, monkeypatch):
    plans = []

    def spy_store(df, **kwargs):
        plans.append(physical_plan(df))
        return store(df, **kwargs)

    monkeypatch.setattr(edit_join, "store", spy_store)
    texts = store(
        spark.createDataFrame(
            [("one line", 8, 1), ("one lane", 8, 2)],
            "text string, size int, label long",
        )
    )
    assert collect_tuples(edit_join.find_missing_edges(texts, 0.85).distinct()) == [
        (1, 2)
    ]
    assert "LocalTableScan" in plans[0] and "ExistingRDD" not in plans[0]

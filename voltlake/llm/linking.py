"""Clusters similar items into connected components without enumerating the pairs in each cluster.

Items can only be similar if they share a token. Each token is keyed by its smallest item, and all items whose
tokens have the same key form a *bucket* (the ``hood`` column), so a pair is compared a few times rather than
once per token. Buckets are split into blocks of bounded size, and a task compares one pair of blocks, a *tile*,
at a time. It skips pairs that it has already connected and emits only a spanning forest.

The first pass compares adjacent blocks in a ring, which connects a large cluster of duplicates in linear time.
The second compares every block with the items outside the bucket's largest component, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from voltlake.llm.frames import broadcast_if_small, map_batches, store
from voltlake.operators.graph import connected_components
from voltlake.operators.joins import skew_join
from voltlake.session import get_parallelism

BLOCK_ITEMS = 512
BLOCK_SIZE = 1 << 17

# In a ring of up to three blocks, every pair of blocks shares a tile.
_MAX_FULLY_COMPARED_BLOCKS = 3
_EDGES_PER_BATCH = 1 << 16


class SimilarityMatcher(Protocol):
    """Finds similar items within one tile. Constructed from the tile's values for each payload column."""

    def partners(
        self, item: int, candidates: np.ndarray, is_disconnected: Callable[[int], bool]
    ) -> Iterable[int]:
        """Return the ``candidates`` similar to ``item``. Candidates already connected to it may be skipped."""


def build_candidate_buckets(
    postings: DataFrame, is_anchor: Column | None = None
) -> DataFrame:
    """Return distinct ``node`` and bucket (``hood``) pairs for postings (``node``, ``token``) with a shared token.

    If ``is_anchor`` is given, a token is used only if at least one of its postings satisfies that condition.
    """
    has_anchor = lit(True) if is_anchor is None else bool_or(is_anchor)
    is_shared = ((F.min("node") != F.max("node")) & has_anchor).alias("is_shared")
    node_bounds = F.min("node").alias("hood"), F.max("node").alias("last")
    token_stats = postings.groupBy("token").agg(
        *node_bounds, count("*").alias("n_postings"), is_shared
    )
    shared_tokens = store(token_stats.filter("is_shared").drop("is_shared"))
    # Each token's min and max nodes are already known, so tokens with two postings can skip the join.
    boundary_members = shared_tokens.select(
        explode(array("hood", "last")).alias("node"), "hood"
    )
    joined_members = postings.join(
        broadcast_if_small(
            shared_tokens.filter("n_postings > 2").select("token", "hood")
        ),
        "token",
    )
    return store(
        boundary_members.union(joined_members.select("node", "hood")).distinct()
    )


def _find_component_edges(
    labels: Sequence[int], judge: SimilarityMatcher
) -> set[tuple[int, int]]:
    """Return edges from the smallest label of each connected component in a tile to its other labels."""
    components = np.array(labels)
    pending = np.ones(len(components), bool)

    def is_disconnected(item: int, other: int) -> bool:
        return components[item] != components[other]

    for item in range(len(components)):
        disconnected = components != components[item]
        # Skip items in the majority component: all other items are compared against them anyway.
        if 2 * np.count_nonzero(disconnected) < len(components):
            continue
        pending[item] = False
        candidates = np.flatnonzero(disconnected & pending)
        for other in (
            judge.partners(item, candidates, partial(is_disconnected, item))
            if len(candidates)
            else ()
        ):
            if is_disconnected(item, other):
                smaller, larger = sorted((components[item], components[other]))
                components[components == larger] = smaller
    return {edge for edge in zip(components.tolist(), labels) if edge[0] != edge[1]}


def _generate_tile_edges(
    judge: Callable[..., SimilarityMatcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    edges: set[tuple[int, int]] = set()
    for _, tile_rows in groupby(rows, key=lambda row: row[:2]):
        _, _, labels, *payload = zip(*tile_rows)
        edges |= _find_component_edges(labels, judge(*payload))
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = set()
    yield to_record_batch(edges)


def _compare_within_tiles(
    assignments: DataFrame, items: DataFrame, judge: Callable[..., SimilarityMatcher]
) -> DataFrame:
    """Shuffle each ``node`` to its ``tiles`` within its bucket and return edges between matching nodes' labels."""
    payload_cols = [
        name for name in items.columns if name not in ("node", "size", "oddness")
    ]
    tile_members = assignments.select(
        "node", "hood", "label", explode("tiles").alias("tile")
    )
    partitioned = skew_join(tile_members, items, "node").repartition(
        get_parallelism(items.sparkSession), "hood", "tile"
    )
    tiles = partitioned.sortWithinPartitions("hood", "tile", "oddness", "node").select(
        "hood", "tile", "label", *payload_cols
    )
    return store(
        map_batches(tiles, partial(_generate_tile_edges, judge), "src long, dst long")
    )


def _block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node", "hood"), col(n_blocks_col))


def _assign_ring_tiles(members: DataFrame) -> DataFrame:
    """Assign blocks ``n`` and ``n - 1`` to tile ``n``, along with the bucket's most representative item."""
    adjacent_tiles = array_distinct(
        array(_block("n_blocks"), (_block("n_blocks") + 1) % col("n_blocks"))
    )
    tiles = when(
        col("node") == col("centre"), expr("sequence(0L, n_blocks - 1)")
    ).otherwise(adjacent_tiles)
    return members.withColumns({"label": col("node"), "tiles": tiles})


def _assign_remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign a tile to every pair of blocks, unless both belong to the bucket's largest component."""
    labelled = members.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    component_loads = labelled.groupBy("hood", "label").agg(F.sum("load").alias("load"))
    bucket_stats = component_loads.groupBy("hood").agg(
        F.max(struct("load", "label")).label.alias("crowd"),
        ceil(F.max("load")).alias("n_crowd"),
        ceil(F.sum("load") - F.max("load")).alias("n_rest"),
    )
    unresolved = labelled.join(
        broadcast_if_small(store(bucket_stats.filter("n_rest > 0"))), "hood"
    )
    block = when(
        col("label") == col("crowd"), col("n_rest") + _block("n_crowd")
    ).otherwise(_block("n_rest"))
    paired_blocks_sql = "sequence(0L, n_rest + if(label = crowd, 0, n_crowd) - 1)"
    tiles = expr(
        f"transform({paired_blocks_sql}, other -> shiftleft(least(block, other), 32) + greatest(block, other))"
    )
    return unresolved.withColumn("block", block).withColumn("tiles", tiles)


def cluster_similar_items(
    members: DataFrame,
    items: DataFrame,
    judge: Callable[..., SimilarityMatcher],
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is similar to another node in one of its buckets.

    ``items`` has one row per ``node`` with its ``size``, its ``oddness`` (lowest for the item most likely to
    match many others), and the payload columns from which ``judge`` builds a ``SimilarityMatcher``. A block
    holds about ``block_items`` items or a total size of ``BLOCK_SIZE``, whichever limit is reached first.
    """
    load = greatest(least(col("size") / BLOCK_SIZE, lit(0.25)), lit(1 / block_items))
    members = members.join(items.select("node", "oddness", load.alias("load")), "node")
    bucket_stats = members.groupBy("hood").agg(
        ceil(F.sum("load")).alias("n_blocks"),
        F.min(struct("oddness", "node")).node.alias("centre"),
    )
    members = store(
        members.drop("oddness").join(broadcast_if_small(store(bucket_stats)), "hood")
    )
    edges = _compare_within_tiles(_assign_ring_tiles(members), items, judge)
    components = connected_components(edges)

    large_buckets = members.filter(col("n_blocks") > _MAX_FULLY_COMPARED_BLOCKS)
    if large_buckets.isEmpty():
        return components
    remaining_edges = _compare_within_tiles(
        _assign_remaining_tiles(large_buckets, components), items, judge
    )
    if remaining_edges.isEmpty():
        return components
    return connected_components(
        remaining_edges.union(components.select("component", "node"))
    )

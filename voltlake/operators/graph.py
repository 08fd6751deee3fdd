"""Connected components and shortest paths on edge lists of any size and diameter.

Both algorithms alternate two steps. Each task solves the problem locally for a bounded chunk of edges,
traversing long paths in a single iteration, and a shuffle then reconciles the nodes shared between chunks.
How edges are chunked affects only the number of iterations, not the results.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from voltlake.operators.joins import skew_join
from voltlake.operators.ranking import number_rows
from voltlake.storage.workspace import materialize, scratch

CHUNK_EDGES = 1_000_000
PATH_CHUNK_EDGES = 100_000

# Paths that have not converged after this many iterations are long, so later chunks span progressively more regions.
_PASSES_BY_REGION = 4
_MAX_LAYERS = 8


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= chunk_size:
            rows = pd.concat(buffer, ignore_index=True)
            yield rows[:chunk_size]
            buffer = [rows[chunk_size:]]
    if sum(map(len, buffer)):
        yield pd.concat(buffer, ignore_index=True)


def _local_components(
    chunk_edges: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Run union-find on each chunk: attach each edge's larger root to the smaller one, then compress paths."""
    for edges in _iter_chunks(batches, chunk_edges):
        endpoint_codes, nodes = pd.factorize(
            np.concatenate([edges["src"], edges["dst"]])
        )
        # Choose roots in hash order so that paths shrink by a constant factor per iteration.
        hash_order = np.argsort(pd.util.hash_array(nodes, categorize=False))
        nodes = nodes[hash_order]
        src, dst = np.split(np.argsort(hash_order)[endpoint_codes], 2)
        root = np.arange(len(nodes))
        while (roots_differ := root[src] != root[dst]).any():
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label every ``node`` of the undirected edges ``src``-``dst`` with its ``component``.

    The label is an arbitrary node of the component. Each iteration contracts the nodes connected
    within a chunk into one representative, then continues on the edges between representatives.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    find_local_components = partial(_local_components, chunk_edges)
    labels_by_iteration = []
    while True:
        # Rebalancing co-locates a node's edges while still splitting high-degree nodes across partitions.
        chunked = (
            edges.select("src", "dst")
            .hint("rebalance", "src")
            .sortWithinPartitions("src")
        )
        local_roots = materialize(
            chunked.mapInPandas(
                find_local_components, f"node {node_type}, root {node_type}"
            )
        )
        assignments = local_roots.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("_other")
        )
        labels_by_iteration.append(assignments.drop("_other"))
        conflicts = assignments.where("component != _other")
        if conflicts.isEmpty():
            break
        root_links = local_roots.join(conflicts, "node").where("root != component")
        edges = root_links.selectExpr(
            "stack(2, root, component, component, root) AS (src, dst)"
        ).distinct()

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = skew_join(
            previous_labels, labels.toDF("component", "_merged"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("_merged", "component").alias("component")
        )
    return materialize(labels) if labels_by_iteration else labels


def _local_shortest_paths(edges: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra on a chunk, starting from the nodes that have a ``distance`` and ``origin``."""
    adjacency = defaultdict(list)
    for src, dst, length in zip(edges["src"], edges["dst"], edges["length"]):
        adjacency[src].append((dst, length))
    sources = edges.dropna(subset="origin").drop_duplicates("src")
    queue = sorted(
        zip(sources["distance"].astype("int64"), sources["origin"], sources["src"])
    )
    settled = {}
    while queue:
        distance, origin, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, distance, origin)
            for neighbour, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, origin, neighbour))
    return pd.DataFrame(settled.values(), columns=["node", "distance", "origin"])


def _min_label_per_node(labels: list[DataFrame]) -> DataFrame:
    min_label = F.min(struct("distance", "origin")).alias("best")
    return (
        reduce(DataFrame.unionByName, labels)
        .groupBy("node")
        .agg(min_label)
        .select("node", "best.*")
    )


def find_nearest_origin(
    edges: DataFrame, sources: DataFrame, chunk_edges: int = PATH_CHUNK_EDGES
) -> DataFrame:
    """Return the shortest ``distance`` to every reachable ``node`` and the smallest ``origin`` at that distance.

    ``edges`` has ``src``, ``dst``, a non-negative integer ``length`` and a ``region``. Each region is one chunk, or
    several if it is large, so a path costs one iteration per chunk it enters rather than per edge. Each iteration
    processes only the chunks reached by the previous iteration's updates, and writes only the labels it improves.
    ``sources`` has one row per starting ``node``, with its ``distance`` and ``origin``.
    """
    with scratch(edges.sparkSession) as persist_result:
        numbered = number_rows(edges, ["region", "dst", "src"], "_place")
        layers = [
            sources.selectExpr("node", "CAST(distance AS BIGINT) AS distance", "origin")
        ]
        for growth_step in count(-_PASSES_BY_REGION):
            if layers[-1].isEmpty():
                return persist_result(_min_label_per_node(layers))
            region_sql, chunk_size = (
                ("region", chunk_edges)
                if growth_step < 0
                else ("''", min(chunk_edges, 1000 * 4**growth_step))
            )
            chunked = numbered.selectExpr(
                "src",
                "dst",
                "length",
                f"concat({region_sql}, '/', _place DIV {chunk_size}) AS chunk",
            )
            frontier = layers[-1].withColumnRenamed("node", "src")
            active_chunks = (
                skew_join(chunked, frontier, "src", "left_semi")
                .select("chunk")
                .distinct()
            )
            active_edges = skew_join(
                chunked.join(active_chunks, "chunk", "left_semi"),
                frontier,
                "src",
                "left",
            )
            candidates = _min_label_per_node(
                [
                    active_edges.groupBy("chunk").applyInPandas(
                        _local_shortest_paths, layers[-1].schema
                    )
                ]
            )
            if len(layers) >= _MAX_LAYERS:
                layers = [materialize(_min_label_per_node(layers))]
            known_labels = reduce(DataFrame.unionByName, layers).selectExpr(
                "node AS known", "(distance, origin) AS label"
            )
            is_dominated = expr("node = known AND label <= (distance, origin)")
            layers.append(
                materialize(candidates.join(known_labels, is_dominated, "left_anti"))
            )

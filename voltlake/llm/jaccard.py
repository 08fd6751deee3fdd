"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Under a global shingle order, a set of size ``n`` that must share ``t`` shingles with another has the first ``k``
shared ones among its first ``n - t + k``. Extending the minimal prefix by ``k - 1`` therefore allows requiring ``k``
matches before a pair is verified. The filter is applied twice: in hash order, to prune documents that overlap
too little with the whole corpus; then in frequency order, with ``k`` chosen per set by a cost model.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    struct,
)

from voltlake.llm import arrays
from voltlake.llm.frames import broadcast_if_small, map_texts, row_key, store
from voltlake.llm.linking import (
    BLOCK_ITEMS,
    build_candidate_buckets,
    cluster_similar_items,
)
from voltlake.operators.joins import skew_join
from voltlake.storage.workspace import scratch

# A hash-ordered prefix requires one match per this many shingles in its set.
_SHINGLES_PER_MATCH = 10
_MAX_MATCHES = 16
# Reading one posting list entry costs about as much as verifying this many shingles.
_ENTRY_COST = 4


@dataclass(frozen=True)
class JaccardRule:
    """Two texts match if their shingles of ``n_words`` words have a Jaccard similarity of at least ``percent``%."""

    n_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"no such similarity: {self}")

    def spare(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return how many shingles from a set of this size may be missing from a matching set."""
        return size * (100 - self.percent) // 100

    def needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to match."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def _shingle_sets(
    n_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a ragged array, along with a hash of each set."""
    data, offsets = arrays.utf8_bytes(texts)
    starts, ends, word_offsets = arrays.find_runs(~arrays.is_ascii_space(data), offsets)
    counts = np.diff(word_offsets)
    # Zero-pad between texts so that a text with too few words still produces one shingle.
    text_starts = word_offsets[:-1] + n_words * np.arange(len(counts))
    words = np.zeros(len(starts) + n_words * len(counts), np.uint64)
    words[arrays.concat_ranges(text_starts, counts)] = arrays.hash_spans(
        arrays.ascii_lower(data), starts, ends
    )
    shingles = words
    for shift in range(1, n_words):
        shingles = arrays.chain(shingles[:-1], words[shift:])
    counts = np.maximum(counts - n_words + 1, np.minimum(counts, 1))
    shingles = arrays.mix64(shingles[arrays.concat_ranges(text_starts, counts)])
    offsets = arrays.sizes_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_new = np.append(shingles != np.roll(shingles, 1), True)
    is_new[offsets] = True
    shingles = shingles[is_new[:-1]].view(np.int64)
    offsets = arrays.sizes_to_offsets(arrays.row_sums(is_new, offsets))
    return shingles, offsets, arrays.row_sums(shingles, offsets)


def _encode_shingle_sets(rule: JaccardRule, texts: pa.Array) -> pa.Array:
    shingles, offsets, set_hashes = _shingle_sets(rule.n_words, texts)
    return pa.StructArray.from_arrays(
        [set_hashes, arrays.list_array(shingles, offsets)], ["node", "tokens"]
    )


def _hash_prefixes(rule: JaccardRule, texts: pa.Array) -> pa.Array:
    """Return each set's hash-ordered prefix and how many of its tokens can be unshared without ruling out a match."""
    shingles, offsets, set_hashes = _shingle_sets(rule.n_words, texts)
    sizes = np.diff(offsets)
    lengths = np.minimum(rule.spare(sizes) + sizes // _SHINGLES_PER_MATCH + 1, sizes)
    # The smallest possible matching set has the shortest prefix, and so guarantees the fewest matches.
    min_matches = (sizes - rule.spare(sizes)) // _SHINGLES_PER_MATCH + 1
    prefixes = arrays.list_array(
        shingles[arrays.concat_ranges(offsets[:-1], lengths)],
        arrays.sizes_to_offsets(lengths),
    )
    field_names = ["node", "n_shingles", "most_own", "prefix"]
    return pa.StructArray.from_arrays(
        [set_hashes, sizes, lengths - min_matches, prefixes], field_names
    )


def _find_candidate_sets(
    doc_prefixes: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Return one ``row_key`` per distinct set whose prefix shares enough tokens with other prefixes."""
    tokens = doc_prefixes.select("node", explode("prefix").alias("token"))
    token_nodes = tokens.groupBy("token").agg(
        F.min("node").alias("node"), F.max("node").alias("other")
    )
    unshared_counts = token_nodes.filter("node = other").groupBy("node").count()
    return (
        distinct_sets.join(unshared_counts, "node", "left")
        .filter("coalesce(count, 0) <= most_own")
        .select("row_key")
    )


def choose_required_matches(
    rule: JaccardRule, size: int, frequencies: np.ndarray
) -> int:
    """Choose how many prefix matches to require for a set, given how many sets contain each of its shared tokens.

    Each additional match means reading one more posting list. In return, at most ``entries / matches``
    sets can reach the threshold, and each of those costs a verification of ``size`` shingles.
    """
    min_prefix_length = rule.spare(size) + 1 - (size - len(frequencies))
    entries = np.cumsum(frequencies[: min_prefix_length + _MAX_MATCHES - 1] - 1)[
        min_prefix_length - 1 :
    ]
    matches = np.arange(1, len(entries) + 1)
    return int(np.argmin(_ENTRY_COST * entries + size * entries / matches)) + 1


def _order_tokens_by_frequency(sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return each candidate set's shared ``tokens``, rarest first, and its required number of prefix ``matches``.

    Tokens unique to one set would sort first. Only their count is kept, in the ``oddness`` column.
    """
    postings = sets.select(
        "node", F.size("tokens").alias("n_shingles"), explode("tokens").alias("token")
    )
    frequencies = store(postings.groupBy("token").count().filter("count > 1"))
    shared = sort_array(collect_list(struct("count", "token"))).alias("shared")
    ordered = (
        postings.join(frequencies, "token").groupBy("node", "n_shingles").agg(shared)
    )

    def compute_required_matches(sizes: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(sizes.to_pylist(), counts.to_numpy(zero_copy_only=False))
        return pa.array(
            [choose_required_matches(rule, *row) for row in rows], pa.int32()
        )

    return ordered.filter(
        f"100L * size(shared) >= {rule.percent}L * n_shingles"
    ).select(
        "node",
        F.size("shared").alias("size"),
        (col("n_shingles") - F.size("shared")).alias("oddness"),
        "n_shingles",
        arrow_udf(compute_required_matches, "int")("n_shingles", "shared.count").alias(
            "matches"
        ),
        col("shared.token").alias("tokens"),
    )


class PrefixMatcher:
    """Joins the sets in one tile: generates candidates from an inverted prefix index, then verifies their overlap."""

    def __init__(
        self,
        rule: JaccardRule,
        sizes: Sequence[int],
        matches: Sequence[int],
        tokens: Sequence[np.ndarray],
    ):
        self.rule = rule
        self.sizes = np.array(sizes, np.int64)
        self.matches = np.array(matches)
        self.lengths = np.array([len(row) for row in tokens])
        self.offsets = arrays.sizes_to_offsets(self.lengths)
        vocabulary, self.tokens = np.unique(np.concatenate(tokens), return_inverse=True)
        self.is_held = np.zeros(len(vocabulary), bool)
        n_unshared = self.sizes - self.lengths
        self.prefix_lengths = np.minimum(
            rule.spare(self.sizes) + self.matches - n_unshared, self.lengths
        )
        prefix_tokens = self.tokens[
            arrays.concat_ranges(self.offsets[:-1], self.prefix_lengths)
        ]
        self.entries = np.repeat(np.arange(len(sizes)), self.prefix_lengths)[
            np.argsort(prefix_tokens)
        ]
        self.list_sizes = np.bincount(prefix_tokens, minlength=len(vocabulary))
        self.list_starts = arrays.sizes_to_offsets(self.list_sizes)

    def partners(
        self, item: int, candidates: np.ndarray, is_unconnected: Callable[[int], bool]
    ) -> np.ndarray:
        item_tokens = self.tokens[self.offsets[item] : self.offsets[item + 1]]
        prefix = item_tokens[: self.prefix_lengths[item]]
        entries = self.entries[
            arrays.concat_ranges(self.list_starts[prefix], self.list_sizes[prefix])
        ]
        n_matches = np.bincount(entries, minlength=len(self.sizes))[candidates]
        min_overlap = self.rule.needed(self.sizes[item], self.sizes[candidates])
        passes_filter = n_matches >= np.minimum(
            self.matches[candidates], self.matches[item]
        ).clip(max=min_overlap)
        passes_filter &= (
            np.minimum(self.lengths[candidates], len(item_tokens)) >= min_overlap
        )
        candidates, lengths = (
            candidates[passes_filter],
            self.lengths[candidates[passes_filter]],
        )

        self.is_held[item_tokens] = True
        is_shared = self.is_held[
            self.tokens[arrays.concat_ranges(self.offsets[candidates], lengths)]
        ]
        self.is_held[item_tokens] = False
        return candidates[
            arrays.row_sums(is_shared, arrays.sizes_to_offsets(lengths))
            >= min_overlap[passes_filter]
        ]


def _cluster_sets(
    texts: DataFrame, candidate_keys: DataFrame, rule: JaccardRule, block_items: int
) -> DataFrame:
    """Return the ``component`` of each distinct set (``node``) that matches another set."""
    shingle_set = map_texts(
        "text",
        lambda: partial(_encode_shingle_sets, rule),
        "struct<node: long, tokens: array<long>>",
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), "row_key", "left_semi"
    )
    sets = store(
        candidate_texts.select(shingle_set.alias("set"))
        .select("set.*")
        .dropDuplicates(["node"])
    )
    items = store(_order_tokens_by_frequency(sets, rule))

    # A matching pair's first shared token falls within an even shorter prefix of the smaller set: its anchor tokens.
    slack_expr = f"n_shingles * {100 - rule.percent}L"
    prefix_expr = f"slice(tokens, 1, int({slack_expr} DIV 100 + 1 - oddness))"
    postings = items.selectExpr(
        "node", "n_shingles", "oddness", f"posexplode({prefix_expr}) AS (place, token)"
    )
    members = build_candidate_buckets(
        postings, expr(f"oddness + place <= {slack_expr} DIV {100 + rule.percent}")
    )
    return cluster_similar_items(
        members, items, partial(PrefixMatcher, rule), block_items
    )


def jaccard_components(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms a single
    shingle; a text with no words has no shingles and matches nothing. Each row is matched on its own text even
    if its id is duplicated or null. Rows with null ids can connect other rows, but never supply the component id.
    """
    texts = docs.select("doc_id", row_key().alias("row_key"), "text")
    prefix_schema = (
        "struct<node: long, n_shingles: long, most_own: long, prefix: array<long>>"
    )
    with scratch(docs.sparkSession) as persist:
        prefixes = map_texts(
            "text", lambda: partial(_hash_prefixes, rule), prefix_schema
        )
        doc_prefixes = store(
            texts.withColumn("set", prefixes).select("doc_id", "row_key", "set.*")
        )
        by_set = doc_prefixes.filter("n_shingles > 0").groupBy("node")
        distinct_sets = store(
            by_set.agg(
                *(F.min(name).alias(name) for name in ("doc_id", "row_key", "most_own"))
            )
        )
        components = _cluster_sets(
            texts,
            store(_find_candidate_sets(doc_prefixes, distinct_sets)),
            rule,
            block_items,
        )

        nodes = distinct_sets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("doc_id").alias("smallest")
        )
        node_labels = skew_join(nodes, component_ids, "component").select(
            "node", "smallest"
        )
        rows = skew_join(
            doc_prefixes.select("doc_id", "n_shingles", "node"),
            node_labels,
            "node",
            "left",
        )
        return persist(
            rows.select(
                "doc_id",
                "n_shingles",
                coalesce("smallest", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest id in each component and preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    duplicates = (
        jaccard_components(docs, rule)
        .filter("doc_id != component_id")
        .select(col("doc_id").alias("copy_id"))
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["copy_id"],
        "left_anti",
    )

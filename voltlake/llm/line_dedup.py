"""Corpus-wide deduplication of exact and near-duplicate lines.

Lines are normalized by lowercasing and removing punctuation. Two normalized lines match if their edit
similarity meets the threshold, regardless of their length or the position of the edits.

Near-duplicates are first clustered with SimHash, which connects large clusters in linear time. The hash has
twelve blocks, and each distinct character 4-gram votes on the bits of only one block, so a small edit leaves
whole blocks unchanged. The exhaustive search in ``edit_join`` then finds all remaining edges between clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from voltlake.llm import arrays
from voltlake.llm.edit_distance import within_edit_distance
from voltlake.llm.edit_join import BLOCK_CHARS, edit_budget, find_missing_edges
from voltlake.llm.frames import (
    broadcast_if_small,
    map_texts,
    row_key,
    unused_column_name,
    store,
)
from voltlake.llm.linking import (
    BLOCK_ITEMS,
    build_candidate_buckets,
    cluster_similar_items,
)
from voltlake.operators.graph import connected_components
from voltlake.operators.joins import skew_join
from voltlake.storage.workspace import scratch

MIN_SIMILARITY = 0.85
N_BLOCKS = 12

_BLOCK_BITS = 40
_GRAM_LENGTH = 4
# A block with fewer votes would match unrelated lines, so it is left empty (encoded as 0).
# Short lines have few or no non-empty blocks and are matched by the exhaustive search.
_MIN_VOTES = 3
_MAX_VOTES_PER_BYTE = 255


def _normalize_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of each normalized line as a ragged array, with one space after every word."""
    code_points, offsets = arrays.code_points(arrays.decode_strings(lines), " ")
    normalized = arrays.normalize_code_points(code_points)
    in_word = normalized != arrays.SPACE
    kept_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    return normalized[kept_indices], np.searchsorted(kept_indices, offsets)


def _majority_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each consecutive group of hashes, counting eight bits at a time."""
    n_chunks = -(-group_sizes // _MAX_VOTES_PER_BYTE)
    chunk_starts = (
        np.repeat(arrays.sizes_to_offsets(group_sizes)[:-1], n_chunks)
        + arrays.concat_ranges(0, n_chunks) * _MAX_VOTES_PER_BYTE
    )
    majority = np.zeros(len(group_sizes), np.uint64)
    for bit in np.arange(8, dtype=np.uint64):
        votes = (
            np.add.reduceat(hashes >> bit & np.uint64(0x0101010101010101), chunk_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        if len(chunk_starts) > len(group_sizes):
            votes = np.diff(
                np.cumsum(votes, axis=0, dtype=np.int32)[np.cumsum(n_chunks) - 1],
                axis=0,
                prepend=0,
            )
        majority |= (votes > (group_sizes // 2)[:, None]).view(np.uint64).ravel() << bit
    return majority


def _simhashes(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of SimHash blocks per normalized line.

    Each block stores its position in its high bits, so blocks at different positions never match.
    """
    block_bits = np.uint64(_BLOCK_BITS)
    n_grams = np.maximum(np.diff(offsets) - _GRAM_LENGTH + 1, 0)
    gram_starts = arrays.concat_ranges(offsets[:-1], n_grams)
    bigrams = arrays.byte_windows(code_points)
    gram_hashes = arrays.mix64(arrays.chain(bigrams[:-2], bigrams[2:])[gram_starts])
    block_index = (gram_hashes >> block_bits) * np.uint64(N_BLOCKS) >> (
        np.uint64(64) - block_bits
    )
    flat_index = (
        np.repeat(
            np.arange(len(n_grams), dtype=np.uint64) * np.uint64(N_BLOCKS), n_grams
        )
        + block_index
    )
    block_mask = np.uint64(2**_BLOCK_BITS - 1)
    keyed_hashes = np.sort(flat_index << block_bits | gram_hashes & block_mask)
    keyed_hashes = np.delete(
        keyed_hashes, np.flatnonzero(keyed_hashes[1:] == keyed_hashes[:-1])
    )

    n_votes = np.bincount(
        (keyed_hashes >> block_bits).view(np.int64), minlength=len(n_grams) * N_BLOCKS
    )
    blocks = np.zeros(len(n_votes), np.int64)
    blocks[n_votes > 0] = (
        _majority_bits(keyed_hashes, n_votes[n_votes > 0]) & block_mask
    )
    tagged_blocks = (
        blocks.reshape(-1, N_BLOCKS) | np.arange(1, N_BLOCKS + 1) << _BLOCK_BITS
    )
    return tagged_blocks * (n_votes >= _MIN_VOTES).reshape(-1, N_BLOCKS)


def _compute_signatures(lines: pa.Array) -> pa.Array:
    code_points, offsets = _normalize_lines(lines)
    has_words = np.diff(offsets) > 0
    line_hashes = np.zeros(len(lines), np.uint64)
    line_hashes[has_words] = arrays.hash_spans(
        code_points, offsets[:-1][has_words], offsets[1:][has_words]
    )
    fields = [
        pa.array(line_hashes.view(np.int64), mask=~has_words),
        arrays.matrix_to_list_array(_simhashes(code_points, offsets)),
    ]
    return pa.StructArray.from_arrays(fields, ["node", "blocks"])


def line_signature(line: Column | str) -> Column:
    """Return a struct with the normalized line's 64-bit hash (``node``) and its SimHash ``blocks``.

    ``node`` is null for a line without words.
    """
    return map_texts(
        line, lambda: _compute_signatures, "struct<node: long, blocks: array<long>>"
    )


def _decode_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    text = arrays.spelled(code_points)
    bounds = offsets.tolist()
    return pa.array(
        [text[start:end].rstrip() for start, end in zip(bounds, bounds[1:])],
        pa.string(),
    )


def _normalized_texts(lines: pa.Array) -> pa.Array:
    return _decode_code_points(*_normalize_lines(lines))


def _normalized_texts_with_simhash(lines: pa.Array) -> pa.Array:
    code_points, offsets = _normalize_lines(lines)
    texts = _decode_code_points(code_points, offsets)
    return pa.StructArray.from_arrays(
        [texts, arrays.matrix_to_list_array(_simhashes(code_points, offsets))],
        ["form", "blocks"],
    )


class EditDistanceMatcher:
    """Matches normalized lines in a tile that share a SimHash block and are within the edit distance limit.

    The limit scales with the length of the longer line.
    """

    def __init__(
        self, min_similarity: float, forms: Sequence[str], blocks: Sequence[np.ndarray]
    ):
        self.min_similarity = min_similarity
        self.forms = forms
        self.blocks = np.array(blocks)

    def partners(
        self, item: int, candidates: np.ndarray, is_disconnected: Callable[[int], bool]
    ) -> Iterator[int]:
        text, blocks = self.forms[item], self.blocks[item]
        n_shared = ((self.blocks[candidates] == blocks) & (blocks != 0)).sum(axis=1)
        ranked_candidates = candidates[
            np.argsort(-n_shared)[: np.count_nonzero(n_shared)]
        ]
        for candidate in filter(is_disconnected, ranked_candidates.tolist()):
            max_edits = int(
                edit_budget(
                    max(len(text), len(self.forms[candidate])), self.min_similarity
                )
            )
            if within_edit_distance(text, self.forms[candidate], max_edits):
                yield candidate


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    return keyed_docs.select(
        "doc_id", "row_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _line_key() -> Column:
    return xxhash64("row_key", "line_no")


def _place() -> Column:
    return struct(isnull("doc_id").alias("is_last"), "doc_id", "line_no", "row_key")


def _count_normalized_lines(occurrences: DataFrame) -> DataFrame:
    """Return the occurrence count (``n_lines``) and first position of each normalized line (``node``)."""
    line_counts = occurrences.groupBy("node").agg(
        count("*").alias("n_lines"), F.min(_place()).alias("first")
    )
    return line_counts.select(
        "node", "n_lines", "first.doc_id", "first.line_no", "first.row_key"
    )


def _cluster_near_duplicates(
    lines: DataFrame,
    occurrences: DataFrame,
    line_counts: DataFrame,
    min_similarity: float,
    block_items: int,
) -> DataFrame:
    """Return the ``component`` of each normalized line (``node``) that matches another sharing a SimHash block."""
    postings = occurrences.select("node", explode("blocks").alias("token")).filter(
        "token != 0"
    )
    members = build_candidate_buckets(postings)
    first_occurrences = line_counts.select(
        "node", _line_key().alias("key"), (-col("n_lines")).alias("oddness")
    )
    candidates = store(first_occurrences.join(members, "node", "left_semi"))
    normalized = map_texts(
        "line",
        lambda: _normalized_texts_with_simhash,
        "struct<form: string, blocks: array<long>>",
    )
    candidate_lines = lines.join(
        broadcast_if_small(candidates), _line_key() == col("key")
    ).select("node", "oddness", "line")
    candidate_lines = candidate_lines.distinct().withColumn("spelled", normalized)
    items = store(
        candidate_lines.select(
            "node", length("spelled.form").alias("size"), "oddness", "spelled.*"
        )
    )
    return cluster_similar_items(
        members, items, partial(EditDistanceMatcher, min_similarity), block_items
    )


def _label_normalized_lines(
    lines: DataFrame, line_counts: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the ``text`` and ``size`` of each normalized line, with its near-duplicate cluster as ``label``."""
    label = coalesce("component", "node").alias("label")
    labels = line_counts.join(components, "node", "left").select(
        _line_key().alias("key"), label
    )
    labelled_lines = (
        lines.select(_line_key().alias("key"), "line")
        .join(labels, "key")
        .dropDuplicates(["key"])
    )
    normalized = labelled_lines.select(
        "label", map_texts("line", lambda: _normalized_texts, "string").alias("text")
    )
    return normalized.withColumn("size", length("text"))


def _cluster_similar_lines(
    lines: DataFrame,
    occurrences: DataFrame,
    line_counts: DataFrame,
    min_similarity: float,
    block_items: int,
    block_chars: int,
) -> DataFrame:
    """Return the ``component`` of each normalized line (``node``) that matches at least one other."""
    with scratch(lines.sparkSession) as store_result:
        components = store_result(
            _cluster_near_duplicates(
                lines, occurrences, line_counts, min_similarity, block_items
            )
        )
    with scratch(lines.sparkSession) as store_result:
        edges = find_missing_edges(
            store(_label_normalized_lines(lines, line_counts, components)),
            min_similarity,
            block_chars,
        )
        return store_result(
            connected_components(edges.union(components.select("component", "node")))
        )


def _get_first_occurrences(line_counts: DataFrame, components: DataFrame) -> DataFrame:
    """Map each normalized line (``node``) with duplicates to the position of its cluster's first line (``kept``)."""
    members = line_counts.join(components, "node", "left").filter(
        "n_lines > 1 OR component IS NOT NULL"
    )
    members = store(members.withColumn("component", coalesce("component", "node")))
    first_positions = members.groupBy("component").agg(F.min(_place()).alias("kept"))
    return skew_join(
        members.select("node", "component"), first_positions, "component"
    ).drop("component")


def find_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    block_items: int = BLOCK_ITEMS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return all but the first line of each duplicate cluster, each paired with the retained line.

    The output columns are ``doc_id``, ``row_key``, ``line_no`` (zero-based), ``kept_doc_id`` and ``kept_line_no``.
    The retained line has the lowest document id (nulls last), then the lowest line number. Lines without
    a letter or digit are never treated as duplicates.
    """
    lines = _explode_lines(docs)
    with scratch(docs.sparkSession) as store_result:
        signatures = lines.withColumn("line", line_signature("line")).select(
            "doc_id", "row_key", "line_no", "line.*"
        )
        occurrences = store(signatures.filter("node IS NOT NULL"))
        line_counts = store(_count_normalized_lines(occurrences))
        components = _cluster_similar_lines(
            lines, occurrences, line_counts, min_similarity, block_items, block_chars
        )
        duplicates = skew_join(
            occurrences.select("node", _place().alias("place")),
            _get_first_occurrences(line_counts, components),
            "node",
        )
        return store_result(
            duplicates.filter("place != kept").selectExpr(
                "place.doc_id",
                "place.row_key",
                "place.line_no",
                "kept.doc_id AS kept_doc_id",
                "kept.line_no AS kept_line_no",
            )
        )


def _remove_duplicate_lines(
    docs: DataFrame, count_col: str, min_similarity: float
) -> DataFrame:
    duplicates = find_duplicate_lines(docs, min_similarity)
    key_col = unused_column_name(docs, "row_key")
    removed_col = unused_column_name(docs, "gone")
    duplicates_by_row = duplicates.groupBy(col("row_key").alias(key_col)).agg(
        sort_array(collect_set("line_no")).alias(removed_col)
    )
    joined = docs.join(
        broadcast_if_small(duplicates_by_row, duplicates.count()),
        row_key() == col(key_col),
        "left",
    )
    # Build one flag per line up to the last duplicate, using the gaps between duplicates to keep the cost linear.
    gap_sql = f"n - coalesce(get({removed_col}, i - 1), -1) - 1"
    drop_mask_sql = f"flatten(transform({removed_col}, (n, i) -> concat(array_repeat(false, {gap_sql}), array(true))))"
    deduped_text = expr(
        f"array_join(zip_with(split(text, '\\n'), {drop_mask_sql}, (line, goes) -> if(goes, NULL, line)), '\\n')"
    )
    text = when(isnull(removed_col), col("text")).otherwise(deduped_text)
    return joined.withColumns(
        {"text": text, count_col: coalesce(array_size(removed_col), lit(0))}
    ).drop(key_col, removed_col)


def dedup_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text`` and count them in ``n_removed``.

    All rows and columns are preserved. Remaining lines keep their content and order, and null text stays null.
    Rows with the same id and text are treated as one document and get the same result. An existing
    ``n_removed`` column is overwritten.
    """
    return _remove_duplicate_lines(docs, "n_removed", min_similarity)


def drop_duplicate_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but return only the input columns and drop rows that become blank."""
    count_col = unused_column_name(docs, "n_removed")
    deduped = _remove_duplicate_lines(docs, count_col, min_similarity)
    return deduped.filter((col(count_col) == 0) | col("text").rlike(r"\S")).drop(
        count_col
    )

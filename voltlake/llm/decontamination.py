"""Detects benchmark contamination in documents, allowing for word insertions, deletions and substitutions.

An item with an edit budget of ``k`` is split into ``k + 1`` pieces, so at least one must match exactly (pigeonhole
principle). Verifying only the windows around exact hits therefore misses no match, and the corpus is not shuffled.
Optionally, a long passage quoted from an item also counts as a match and is looked up by its n-gram hash.
Words are runs of letters, marks and digits, compared case-insensitively.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, xxhash64

from voltlake.llm import arrays
from voltlake.llm.edit_distance import best_match
from voltlake.llm.frames import map_texts, store

ERROR_RATE = 0.2
BLOCK_BYTES = 16 << 20
# Unrelated texts rarely share this many consecutive words.
PASSAGE_WORDS = 13

# An item's edit budget is reduced until its pieces have this many words, since shorter pieces match too often.
_MIN_PIECE_WORDS = 3
# Longer pieces are indexed by a prefix of this many words.
_MAX_KEY_WORDS = 6
_FILTER_BITS = 22
_MATCHES_SCHEMA = "array<struct<item_id: long, n_edits: long, item_words: long, start: long, end: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("item_id", "n_edits", "item_words", "start", "end")
    ]
)


def _hash_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes as a ragged array, plus each word's start and end position within its text."""
    points, offsets = arrays.code_points(arrays.decode_strings(texts))
    normalized = arrays.normalize_code_points(points)
    starts, ends, word_offsets = arrays.find_runs(normalized != arrays.SPACE, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(word_offsets))
    return (
        arrays.hash_spans(normalized, starts, ends),
        word_offsets,
        starts - text_starts,
        ends - text_starts,
    )


def _iter_ngram_keys(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each key size with the hashes of all word n-grams of that size."""
    keys = words
    for size in range(2, _MAX_KEY_WORDS + 1):
        keys = arrays.chain(keys[:-1], words[size - 1 :])
        yield size, keys


def _hash_passages(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every n-gram of ``size`` words that lies within a single text."""
    pos = arrays.concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
    return pos, reduce(arrays.chain, (words[pos + i] for i in range(size)))


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _merged(spans: set[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class PieceIndex:
    """Sorted index of the pieces in a block of benchmark items, with a Bloom-style prefilter to reject most misses."""

    def __init__(
        self,
        item_ids: list[int | None],
        texts: pa.Array,
        error_rate: float,
        passage_words: int | None,
    ):
        self.item_ids = item_ids
        self.passage_words = passage_words
        hashed_chunks = [
            _hash_words(chunk)[:2] for _, chunk in arrays.iter_chunks(texts)
        ] or [_hash_words(texts)[:2]]
        self.words = np.concatenate([words for words, _ in hashed_chunks])
        sizes = np.concatenate([np.diff(offsets) for _, offsets in hashed_chunks])
        self.offsets = arrays.sizes_to_offsets(sizes)
        n_pieces = np.minimum(
            (sizes * error_rate + 1e-9).astype(np.int64) + 1, sizes // _MIN_PIECE_WORDS
        )
        self.budgets = n_pieces - 1

        item_idx = np.repeat(np.arange(len(sizes)), n_pieces)
        piece_idx = arrays.concat_ranges(0, n_pieces)
        piece_start = piece_idx * sizes[item_idx] // n_pieces[item_idx]
        key_size = np.minimum(
            (piece_idx + 1) * sizes[item_idx] // n_pieces[item_idx] - piece_start,
            _MAX_KEY_WORDS,
        )
        keys = np.zeros(len(item_idx), np.uint64)
        for size, ngram_keys in _iter_ngram_keys(self.words):
            keys[key_size == size] = ngram_keys[
                (self.offsets[item_idx] + piece_start)[key_size == size]
            ]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = item_idx[order]
        self.places = piece_start[order]
        self.key_sizes = set(key_size.tolist())
        self.may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_key[_filter_slots(keys)] = True
        if passage_words:
            pos, keys = _hash_passages(self.words, self.offsets, passage_words)
            order = np.argsort(keys)
            self.passage_keys = keys[order]
            self.passage_places = pos[order]
            self.may_be_key[_filter_slots(keys)] = True

    def _hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, implied start word of the item)`` for every exact hit on a piece key."""
        for size, keys in _iter_ngram_keys(words):
            if size in self.key_sizes:
                pos = np.flatnonzero(self.may_be_key[_filter_slots(keys)])
                lo, hi = (
                    np.searchsorted(self.keys, keys[pos], side)
                    for side in ("left", "right")
                )
                pos, piece_idx = np.repeat(pos, hi - lo), arrays.concat_ranges(
                    lo, hi - lo
                )
                text_idx = np.searchsorted(offsets, pos, "right") - 1
                yield from zip(
                    text_idx.tolist(),
                    self.items[piece_idx].tolist(),
                    (pos - self.places[piece_idx]).tolist(),
                )

    def _quotes(self, words: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Return the ``(text index, item index)`` pairs that share ``passage_words`` consecutive words."""
        if not self.passage_words:
            return set()
        pos, keys = _hash_passages(words, offsets, self.passage_words)
        is_candidate = self.may_be_key[_filter_slots(keys)]
        lo, hi = (
            np.searchsorted(self.passage_keys, keys[is_candidate], side)
            for side in ("left", "right")
        )
        text_idx = (
            np.searchsorted(offsets, np.repeat(pos[is_candidate], hi - lo), "right") - 1
        )
        item_idx = (
            np.searchsorted(
                self.offsets,
                self.passage_places[arrays.concat_ranges(lo, hi - lo)],
                "right",
            )
            - 1
        )
        return set(zip(text_idx.tolist(), item_idx.tolist()))

    def matches(self, texts: pa.Array) -> pa.Array:
        words, offsets, starts, ends = _hash_words(texts)
        candidate_starts = defaultdict(set)
        for text_idx, item_idx, item_start in self._hits(words, offsets):
            candidate_starts[text_idx, item_idx].add(item_start)

        matches_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        passage_hits = self._quotes(words, offsets)
        for text_idx, item_idx in sorted(candidate_starts.keys() | passage_hits):
            pattern, max_edits = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist(), self.budgets.item(item_idx)
            text_start, text_end = offsets[text_idx : text_idx + 2].tolist()
            if (text_idx, item_idx) in passage_hits:
                spans, max_edits = {(text_start, text_end)}, len(pattern)
            else:
                spans = {
                    (
                        max(pos - max_edits, text_start),
                        min(pos + len(pattern) + max_edits, text_end),
                    )
                    for pos in candidate_starts[text_idx, item_idx]
                }
            verified_matches = [
                (match[0], start + match[1], start + match[2])
                for start, end in _merged(spans)
                if (match := best_match(pattern, words[start:end].tolist(), max_edits))
            ]
            if verified_matches:
                n_edits, start, end = min(verified_matches)
                matches_by_text[text_idx].append(
                    (
                        self.item_ids[item_idx],
                        n_edits,
                        len(pattern),
                        starts[start],
                        ends[end - 1],
                    )
                )
        return pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE))


def _matches_by_block(
    benchmark: DataFrame, error_rate: float, block_bytes: int, passage_words: int | None
) -> Iterator[Column]:
    """Lazily build a column of matches in ``text`` for each benchmark block of about ``block_bytes``."""
    if not 0 <= error_rate < 1:
        raise ValueError(f"error_rate must be at least 0 and below 1, not {error_rate}")
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    n_blocks = (
        benchmark.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def build_matches_column(block_idx: int) -> Column:
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        index = PieceIndex(
            rows["item_id"].to_pylist(),
            rows["text"].combine_chunks(),
            error_rate,
            passage_words,
        )
        return map_texts("text", lambda: index.matches, _MATCHES_SCHEMA)

    return map(build_matches_column, range(n_blocks))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return one row per matching pair of ``docs`` row and ``benchmark`` item (``item_id``, ``text``).

    A document matches an item if a span of its words is within ``error_rate`` edits per word of the item.
    If ``passage_words`` is set, sharing that many consecutive words is also a match, regardless of edit distance.
    Each row has ``doc_id``, ``item_id``, ``n_edits``, ``item_words``, and the ``start`` and ``end`` code point
    offsets of the closest span (the first on a tie). Items shorter than three words never match, and benchmark
    items are deduplicated. The corpus is scanned once for every ``block_bytes`` of benchmark text.
    """
    match_dfs: list[DataFrame] = []
    for matches in _matches_by_block(benchmark, error_rate, block_bytes, passage_words):
        # Materialize the previous block's result so that at most two indexes are in memory at once.
        match_dfs[-1:] = map(store, match_dfs[-1:])
        match_dfs.append(
            docs.select("doc_id", matches.alias("matches")).select(
                "doc_id", inline("matches")
            )
        )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    for block_idx, matches in enumerate(
        _matches_by_block(benchmark, error_rate, block_bytes, passage_words)
    ):
        docs = (store(docs) if block_idx else docs).filter(F.size(matches) == 0)
    return docs

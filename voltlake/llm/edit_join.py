"""Exact similarity self-join on edit distance, normalized by the length of the longer text.

A text with a budget of ``k`` edits is split into ``m`` segments. Each edit changes at most one segment, so any
similar text contains ``m - k`` of them, in order and near their original positions. Pairs go through a count
filter (64 pairs per machine word) and an order filter; only those that pass both are verified by edit distance.

Texts are written once, partitioned into blocks by length. Each task processes a *tile*: it indexes one block and
probes it with a stream of longer texts. The index prunes most pairs before the count filter. Unrelated texts share
segments by chance, so runtime is still quadratic in the number of texts of similar length; disk usage and
per-task memory are not.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit, pmod, xxhash64

from voltlake.llm import arrays
from voltlake.llm.edit_distance import within_edit_distance
from voltlake.llm.frames import map_batches, store
from voltlake.llm.gram_index import GramIndex, batch_by_length
from voltlake.session import get_parallelism, session_defaults

BLOCK_CHARS = 1 << 23

# Per-row overhead added to each text's length, so that blocks of short texts are also bounded in size.
_ROW_OVERHEAD_CHARS = 64
# Batch size for each side of the count filter, chosen to keep the counters in the CPU cache.
_BATCH_TEXTS = 1024
_N_ZONES = 10
_SLOT_BITS = 15
_ORDERED_PIECES = 4096
# Each tile adds a branch to the query plan, so tiles run in batches of this many per core.
_TILES_PER_CORE = 4
_BLOCKS_PER_TILE = 32
# Texts with more candidates use a separate queue, so that texts with few are not compared against all of them.
_FEW_CANDIDATES = 16
_SHARES_SCHEMA = pa.schema(
    {"size": pa.int32(), "start": pa.float64(), "share": pa.float64()}
)


def edit_budget(length: int | np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance between a text of this length and a similar text that is no longer."""
    return np.int64((1 - min_similarity) * length + 1e-9)


def _piece_length(length: int, budget: int) -> int:
    """Choose a segment length that makes chance matches rare and leaves a quarter of the segments intact.

    The choice affects only performance, not recall.
    """
    return max(1, min(length.bit_length() // 2 + 1, 3 * length // (4 * budget)))


def _hash_ngrams(texts: np.ndarray, size: int, step: int, n_bits: int) -> np.ndarray:
    """Hash the n-gram at every ``step``-th position, returning one row per text padded with ``2 ** n_bits``."""
    lengths = np.fromiter(map(len, texts), np.int64)
    width = max(lengths.max(), size)
    code_points = texts.astype(f"U{width}").view(np.uint32).reshape(-1, width)
    positions = np.arange(0, width - size + 1, step)
    hashes = np.zeros((len(texts), len(positions)), np.uint32)
    for i in range(size):
        hashes += code_points[:, i : width - size + 1 + i : step]
        hashes *= np.uint32(0x9E3779B1)
    slots = (hashes >> np.uint32(32 - n_bits)).astype(np.uint16)
    slots[positions + size > lengths[:, None]] = 1 << n_bits
    return slots


def _build_bitmap_index(ngrams: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to a bitmap of the ``ngrams`` rows that contain it. The padding value's bitmap is empty."""
    n_bytes = -(-len(ngrams) // 64) * 8
    bitmaps = np.zeros(((1 << n_bits) + 1) * n_bytes, np.uint8)
    for bit in range(8):
        rows = ngrams[bit::8].astype(np.intp)
        bitmaps[(rows * n_bytes + np.arange(len(rows))[:, None]).ravel()] |= np.uint8(
            1 << bit
        )
    bitmaps[-n_bytes:] = 0
    return bitmaps.view(np.uint64).reshape(-1, n_bytes // 8)


def _threshold_bits(
    matrices: Iterable[np.ndarray], min_counts: np.ndarray
) -> np.ndarray:
    """Return the bits set in at least ``min_counts`` matrices (one threshold per row), using carry-save addition."""
    bit_planes: list[list[np.ndarray]] = []

    def carry_save_add(bits: np.ndarray, level: int) -> None:
        while level < len(bit_planes) and len(bit_planes[level]) == 2:
            first, second = bit_planes[level]
            parity = first ^ second
            bit_planes[level] = [parity ^ bits]
            bits = first & second | parity & bits
            level = level + 1
        if level == len(bit_planes):
            bit_planes.append([])
        bit_planes[level].append(bits)

    for matrix in matrices:
        carry_save_add(matrix, 0)
    meets_threshold = ~np.zeros_like(bit_planes[0][0])
    for level, summands in enumerate(bit_planes):
        if len(summands) == 2:
            carry_save_add(np.zeros_like(meets_threshold), level)
        (plane,) = bit_planes[level]
        meets_threshold = np.where(
            (min_counts >> level & 1)[:, None],
            plane & meets_threshold,
            plane | meets_threshold,
        )
    return meets_threshold


class _PieceOrderFilter:
    """Computes an upper bound on how many of a text's segments occur in order in another, using bit-parallel LCS."""

    def __init__(self, segments: np.ndarray, size: int, budget: int):
        self.parts = []
        for start in range(0, len(segments), _ORDERED_PIECES):
            chunk = segments[start : start + _ORDERED_PIECES]
            match_masks: dict[int, int] = {}
            for position, segment in enumerate(chunk.tolist()):
                match_masks[segment] = match_masks.get(segment, 0) | 1 << position
            is_segment = np.zeros((1 << _SLOT_BITS) + 1, bool)
            is_segment[chunk] = True
            window = slice(
                max(start * size - budget, 0), (start + len(chunk)) * size + budget
            )
            self.parts.append((match_masks, is_segment, window, (1 << len(chunk)) - 1))

    def most_in(self, ngrams: np.ndarray) -> int:
        total = 0
        for match_masks, is_segment, window, full_mask in self.parts:
            window_ngrams = ngrams[window]
            unmatched = full_mask
            for match_mask in map(
                match_masks.get, window_ngrams[is_segment.take(window_ngrams)].tolist()
            ):
                if matched := unmatched & match_mask:
                    unmatched = (unmatched + matched) | (unmatched ^ matched)
            total += (full_mask & ~unmatched).bit_count()
        return total


class _Tile:
    """Texts sorted by length, with the connected components formed by the matches found so far."""

    def __init__(self, texts: np.ndarray, labels: np.ndarray, min_similarity: float):
        self.texts = texts
        self.lengths = np.fromiter(map(len, texts), np.int64)
        self.budgets = edit_budget(self.lengths, min_similarity)
        self.groups = labels.copy()

    def search(self, longer: np.ndarray, shorter: np.ndarray) -> None:
        """Link each text in ``longer`` to similar preceding texts in ``shorter``, one length band at a time."""
        longer = longer[self.budgets[longer] > 0]
        while len(longer):
            length = self.lengths[longer[0]]
            budget = self.budgets[longer[0]]
            band, longer = np.split(
                longer, [np.searchsorted(self.lengths[longer], length * 1.2, "right")]
            )
            candidates = shorter[
                (self.lengths[shorter] >= length - budget) & (shorter < band[-1])
            ]
            if not self._is_settled(band, candidates):
                self._search_band(
                    band, candidates, _piece_length(int(length), int(budget))
                )

    def _is_settled(self, items: np.ndarray, candidates: np.ndarray) -> bool:
        if not len(candidates) or candidates[0] >= items[-1]:
            return True
        is_too_short = (
            self.lengths[candidates[-1]]
            < self.lengths[items[0]] - self.budgets[items[0]]
        )
        return (
            is_too_short
            or (
                self.groups[np.concatenate([items, candidates])]
                == self.groups[items[0]]
            ).all()
        )

    def _search_band(self, band: np.ndarray, shorter: np.ndarray, size: int) -> None:
        max_length = self.lengths.item(band[-1])
        budget = self.budgets.item(band[-1])
        n_per_zone = -(-(max_length // size) // _N_ZONES)
        n_bits = min((budget + n_per_zone * size).bit_length() + 6, _SLOT_BITS)
        batches = [
            (items, _hash_ngrams(self.texts[items], size, size, n_bits))
            for items in _split_batches(band)
        ]
        for indexed in _split_batches(shorter):
            ngrams = _hash_ngrams(self.texts[indexed], size, 1, n_bits)
            # Each edit shifts a segment by at most one position; the remaining budget must cover the length difference.
            lag = (budget + min(max_length - self.lengths[indexed[0]], budget)) // 2
            lead = (
                budget - max(self.lengths[band[0]] - self.lengths[indexed[-1]], 0)
            ) // 2
            zones = [
                _build_bitmap_index(
                    ngrams[
                        :,
                        max(start - lag, 0) : start
                        + (n_per_zone - 1) * size
                        + lead
                        + 1,
                    ],
                    n_bits,
                )
                for start in range(0, max_length, n_per_zone * size)
            ]
            for items, segments in batches:
                if self._is_settled(items, indexed):
                    continue
                min_matches = np.maximum(
                    self.lengths[items] // size - self.budgets[items], 0
                )
                hits = (
                    zones[i // n_per_zone].take(column, axis=0)
                    for i, column in enumerate(segments.T)
                )
                passed = _threshold_bits(hits, min_matches)
                for row in np.flatnonzero(passed.any(axis=1)):
                    idx = np.unpackbits(
                        passed[row].view(np.uint8),
                        count=len(indexed),
                        bitorder="little",
                    ).nonzero()[0]
                    idx = idx[
                        (indexed[idx] < items[row])
                        & (self.groups[indexed[idx]] != self.groups[items[row]])
                    ]
                    if len(idx):
                        self._link(
                            items[row],
                            segments[row],
                            size,
                            ((indexed[i], ngrams[i]) for i in idx),
                        )
            zones.clear()

    def _link(
        self,
        item: int,
        segments: np.ndarray,
        size: int,
        candidates: Iterable[tuple[int, np.ndarray]],
    ) -> None:
        n_segments = self.lengths.item(item) // size
        budget = self.budgets.item(item)
        groups = self.groups
        order_filter = _PieceOrderFilter(segments[:n_segments], size, budget)
        for candidate, ngrams in candidates:
            should_verify = (
                groups[item] != groups[candidate]
                and order_filter.most_in(ngrams) >= n_segments - budget
            )
            if should_verify and within_edit_distance(
                self.texts[item], self.texts[candidate], budget
            ):
                min_label, max_label = sorted((groups[item], groups[candidate]))
                groups[groups == max_label] = min_label


def _split_batches(items: np.ndarray) -> list[np.ndarray]:
    return np.split(items, range(_BATCH_TEXTS, len(items), _BATCH_TEXTS))


class _CandidateQueue:
    """Buffers texts for comparison with their candidates in a block, and updates the block's ``groups`` in place."""

    def __init__(self, block: pa.Array, groups: np.ndarray, min_similarity: float):
        self.block = block
        self.groups = groups
        self.min_similarity = min_similarity
        self.waiting: list[pa.RecordBatch] = []
        self.is_candidate = np.zeros(len(block), bool)
        self.n_texts = self.n_bytes = 0

    def add(
        self, texts: pa.RecordBatch, rows: np.ndarray, candidates: np.ndarray | slice
    ) -> None:
        if len(rows):
            self.waiting.append(texts.take(np.unique(rows)))
            self.is_candidate[candidates] = True
            self.n_texts += self.waiting[-1].num_rows
            self.n_bytes += self.waiting[-1].nbytes

    def edges(self, min_texts: int = 1) -> Iterator[pa.RecordBatch]:
        """Flush the buffer and yield the resulting edges once it holds ``min_texts`` texts or half a block."""
        if self.n_texts < min_texts and 2 * self.n_bytes < BLOCK_CHARS:
            return
        probes = pa.Table.from_batches(self.waiting)
        candidates = np.flatnonzero(self.is_candidate)
        self.waiting, self.n_texts, self.n_bytes = [], 0, 0
        self.is_candidate[candidates] = False
        texts = np.concatenate(
            [
                self.block.take(candidates).to_numpy(zero_copy_only=False),
                probes["text"].to_numpy(),
            ]
        )
        order = np.argsort(np.fromiter(map(len, texts), np.int64), kind="stable")
        labels = np.concatenate([self.groups[candidates], probes["label"].to_numpy()])[
            order
        ]
        tile = _Tile(texts[order], labels, self.min_similarity)
        is_indexed = order < len(candidates)
        tile.search(np.flatnonzero(~is_indexed), np.flatnonzero(is_indexed))
        self.groups[candidates[order[is_indexed]]] = tile.groups[is_indexed]
        edges = np.unique(
            np.stack([tile.groups, labels])[:, tile.groups != labels], axis=1
        )
        yield pa.record_batch(list(edges), ["src", "dst"])


def _find_tile_edges(
    min_similarity: float,
    n_indexed: int,
    with_itself: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index the ``n_indexed`` rows flagged ``is_indexed`` and probe the index with the remaining rows.

    Probe rows are streamed, except for those that arrive before all indexed rows have been read.
    """
    buffered = []
    while n_indexed:
        buffered.append(next(batches))
        n_indexed -= buffered[-1]["is_indexed"].true_count
    buffered_table = pa.Table.from_batches(buffered)
    is_indexed = buffered_table["is_indexed"].to_numpy()
    block = buffered_table.filter(is_indexed).sort_by("size")
    index = GramIndex(block["text"].combine_chunks(), block["size"].to_numpy())
    groups = block["label"].to_numpy().copy()
    sparse_queue, dense_queue = (
        _CandidateQueue(index.texts, groups, min_similarity) for _ in range(2)
    )
    for batch in chain(
        buffered if with_itself else buffered_table.filter(~is_indexed).to_batches(),
        batches,
    ):
        lengths = batch["size"].to_numpy()
        labels = batch["label"].to_numpy()
        for run in batch_by_length(lengths):
            texts = batch[run]
            length = lengths.item(run.start)
            if budget := int(edit_budget(length, min_similarity)):
                rows, candidates, full_scan_rows = index.candidates(
                    texts["text"], length, budget
                )
                labels_differ = labels[run][rows] != groups[candidates]
                rows = rows[labels_differ]
                candidates = candidates[labels_differ]
                is_sparse = np.bincount(rows)[rows] <= _FEW_CANDIDATES
                sparse_queue.add(texts, rows[is_sparse], candidates[is_sparse])
                dense_queue.add(texts, rows[~is_sparse], candidates[~is_sparse])
                dense_queue.add(texts, full_scan_rows, slice(None))
                yield from sparse_queue.edges(_BATCH_TEXTS // 4)
                yield from dense_queue.edges(_BATCH_TEXTS * 16)
    yield from sparse_queue.edges()
    yield from dense_queue.edges()


def _plan_tiles(
    block_stats: Sequence[tuple[int, int, int]], min_similarity: float
) -> Iterator[tuple[int, int, int]]:
    """Yield each tile as (indexed block, first probe block, last probe block).

    Probe blocks are those that may hold similar texts of equal or greater length.
    ``block_stats`` lists (block, minimum length, maximum length) in block order.
    """
    min_match_lengths = [
        length - edit_budget(length, min_similarity) for _, length, _ in block_stats
    ]
    for i, (block, _, max_length) in enumerate(block_stats):
        end = bisect_right(min_match_lengths, max_length)
        for first in range(i, end, _BLOCKS_PER_TILE):
            yield block, block_stats[first][0], block_stats[
                min(first + _BLOCKS_PER_TILE, end) - 1
            ][0]


def find_missing_edges(
    texts: DataFrame, min_similarity: float, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return ``src``-``dst`` edges that connect the labels of every pair of similar texts.

    ``texts`` is a materialized table with a distinct ``text``, its ``size`` in code points and a ``label`` per row.
    Texts with the same label are already connected and are not compared.
    """
    spark = texts.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    chars_by_size = dict(
        texts.groupBy("size").agg(F.sum(col("size") + _ROW_OVERHEAD_CHARS)).collect()
    )
    block_chars = min(block_chars, sum(chars_by_size.values()) // n_cores + 1)
    shares, n_blocks = [], 0.0
    for size, n_chars in sorted(chars_by_size.items()):
        shares.append({"size": size, "start": n_blocks, "share": n_chars / block_chars})
        n_blocks += n_chars / block_chars
    hash_fraction = pmod(xxhash64("text"), lit(1 << 30)) / (1 << 30)
    # Creating the DataFrame from a list would start a second pool of Python workers on every executor.
    df = texts.join(
        broadcast(spark.createDataFrame(pa.Table.from_pylist(shares, _SHARES_SCHEMA))),
        "size",
    )
    df = df.select(
        "text",
        "size",
        "label",
        floor(col("start") + hash_fraction * col("share")).alias("block"),
    )
    df = df.repartition(
        max(get_parallelism(spark), int(n_blocks)), "block"
    ).sortWithinPartitions("block", "size")
    blocks = store(df, partition_by="block")
    stats = sorted(
        blocks.groupBy("block").agg(F.min("size"), F.max("size"), count("*")).collect()
    )
    tiles = _plan_tiles([row[:3] for row in stats], min_similarity)
    counts = {row[0]: row[3] for row in stats}

    def search_tile(tile: tuple[int, int, int]) -> DataFrame:
        block, first, last = tile
        flagged = blocks.withColumn("is_indexed", col("block") == block)
        filters = (
            f"block = {block}",
            f"block BETWEEN {max(first, block + 1)} AND {last}",
        )
        rows = reduce(
            DataFrame.union,
            (flagged.filter(expr).drop("block").coalesce(1) for expr in filters),
        ).coalesce(1)
        return map_batches(
            rows,
            partial(_find_tile_edges, min_similarity, counts[block], first == block),
            "src long, dst long",
        )

    edges = spark.range(0).selectExpr("id AS src", "id AS dst")
    # By default, Spark runs a union of single partitions as one task.
    with session_defaults(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        while tile_batch := list(islice(tiles, _TILES_PER_CORE * n_cores)):
            edges = edges.union(
                store(reduce(DataFrame.union, map(search_tile, tile_batch)))
            )
    return edges

"""An inverted n-gram index that finds a longer text's edit-distance candidates in a block, with no false negatives.

Given ``k + c`` disjoint segments of a text, ``k`` edits leave at least ``c`` intact, so only the rarest are looked up.
At least ``c`` intact segments have no more edits than segments on either side of them, which bounds how far
they can have shifted (Li, Deng, Wang and Feng, Pass-Join, 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from voltlake.llm import arrays

_N_ZONES = 64
_MIN_SLOT_BITS = 12
_MAX_SLOT_BITS = 17
_MAX_PIECE_LENGTH = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Number of characters or index entries per chunk, chosen to fit in the CPU cache.
_STEP = 1 << 17
# Reading one index entry costs about as much as running the count filter on this many characters for one pair.
_CHARS_PER_HIT = 256
# Requiring more intact segments reads more entries but yields fewer false positives. Recall is unaffected.
_MIN_INTACT_PIECES = 4
_CHARS_PER_INTACT_PIECE = 128
# Maximum number of positions tried per segment. Recall is unaffected.
_MAX_SHIFTS = 48


def batch_by_length(lengths: np.ndarray) -> Iterator[slice]:
    """Yield bounded-size slices of consecutive texts with equal length."""
    for start, end in pairwise(
        np.flatnonzero(np.diff(lengths, prepend=-1, append=-1)).tolist()
    ):
        batch_size = _STEP // (lengths.item(start) + 1) + 1
        yield from (
            slice(offset, min(offset + batch_size, end))
            for offset in range(start, end, batch_size)
        )


def _hash_ngrams(texts: pa.Array, size: int, step: int, n_bits: int) -> np.ndarray:
    """Hash the n-gram at every ``step``-th position of equal-length texts, using the last byte of each character."""
    data = arrays.utf8_bytes(texts)[0]
    ngrams = arrays.byte_windows(data[np.roll(data, -1) & 0xC0 != 0x80])[:-1].reshape(
        len(texts), -1
    )
    hashes = ngrams[:, : max(ngrams.shape[1] - size + 1, 0) : step] * np.uint64(
        (_HASH_MULTIPLIER << 64 - 8 * size) % 2**64
    )
    hashes >>= np.uint64(64 - n_bits)
    return hashes.view(np.int64)


def _min_cost_positions(
    costs: np.ndarray, size: int, weights: np.ndarray
) -> np.ndarray:
    """Return the positions of disjoint segments, one per weight, that minimize each text's total weighted cost.

    ``costs`` has a row per position and a column per text; the result has a row per text.
    A segment's *shift* is the number of unused characters before it.
    """
    (n_positions, n_texts), n_segments = costs.shape, len(weights)
    n_shifts = n_positions - (n_segments - 1) * size
    step = -(-n_shifts // _MAX_SHIFTS)
    totals = [np.int64(0)]
    for i, weight in enumerate(weights.tolist()):
        totals.append(
            np.minimum.accumulate(
                costs[i * size : i * size + n_shifts : step] * weight + totals[-1]
            )
        )
    shifts = [np.full(n_texts, -1)]
    columns = np.arange(n_texts)
    for total in totals[:0:-1]:
        shifts.append((total > total[shifts[-1], columns]).sum(axis=0, dtype=np.uint8))
    return (
        np.array(shifts[:0:-1]).T.astype(np.int64, order="C") * step
        + np.arange(n_segments) * size
    )


class _Postings:
    """Posting lists for n-grams of one size, sorted by n-gram hash and by the zone in which the n-gram starts."""

    def __init__(self, texts: pa.Array, lengths: np.ndarray, size: int):
        n_grams = int(np.maximum(lengths - size + 1, 0).sum())
        self.size = size
        self.zone_width = int(lengths.max()) // _N_ZONES + 1
        self.n_bits = min(
            max((n_grams // 32).bit_length(), _MIN_SLOT_BITS), _MAX_SLOT_BITS
        )
        entries = np.empty(n_grams, np.int64)
        n_written = 0
        for run in batch_by_length(lengths):
            slots = _hash_ngrams(texts[run], size, 1, self.n_bits)
            keys = slots * _N_ZONES + np.arange(slots.shape[1]) // self.zone_width
            entries[n_written : n_written + keys.size] = (
                keys << 32 | np.arange(run.start, run.stop)[:, None]
            ).ravel()
            n_written += keys.size
        entries.sort()
        self.holders = np.empty(n_grams, np.min_scalar_type(len(texts)))
        n_free = n_grams
        self.offsets = np.zeros((_N_ZONES << self.n_bits) + 1, np.int32)
        # Consume the entries from the end, so that their memory is released as fast as the postings grow.
        for start in reversed(range(0, n_grams, _STEP)):
            chunk = entries[start:][np.diff(entries[start:], prepend=-1) != 0]
            entries.resize(start, refcheck=False)
            np.add.at(self.offsets[1:], chunk >> 32, np.int32(1))
            self.holders[n_free - len(chunk) : n_free] = chunk & 0xFFFFFFFF
            n_free -= len(chunk)
        self.offsets[0] = n_free
        np.cumsum(self.offsets, dtype=np.int32, out=self.offsets)
        self.frequencies = np.diff(self.offsets[::_N_ZONES]).astype(np.int64)

    def of_rarest(
        self, texts: pa.Array, lag: np.ndarray, lead: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and sizes in ``holders`` of the posting lists for each text's rarest segments.

        The n-th segment may have shifted up to ``lag[n]`` positions left or ``lead[n]`` positions right.
        """
        # Optimizing the positions takes one iteration per segment, which pays off only when amortized over many texts.
        if len(texts) >= len(lag):
            slots = _hash_ngrams(texts, self.size, 1, self.n_bits)
            window_widths = np.maximum(lag + lead, 0) + self.zone_width
            positions = rarest = _min_cost_positions(
                self.frequencies.take(slots.T), self.size, window_widths
            )
        else:
            slots = _hash_ngrams(texts, self.size, self.size, self.n_bits)
            rarest = np.sort(
                np.argpartition(self.frequencies.take(slots), len(lag) - 1)[
                    :, : len(lag)
                ]
            )
            positions = rarest * self.size
        base_keys = np.take_along_axis(slots, rarest, 1) * _N_ZONES
        starts = self.offsets.take(
            base_keys + ((positions - lag) // self.zone_width).clip(0, _N_ZONES)
        )
        ends = self.offsets.take(
            base_keys + ((positions + lead) // self.zone_width + 1).clip(0, _N_ZONES)
        )
        return starts, np.maximum(ends - starts, 0)

    def frequent_holders(
        self, starts: np.ndarray, sizes: np.ndarray, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each probe row with the text ids that occur at least ``min_count`` times in its posting lists."""
        n_hits = sizes.sum(axis=1)
        pairs = [np.zeros(0, np.int64)]
        # Sort each row separately, since NumPy's stable sort takes linear time for keys of up to two bytes.
        sort_kind = "stable" if self.holders.itemsize <= 2 else None
        bounds = np.flatnonzero(
            np.diff(np.cumsum(n_hits) // (_STEP // 4), prepend=-1, append=-1)
        ).tolist()
        for start, end in pairwise(bounds):
            text_ids = self.holders.take(
                arrays.concat_ranges(
                    starts[start:end].ravel(), sizes[start:end].ravel()
                ),
                mode="clip",
            )
            row_ends = np.cumsum(n_hits[start:end])
            for row_start, row_end in pairwise([0, *row_ends.tolist()]):
                text_ids[row_start:row_end].sort(kind=sort_kind)
            shifted_ids = text_ids[min_count - 1 :]
            idx = np.flatnonzero(shifted_ids == text_ids[: len(shifted_ids)])
            rows = np.searchsorted(row_ends, idx, "right")
            pairs.append(
                (rows + start << 32 | text_ids[idx])[idx + min_count <= row_ends[rows]]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


class GramIndex:
    """An n-gram index over texts sorted by length. It is fastest when queries are also sorted by length."""

    def __init__(self, texts: pa.Array, lengths: np.ndarray):
        self.texts, self.lengths = texts, lengths
        self._postings: _Postings | None = None

    def _postings_of(self, length: int, n_segments: int) -> _Postings:
        """Return postings sized for about ``n_segments`` segments.

        Rounding makes the ideal n-gram size oscillate, so cached postings are reused if their size is close enough.
        """
        min_size, size = (
            min(length // count, _MAX_PIECE_LENGTH)
            for count in (n_segments + 1, n_segments - 1)
        )
        if self._postings is None or not min_size <= self._postings.size <= size:
            # Release the old postings first, so that both are never in memory at once.
            self._postings = None
            self._postings = _Postings(self.texts, self.lengths, size)
        return self._postings

    def candidates(
        self, texts: pa.Array, length: int, budget: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair equal-length probe texts with indexed texts that are no longer and may be within ``budget`` edits.

        Returns the probe rows and indexed rows of the pairs, and the probe rows that need a full scan. The latter have
        segments too common for the index to help; they get no pairs and must be compared with the whole block.
        """
        n_segments = budget + _MIN_INTACT_PIECES + length // _CHARS_PER_INTACT_PIECE
        empty = np.zeros(0, np.int64)
        if n_segments > length:
            return empty, empty, np.arange(len(texts))
        postings = self._postings_of(length, n_segments)
        n_segments = min(n_segments, length // postings.size)
        min_length_diff = max(length - self.lengths.item(-1), 0)
        max_length_diff = min(length - self.lengths.item(0), budget)
        n_preceding = np.arange(n_segments)
        lag = np.minimum(n_preceding, n_preceding[::-1] + max_length_diff).clip(
            max=(budget + max_length_diff) // 2
        )
        lead = np.minimum(n_preceding, n_preceding[::-1] - min_length_diff).clip(
            max=(budget - min_length_diff) // 2
        )
        starts, sizes = postings.of_rarest(texts, lag, lead)
        full_scan_rows = np.flatnonzero(
            sizes.sum(axis=1) > len(self.texts) * length // _CHARS_PER_HIT + length
        )
        sizes[full_scan_rows] = 0

        rows, candidates = postings.frequent_holders(starts, sizes, n_segments - budget)
        in_length_range = (self.lengths[candidates] <= length) & (
            self.lengths[candidates] >= length - budget
        )
        return rows[in_length_range], candidates[in_length_range], full_scan_rows

"""Compute and compare locality-sensitive digests based on TLSH (Oliver, Cheng and Chen, 2013).

A digest is 134 hex digits: one byte for the length, two bytes for the quartile ratios, and two bits for
each of 256 buckets, encoding the quartile of that bucket's byte-triplet count.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    least,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from voltlake.llm import arrays
from voltlake.llm.frames import map_texts

N_BUCKETS = 256
# The distance at which digests are considered completely dissimilar. Two random bodies score about 416.
MAX_DISTANCE = 512

_WINDOW_BYTES = 5
_LENGTH_BASE = 1.25
_RATIO_STEPS = 16
_HEADER_BYTES = 3
# Distance added per unit of difference in each header byte, beyond the first unit.
_HEADER_WEIGHTS = (8, 4, 4)
# Each triplet mask selects the window's first byte and two of the other four.
_TRIPLETS = np.array(
    [
        0xFF | 0xFF << 8 * a | 0xFF << 8 * b
        for a, b in combinations(range(1, _WINDOW_BYTES), 2)
    ],
    "u8",
)


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    row_ids = arrays.row_indices(offsets)
    remaining_bytes = offsets[1:][row_ids] - np.arange(len(data))
    windows = arrays.byte_windows(data)[:-1] & arrays.LOW_BYTE_MASKS.take(
        remaining_bytes, mode="clip"
    )
    bucket_offsets = row_ids * N_BUCKETS
    counts = np.zeros((len(offsets) - 1) * N_BUCKETS, np.int64)
    for triplet, multiplier in zip(_TRIPLETS, arrays.mix64(_TRIPLETS) | np.uint64(1)):
        bucket = ((windows & triplet) * multiplier >> np.uint64(56)).view(np.int64)
        counts += np.bincount(bucket_offsets + bucket, minlength=len(counts))
    return counts.reshape(-1, N_BUCKETS)


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.utf8_bytes(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    codes = sum((counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T)
    log_length = np.log1p(np.diff(offsets)) / np.log(_LENGTH_BASE)
    ratios = _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = sum(codes[:, i::4] << 2 * i for i in range(4))
    return pa.array(
        [
            row.tobytes().hex()
            for row in np.column_stack([log_length, ratios, body]).astype(np.uint8)
        ]
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of each full text, treating null as empty.

    Windows are padded at the end of the text, so even the shortest text has a digest.
    """
    return map_texts(text, lambda: _compute_digests, "string")


def _read_digest_int(digest: Column, byte_offset: Column | int, n_bytes: int) -> Column:
    return conv(substring(digest, 2 * byte_offset + 1, 2 * n_bytes), 16, 10).cast(
        "long"
    )


def _body_distance(left: Column, right: Column) -> Column:
    """Sum the quartile differences across 16 buckets, scoring the maximum difference of 3 as 6."""

    def to_threshold_masks(codes: Column) -> tuple[Column, Column, Column]:
        low = codes.bitwiseAND(0x55555555)
        high = shiftright(codes, 1).bitwiseAND(0x55555555)
        return high.bitwiseOR(low), high, high.bitwiseAND(low)

    diff1, diff2, diff3 = (
        a.bitwiseXOR(b)
        for a, b in zip(to_threshold_masks(left), to_threshold_masks(right))
    )
    return (
        bit_count(diff1)
        + bit_count(diff2)
        + bit_count(diff3)
        + 3 * bit_count(diff1.bitwiseAND(diff3))
    )


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to ``MAX_DISTANCE``, or null if either is null."""
    offsets = sequence(
        lit(_HEADER_BYTES), lit(_HEADER_BYTES + N_BUCKETS // 4 - 1), lit(4)
    )

    def parse_body(digest: Column) -> Column:
        return transform(offsets, lambda offset: _read_digest_int(digest, offset, 4))

    total = aggregate(
        zip_with(parse_body(left), parse_body(right), _body_distance),
        lit(0),
        lambda a, b: a + b,
    )
    for offset, weight in enumerate(_HEADER_WEIGHTS):
        diff = F.abs(
            _read_digest_int(left, offset, 1) - _read_digest_int(right, offset, 1)
        )
        total += when(diff <= 1, diff).otherwise(weight * (diff - 1))
    return when(left.isNotNull() & right.isNotNull(), least(total, lit(MAX_DISTANCE)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a similarity of 1 for identical digests, decreasing linearly to 0 at ``MAX_DISTANCE``."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE

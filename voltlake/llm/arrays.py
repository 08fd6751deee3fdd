"""Batches of texts as flat NumPy arrays, for work inside tasks.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# What a row counts for beside its text, so that a chunk of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 16
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Unicode has no letters or digits from here on.
_LETTER_CODE_POINT_LIMIT = 0x33480


def _build_normalization_table() -> np.ndarray:
    points = np.arange(_LETTER_CODE_POINT_LIMIT + 1, dtype=np.uint32)
    kinds = np.array([unicodedata.category(chr(point)) for point in range(len(points))])
    table = np.where(
        np.isin(kinds.astype("U1"), ("L", "M", "N")), points, SPACE
    ).astype(np.uint32)
    for point in np.flatnonzero(np.isin(kinds, ("Lu", "Lt"))):
        table[point] = ord(chr(point).lower()[0])
    return table


_NORMALIZATION_TABLE = _build_normalization_table()


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Cut a batch into runs of rows with about ``chunk_bytes`` of text. No text is split, and nulls become empty."""
    texts = texts.fill_null("")
    starts = utf8_bytes(texts)[1][:-1] + _ROW_OVERHEAD_BYTES * np.arange(len(texts))
    firsts = np.flatnonzero(np.diff(starts // chunk_bytes, prepend=-1)).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(texts)]):
        yield slice(first, end), texts[first:end]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values as a ragged array, without copying them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Python strings, with U+FFFD for bytes that are not UTF-8."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def code_points(
    texts: Sequence[str], ending: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts, each followed by ``ending``, as a ragged array."""
    points = np.frombuffer(ending.join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets([len(text) + len(ending) for text in texts])


def spelled(points: np.ndarray) -> str:
    return points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")


def normalize_code_points(points: np.ndarray) -> np.ndarray:
    """Lower-case letters, marks and digits, and turn every other code point into a space."""
    return _NORMALIZATION_TABLE.take(points, mode="clip")


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each of the sizes, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(
    inside: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values within each row, and the offsets of each row's runs."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    return (
        starts,
        np.flatnonzero(inside & ~joined[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | (
        ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(32)
    )


def byte_windows(values: np.ndarray) -> np.ndarray:
    """The eight bytes from each value on, and from the end, as little-endian integers padded with zeros."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(values) + 1, "<u8", padded, strides=(values.itemsize,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine hashes so that their order counts."""
    return earlier * _GOLDEN_GAMMA + later


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span, taken eight bytes at a time."""
    per_limb = 8 // values.itemsize
    n_limbs = (ends - starts + per_limb - 1) // per_limb
    place = concat_ranges(0, n_limbs)
    at = np.repeat(starts, n_limbs) + per_limb * place
    limbs = byte_windows(values)[at] & LOW_BYTE_MASKS.take(
        (np.repeat(ends, n_limbs) - at) * values.itemsize, mode="clip"
    )
    sums = np.add.reduceat(
        mix64(chain(place.view(np.uint64), limbs)), sizes_to_offsets(n_limbs)[:-1]
    )
    return mix64(chain((ends - starts).view(np.uint64), sums))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array of integers or truth values; 0 for an empty row."""
    totals = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, totals.dtype), totals])[offsets])


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each row of a ragged array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

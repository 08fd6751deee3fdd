"""Exact token counts for a SentencePiece BPE model, using vectorized merges over pre-tokens.

Texts are split between characters that are never adjacent in any piece, since no merge can cross that boundary.
The distinct pre-tokens of a chunk form one ragged array. Each pass merges the lowest-ranked pair of every
pre-token at once. Pre-tokens with no mergeable pair have their symbol count recorded and are dropped from the array.
"""

from __future__ import annotations

import heapq
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from voltlake.llm import arrays
from voltlake.llm.frames import TextFunction, map_texts

# Each merge takes one pass. Pre-tokens longer than this use a heap, which applies the same merges in the same order.
_MAX_PASSES = 256
_NO_RANK = 1 << 30
_CHUNK_BYTES = 1 << 21


class MergeTable:
    """A lookup table of mergeable symbol pairs and their ranks, built from a model's vocabulary."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        ids = range(model.get_piece_size())
        if not any(map(model.is_byte, ids)) or any(map(model.is_unused, ids)):
            raise ValueError(
                "only BPE models with byte fallback and without unused pieces are supported"
            )
        normal_ids = [
            i
            for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        multi_char_pieces = [piece for piece in scores if len(piece) > 1]
        alphabet = sorted(set("".join(multi_char_pieces)))
        # Symbol 0 is reserved for characters that are not part of any merge.
        symbols = {
            piece: i for i, piece in enumerate([*alphabet, *multi_char_pieces], 1)
        }
        self.n_symbols = len(symbols) + 1

        vocab_code_points = [ord(piece) for piece in scores if len(piece) == 1]
        self.is_piece = np.zeros(max(*vocab_code_points, ord(alphabet[-1])) + 2, bool)
        self.is_piece[vocab_code_points] = True
        self.symbol_of = np.zeros(len(self.is_piece), np.int32)
        self.symbol_of[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)

        self.adjacent = np.zeros((len(alphabet) + 1,) * 2, bool)
        merges = []
        for piece in multi_char_pieces:
            for split in range(1, len(piece)):
                self.adjacent[symbols[piece[split - 1]], symbols[piece[split]]] = True
                if piece[:split] in symbols and piece[split:] in symbols:
                    pair_key = (
                        symbols[piece[:split]] * self.n_symbols + symbols[piece[split:]]
                    )
                    merges.append(
                        (pair_key, score_to_rank[scores[piece]], symbols[piece])
                    )
        # Append a sentinel entry, since a failed lookup returns index -1.
        pairs, self.ranks, self.results = np.array(
            [*merges, (-1, _NO_RANK, 0)]
        ).T.copy()
        self.pairs = pd.Index(pairs)

    def merge_in_step(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the symbol count of each non-empty sequence after merging. On rank ties the leftmost pair merges first."""
        merged_sizes = np.zeros(len(sizes), np.int64)
        active_indices = np.arange(len(sizes))
        symbols = symbols.astype(np.int64)
        while len(active_indices):
            offsets = arrays.sizes_to_offsets(sizes)
            pair_indices = self.pairs.get_indexer(
                symbols * self.n_symbols + np.roll(symbols, -1)
            )
            pair_indices[offsets[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self.ranks[pair_indices] << 32 | np.arange(len(pair_indices)),
                offsets[:-1],
            )
            can_merge = best_merges >> 32 != _NO_RANK
            merged_sizes[active_indices] = sizes
            positions = best_merges[can_merge] & 0xFFFFFFFF
            symbols[positions] = self.results[pair_indices[positions]]
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[positions + 1] = False
            active_indices = active_indices[can_merge]
            symbols = symbols[keep_mask]
            sizes = sizes[can_merge] - 1
        return merged_sizes

    def merge_alone(self, symbols: list[int]) -> int:
        """Return the symbol count of one long sequence after merging, in O(n log n). Symbol 0 marks removed positions."""
        size = len(symbols)
        symbols = [0, *symbols, 0]
        prev_pos = list(range(-1, size + 1))
        next_pos = list(range(1, size + 3))
        heap: list[tuple[int, int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            left, right = symbols[pos], symbols[next_pos[pos]]
            if (pair_key := left * self.n_symbols + right) in self.pairs:
                pair_index = self.pairs.get_loc(pair_key)
                heapq.heappush(
                    heap,
                    (
                        self.ranks.item(pair_index),
                        pos,
                        left,
                        right,
                        self.results.item(pair_index),
                    ),
                )

        for pos in range(1, size):
            push_candidate(pos)
        while heap:
            _, pos, left, right, merged_symbol = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = merged_symbol, 0
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                size -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return size

    def count(self, normalized_texts: list[str]) -> np.ndarray:
        code_points, offsets = arrays.code_points(normalized_texts)
        symbols = self.symbol_of.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent.take(
            symbols[:-1] * len(self.adjacent) + symbols[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = arrays.binary_array(symbols, boundaries).dictionary_encode()

        data, byte_offsets = arrays.utf8_bytes(pre_tokens.dictionary)
        dictionary_symbols = data.view(symbols.dtype)
        starts = byte_offsets // symbols.itemsize
        sizes = np.diff(starts)
        is_short = sizes <= _MAX_PASSES
        merged_sizes = np.zeros(len(sizes), np.int64)
        merged_sizes[is_short] = self.merge_in_step(
            dictionary_symbols[np.repeat(is_short, sizes)], sizes[is_short]
        )
        for i in np.flatnonzero(~is_short):
            merged_sizes[i] = self.merge_alone(
                dictionary_symbols[starts[i] : starts[i + 1]].tolist()
            )
        n_symbols = arrays.row_sums(
            merged_sizes[pre_tokens.indices.to_numpy()],
            np.searchsorted(boundaries, offsets),
        )

        # Byte fallback: an out-of-vocabulary character becomes one token per UTF-8 byte.
        oov_positions = np.flatnonzero(~self.is_piece.take(code_points, mode="clip"))
        extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_positions], "right"
        )
        return n_symbols + arrays.row_sums(
            extra_bytes, np.searchsorted(oov_positions, offsets)
        )


def _make_token_counter(table: MergeTable, model_bytes: bytes) -> TextFunction:
    normalize = sentencepiece.SentencePieceProcessor(model_proto=model_bytes).normalize
    return lambda texts: pa.array(
        table.count([normalize(text) for text in arrays.decode_strings(texts)])
    )


def token_count(text: Column | str, model_path: str) -> Column:
    """Count the tokens in each full text, excluding BOS and EOS tokens. Null or empty text counts as 0.

    Special token strings such as ``<s>`` are treated as plain text. The model file is read on the driver.
    """
    model_bytes = Path(model_path).read_bytes()
    table = MergeTable(sentencepiece.SentencePieceProcessor(model_proto=model_bytes))
    return map_texts(
        text, partial(_make_token_counter, table, model_bytes), "long", _CHUNK_BYTES
    )

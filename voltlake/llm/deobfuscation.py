"""Restores words obfuscated by look-alike characters, spacing or repetition, such as ``1d10t`` or ``s c u u m``.

Text is modeled as the output of a noisy channel. Each character has a few candidate decodings with a cost, and the
Viterbi algorithm finds the sequence with the lowest combined cost under the channel and a character 4-gram model
of the corpus. Costs are negative log-probabilities in units of 1/16 nat.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from voltlake.llm import arrays
from voltlake.llm.arrays import SPACE
from voltlake.llm.frames import map_batches, map_texts

# Leetspeak substitutions, then Cyrillic and Greek homoglyphs, keyed by the letter they represent.
LOOKALIKES = {
    "a": "4@аα",
    "b": "8",
    "c": "(¢с",
    "e": "3€е",
    "g": "69",
    "i": "1!|іι",
    "l": "1|",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7+",
    "u": "υ",
    "x": "х",
    "y": "у",
    "z": "2",
}

_COST_PER_NAT = 16
_LOOKALIKE_COST = 2 * _COST_PER_NAT
_SEPARATOR_COST = 2 * _COST_PER_NAT
_REPEAT_COST = 2 * _COST_PER_NAT
# Two adjacent characters are ambiguous if their literal decodings together cost more than this.
_SURPRISAL_THRESHOLD = 12 * _COST_PER_NAT

# The model's alphabet is the word boundary (0), the letters a to z, and five buckets for all other letters.
_BITS = 5
_N_SYMBOLS = 1 << _BITS
_NGRAM_ORDER = 4
_CONTEXT_BITS = _BITS * (_NGRAM_ORDER - 1)
_END_OF_TEXT = ord("\n")
_DROPPED = 0


def _build_channel_tables() -> tuple[np.ndarray, np.ndarray]:
    """Map each 16-bit code point to its candidate decodings (literal plus up to two letters) and its model symbol."""
    points = np.arange(0x10000, dtype=np.uint32)
    candidates = np.zeros((len(points), 3), np.uint16)
    candidates[:, 0] = np.where(
        np.char.isnumeric(points.view("U1")) & (points < 0x3400),
        SPACE,
        arrays.normalize_code_points(points),
    )
    for point in [*range(0x80, 0x2500), *range(0xFF00, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(point))[0].lower()
        if "a" <= base <= "z":
            candidates[point, 1] = ord(base)
    for letter, lookalikes in LOOKALIKES.items():
        for point in map(ord, {*lookalikes, *lookalikes.upper()}):
            candidates[point, 2 if candidates[point, 1] else 1] = ord(letter)
    symbols = np.where(
        (points >= ord("a")) & (points <= ord("z")),
        points - ord("a") + 1,
        27 + points % 5,
    )
    symbols[[_DROPPED, SPACE]] = 0
    return candidates, symbols.astype(np.int32)


_READINGS, _SYMBOLS = _build_channel_tables()


def _encode_observations(texts: Sequence[str]) -> np.ndarray:
    """Concatenate newline-terminated texts as code points, collapsing each run of unambiguous separators to one."""
    points = np.minimum(
        arrays.code_points([text.replace("\n", " ") for text in texts], "\n")[0], 0xFFFF
    )
    in_word = ((_READINGS[:, 0] != SPACE) | (_READINGS[:, 1] > 0)).take(points)
    return points[in_word | np.roll(in_word, 1) | (points == _END_OF_TEXT)].astype(
        np.intp
    )


def _pack_ngrams(literal: np.ndarray) -> np.ndarray:
    """Bit-pack each symbol with up to three preceding symbols from the same word."""
    symbols = _SYMBOLS.take(literal)
    has_context = np.roll(symbols, 1) > 0
    ngrams = symbols
    for _ in range(_NGRAM_ORDER - 1):
        ngrams = (np.roll(ngrams, 1) << _BITS) * has_context | symbols
    return ngrams


def _find_ambiguous_spans(
    points: np.ndarray, literal: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive start and end of each lattice. Positions outside these spans are decoded literally."""
    is_letter = literal != SPACE
    is_lookalike = (_READINGS[:, 1] > 0).take(points)
    is_separator = ~(is_letter | is_lookalike)
    is_inner_separator = (
        is_separator & (points != _END_OF_TEXT) & ~np.roll(is_separator, -1)
    )
    cost = costs.take(_pack_ngrams(literal))
    is_repeat = is_letter & (literal == np.roll(literal, 1))
    is_ambiguous = (cost + np.roll(cost, -1) > _SURPRISAL_THRESHOLD) & (
        is_repeat | is_lookalike | is_inner_separator
    )
    is_ambiguous |= is_lookalike & ~is_letter
    is_ambiguous |= is_repeat & np.roll(is_repeat, 1)
    is_ambiguous |= (
        is_inner_separator & np.roll(is_separator, 2) & np.roll(~is_letter, -2)
    )

    starts, ends, _ = arrays.find_runs(~is_separator | is_ambiguous, np.array([0]))
    span_idx = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_ambiguous), "right") - 1
    )
    return starts[span_idx], ends[span_idx]


def _viterbi(points: np.ndarray, literal: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost decoding of each position. All lattices advance in lockstep, one character per step."""
    starts, ends = _find_ambiguous_spans(points, literal, costs)
    lattice = np.arange(len(starts))
    context = np.zeros_like(lattice)
    path_cost = np.zeros_like(lattice)
    active = lattice
    backpointers = []
    while len(active):
        pos = starts[lattice[active]] + len(backpointers)
        is_last = pos == ends[lattice[active]]
        is_separator = literal[pos] == SPACE
        candidates = np.column_stack(
            [_READINGS[points[pos]], np.full(len(pos), _DROPPED, np.uint16)]
        )
        is_valid = candidates != _DROPPED
        is_valid[:, -1] = (is_separator | (literal[pos] == literal[pos - 1])) & ~is_last
        path, candidate_idx = np.nonzero(is_valid)
        parent = active[path]
        candidate = candidates[path, candidate_idx]

        is_dropped = candidate == _DROPPED
        symbol = _SYMBOLS[candidate]
        ngram = context[parent] << _BITS | symbol
        drop_cost = np.where(
            is_separator,
            _SEPARATOR_COST,
            _REPEAT_COST * (literal[pos] != literal[pos - 2]),
        )[path]
        path_cost = path_cost[parent] + np.where(
            is_dropped, drop_cost, costs[ngram] + _LOOKALIKE_COST * (candidate_idx > 0)
        )
        context = (
            np.where(
                is_dropped, context[parent], ngram % (1 << _CONTEXT_BITS) * (symbol > 0)
            )
            * ~is_last[path]
        )

        state = lattice[parent] << _CONTEXT_BITS | context
        order = np.argsort(state * (path_cost.max() + 1) + path_cost, kind="stable")
        best = order[np.diff(state[order], prepend=-1) != 0]
        lattice = lattice[parent[best]]
        context = context[best]
        path_cost = path_cost[best]
        finished = is_last[path[best]]
        backpointers.append(
            (parent[best], pos[path[best]], candidate[best], np.flatnonzero(finished))
        )
        active = np.flatnonzero(~finished)

    decoded = literal.copy()
    for parent, pos, candidate, finished in reversed(backpointers):
        active = np.concatenate([active, finished])
        decoded[pos[active]] = candidate[active]
        active = parent[active]
    return decoded


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated character 4-gram model that stores the cost of each symbol given the previous three."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Fit with Witten-Bell smoothing: contexts with more distinct successors give the lower order more weight."""
        probs = np.full((1, _N_SYMBOLS), 1 / _N_SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            ngram_counts = (
                counts.reshape(-1, _N_SYMBOLS**order)
                .sum(axis=0)
                .reshape(-1, _N_SYMBOLS)
            )
            n_distinct = np.maximum(
                np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
            )
            backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
            probs = (ngram_counts + n_distinct * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + n_distinct
            )
        costs = np.rint(-_COST_PER_NAT * np.log(probs.ravel())).astype(np.int16)
        # Consecutive word boundaries count as one, so the extra ones have zero cost.
        costs[0] = 0
        return cls(costs)

    def restore(self, texts: pa.Array) -> pa.Array:
        points = _encode_observations(arrays.decode_strings(texts))
        decoded = _viterbi(points, _READINGS[:, 0].take(points), self.costs)
        decoded[points == _END_OF_TEXT] = _END_OF_TEXT
        decoded = decoded[decoded != _DROPPED]
        single_spaced = decoded[(decoded != SPACE) | (np.roll(decoded, 1) != SPACE)]
        return pa.array(
            [text.strip() for text in arrays.spelled(single_spaced).split("\n")[:-1]],
            pa.string(),
        )

    def restored(self, text: Column | str) -> Column:
        """Deobfuscate each full text into lowercase words separated by single spaces. Nulls become empty strings."""
        return map_texts(text, lambda: self.restore, "string")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in batches:
        for _, texts in arrays.iter_chunks(batch["text"]):
            np.add.at(
                counts,
                _pack_ngrams(
                    _READINGS[:, 0].take(
                        _encode_observations(arrays.decode_strings(texts))
                    )
                ),
                1,
            )
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model. At most 2^20 counts are collected to the driver, regardless of corpus size."""
    totals = (
        map_batches(docs.select("text"), _count_ngrams, "gram long, n long")
        .groupBy("gram")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return CharacterModel.from_counts(counts)

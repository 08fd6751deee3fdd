"""Toxicity scoring for deobfuscated text, based on how far its toxic stem counts exceed those expected in clean text.

Stems are learned from labels by selecting those that best explain the toxic texts under a noisy-OR model. If a stem
is also a prefix of benign words, its expected count grows with text length. If it never occurs in clean texts, the
expected count is constant, so length does not dilute an insult. A stem is the first four to eight bytes of a word
including its trailing space, so it can match either a whole short word or all inflections of a longer one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from voltlake.llm import arrays
from voltlake.llm.calibration import Calibration
from voltlake.llm.deobfuscation import CharacterModel, fit_character_model
from voltlake.llm.frames import deduplicate_labels, map_batches, map_texts, store
from voltlake.operators.ranking import hash_sample
from voltlake.storage.workspace import scratch

_STEM_BYTES = range(4, 9)
# Cap on the per-document count of a stem during training.
_MAX_TERM_FREQUENCY = 3
# The hazard of a document with no known stems. A hazard h corresponds to a probability of 1 - exp(-h).
_BASE_HAZARD = 0.01
_HAZARDS = np.array([0.125, 0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0])
_N_SELECTION_ROUNDS = 3
# Minimum expected count of any stem in a clean text, regardless of length.
_MIN_EXPECTED_COUNT = 0.01
# Smoothing term added to the word count when estimating a stem's rate, so a single occurrence has little effect.
_PRIOR_WORDS = 5000
# The deviance, in nats, that gives a raw score of 1 - 1/e. One unambiguous insult then scores nearly as high as two.
_DEVIANCE_SCALE = 2


def _count_stem_occurrences(
    restored: pa.Array, known: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, stem and occurrence count, restricted to ``known`` stems if given."""
    data, offsets = arrays.utf8_bytes(restored)
    starts, ends, word_offsets = arrays.find_runs(data != arrays.SPACE, offsets)
    n_bytes, text_indices = ends - starts, arrays.row_indices(word_offsets)
    word_masks = arrays.LOW_BYTE_MASKS.take(n_bytes, mode="clip")
    prefixes = (
        arrays.byte_windows(data)[starts] & word_masks
        | np.frombuffer(b" " * 8, np.uint64) & ~word_masks
    )
    length_masks = [n_bytes + 1 >= size for size in _STEM_BYTES]
    stems = np.concatenate(
        [
            prefixes[mask] & arrays.LOW_BYTE_MASKS[size]
            for size, mask in zip(_STEM_BYTES, length_masks)
        ]
    )
    stems, text_indices = stems.view(np.int64), np.concatenate(
        [text_indices[mask] for mask in length_masks]
    )
    codes, stems = (
        pd.factorize(stems)
        if known is None
        else (known.get_indexer(stems), known.to_numpy())
    )
    pairs, counts = np.unique(
        (text_indices << 32 | codes)[codes >= 0], return_counts=True
    )
    return pairs >> 32, stems[pairs & 0xFFFFFFFF], counts


def _count_words(restored: pa.Array) -> np.ndarray:
    return pc.count_substring(restored, " ").to_numpy().astype(np.int64) + 1


def _compute_raw_scores(clean_rates: pd.Series, restored: pa.Array) -> pa.Array:
    """Sum the Poisson deviance of the stems that occur more often than expected in each text, and map it to [0, 1]."""
    text_indices, stems, counts = _count_stem_occurrences(restored, clean_rates.index)
    expected = (
        _MIN_EXPECTED_COUNT
        + _count_words(restored)[text_indices] * clean_rates.loc[stems].to_numpy()
    )
    counts = np.maximum(counts, expected)
    deviance = np.bincount(
        text_indices,
        counts * np.log(counts / expected) - counts + expected,
        len(restored),
    )
    return pa.array(-np.expm1(-deviance / _DEVIANCE_SCALE))


def _stem_to_bytes(stem: int) -> bytes:
    return np.int64(stem).tobytes().rstrip(b"\0")


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation model and each stem's per-word rate in clean text, keyed by the stem's bytes as an integer."""

    characters: CharacterModel
    clean_rates: pd.Series
    calibration: Calibration

    def lexicon(self) -> dict[str, float]:
        """Map each decoded stem to its per-word rate in the clean texts that contain it."""
        return {
            _stem_to_bytes(stem).decode(errors="replace"): rate
            for stem, rate in self.clean_rates.items()
        }

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(
                _compute_raw_scores(
                    self.clean_rates, self.characters.restore(texts)
                ).to_numpy()
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is toxic. Null or empty text gets the lowest score."""
        return map_texts(text, lambda: self._scores, "double")


def _count_stems_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in arrays.iter_chunks(
            batch["restored"], 8 * arrays.CHUNK_BYTES
        ):
            text_indices, stems, counts = _count_stem_occurrences(texts)
            is_toxic = batch["label"][rows].to_numpy()[text_indices]
            codes, stems = pd.factorize(stems)
            clean_counts = np.minimum(counts, _MAX_TERM_FREQUENCY) * (1 - is_toxic)
            totals = [
                np.bincount(codes, weights).astype(np.int64)
                for weights in (is_toxic, clean_counts)
            ]
            yield pa.record_batch(
                [stems, *totals], ["stem", "toxic_texts", "clean_uses"]
            )


def _min_hashes(restored: pa.Array) -> np.ndarray:
    """Compute the MinHash of each text's word trigrams. Near duplicates are likely to share this value."""
    data, offsets = arrays.utf8_bytes(restored)
    starts, ends, word_offsets = arrays.find_runs(data != arrays.SPACE, offsets)
    text_indices = arrays.row_indices(word_offsets)
    last_word_indices = np.minimum(
        np.arange(len(starts)) + 2, word_offsets[1:][text_indices] - 1
    )
    min_hashes = np.full(len(restored), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        text_indices,
        arrays.hash_spans(data, starts, ends[last_word_indices]).view(np.int64),
    )
    return min_hashes


def _count_toxic_occurrences(
    known: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in arrays.iter_chunks(batch["restored"]):
            text_indices, stems, counts = _count_stem_occurrences(texts, known)
            counts = np.minimum(counts, _MAX_TERM_FREQUENCY)
            yield pa.record_batch(
                {
                    "example": _min_hashes(texts)[text_indices],
                    "stem": stems,
                    "uses": counts,
                }
            )


def _count_clean_occurrences(
    known: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in arrays.iter_chunks(batch["restored"]):
            text_indices, stems, counts = _count_stem_occurrences(texts, known)
            counts = np.minimum(counts, _MAX_TERM_FREQUENCY)
            yield pa.record_batch(
                {
                    "stem": stems,
                    "uses": counts,
                    "n_words": _count_words(texts)[text_indices],
                }
            )


def _estimate_clean_rates(examples: DataFrame, stems: pd.Index) -> pd.Series:
    """Estimate each stem's per-word rate from only the clean texts containing it, so other languages don't dilute it."""
    clean_df = examples.where("label = 0").select("restored")
    counts = map_batches(
        clean_df,
        partial(_count_clean_occurrences, stems),
        "stem long, uses long, n_words long",
    )
    rates = counts.groupBy("stem").agg(
        (F.sum("uses") / (F.sum("n_words") + _PRIOR_WORDS)).alias("rate")
    )
    return (
        rates.toArrow()
        .to_pandas()
        .set_index("stem")["rate"]
        .reindex(stems, fill_value=0.0)
    )


def _find_candidate_stems(examples: DataFrame, max_stems: int) -> pd.Series:
    """Return the clean-text counts of the stems with the highest estimated individual gain."""
    counts = map_batches(
        examples, _count_stems_by_label, "stem long, toxic_texts long, clean_uses long"
    )
    totals = counts.groupBy("stem").agg(
        F.sum("toxic_texts").alias("toxic"), F.sum("clean_uses").alias("clean")
    )
    estimated_gain = expr(f"toxic * ln(toxic / (toxic + clean + 1) / {_BASE_HAZARD})")
    candidates = (
        totals.where("toxic > 1 AND 2 * toxic > clean")
        .orderBy(estimated_gain.desc(), "stem")
        .limit(max_stems)
    )
    return candidates.toArrow().to_pandas().set_index("stem")["clean"]


def _select_stems(
    toxic_counts: pd.DataFrame,
    clean_counts: pd.Series,
    base_hazard: float,
    min_gain: float,
) -> list[int]:
    """Greedily select stems by log-likelihood gain until none gains at least ``min_gain``.

    Texts explained by previously selected stems contribute no gain, which excludes benign words in toxic texts.
    Gains never increase, so a stem is re-evaluated lazily, only when it reaches the top of the heap.
    """
    example_indices, example_ids = pd.factorize(toxic_counts["example"])
    hazards = np.full(len(example_ids), base_hazard)
    counts = toxic_counts["uses"].to_numpy()
    stem_to_rows = toxic_counts.groupby("stem").indices
    heap = [(-np.inf, stem) for stem in sorted(stem_to_rows)]
    selected = []
    while heap:
        stem = heapq.heappop(heap)[1]
        rows = stem_to_rows[stem]
        old_hazards = hazards[example_indices[rows]]
        new_hazards = old_hazards + _HAZARDS[:, None] * counts[rows]
        gains = np.log(np.expm1(-new_hazards) / np.expm1(-old_hazards)).sum(
            axis=1
        ) - _HAZARDS * (clean_counts[stem] + 1)
        # Break ties in favour of the longest stem, which is least likely to cause false positives.
        gains += 0.01 * len(_stem_to_bytes(stem))
        best_index = gains.argmax()
        if gains[best_index] < min_gain:
            continue
        if heap and -gains[best_index] > heap[0][0]:
            heapq.heappush(heap, (-gains[best_index], stem))
        else:
            selected.append(stem)
            hazards[example_indices[rows]] = new_hazards[best_index]
    return selected


def _build_lexicon(
    toxic_counts: pd.DataFrame, clean_counts: pd.Series, n_examples: int
) -> pd.Index:
    """Select stems over several rounds, excluding words already found, to catch insults that only co-occur with others.

    After the first round, a stem must improve on a baseline set by the overall fraction of toxic texts.
    """
    # Scale the threshold with the sample size, since more examples yield more stems that fit by chance.
    chance_gain = np.log1p(n_examples)
    selected: list[int] = []
    toxic_fraction = max(
        toxic_counts["example"].nunique() / max(n_examples, 1), _BASE_HAZARD
    )
    for base_hazard, min_gain in [(_BASE_HAZARD, 1.5 * chance_gain)] + [
        (toxic_fraction, chance_gain)
    ] * (_N_SELECTION_ROUNDS - 1):
        selected_bytes = tuple(map(_stem_to_bytes, selected))
        prefixes = {stem[:size] for stem in selected_bytes for size in _STEM_BYTES}
        candidate_bytes = clean_counts.index.map(_stem_to_bytes)
        is_new = np.array(
            [
                not (stem in prefixes or stem.startswith(selected_bytes))
                for stem in candidate_bytes
            ],
            bool,
        )
        selected += _select_stems(
            toxic_counts[toxic_counts["stem"].isin(clean_counts.index[is_new])],
            clean_counts,
            base_hazard,
            min_gain,
        )
    return pd.Index(selected, np.int64)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_stems: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the lexicon on those with a match in ``labels`` (``doc_id``, ``label``).

    The lexicon is learned from a hash sample of at most ``max_examples`` labelled ids and the top ``max_stems``
    candidate stems. Duplicate toxic texts count once. The lexicon is empty if there are no toxic examples.
    """
    char_model = fit_character_model(docs)
    sampled_labels = hash_sample(deduplicate_labels(labels), ["doc_id"], max_examples)
    with scratch(docs.sparkSession):
        labelled_df = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = store(
            labelled_df.select(char_model.restored("text").alias("restored"), "label")
        )
        clean_counts = _find_candidate_stems(examples, max_stems)
        toxic_df = examples.where("label = 1").select("restored")
        toxic_counts = map_batches(
            toxic_df,
            partial(_count_toxic_occurrences, clean_counts.index),
            "example long, stem long, uses long",
        )
        toxic_counts = (
            toxic_counts.groupBy("example", "stem")
            .agg(F.max("uses").alias("uses"))
            .toArrow()
            .to_pandas()
        )
        rates = _estimate_clean_rates(
            examples,
            _build_lexicon(
                toxic_counts.sort_values(["example", "stem"]),
                clean_counts,
                examples.count(),
            ),
        )
        raw_score = map_texts(
            "restored", lambda: partial(_compute_raw_scores, rates), "double"
        )
        return ToxicityModel(
            char_model,
            rates,
            Calibration.fit(examples.select(raw_score.alias("raw"), "label")),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.where(model.score("text") < threshold)

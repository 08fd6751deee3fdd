"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, so training only
requires fixed-size normal equations. These are aggregated across partitions from all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from voltlake.llm import arrays
from voltlake.llm.calibration import Calibration
from voltlake.llm.frames import deduplicate_labels, map_texts, store
from voltlake.storage.workspace import scratch

_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:?",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
)
_SHORT_WORD_BYTES = 3


def _count_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    hash_bits = np.uint64(44)
    keys = np.sort(
        text_indices.view(np.uint64) << hash_bits
        | hashes >> (np.uint64(64) - hash_bits)
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).view(np.int64), minlength=n_texts
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.utf8_bytes(texts)
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.int64)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(members)] = class_id
    class_counts = np.bincount(
        arrays.row_indices(offsets) * n_classes + byte_to_class[data],
        minlength=n_texts * n_classes,
    )

    starts, ends, word_offsets = arrays.find_runs(~arrays.is_ascii_space(data), offsets)
    hashes = arrays.hash_spans(arrays.ascii_lower(data), starts, ends)
    text_indices = arrays.row_indices(word_offsets)
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = arrays.chain(arrays.chain(hashes[:-2], hashes[1:-1]), hashes[2:])
    word_counts = [
        arrays.row_sums(ends - starts <= _SHORT_WORD_BYTES, word_offsets),
        np.bincount(
            text_indices[1:][
                (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
            ],
            minlength=n_texts,
        ),
        _count_duplicate_hashes(hashes, text_indices, n_texts),
        _count_duplicate_hashes(
            trigram_hashes[in_same_text], text_indices[2:][in_same_text], n_texts
        ),
    ]
    n_bytes = np.diff(offsets)[:, None]
    n_words = np.diff(word_offsets)[:, None]
    # Most documents have small ratios, so a square root transform spreads them out.
    columns = [
        np.log1p(n_words),
        np.log1p(n_bytes / np.maximum(n_words, 1)),
        np.sqrt(
            class_counts.reshape(n_texts, n_classes)[:, 1:] / np.maximum(n_bytes, 1)
        ),
        np.sqrt(np.column_stack(word_counts) / np.maximum(n_words, 1)),
    ]
    return arrays.matrix_to_list_array(np.hstack(columns).astype(np.float32))


def document_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` array over each full text. All values are 0 for null or empty text."""
    return map_texts(text, lambda: _compute_statistics, "array<float>")


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardized statistics, plus an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), n_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        samples = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            (samples - self.centre) @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(samples))])


@dataclass(frozen=True)
class QualityModel:
    """A ridge regression model on Fourier features, with score calibration."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a document with these statistics is labelled 1."""

        def calibrated_score(values: pa.Array) -> pa.Array:
            return pa.array(self.calibration(self.features(values) @ self.weights))

        return arrow_udf(calibrated_score, "double")(statistics)


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y``. Each partition emits partial sums, which are shuffled and summed by matrix cell."""
    size = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            design_matrix = features(batch["statistics"])
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy()]
            )
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

    sums = np.zeros((size, size + 1))
    cell_totals = (
        examples.mapInArrow(compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return sums[:, :-1] + np.triu(sums[:, :-1], 1).T, sums[:, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> Calibration:
    """Calibrate on the closed-form leave-one-out scores of ridge regression, so no holdout set is needed."""

    def leave_one_out_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inverse, design_matrix)
        return pa.array(
            np.clip(
                (design_matrix @ weights - leverage * labels.to_numpy())
                / (1 - leverage),
                -1,
                2,
            )
        )

    raw_score = arrow_udf(leave_one_out_score, "double")("statistics", "label")
    return Calibration.fit(examples.select(raw_score.alias("raw"), "label"))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit on the rows of ``doc_stats`` (``doc_id``, ``statistics``) with a match in ``labels`` (``doc_id``, ``label``).

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Duplicate rows each count
    as an example. With no valid labels every score is 0.5; with a single class, every score is that class's label.
    """
    n_statistics = len(STATISTICS)
    with scratch(doc_stats.sparkSession):
        labelled_df = doc_stats.select("doc_id", "statistics").join(
            deduplicate_labels(labels), "doc_id"
        )
        examples = store(labelled_df.select("statistics", "label"))
        stat_cols = [col("statistics")[i] for i in range(n_statistics)]
        moments = examples.agg(
            *map(avg, stat_cols), *map(stddev_pop, stat_cols)
        ).first()
        mean, stddev = np.nan_to_num(np.array(moments, float)).reshape(2, n_statistics)
        features = FourierFeatures.draw(
            mean, bandwidth * np.maximum(stddev, 0.05), n_features, seed
        )
        if moments[0] is None:
            return QualityModel(
                features,
                np.zeros(n_features + 1),
                Calibration(np.zeros(1), np.full(1, 0.5)),
            )
        gram, rhs = _normal_equations(examples, features)
        # Use eigendecomposition: threaded LU in some OpenBLAS builds deadlocks in a process that has forked the JVM.
        gram_inverse = np.linalg.pinv(
            gram + penalty * np.eye(len(gram)), hermitian=True
        )
        weights = gram_inverse @ rhs
        return QualityModel(
            features, weights, _calibrate(examples, features, gram_inverse, weights)
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` and return the ``doc_id`` and calibrated ``score`` of every row. Texts are scanned once."""
    doc_stats = store(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )
    return doc_stats.select(
        "doc_id",
        fit_quality_model(doc_stats, labels).score("statistics").alias("score"),
    )

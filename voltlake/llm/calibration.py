"""Isotonic calibration: fits a monotonic mapping from raw scores to probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

_BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class Calibration:
    """Piecewise-linear mapping from scores (``knots``) to probabilities (``chances``), clamped at both ends."""

    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def from_bins(cls, bins: Sequence[tuple[float, int, int]]) -> Calibration:
        """Run pool-adjacent-violators on ``(mean score, positives, count)`` bins. Return the identity if empty."""
        if not bins:
            return cls(np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        knots, positives, counts = np.array(sorted(bins), float).T
        pools: list[np.ndarray] = []
        for pool in np.column_stack([positives, counts, np.ones(len(knots))]):
            while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
                pool = pool + pools.pop()
            pools.append(pool)
        positives, counts, n_bins = np.transpose(pools)
        return cls(knots, np.repeat(positives / counts, n_bins.astype(int)))

    @classmethod
    def fit(cls, scored_df: DataFrame) -> Calibration:
        """Fit on ``label`` and a bounded ``raw`` score. Only per-bin aggregates are collected to the driver."""
        by_bin = scored_df.groupBy(floor(col("raw") * _BINS_PER_UNIT))
        return cls.from_bins(
            [
                row[1:]
                for row in by_bin.agg(avg("raw"), F.sum("label"), count("*")).collect()
            ]
        )

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.interp(raw_scores, self.knots, self.chances)

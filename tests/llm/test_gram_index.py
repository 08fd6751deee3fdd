import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import random_text
from voltlake.llm import gram_index
from voltlake.llm.edit_distance import edit_distances
from voltlake.llm.gram_index import GramIndex


def build_index(texts):
    return GramIndex(pa.array(texts), np.array(list(map(len, texts))))


def apply_random_edits(rng, text, n_edits):
    """Apply synthetic typos, spread out or clustered, that shift the text's n-grams as far as possible."""
    chars = list(text)
    step = rng.choice([1, 5, len(text) // n_edits])
    step = min(step, len(text) // n_edits)
    start = rng.choice([0, len(text) - step * n_edits])
    n_insertions = rng.choice([0, n_edits // 2])
    n_deletions = rng.choice(
        [
            n_insertions,
            rng.randint(n_insertions, n_edits - n_insertions),
            n_edits - n_insertions,
        ]
    )
    edit_templates = [
        ["{}#"] * n_insertions,
        [""] * n_deletions,
        ["#"] * (n_edits - n_insertions - n_deletions),
    ]
    for i, template in enumerate(sum(rng.sample(edit_templates, 3), [])):
        chars[start + i * step] = template.format(chars[start + i * step])
    return "".join(chars)


@pytest.mark.parametrize("share", [0.02, 0.15, 0.3])
def test_no_false_negatives_within_max_edits(share):
    rng, n_index_hits = random.Random(1), 0
    for length in [*range(7, 130), 300, 700] * 8:
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéж漢😀", k=length))
        max_edits = max(int(share * length), 1)
        edited = apply_random_edits(rng, text, max_edits)
        assert edit_distances(text, edited, anchored=True)[-1] <= max_edits
        rows, _, fallback_rows = build_index([edited]).candidates(
            pa.array([text]), length, max_edits
        )
        assert len(rows) + len(fallback_rows) == 1
        n_index_hits += len(rows)
    assert n_index_hits > 950


def test_false_positive_rate_is_low_for_unrelated_texts():
    rng = random.Random(2)
    indexed_texts, query_texts = (
        [random_text(rng, 50)[:200] for _ in range(2000)] for _ in range(2)
    )
    rows, _, fallback_rows = build_index(indexed_texts).candidates(
        pa.array(query_texts), 200, 30
    )
    assert len(rows) + len(fallback_rows) * len(indexed_texts) < 0.01 * len(
        indexed_texts
    ) * len(query_texts)


@pytest.mark.parametrize("share", [0.02, 0.15, 0.3])
def test_no_false_negatives_in_batched_queries(share):
    rng = random.Random(3)
    for length in [*range(20, 130, 3), 300]:
        texts = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéж漢😀", k=length))
            for _ in range(120)
        ]
        max_edits = max(int(share * length), 1)
        pairs = sorted(
            enumerate(apply_random_edits(rng, text, max_edits) for text in texts),
            key=lambda pair: len(pair[1]),
        )
        rows, indexed_rows, fallback_rows = build_index(
            [edited for _, edited in pairs]
        ).candidates(pa.array(texts), length, max_edits)
        expected = {
            (row, indexed_row)
            for indexed_row, (row, _) in enumerate(pairs)
            if row not in fallback_rows
        }
        assert len(expected) > 100 and expected <= set(
            zip(rows.tolist(), indexed_rows.tolist())
        )


def test_selects_min_cost_non_overlapping_positions():
    costs = np.random.default_rng(4).integers(0, 9, (14, 50))
    weights = np.array([1, 3, 2])
    disjoint = [
        positions
        for positions in combinations(range(14), 3)
        if min(np.diff(positions)) >= 4
    ]
    for text_costs, positions in zip(
        costs.T, gram_index._min_cost_positions(costs, 4, weights), strict=True
    ):
        assert tuple(positions) in disjoint
        assert (
            text_costs[positions] @ weights
            == (text_costs[np.array(disjoint)] @ weights).min()
        )


def test_index_is_reused_as_query_length_grows(monkeypatch):
    rng = random.Random(5)
    build_calls = []
    original_postings = gram_index._Postings
    monkeypatch.setattr(
        gram_index,
        "_Postings",
        lambda *args: build_calls.append(args) or original_postings(*args),
    )
    index = build_index([random_text(rng, 90)[:340] for _ in range(20)])
    for length in range(340, 400):
        index.candidates(
            pa.array([random_text(rng, 90)[:length]]), length, 15 * length // 100
        )
    assert len(build_calls) == 1

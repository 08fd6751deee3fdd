import random

import pytest

from tests.llm.corpora import edit_distance_last_row, random_text
from voltlake.llm import edit_distance
from voltlake.llm.edit_distance import edit_distances, within_edit_distance


@pytest.mark.parametrize("letters", ["ab", "abcdé漢"])
def test_distances_and_threshold_checks_match_dp_reference(letters):
    rng = random.Random(1)
    for _ in range(300):
        left, right = (
            "".join(rng.choices(letters, k=rng.randint(min_length, 70)))
            for min_length in (1, 0)
        )
        for anchored in (False, True):
            row = edit_distance_last_row(left, right, anchored)
            assert edit_distances(left, right, anchored) == row
        assert within_edit_distance(left, right, row[-1]) and not within_edit_distance(
            left, right, row[-1] - 1
        )


def test_comparison_exits_early_when_max_edits_is_exceeded(monkeypatch):
    rng = random.Random(2)
    computed_columns = []
    original_columns = edit_distance._columns

    def spy_columns(*texts, anchored):
        return (
            computed_columns.append(column) or column
            for column in original_columns(*texts, anchored)
        )

    monkeypatch.setattr(edit_distance, "_columns", spy_columns)
    assert not within_edit_distance(
        random_text(rng, 300)[:1000], random_text(rng, 300)[:1000], 150
    )
    assert 0 < len(computed_columns) < 300

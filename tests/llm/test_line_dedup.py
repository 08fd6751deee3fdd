import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    edit_distance_last_row,
    long_text,
    random_text,
    brute_force_components,
)
from tests.support import collect_dict, collect_tuples
from voltlake.llm.edit_distance import edit_distances
from voltlake.llm.line_dedup import (
    MIN_SIMILARITY,
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
)


def with_typos(rng, line, n):
    chars = list(line)
    for position in rng.sample(range(len(chars)), n):
        chars[position] = rng.choice(["", "q", "zz"])
    return "".join(chars)


@pytest.mark.parametrize("block_items", [512, 3])
def test_duplicate_groups_match_brute_force(spark, block_items):
    rng = random.Random(2)
    originals = [random_text(rng, rng.randint(3, 9)) for _ in range(12)]
    lines = [
        with_typos(rng, line, rng.randint(0, 5))
        for line in rng.choices(originals, [20] + [1] * 11, k=160)
    ]
    normalized = [" ".join(re.findall(r"\w+", line)) for line in lines]

    def has_edge(a, b):
        max_edits = round(
            (1 - MIN_SIMILARITY) * max(len(normalized[a]), len(normalized[b])), 6
        )
        return (
            edit_distance_last_row(normalized[a], normalized[b], anchored=True)[-1]
            <= max_edits
        )

    components = brute_force_components(range(len(lines)), has_edge)
    docs = make_corpus(
        spark, ((n, "\n".join(lines[4 * n : 4 * n + 4])) for n in range(40))
    )
    actual = collect_tuples(
        find_duplicate_lines(docs, block_items=block_items),
        "doc_id",
        "line_no",
        "kept_doc_id",
        "kept_line_no",
    )
    assert actual == [
        (*divmod(n, 4), *divmod(canonical_id, 4))
        for n, canonical_id in components.items()
        if n != canonical_id
    ]


def test_removes_all_edited_copies_and_keeps_original_lines(spark):
    rng = random.Random(3)
    originals = [random_text(rng, rng.randint(12, 80)) for _ in range(300)]
    typos = [with_typos(rng, line, 1) for line in originals[:150]]
    reworded = [line.replace(line.split()[5], "other", 1) for line in originals[150:]]
    removed_counts = collect_dict(
        dedup_lines(make_corpus(spark, enumerate(originals + typos + reworded))),
        "doc_id",
        "n_removed",
    )
    assert not any(removed_counts[n] for n in range(300))
    assert sum(removed_counts[n] for n in range(300, 450)) == 150
    assert sum(removed_counts[n] for n in range(450, 600)) == 150


@pytest.mark.parametrize("block_chars", [1 << 23, 1 << 15])
def test_long_lines_are_duplicates_only_at_or_above_min_similarity(spark, block_chars):
    rng = random.Random(5)
    lines, expected = [], []
    for n_words, edit_rate, edit_type in product(
        [8, 30, 120, 500], [0.03, 0.08, 0.12, 0.15, 0.19], range(4)
    ):
        original = random_text(rng, n_words)
        chars = list(original)
        n_edits = int(edit_rate * len(original))
        inner_positions = [
            position
            for position in range(1, len(original))
            if " " not in original[position - 1 : position + 1]
        ]
        # Spread the synthetic typos evenly to break as many n-grams as possible.
        for i in range(n_edits):
            position = inner_positions[i * len(inner_positions) // n_edits]
            insertion = f"{chars[position]}q"
            chars[position] = [
                "q",
                "",
                insertion,
                insertion if 2 * i < n_edits else "",
            ][edit_type]
        lines += [original, "".join(chars)]
        if (
            edit_distances(*lines[-2:], anchored=True)[-1]
            <= 15 * max(map(len, lines[-2:])) // 100
        ):
            expected.append((len(lines) - 1, len(lines) - 2))
    assert 64 <= len(expected) < 80
    duplicates = find_duplicate_lines(
        make_corpus(spark, enumerate(lines)), block_chars=block_chars
    )
    assert collect_tuples(duplicates, "doc_id", "kept_doc_id") == expected


def test_short_line_groups_match_brute_force(spark):
    rng = random.Random(6)
    originals = [
        "".join(rng.choices("abcdeé漢", k=length))
        for length in range(5, 31)
        for _ in range(3)
    ]
    # The typos are synthetic test data.
    lines = originals + [
        with_typos(rng, line, n) for line in originals for n in {1, len(line) // 7}
    ]

    def has_edge(a, b):
        return (
            edit_distances(lines[a], lines[b], anchored=True)[-1]
            <= 15 * max(len(lines[a]), len(lines[b])) // 100
        )

    components = brute_force_components(range(len(lines)), has_edge)
    actual = collect_tuples(
        find_duplicate_lines(make_corpus(spark, enumerate(lines))),
        "doc_id",
        "kept_doc_id",
    )
    assert actual == [
        (n, canonical_id) for n, canonical_id in components.items() if n != canonical_id
    ]


def test_handles_edge_cases_normalization_blank_lines_and_long_lines(spark):
    long_line = long_text(40_000)
    edited = with_typos(random.Random(4), long_line, 1)
    rows = [
        *EDGE_CASE_ROWS,
        (7, "ONE!\n\n---\nTwo, words\r\n---\ntwo words\nlast"),
        (8, long_line),
        (9, f"{edited}\nend"),
    ]
    actual = collect_tuples(
        dedup_lines(make_corpus(spark, rows, "row_key", "gone", "n_removed"))
    )
    expected = [
        *EDGE_CASE_ROWS,
        (7, "\n---\nTwo, words\r\n---\nlast"),
        (8, long_line),
        (9, "end"),
    ]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert [row[2:] for row in actual[-3:]] == [
        ("row_key", "gone", n) for n in (2, 0, 1)
    ]


def test_drops_documents_with_only_duplicate_lines(spark):
    docs = make_corpus(
        spark, [(1, "a\nb"), (2, "b\n\na"), (3, ""), (4, "a\nc")], "n_removed"
    )
    assert collect_tuples(drop_duplicate_lines(docs)) == [
        (1, "a\nb", "n_removed"),
        (3, "", "n_removed"),
        (4, "c", "n_removed"),
    ]


def test_lines_and_their_groups_are_not_broadcast(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    rng = random.Random(7)
    # The synthetic lines have the same length but are otherwise unrelated.
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(100)
    ]
    duplicates = find_duplicate_lines(make_corpus(spark, enumerate(lines * 2)))
    assert collect_tuples(duplicates, "doc_id", "kept_doc_id") == [
        (n + 100, n) for n in range(100)
    ]
    assert max(broadcast_sizes) <= 1

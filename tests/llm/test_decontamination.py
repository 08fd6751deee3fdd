import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    edit_distance_last_row,
    long_text,
    words,
)
from tests.support import physical_plan, collect_tuples
from voltlake.llm.decontamination import drop_contaminated, find_contamination
from voltlake.llm.edit_distance import edit_distances, within_edit_distance


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=90), st.booleans()
)
def test_bit_parallel_distances_match_dp_reference(pattern, text, anchored):
    assert edit_distances(pattern, text, anchored) == edit_distance_last_row(
        pattern, text, anchored
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab", max_size=3)] * 2, st.text("abcd", max_size=30)),
        max_size=5,
    )
)
def test_within_edit_distance_is_exact_at_threshold(parts):
    left, right = ("".join(part[side] + part[2] for part in parts) for side in (0, 1))
    distance = edit_distance_last_row(left, right, anchored=True)[-1]
    assert within_edit_distance(left, right, distance) and not within_edit_distance(
        left, right, distance - 1
    )


def test_contamination_matches_brute_force(spark):
    rng = random.Random(1)
    items = [words(rng, rng.randint(3, 45)) for _ in range(20)]
    texts = []
    for _ in range(120):
        leaked_words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(leaked_words) // 3)):
            position = rng.randrange(len(leaked_words))
            leaked_words[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, 1)
            )
        texts.append(
            words(rng, rng.choice([0, 20]))
            + leaked_words
            + words(rng, rng.choice([0, 20]))
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(edit_distance_last_row(item, text, False)))
        <= min(len(item) // 5, len(item) // 3 - 1)
    ]
    docs = make_corpus(spark, enumerate(map(" ".join, texts)))
    benchmark_items = benchmark(spark, enumerate(map(" ".join, items)))
    assert 60 < len(expected) < 120
    for block_bytes in (1 << 20, 1000):
        matches = find_contamination(docs, benchmark_items, block_bytes=block_bytes)
        assert collect_tuples(matches, "doc_id", "item_id", "n_edits") == expected
        clean_docs = drop_contaminated(docs, benchmark_items, block_bytes=block_bytes)
        assert {row.doc_id for row in clean_docs.collect()} == set(range(120)) - {
            row[0] for row in expected
        }


def test_match_spans_with_edge_case_documents_and_benchmark_items(spark):
    long_doc = long_text()
    leaked_text = "WHAT is\nthe capital,  of Perú"
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, f"😀 {leaked_text}? x"),
            (8, f"{long_doc} {leaked_text}"),
        ],
        "matches",
        "item_id",
    )
    question = (1, "What is the capital of Perú?")
    items = benchmark(
        spark, [question, question, (2, None), (3, "one"), (None, "same row twice")]
    )
    matches = find_contamination(docs, items)
    assert collect_tuples(matches, "doc_id", "item_id", "start", "end") == [
        (5, None, 4, 18),
        (5, None, 4, 18),
        (7, 1, 2, 2 + len(leaked_text)),
        (8, 1, len(long_doc) + 1, len(long_doc) + 1 + len(leaked_text)),
    ]
    assert "Exchange" not in physical_plan(matches)
    assert collect_tuples(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_tuples(docs)

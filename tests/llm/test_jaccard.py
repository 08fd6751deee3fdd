import random
import re

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    long_text,
    brute_force_components,
    replace_random_words,
    words,
)
from tests.support import collect_tuples
from voltlake.llm import frames, queries
from voltlake.llm.jaccard import (
    JaccardRule,
    choose_required_matches,
    drop_near_duplicates,
    jaccard_components,
)


def shingles(text, n_words):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[n : n + n_words]) for n in range(max(len(tokens) - n_words + 1, 1))
    } - {()}


def brute_force_jaccard_components(texts, rule):
    shingle_sets = [shingles(text, rule.n_words) for text in texts]

    def has_edge(a, b):
        return shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= rule.percent * len(shingle_sets[a] | shingle_sets[b])

    return [
        (n, len(shingle_sets[n]), label)
        for n, label in brute_force_components(range(len(texts)), has_edge).items()
    ]


def make_near_duplicate_texts():
    """Generate near-threshold and truncated copies, a shared passage, an edit chain and a cluster without its source."""
    rng = random.Random(5)
    texts, shared_passage = [], words(rng, 60)
    for _ in range(25):
        original = words(rng, rng.choice([3, 8, 12, 40, 90, 200]))
        texts += [
            replace_random_words(rng, original, rng.randint(0, min(3, len(original))))
            for _ in range(4)
        ]
        texts += [
            original[: len(original) * 82 // 100],
            shared_passage + words(rng, rng.randint(2, 30)),
        ]
    chain_words = words(rng, 100)
    for _ in range(25):
        texts.append(chain_words := replace_random_words(rng, chain_words, 2))
    cluster_source = words(rng, 120)
    texts += [
        replace_random_words(rng, cluster_source, rng.randint(1, 3)) for _ in range(150)
    ]
    rng.shuffle(texts)
    return [
        (
            rng.choice([" ", "\t\n"]).join(text).upper()
            if rng.random() < 0.2
            else " ".join(text)
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    ("rule", "block_items"),
    [(JaccardRule(), 512), (JaccardRule(), 4), (JaccardRule(2, 55), 8)],
)
def test_components_match_brute_force(spark, rule, block_items):
    texts = make_near_duplicate_texts()
    assert collect_tuples(
        jaccard_components(make_corpus(spark, enumerate(texts)), rule, block_items)
    ) == brute_force_jaccard_components(texts, rule)


def test_handles_edge_cases_exact_threshold_and_long_texts_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    threshold_doc = "a b c d e f g h i"
    long_doc = long_text()
    rows = [
        *EDGE_CASE_ROWS,
        (7, "ONE"),
        (8, "É"),
        (9, "é"),
        (10, threshold_doc),
        (11, threshold_doc[:-2]),
        (12, long_doc),
        (13, long_doc + " more"),
    ]
    actual = collect_tuples(jaccard_components(make_corpus(spark, rows, "node", "set")))
    assert [row[2] for row in actual] == [
        None,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        4,
        8,
        9,
        10,
        10,
        12,
        12,
    ]
    assert [row[1] for row in actual[1:5]] == [0, 0, 0, 1] and actual[-2][1] == len(
        shingles(long_doc, 5)
    )


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    docs = make_corpus(
        spark,
        [(3, "a b c"), (2, "A B C"), (1, None), (4, None)],
        "copy_id",
        "component_id",
    )
    assert collect_tuples(drop_near_duplicates(docs), "doc_id", "copy_id") == [
        (n, "copy_id") for n in (1, 2, 4)
    ]


def test_prefix_filter_extends_over_rare_tokens_only():
    assert choose_required_matches(JaccardRule(), 100, np.full(100, 2)) > 1
    assert (
        choose_required_matches(JaccardRule(), 100, np.array([2] * 21 + [10_000] * 79))
        == 1
    )


def test_components_match_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = sorted(conn.sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall())
    assert (
        collect_tuples(queries.near_duplicate_components(spark, sample_dir)) == expected
    )

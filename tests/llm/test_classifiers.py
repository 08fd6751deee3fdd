import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_labels,
    long_text,
    random_text,
)
from tests.support import collect_dict, read_rows, collect_tuples
from voltlake.llm import queries
from voltlake.llm.arrays import matrix_to_list_array
from voltlake.llm.calibration import Calibration
from voltlake.llm.quality import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    score_quality,
)
from voltlake.llm.toxicity import drop_toxic, fit_toxicity_model

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "scum"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "l - 0 - s - 3 - r": "loser",
    "scuuuuum": "scum",
    "stuupid": "stupid",
    "id-iot": "idiot",
    "ídíót": "idiot",
    "lоser": "loser",
    "idiot!!!": "idiot",
}


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(0)
    insults = [
        " ".join(rng.sample(INSULTS, rng.randint(1, 2))) if n % 5 == 0 else ""
        for n in range(600)
    ]
    docs = make_corpus(
        spark,
        (
            (n, f"{random_text(rng, 30)} {insult} {random_text(rng, 30)}")
            for n, insult in enumerate(insults)
        ),
    )
    return fit_toxicity_model(
        docs, make_labels(spark, ((n, int(n % 5 == 0)) for n in range(600)))
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, toxicity):
    plain_text = random_text(random.Random(1), 300)
    docs = make_corpus(
        spark,
        enumerate(
            [*(f"Bako, {text} tisul." for text in OBFUSCATED_INSULTS), plain_text, None]
        ),
    )
    restored = collect_tuples(
        docs.select("doc_id", toxicity.characters.restored("text"))
    )
    assert [text for _, text in restored] == [
        *(f"bako {word} tisul" for word in OBFUSCATED_INSULTS.values()),
        plain_text,
        "",
    ]


def test_restores_long_letter_spaced_passage_without_splitting_words(spark, toxicity):
    # The letter-spaced insults are synthetic test data.
    passages = [["scum"] * n + ["stupid", "idiot"] * 30 for n in range(6)]
    docs = make_corpus(
        spark, enumerate(" ".join("".join(passage)) for passage in passages)
    )
    restored = collect_tuples(
        docs.select("doc_id", toxicity.characters.restored("text"))
    )
    assert [text.split() for _, text in restored] == passages


def test_toxicity_model_learns_only_insults_and_is_robust_to_document_length(
    spark, toxicity
):
    assert all(
        any(f"{word} ".startswith(stem) for word in INSULTS)
        for stem in toxicity.lexicon()
    )
    clean_rows = [*EDGE_CASE_ROWS, (7, long_text()), (8, "1$ " * 5000 + "7" * 5000)]
    docs = make_corpus(
        spark, [*clean_rows, (9, f"{long_text()} s c u m 1d10t")], "score", "restored"
    )
    assert collect_tuples(drop_toxic(docs, toxicity)) == collect_tuples(
        make_corpus(spark, clean_rows, "score", "restored")
    )


def test_ambiguous_word_is_toxic_only_at_high_density(spark):
    rng = random.Random(2)

    def make_ambiguous_text(n_occurrences, n_words):
        return " ".join(
            f"{random_text(rng, n_words // n_occurrences)} trash"
            for _ in range(n_occurrences)
        )

    toxic = [make_ambiguous_text(3, rng.randint(30, 90)) for _ in range(80)]
    clean = [make_ambiguous_text(rng.randint(1, 2), 600) for _ in range(30)] + [
        random_text(rng, 60) for _ in range(300)
    ]
    labels = make_labels(
        spark, ((n, int(n < len(toxic))) for n in range(len(toxic + clean)))
    )
    model = fit_toxicity_model(make_corpus(spark, enumerate(toxic + clean)), labels)
    docs = make_corpus(
        spark,
        enumerate(
            [
                make_ambiguous_text(3, 45),
                make_ambiguous_text(20, 20_000),
                make_ambiguous_text(600, 20_000),
            ]
        ),
    )
    assert collect_tuples(drop_toxic(docs, model), "doc_id") == [(1,)]


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, query, label, least_accuracy
):
    true_labels = {row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")}
    rows = query(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= least_accuracy


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1), (2, None), (None, 0), (4, 0), (4, 1)], 1.0)],
)
def test_scores_without_valid_labels_for_both_classes(spark, labels, expected):
    docs = make_corpus(spark, EDGE_CASE_ROWS, "label", "statistics")
    assert collect_tuples(score_quality(docs, make_labels(spark, labels)), "score") == [
        (expected,)
    ] * len(EDGE_CASE_ROWS)
    assert fit_toxicity_model(docs, make_labels(spark, labels)).lexicon() == {}


def test_document_statistics_match_known_values(spark):
    docs = make_corpus(spark, [(1, "go GO go go far! 1#\n"), (2, None)]).withColumn(
        "values", document_statistics("text")
    )
    values = collect_dict(docs, "doc_id", "values")
    ratios = dict(zip(STATISTICS[2:], np.square(values[1][2:])))
    byte_counts = {
        "capitals": 2,
        "digits": 1,
        "stops": 0,
        "exclamations": 1,
        "symbols": 1,
        "line_breaks": 1,
    }
    word_counts = {
        "short_words": 5,
        "stuttered_words": 3,
        "repeated_words": 3,
        "repeated_triples": 1,
    }
    expected = {name: n / 20 for name, n in byte_counts.items()} | {
        name: n / 6 for name, n in word_counts.items()
    }
    assert ratios == pytest.approx(expected) and not any(values[2])


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 8000, seed=0)(
        matrix_to_list_array(points)
    )[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_calibration_pools_non_monotonic_bins():
    calibration = Calibration.from_bins(
        [(0.0, 0, 2), (2.0, 1, 3), (1.0, 1, 1), (3.0, 1, 1)]
    )
    assert calibration(np.array([-1, 0.5, 1, 2, 3, 4])).tolist() == [
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]

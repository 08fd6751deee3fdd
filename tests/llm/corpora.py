"""Small synthetic text corpora and naive reference implementations of the operators."""

import os
import random

SYLLABLES = "ba ko ren ti sul me dra von pe li gar u nes tho wi".split()

# Null, empty, whitespace-only, duplicate and non-Latin texts, plus null and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "one"),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (None, "a row without an id"),
    (6, "Ünïcödé 漢字 😀 \x00 <s> <|endoftext|> ▁x"),
]


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def random_text(rng, n):
    return " ".join(words(rng, n))


def replace_random_words(rng, original, n):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n):
        edited[position] = f"x{rng.getrandbits(24):x}"
    return edited


def long_text(n_words=150_000):
    return random_text(random.Random(99), n_words)


def make_corpus(spark, rows, *extra_columns):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``extra_columns`` to test column name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs.selectExpr("*", *(f"'{name}' AS {name}" for name in extra_columns))


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def edit_distance_last_row(pattern, text, anchored):
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for node in labels:
        for other in labels:
            if node < other and labels[node] != labels[other] and has_edge(node, other):
                low, high = sorted((labels[node], labels[other]))
                labels.update(
                    {member: low for member in labels if labels[member] == high}
                )
    return labels

import random

from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    long_text,
    random_text,
    replace_random_words,
    words,
)
from tests.support import collect_dict
from voltlake.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
)


def reference_distance(left, right):
    left, right = bytes.fromhex(left), bytes.fromhex(right)
    header_diffs = [abs(a - b) for a, b in zip(left[:3], right[:3])]
    body_diffs = [
        abs((a >> shift & 3) - (b >> shift & 3))
        for a, b in zip(left[3:], right[3:])
        for shift in (0, 2, 4, 6)
    ]
    header_distance = sum(
        diff if diff <= 1 else weight * (diff - 1)
        for diff, weight in zip(header_diffs, (8, 4, 4))
    )
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in body_diffs),
        MAX_DISTANCE,
    )


def compute_fingerprints(spark, texts):
    digests = collect_dict(
        make_corpus(spark, enumerate(texts)).withColumn("digest", fingerprint("text")),
        "doc_id",
        "digest",
    )
    return [digests[n] for n in range(len(texts))]


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    long_doc = long_text()
    texts = [*(text for _, text in EDGE_CASE_ROWS), long_doc, long_doc + " z" * 50_000]
    digests = compute_fingerprints(spark, texts)
    assert digests == compute_fingerprints(spark, texts[::-1])[::-1]
    assert compute_fingerprints(spark, []) == []
    assert {len(digest) for digest in digests} == {134}
    assert len(set(digests)) == len({text or "" for text in texts})


def test_distance_increases_with_edits_and_matches_reference(spark):
    rng = random.Random(0)
    original = words(rng, 300)
    texts = [
        *(" ".join(replace_random_words(rng, original, n)) for n in (0, 3, 30, 150)),
        random_text(rng, 3),
        "",
    ]
    digests = compute_fingerprints(spark, texts)
    pairs = spark.createDataFrame(
        [(digests[0], other) for other in [*digests, None]], "a string, b string"
    )
    scores = pairs.select(
        fingerprint_distance(col("a"), col("b")),
        fingerprint_similarity(col("a"), col("b")),
    ).collect()
    expected = [reference_distance(digests[0], other) for other in digests]
    assert [tuple(row) for row in scores] == [
        *((n, 1 - n / MAX_DISTANCE) for n in expected),
        (None, None),
    ]
    assert (
        0
        == expected[0]
        < expected[1]
        < expected[2]
        < expected[3]
        < expected[4]
        == MAX_DISTANCE
    )

import random

from tests.support import session_settings, collect_tuples
from voltlake.operators.search import find_substring_matches


def assert_finds_all(spark, haystacks, needles, **options):
    matches_df = find_substring_matches(
        spark.createDataFrame(
            list(enumerate([*haystacks, None])), "id int, haystack string"
        ),
        "id",
        spark.createDataFrame(
            [(text,) for text in [*needles, *needles, None]], "needle string"
        ),
        **options,
    )
    expected = [
        (n, needle)
        for n, text in enumerate(haystacks)
        for needle in set(needles)
        if needle and needle in text
    ]
    assert collect_tuples(matches_df) == sorted(expected)


def test_search_matches_naive_substring_check(spark):
    rng = random.Random(3)

    def random_strings(count, max_length):
        return [
            "".join(rng.choices("aébã😀", k=rng.randint(0, max_length)))
            for _ in range(count)
        ]

    assert_finds_all(
        spark, random_strings(60, 40), random_strings(300, 6), anchor_bytes=3
    )


def test_long_strings_are_fully_searched_with_broadcast_disabled(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_finds_all(
            spark,
            ["a" * 40_000 + "end", "a" * 20],
            ["a", "end", "a" * 39_999 + "e", "a" * 40_001],
        )

"""Multi-pattern substring search using equi-joins instead of a cross join.

Strings are sliced as UTF-8 bytes, which Spark does in constant time. This finds the same matches as
slicing by character, because no character's encoding occurs inside another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, substring

from voltlake.operators.joins import skew_join
from voltlake.storage.workspace import materialize, repartition_for_parallelism

ANCHOR_BYTES = 16

_PREFIX_BYTES = 4


def find_substring_matches(
    haystacks: DataFrame, key: str, needles: DataFrame, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Return each ``haystack``'s unique ``key`` paired with every distinct, non-empty ``needle`` it contains.

    Substrings up to ``anchor_bytes`` long are joined directly to the needles. Longer needles are
    located by their prefix, or anchor. Wherever an anchor occurs, one substring is extracted for each
    distinct length of the needles with that anchor, and joined on its digest. The cost therefore
    scales with the amount of text, even if all needles share a prefix.
    """
    needles = materialize(needles.filter("needle != ''").select("needle").distinct())
    needles = needles.selectExpr(
        "needle", "binary(needle) AS piece", "octet_length(needle) AS size"
    )
    texts = haystacks.filter("haystack != ''").selectExpr(
        key, "binary(haystack) AS text"
    )
    short_candidates = _find_candidate_substrings(
        texts, key, needles.filter(col("size") <= anchor_bytes), anchor_bytes
    )
    short_matches = skew_join(short_candidates, needles, "piece")

    long_needles = needles.filter(col("size") > anchor_bytes)
    anchors = long_needles.select(
        substring("piece", 1, anchor_bytes).alias("piece"), "size"
    ).distinct()
    anchor_matches = skew_join(
        skew_join(
            _find_candidate_substrings(texts, key, anchors, anchor_bytes),
            anchors,
            "piece",
        ),
        texts,
        key,
    )
    candidate_digests = anchor_matches.filter(
        "start + size - 1 <= length(text)"
    ).selectExpr(key, "sha2(substring(text, start, size), 256) AS digest")
    long_matches = skew_join(
        candidate_digests,
        long_needles.selectExpr("sha2(piece, 256) AS digest", "needle"),
        "digest",
    )
    return (
        short_matches.select(key, "needle")
        .unionByName(long_matches.select(key, "needle"))
        .distinct()
    )


def _find_candidate_substrings(
    texts: DataFrame, key: str, patterns: DataFrame, max_bytes: int
) -> DataFrame:
    """Return each substring (``piece``) matching a pattern's prefix and length, with its ``start`` but not the full text."""
    prefixes = patterns.groupBy(substring("piece", 1, _PREFIX_BYTES).alias("head"))
    prefixes = materialize(prefixes.agg(collect_set(F.length("piece")).alias("sizes")))
    prefix_lengths = sorted(
        length for (length,) in prefixes.select(F.length("head")).distinct().collect()
    )
    ngrams = (
        repartition_for_parallelism(texts)
        .withColumn("start", expr("explode(sequence(1, length(text)))"))
        .withColumn("size", explode(lit(prefix_lengths).cast("array<int>")))
        .filter("start + size - 1 <= length(text)")
        .selectExpr(
            key,
            "start",
            "substring(text, start, size) AS head",
            f"substring(text, start, IF(size = {_PREFIX_BYTES}, {max_bytes}, size)) AS ahead",
        )
    )
    candidates = (
        skew_join(ngrams, prefixes, "head")
        .withColumn("size", explode("sizes"))
        .filter("size <= length(ahead)")
    )
    return candidates.selectExpr(key, "start", "substring(ahead, 1, size) AS piece")

"""Entity resolution for sites that have different UUIDs but describe the same place.

The more fields two sites agree on, the further apart they may be. Each rule generates blocking keys,
and sites that share a key are clustered by distance. Each site is then compared with its cluster's anchor,
the most complete record: it must be within the rule's distance, and have either no conflicting fields or
more agreements than conflicts. A site that fails is compared with its neighbours in the cluster, and must
then also agree on title or address. The cost is therefore linear for a group of duplicates, and quadratic
only for a dense group of dissimilar sites.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from voltlake.functions import geo
from voltlake.functions.geo import COORDINATE_COLUMNS
from voltlake.operators.graph import connected_components
from voltlake.operators.joins import skew_join
from voltlake.operators.proximity import (
    cluster_points,
    prune_isolated_sites,
    prune_isolated_points_by_layer,
)
from voltlake.operators.spatial import BoxIndex
from voltlake.storage.workspace import materialize, repartition_for_parallelism


@dataclass(frozen=True)
class MatchRule:
    """A rule matching sites that agree on all ``evidence`` fields and are at most ``within_m`` metres apart."""

    evidence: tuple[str, ...]
    within_m: float

    @property
    def name(self) -> str:
        return "+".join(self.evidence) or "position"


# Ordered from strongest to weakest evidence.
MATCH_RULES = (
    MatchRule(("title", "address"), 500),
    MatchRule(("title", "operator"), 200),
    MatchRule(("address", "operator"), 200),
    MatchRule(("title",), 120),
    MatchRule(("address",), 100),
    MatchRule(("similar_title",), 80),
    MatchRule(("operator",), 50),
    MatchRule((), 25),
)

_COPY_SUFFIX_PATTERN = r"(?:\s*+\([0-9]++\))++\s*+\z"
# A word is a stop word if it appears in at least this fraction and at least this number of titles.
_COMMON_SHARE, _COMMON_TITLES = 0.02, 20
_MAX_COMMON_WORDS = 1000
# Strings within this edit distance, with at most one edit per five characters, count as spelling variants.
_MAX_EDIT_DISTANCE = 2
_AFFIX_LENGTH = 4


def normalize_words(text: Column) -> Column:
    """Lowercase the text and strip punctuation and copy suffixes such as ``(2)``; return null if no words remain."""
    normalized = regexp_replace(
        regexp_replace(lower(text), _COPY_SUFFIX_PATTERN, ""),
        r"[^\p{L}\p{M}\p{N}]+",
        " ",
    )
    return nullif(trim(normalized), lit(""))


def _find_common_words(titles: DataFrame) -> list[str]:
    min_count = max(_COMMON_SHARE * titles.count(), _COMMON_TITLES)
    counts = (
        titles.select(explode(array_distinct(split("title", " "))).alias("word"))
        .groupBy("word")
        .count()
    )
    common_words = counts.filter(col("count") >= min_count).orderBy(
        desc("count"), "word"
    )
    return [row.word for row in common_words.take(_MAX_COMMON_WORDS)]


def _title_variant_hashes() -> Column:
    """Return hashes shared by titles whose significant ``words`` differ in order or by one word, or share an affix."""
    word_hashes = transform("words", lambda word: xxhash64(word))
    affix_hashes = [
        xxhash64(substring(array_join("words", " "), start, _AFFIX_LENGTH))
        for start in (1, -_AFFIX_LENGTH)
    ]

    def build_variants(title_hash: Column) -> Column:
        leave_one_out_hashes = transform(
            word_hashes, lambda word_hash: title_hash.bitwiseXOR(word_hash)
        )
        return array_remove(
            array_union(leave_one_out_hashes, array(title_hash, *affix_hashes)), 0
        )

    return aggregate(
        word_hashes,
        lit(0).cast("bigint"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
        build_variants,
    )


def _build_blocking_keys(sites: DataFrame, rule_no: int, rule: MatchRule) -> DataFrame:
    """Return each site's blocking keys for a rule, skipping sites that lack any of its evidence fields."""
    if "similar_title" in rule.evidence:
        sites = sites.withColumn("similar_title", explode(_title_variant_hashes()))
    eligible_sites = sites.dropna(subset=rule.evidence) if rule.evidence else sites
    blocking_key = xxhash64(lit(rule_no), *rule.evidence)
    return eligible_sites.select(
        "poi_uuid",
        *COORDINATE_COLUMNS,
        lit(rule_no).alias("rule_no"),
        blocking_key.alias("key"),
    )


def match_sites(
    sites: DataFrame, rules: Sequence[MatchRule] = MATCH_RULES
) -> DataFrame:
    """Return ``poi_uuid``, ``place`` and ``matched_by`` for each site that matches another.

    ``sites`` has ``title``, ``address``, ``operator`` and coordinates. ``place`` is a label shared by
    matching sites, and ``matched_by`` names the strongest rule that linked the site. Sites without
    valid coordinates, or at the placeholder position (0, 0), never match. A title containing only
    stop words, such as a placeholder, is treated as null.
    """
    located = sites.filter(
        geo.has_valid_coordinates() & expr("latitude != 0 OR longitude != 0")
    )
    normalized_cols = [
        normalize_words(col(column)).alias(column)
        for column in ("title", "address", "operator")
    ]
    candidates = prune_isolated_sites(located, max(rule.within_m for rule in rules))
    words = array_except(
        split("title", " "),
        lit(_find_common_words(located.select(normalized_cols))).cast("array<string>"),
    )
    tokenized = candidates.select(
        "poi_uuid", *COORDINATE_COLUMNS, *normalized_cols
    ).withColumn("words", words)
    features = materialize(
        tokenized.withColumn("title", expr("IF(size(words) > 0, title, NULL)"))
    )
    blocking_keys = reduce(
        DataFrame.unionByName,
        (
            _build_blocking_keys(features, rule_no, rule)
            for rule_no, rule in enumerate(rules)
        ),
    )
    links = materialize(
        _verify_candidate_links(
            materialize(_build_candidate_clusters(materialize(blocking_keys), rules)),
            features,
            rules,
        )
    )

    strongest_rule = lit([rule.name for rule in rules])[F.min("rule_no")].alias(
        "matched_by"
    )
    places = connected_components(links).toDF("src", "place")
    return places.join(
        links.groupBy("src").agg(strongest_rule), "src"
    ).withColumnRenamed("src", "poi_uuid")


def _agreement_score(field: str) -> Column:
    """Return 1 if a site and its ``partner`` agree on ``field``, -1 if they conflict, or 0 if either value is null."""
    left = col(f"site.{field}")
    right = col(f"partner.{field}")
    digits_match = regexp_replace(left, r"\D", "") == regexp_replace(right, r"\D", "")
    edit_distance = levenshtein(left, right, _MAX_EDIT_DISTANCE)
    score = when(left.isNull() | right.isNull(), 0).when(
        digits_match & edit_distance.between(0, length(left) / 5), 1
    )
    if field == "title":
        n_shared_words = size(array_intersect("site.words", "partner.words"))
        score = score.when(
            2 * n_shared_words >= size(array_union("site.words", "partner.words")), 1
        )
    return score.otherwise(-1)


def _join_neighbours(
    sites: DataFrame, members: DataFrame, radius_m: Column
) -> DataFrame:
    """Pair each site with every ``partner`` in its cluster that may be within ``radius_m``.

    Identical partners are deduplicated, keeping the smallest UUID.
    """
    dedup_cols = [
        f"site.{field}"
        for field in (*COORDINATE_COLUMNS, "title", "address", "operator")
    ]
    partners = members.groupBy("chain", "rule_no", *dedup_cols).agg(
        expr("min_by(site, poi_uuid) AS partner")
    )
    cells = {
        axis: floor(value / greatest(radius_m, lit(1.0)))
        for axis, value in geo.to_cartesian().items()
    }
    probes = repartition_for_parallelism(sites).select(
        "*", *(f"site.{axis}" for axis in COORDINATE_COLUMNS)
    )
    for axis, cell in cells.items():
        probes = probes.withColumn("step", explode(lit([-1, 0, 1]))).withColumn(
            axis, cell + col("step")
        )
    return skew_join(
        probes,
        partners.withColumns(cells).select("chain", *cells, "partner"),
        ["chain", *cells],
    )


def _verify_candidate_links(
    clusters: DataFrame, features: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Return ``src``-``dst`` links, in both directions, for the confirmed matches within each candidate cluster."""
    sites = features.select("poi_uuid", struct(*features.columns).alias("site"))
    members = clusters.join(sites, "poi_uuid")
    completeness_rank = "struct(int(isnull(site.title)) + int(isnull(site.address)) + int(isnull(site.operator)), poi_uuid)"
    anchors = members.groupBy("chain").agg(
        expr(f"min_by(site, {completeness_rank}) AS partner")
    )
    pairs = materialize(skew_join(members, anchors, "chain"))

    distance_m = geo.great_circle_m(
        *(
            col(f"{side}.{axis}")
            for side in ("site", "partner")
            for axis in COORDINATE_COLUMNS
        )
    )
    scores = [_agreement_score(field) for field in ("title", "address", "operator")]
    radius_m = lit([float(rule.within_m) for rule in rules])[col("rule_no")]
    is_match = (distance_m <= radius_m) & ((least(*scores) >= 0) | (sum(scores) > 0))
    # Sites that match the anchor are transitively connected and need no pairwise comparison.
    fallback_pairs = _join_neighbours(
        pairs.filter(~is_match).drop("partner"), pairs, radius_m
    ).select(pairs.columns)
    # Require a matching title or address, or a sparse record would merge all its neighbours into one place.
    fallback_pairs = fallback_pairs.filter(
        (_agreement_score("title") > 0) | (_agreement_score("address") > 0)
    )
    confirmed = pairs.union(fallback_pairs).filter(
        (col("poi_uuid") != col("partner.poi_uuid")) & is_match
    )
    bidirectional_links = (
        "stack(2, poi_uuid, partner.poi_uuid, partner.poi_uuid, poi_uuid) AS (src, dst)"
    )
    return confirmed.selectExpr(bidirectional_links, "rule_no")


def _build_candidate_clusters(
    blocking_keys: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Cluster sites by distance per blocking key and return the members of each ``chain`` of two or more sites."""
    # Scale each key's coordinates by its rule's distance so that a single search covers all rules.
    rule_radius = lit([geo.chord_m(rule.within_m) for rule in rules])[col("rule_no")]
    # Most rows have no neighbour with the same key within their rule's distance, so prune them before indexing.
    blocking_keys = materialize(
        prune_isolated_points_by_layer(blocking_keys, "key", rule_radius)
    )
    spots = (
        blocking_keys.groupBy("rule_no", "key", *COORDINATE_COLUMNS)
        .agg(expr("min(poi_uuid) AS spot"), expr("count(*) AS n_sites"))
        .withColumns(
            {axis: value / rule_radius for axis, value in geo.to_cartesian().items()}
        )
    )
    clustered = cluster_points(BoxIndex.build(spots, 4.0, layer="key"), 1.0)
    cluster_sizes = clustered.groupBy("component").agg(expr("sum(n_sites) AS size"))
    candidates = skew_join(
        clustered, cluster_sizes.filter("size > 1"), "component"
    ).select("key", *COORDINATE_COLUMNS, "component")
    return skew_join(
        blocking_keys, candidates, ["key", *COORDINATE_COLUMNS]
    ).selectExpr("poi_uuid", "component AS chain", "rule_no")

"""Joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. An aggregate joined back to its
    input never qualifies, because it is already partitioned by the key. Joining on a struct copy of
    the key meets both conditions regardless of the surrounding plan. Spark can still broadcast a
    small lookup. As in any equi-join, null keys never match.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    packed_key = f"struct({', '.join(keys)}) AS _packed_key"
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    keyed_lookup = lookup.filter(keys_not_null).selectExpr("*", packed_key).drop(*keys)
    return (
        df.selectExpr("*", packed_key)
        .join(keyed_lookup, "_packed_key", how)
        .drop("_packed_key")
    )

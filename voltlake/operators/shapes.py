"""Path profiling, flattening and diffing for JSON documents with an unknown schema."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    expr,
    lit,
    map_entries,
    map_zip_with,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)

from voltlake.functions.exact_json import SENTINEL, canonical_json, parse_lossless
from voltlake.functions.json_values import Json
from voltlake.functions.names import quoted
from voltlake.storage.workspace import materialize

log = logging.getLogger(__name__)

_FIRST_LEVELS, _MOST_LEVELS = 6, 48
_COLUMN_TYPES = {"boolean": "boolean", "integer": "bigint", "number": "double"}


class ColumnCollisionError(ValueError):
    """Raised when two paths flatten to the same column name."""


@dataclass(frozen=True)
class Leaf:
    """A leaf field: its path (``members``), observed JSON types (``kinds``) and output ``column``."""

    members: tuple[str, ...]
    kinds: frozenset[str]
    column: str

    @property
    def name(self) -> str:
        return "_".join(self.members)


def _node(path: Column, value: Column) -> Column:
    fields = {
        "path": path,
        "value": value,
        "members": Json(value).members(),
        "items": Json(value).elements(),
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _children(node: Column) -> Column:
    def build_member_node(entry: Column) -> Column:
        return _node(concat(node.path, lit("."), entry.key), entry.value)

    def build_item_node(value: Column) -> Column:
        return _node(concat(node.path, lit("[]")), value)

    return coalesce(
        transform(map_entries(node.members), build_member_node),
        transform(node["items"], build_item_node),
        array(),
    )


def _json_type(variant: Column, integer_type: str = "number") -> Column:
    """Return a value's JSON type name, using ``integer_type`` for numbers that fit a bigint."""
    scalar_types = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "BIGINT": integer_type,
        "STRING": "string",
    }
    type_map = create_map(
        *(lit(text) for pair in scalar_types.items() for text in pair)
    )
    return (
        when(Json(variant).is_object(), "object")
        .when(Json(variant).is_array(), "array")
        .when(try_variant_get(variant, "$", "string").startswith(SENTINEL), "number")
        .otherwise(
            coalesce(
                try_element_at(type_map, schema_of_variant(variant)), lit("number")
            )
        )
    )


def count_json_paths(
    df: DataFrame, value: Json, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``n_values``) and documents (``n_docs``) per ``path`` and ``json_type`` in the ``value`` objects.

    Paths have the form ``Connections[].ID``. Each pass traverses several nesting levels within a row,
    and only rows with deeper nesting continue to the next pass.
    """
    pending_df = df.filter(value.is_object()).select(
        *group_cols, array(_node(lit(""), value.variant()))
    )
    pass_dfs, n_levels = [], _FIRST_LEVELS
    while True:
        levels_df = pending_df.toDF(*group_cols, "level_0")
        for n in range(n_levels):
            levels_df = levels_df.withColumn(
                f"level_{n + 1}", F.flatten(transform(f"level_{n}", _children))
            )
        nodes = concat(*(f"level_{n + 1}" for n in range(n_levels)))
        typed_paths = transform(
            nodes, lambda node: concat(_json_type(node.value), node.path)
        )
        # Append a null sentinel if the last level is non-empty, to signal that another pass is needed.
        typed_paths = concat(
            typed_paths,
            expr(f"array_repeat(string(NULL), least(size(level_{n_levels}), 1))"),
        )
        stacked_df = levels_df.select(
            *group_cols, typed_paths.alias("found")
        ).selectExpr(
            *group_cols,
            "stack(2, false, found, true, array_distinct(found)) AS (is_once, found)",
        )
        by_entry = stacked_df.select(
            *group_cols, "is_once", explode("found").alias("entry")
        ).groupBy(*group_cols, "entry")
        pass_dfs.append(
            materialize(
                by_entry.agg(
                    expr("count_if(NOT is_once) AS n_values"),
                    expr("count_if(is_once) AS n_docs"),
                )
            )
        )
        if pass_dfs[-1].filter("entry IS NULL").isEmpty():
            break
        pending_df = materialize(
            levels_df.select(*group_cols, f"level_{n_levels}")
        ).filter(size(f"level_{n_levels}") > 0)
        n_levels = min(2 * n_levels, _MOST_LEVELS)
    counts_df = reduce(DataFrame.unionByName, pass_dfs).filter("entry IS NOT NULL")
    path_sql = "substring(entry, instr(entry, '.') + 1) AS path"
    json_type_sql = "substring_index(entry, '.', 1) AS json_type"
    return counts_df.selectExpr(
        *group_cols, path_sql, json_type_sql, "n_values", "n_docs"
    )


def _leaf_types(df: DataFrame, value: Json) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield each distinct member path in the ``value`` objects, with the JSON type at that path.

    Each pass expands several nesting levels without a shuffle. Deeper objects continue to the next pass.
    """
    pending_df = df.select(
        array().cast("array<string>").alias("members"), value.variant().alias("inner")
    )
    name_cols = [f"name_{n}" for n in range(_FIRST_LEVELS)]
    member_path = concat("members", array_compact(array(*name_cols))).alias("members")
    while True:
        paths_df = pending_df.withColumn("leaf", lit(None).cast("variant"))
        for n, name in enumerate(name_cols):
            children = explode_outer(Json(col("inner")).members()).alias(name, "inner")
            paths_df = paths_df.select(
                "members", *name_cols[:n], "leaf", children
            ).withColumn("leaf", coalesce("inner", "leaf"))
        is_nested = Json(col("inner")).is_object()
        typed_df = paths_df.withColumns(
            {"kind": _json_type(col("leaf"), "integer"), "goes_on": is_nested}
        )
        path_rows = (
            typed_df.drop("leaf", "inner")
            .distinct()
            .select(member_path, "kind", "goes_on")
            .collect()
        )
        yield from ((tuple(row.members), row.kind) for row in path_rows if row.members)
        if not any(row.goes_on for row in path_rows):
            return
        pending_df = materialize(
            paths_df.filter(size(Json(col("inner")).members()) > 0).select(
                member_path, "inner"
            )
        )


def discover_leaves(
    df: DataFrame, value: Json, passthrough_cols: Sequence[str]
) -> list[Leaf]:
    """Find every path that is a leaf in at least one ``value`` object. Arrays are leaves and are not traversed.

    Column names join the path with underscores. Spark and Parquet readers are case-insensitive, so a name that
    differs only in case from an earlier or passthrough column gets a numeric suffix, as in ``id__2``.

    Raises:
        ColumnCollisionError: two paths flatten to exactly the same name.
    """
    types_by_path: dict[tuple[str, ...], set[str]] = defaultdict(set)
    for members, json_type in _leaf_types(df, value):
        types_by_path[members].add(json_type)
        for depth in range(1, len(members)):
            types_by_path[members[:depth]].add("object")
    leaves: dict[str, Leaf] = {}
    used_names = {name.upper().lower() for name in passthrough_cols}
    for members, json_types in sorted(types_by_path.items()):
        name, json_types = "_".join(members), frozenset(json_types) - {"null"}
        if json_types == {"object"}:
            continue
        if name in leaves:
            existing_path = ".".join(leaves[name].members)
            new_path = ".".join(members)
            raise ColumnCollisionError(
                f"the paths {existing_path} and {new_path} both give the name {name}"
            )
        candidates = (f"{name}__{n}" if n > 1 or not name else name for n in count(1))
        leaves[name] = Leaf(
            members,
            json_types,
            next(
                column
                for column in candidates
                if column.upper().lower() not in used_names
            ),
        )
        used_names.add(leaves[name].column.upper().lower())
    if not leaves:
        log.warning("the documents have no values to flatten")
    return list(leaves.values())


def flatten(
    df: DataFrame, value: Json, leaves: Sequence[Leaf], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and one column per leaf. Mixed-type leaves become strings to avoid data loss."""
    leaf_cols = (
        _leaf_value(value.at(*leaf.members), leaf.kinds).alias(leaf.column)
        for leaf in leaves
    )
    return df.select(*map(quoted, passthrough_cols), *leaf_cols)


def _leaf_value(leaf: Json, json_types: frozenset[str]) -> Column:
    if "object" in json_types:
        return when(~leaf.is_object(), leaf.text())
    data_type = _COLUMN_TYPES.get(min(json_types)) if len(json_types) == 1 else None
    return leaf.text().try_cast(data_type) if data_type else leaf.text()


def n_filled(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    not_null_sql = ", ".join(
        ["false", *(f"{quoted(name)} IS NOT NULL" for name in columns)]
    )
    return expr(f"size(array_remove(array({not_null_sql}), false))")


def leaf_differences(pairs_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Diff the JSON objects in each row's ``old`` and ``new`` string columns, leaf by leaf.

    A leaf is any non-object value reached through objects only. Each differing leaf produces a row with
    its dotted ``path``, its ``change`` (``added``, ``removed`` or ``changed``) and both values as JSON
    strings. Each pass descends one level, and only into objects that differ.
    """
    level_dfs = []
    pending_df = pairs_df.withColumn("path", lit(None).cast("string"))
    while not level_dfs or not pending_df.isEmpty():
        level_dfs.append(materialize(_diff_members(pending_df, key_cols)))
        pending_df = level_dfs[-1].filter(
            "startswith(old, '{') OR startswith(new, '{')"
        )
    leaves_df = reduce(DataFrame.unionByName, level_dfs).selectExpr(
        *key_cols,
        "path",
        *(
            f"IF(startswith({side}, '{{'), NULL, {side}) AS {side}_value"
            for side in ("old", "new")
        ),
    )
    change_sql = "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END"
    return leaves_df.filter("coalesce(old_value, new_value) IS NOT NULL").selectExpr(
        *key_cols, "path", f"{change_sql} AS change", "old_value", "new_value"
    )


def _diff_members(pairs_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    def serialize_members(side: str) -> Column:
        serialized = transform_values(
            Json(parse_lossless(side)).members(), lambda _, value: canonical_json(value)
        )
        return coalesce(serialized, create_map().cast("map<string,string>"))

    zipped = map_zip_with(
        serialize_members("old"),
        serialize_members("new"),
        lambda _, old, new: array(old, new),
    )
    members_df = pairs_df.select(
        *key_cols, "path", explode(zipped).alias("member", "texts")
    )
    return members_df.filter("NOT texts[0] <=> texts[1]").selectExpr(
        *key_cols,
        "concat_ws('.', path, member) AS path",
        "texts[0] AS old",
        "texts[1] AS new",
    )

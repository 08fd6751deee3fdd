"""Typed access to schemaless JSON, built on Spark's variant type."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    map_filter,
    schema_of_variant,
    try_variant_get,
    when,
)

from voltlake.functions.exact_json import SENTINEL, parse_with_sentinel, restore_numbers
from voltlake.functions.names import quoted
from voltlake.functions.numbers import FLOAT_TYPES, INTEGER_TYPES, parse_number
from voltlake.functions.times import parse_timestamp

_PLAIN_MEMBER = re.compile(r"\w+", re.ASCII)
# String representations of zero, false and empty containers.
_BLANK_TEXTS = ("0", "false", "[]", "{}")


@dataclass(frozen=True)
class Field:
    """A typed column extracted from a document at the dot-separated ``path``."""

    name: str
    path: str
    data_type: str = "string"

    @property
    def members(self) -> list[str]:
        return self.path.split(".")


class Json:
    """Accessor for a value in a variant column. A path that traverses a non-object resolves to null."""

    def __init__(
        self,
        variant: Column,
        root: str = "$",
        members: tuple[str, ...] = (),
        text: Column | None = None,
    ):
        self._variant = variant
        self._root = root
        self._members = members
        self._text = text

    def at(self, *members: str) -> Json:
        return Json(self._variant, self._root, self._members + members)

    def known_as(self, text: Column) -> Json:
        """Return a copy with a precomputed :meth:`text`, which predicates and conversions use repeatedly."""
        return Json(self._variant, self._root, self._members, text)

    def _get(self, data_type: str) -> Column:
        if all(_PLAIN_MEMBER.fullmatch(member) for member in self._members):
            return try_variant_get(
                self._variant, ".".join((self._root, *self._members)), data_type
            )
        # Variant paths cannot express every member name, so extract through nested structs instead.
        for member in reversed(self._members):
            data_type = f"struct<{quoted(member)}:{data_type}>"
        value = try_variant_get(self._variant, self._root, data_type)
        for member in self._members:
            value = value.getField(member)
        return value

    def variant(self) -> Column:
        return self._get("variant")

    def text(self) -> Column:
        """Return the content of a string, or compact JSON for any other non-null value."""
        return (
            restore_numbers(self._get("string")) if self._text is None else self._text
        )

    def elements(self) -> Column:
        """Return the array's elements as variants, or null if the value is not an array."""
        return self._get("array<variant>")

    def members(self) -> Column:
        """Return the object's members as a map of variants, or null if the value is not an object."""
        return self._get("map<string,variant>")

    def is_object(self) -> Column:
        return self._get("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self._get("array<struct<>>").isNotNull()

    def is_string(self) -> Column:
        return schema_of_variant(self.variant()) == "STRING"

    def is_blank(self) -> Column:
        """Return true for missing, null, ``""``, ``0``, ``false``, ``[]`` and ``{}``, but not for ``"0"``."""
        text = self.text()
        return (
            text.isNull()
            | (text == "")
            | (text.isin(*_BLANK_TEXTS) & ~self.is_string())
        )

    def read(self, data_type: str) -> Column:
        """Convert the value to a string, number, boolean or ``timestamp_ntz``, returning null on failure."""
        if data_type == "string":
            return self.text()
        if data_type in INTEGER_TYPES + FLOAT_TYPES:
            return parse_number(self.text(), data_type)
        if data_type == "boolean":
            return when(
                schema_of_variant(self.variant()) == "BOOLEAN", self._get("boolean")
            )
        if data_type == "timestamp_ntz":
            return parse_timestamp(self.text())
        raise ValueError(f"cannot read a JSON value as {data_type}")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but it cannot
    push such a filter down through a generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_parsed_json(
    df: DataFrame, text: Column | str, name: str = "parsed"
) -> DataFrame:
    """Add a variant column for :func:`parsed`, null unless ``text`` is exactly one strict JSON value."""
    wrapped_df = with_column_evaluated_once(df, name, parse_with_sentinel(text))
    validated_json = expr(
        f"IF(try_variant_get({name}, '$[1]', 'string') = '{SENTINEL}', {name}, NULL)"
    )
    return with_column_evaluated_once(wrapped_df, name, validated_json)


def with_fields(df: DataFrame, parent: Json, fields: Sequence[Field]) -> DataFrame:
    """Extract each field from the JSON object ``parent`` into a typed column."""
    members = {field: parent.at(*field.members) for field in fields}
    text_df = df.withColumns(
        {field.name: member.text() for field, member in members.items()}
    )
    return text_df.withColumns(
        {
            field.name: member.known_as(col(field.name)).read(field.data_type)
            for field, member in members.items()
        }
    )


def parsed(name: str = "parsed") -> Json:
    """Return an accessor for a column added by :func:`with_parsed_json`."""
    return Json(col(name), "$[0]")


def without_member(members: Column, name: str) -> Column:
    return map_filter(members, lambda key, _: key != name)

"""Split a JSON array into the raw text of its elements. Runs on executors.

Elements are not re-serialized, so numbers keep their full precision. There is no limit on size or nesting depth.
"""

from __future__ import annotations

import json
import re
from typing import Any, NamedTuple

OK = "ok"
# Possible error statuses for an array, in reporting order.
ERROR_STATUSES = ("missing", "unreadable", "invalid_json", "not_array", "empty")

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


class Element(NamedTuple):
    """An element as single-line JSON, with the offset and length of the target member's value (0 if absent)."""

    doc: str
    member_start: int = 0
    member_length: int = 0


class ArraySplitter:
    """Validates and splits JSON arrays, and locates one top-level ``member`` in the elements that have it."""

    def __init__(self, member: str | None = None):
        self._member = member
        # len() avoids converting numbers, and int() rejects NaN and Infinity, as strict JSON requires.
        self._scan = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=int
        ).raw_decode

    def split(self, content: bytes) -> tuple[str, list[Element]]:
        """Return ``OK`` and the elements, or one of ``ERROR_STATUSES`` and an empty list."""
        try:
            text = content.decode()
        except UnicodeDecodeError:
            return "unreadable", []
        try:
            start = _skip_whitespace(text, 0)
            elements, end = (
                self._elements(text, start)
                if text[start] == "["
                else (None, self._value(text, start)[1])
            )
        except (ValueError, IndexError):
            return "invalid_json", []
        if _skip_whitespace(text, end) < len(text):
            return "invalid_json", []
        return (
            (OK, elements)
            if elements
            else ("not_array" if elements is None else "empty", [])
        )

    def _elements(self, text: str, pos: int) -> tuple[list[Element], int]:
        elements, pos = [], _consume_token("[", text, pos)
        while text[pos] != "]":
            start = _consume_token(",", text, pos) if elements else pos
            value, end = self._value(text, start)
            # Line breaks can only occur between tokens, so they are safe to strip.
            doc = "".join(
                map(str.lstrip, text[start:end].replace("\r", "").split("\n"))
            )
            may_have_member = doc[0] == "{" and (value is None or self._member in value)
            elements.append(self._with_member(doc) if may_have_member else Element(doc))
            pos = _skip_whitespace(text, end)
        return elements, pos + 1

    def _with_member(self, doc: str) -> Element:
        pos = 0
        while doc[pos] != "}":
            name, start = self._name(doc, _skip_whitespace(doc, pos + 1))
            end = self._value(doc, start)[1]
            if name == self._member:
                return Element(doc, start, end - start)
            pos = _skip_whitespace(doc, end)
        return Element(doc)

    def _name(self, text: str, pos: int) -> tuple[str, int]:
        """Return the member name at ``pos`` and the start offset of its value."""
        _consume_token('"', text, pos)
        name, end = self._scan(text, pos)
        return name, _consume_token(":", text, _skip_whitespace(text, end))

    def _value(self, text: str, pos: int) -> tuple[Any, int]:
        try:
            return self._scan(text, pos)
        except RecursionError:
            return None, self._end_of_deep_value(text, pos)

    def _end_of_deep_value(self, text: str, pos: int) -> int:
        bracket_stack: list[str] = []
        while True:
            at_container_start = text[pos] in _CLOSING_BRACKETS
            if at_container_start:
                bracket_stack.append(_CLOSING_BRACKETS[text[pos]])
            pos = pos + 1 if at_container_start else self._scan(text, pos)[1]
            while (
                bracket_stack
                and text[pos := _skip_whitespace(text, pos)] == bracket_stack[-1]
            ):
                bracket_stack.pop()
                pos, at_container_start = pos + 1, False
            if not bracket_stack:
                return pos
            pos = pos if at_container_start else _consume_token(",", text, pos)
            pos = self._name(text, pos)[1] if bracket_stack[-1] == "}" else pos


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _consume_token(token: str, text: str, pos: int) -> int:
    if text[pos] != token:
        raise ValueError(f"expected {token} at {pos}")
    return _skip_whitespace(text, pos + 1)

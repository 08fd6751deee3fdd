"""Parse and serialize JSON without losing numeric precision.

A variant stores a number exactly only if it has no exponent and at most 38 digits. Other numbers are
therefore normalized before parsing: to plain decimal notation where that fits, and otherwise to a
sentinel-wrapped string of significant digits and exponent. Either way, equal numbers get the same representation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    rtrim,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

# Randomly generated per process so it cannot collide with input data. It never appears in query output.
SENTINEL = f"x{uuid.uuid4().hex}"

_MAX_EXACT_DIGITS = 38
_INEXACT = rf"-?[0-9](?:[0-9.]{{{_MAX_EXACT_DIGITS}}}|[0-9.]*+[eE])"
_MAY_CONTAIN_INEXACT = rf"[:,\[]\s*+{_INEXACT}"
# A number token includes any trailing colon, so a number used as an object key remains a parse error.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.0-9eE]++(?:\s*+:)?|[^-+.0-9eE"]++'
_NUMBER = (
    rf"\A(?={_INEXACT})(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?[0-9]++))?\z"
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _format_number(number: Column) -> Column:
    """Format a number from its ``sign``, ``digits`` (no leading or trailing zeros) and ``power`` of ten."""
    digits = number.digits
    n_digits = length(number.digits)
    power = number.power.cast("int")
    padded_digits = lpad(digits, greatest(n_digits, 1 - power), "0")
    plain = when(power >= 0, concat(digits, repeat(lit("0"), power))).otherwise(
        overlay(padded_digits, lit("."), length(padded_digits) + power + 1, 0)
    )
    fits_decimal = (
        greatest(n_digits, n_digits + number.power, -number.power) <= _MAX_EXACT_DIGITS
    )
    scientific = coalesce(
        concat(number.sign, digits, lit("e"), number.power), number.token
    )
    return (
        when(digits == "", "0")
        .when(fits_decimal & number.power.isNotNull(), concat(number.sign, plain))
        .otherwise(concat(lit(f'"{SENTINEL}'), scientific, lit(f'{SENTINEL}"')))
    )


def _normalize_token(token: Column) -> Column:
    sign, integer_part, fraction, exponent = (
        regexp_extract(token, _NUMBER, group) for group in range(1, 5)
    )
    raw_digits = concat(integer_part, fraction)
    n_trailing_zeros = length(raw_digits) - length(rtrim(raw_digits, lit("0")))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("decimal(36,0)")) + (
        n_trailing_zeros - length(fraction)
    )
    parts = {
        "token": token,
        "sign": sign,
        "digits": trim(raw_digits, lit("0")),
        "power": power,
    }
    number = struct(*(part.alias(name) for name, part in parts.items()))
    return when(token.rlike(_NUMBER), let(number, _format_number)).otherwise(token)


def parse_with_sentinel(text: Column | str) -> Column:
    """Parse into a variant array, which is ``[value, SENTINEL]`` if the text is exactly one strict JSON value.

    Spark's parser ignores trailing content after the first value; the sentinel confirms that there was none.
    """
    wrapped = concat(lit("["), text, lit(f',"{SENTINEL}"]'))
    normalized = array_join(
        transform(regexp_extract_all(wrapped, lit(_TOKEN), 0), _normalize_token), ""
    )
    return try_parse_json(
        when(wrapped.rlike(_MAY_CONTAIN_INEXACT), normalized).otherwise(wrapped)
    )


def parse_lossless(text: Column | str) -> Column:
    """Parse JSON into a variant to be serialized with :func:`canonical_json`; return null if parsing fails."""
    return try_variant_get(parse_with_sentinel(text), "$[0]", "variant")


def restore_numbers(text: Column) -> Column:
    """Convert sentinel-wrapped strings back to numbers in text extracted from a variant."""
    for marker in (f'"{SENTINEL}', f'{SENTINEL}"', SENTINEL):
        text = replace(text, lit(marker))
    return text


def canonical_json(value: Column) -> Column:
    """Serialize a variant to canonical JSON: sorted keys, no whitespace, minimal escaping and exact numbers."""
    return restore_numbers(to_json(value))

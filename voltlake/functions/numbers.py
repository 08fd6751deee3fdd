"""Numeric parsing helpers. Invalid values become null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")

# An ASCII decimal with optional sign, fraction and exponent. Spark's casts accept more (NaN, 1d, 0x1p3).
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_DIGITS = r"\A[0-9]++\z"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    return when(is_finite(col_name) & (col(col_name) > 0), col(col_name))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a decimal string as one of ``INTEGER_TYPES`` or ``FLOAT_TYPES``.

    Integers are exact up to 64 bits and are rounded half away from zero. Returns null for
    non-decimal input and for values outside the type's finite range.
    """
    is_decimal = text.rlike(_DECIMAL)
    if data_type in FLOAT_TYPES:
        number = text.try_cast(data_type)
        return when(is_decimal & is_finite(number), number)
    # Skip the decimal cast for values near zero, as it would expand an exponent such as e-999999999.
    is_near_zero = F.abs(text.try_cast("double")) < 0.25
    rounded = (
        when(is_near_zero, 0)
        .otherwise(text.try_cast("decimal(20,0)"))
        .try_cast(data_type)
    )
    return when(text.rlike(_DIGITS), text.try_cast(data_type)).when(is_decimal, rounded)

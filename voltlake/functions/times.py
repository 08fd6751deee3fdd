"""Helpers for ``timestamp_ntz`` values that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract

_EPOCH = datetime(1970, 1, 1)
_UTC_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})Z\z"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a string formatted like ``2024-02-29T13:05:00Z`` as ``timestamp_ntz``; null if invalid."""
    return regexp_extract(text, _UTC_TIME, 1).try_cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_ntz_lit(_EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of :func:`to_micros`."""
    return timestamp_ntz_lit(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros

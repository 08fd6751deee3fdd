"""Content digests for change detection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, sha2, struct, to_json

from voltlake.functions.exact_json import canonical_json, parse_lossless
from voltlake.functions.names import quoted

KEEP_NULLS = {"ignoreNullFields": "false"}


def value_digest(value: Column) -> Column:
    """Return the SHA-256 of a variant's canonical JSON, so equal values hash the same regardless of formatting."""
    return sha2(canonical_json(value), 256)


def json_digest(text: Column | str) -> Column:
    """Return the :func:`value_digest` of a JSON string, or null if it is not valid JSON."""
    return value_digest(parse_lossless(text))


def row_digest(column_names: Iterable[str]) -> Column:
    """Return the SHA-256 of the given columns, ignoring column order and the formatting of ``raw_json``."""
    values = [
        (
            coalesce(canonical_json(parse_lossless(name)), name).alias(name)
            if name == "raw_json"
            else quoted(name)
        )
        for name in sorted(column_names)
    ]
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return sha2(to_json(struct(*values), KEEP_NULLS | timestamp_options), 256)

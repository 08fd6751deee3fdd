"""String helpers, including country code handling for file names and locales."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    translate,
)

COUNTRY_FILE_GLOB = "pois_[A-Z][A-Z].json"
_COUNTRY_FILE = r"\Apois_([A-Z]{2})\.json\z"


def quoted(name: str) -> str:
    """Backtick-quote a column or field name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def country_file_name(country_code: Column | str) -> Column:
    return concat(lit("pois_"), country_code, lit(".json"))


def country_from_file_name(file_name: Column | str) -> Column:
    """``DE`` for exactly ``pois_DE.json``; null for any other name, such as ``pois_all.json``."""
    return nullif(regexp_extract(file_name, _COUNTRY_FILE, 1), lit(""))


def country_from_locale(locale: Column | str) -> Column:
    """Return the part of a locale after its last underscore (``DE`` for ``de_DE``), or null if empty."""
    return nullif(substring_index(locale, "_", -1), lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

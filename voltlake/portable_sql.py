"""DuckDB SQL reference implementations of the jobs, over views named after the input tables.

Each query is named after its job and stored in the adjacent ``sql`` directory. The tests compare job
output against these queries. Queries may use the common table expressions (CTEs) in
``plans/sql/_shared.sql`` and the single-argument macros below.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_IS_DECIMAL_SQL = (
    r"regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
_ROUNDED_DECIMAL_SQL = (
    f"CASE WHEN {_IS_DECIMAL_SQL} THEN round(try_cast({{0}} AS DECIMAL(38, 18))) END"
)
_MACROS = {
    "as_bigint": f"try_cast({_ROUNDED_DECIMAL_SQL} AS BIGINT)",
    "as_int": f"try_cast({_ROUNDED_DECIMAL_SQL} AS INTEGER)",
    "as_double": f"CASE WHEN {_IS_DECIMAL_SQL} AND isfinite(try_cast({{0}} AS DOUBLE)) THEN try_cast({{0}} AS DOUBLE) END",
    "full_upper": "upper(replace({0}, 'ß', 'SS'))",
    "is_blank": """(coalesce({0}::VARCHAR, 'null') IN ('null', '""', '0', '0.0', 'false', '[]', '{{}}'))""",
    "canonical": r"""regexp_replace(json_normalize({0}), '("(?:[^"\\]|\\.)*")|\.0([,}}\]]|$)', '\1\2', 'g')""",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})(\([^()]*\))")
_CTE_NAME_PATTERN = re.compile(r"^(\w+) AS \(", re.MULTILINE)


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = [
        files(package) / "sql" for package in ("voltlake.plans", "voltlake.streaming")
    ]
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def get_job_sql(job_name: str) -> str:
    """Return the self-contained reference query for a job."""
    return expand_query(_find_sql_files()[job_name].read_text(encoding="utf-8"))


def expand_query(query: str) -> str:
    """Prepend the shared CTEs if the query references any of them, then expand macros."""
    shared_ctes = _find_sql_files()["_shared"].read_text(encoding="utf-8")
    if set(_CTE_NAME_PATTERN.findall(shared_ctes)) & set(re.findall(r"\w+", query)):
        query = f"{shared_ctes}SELECT * FROM (\n{query})"
    return _MACRO_CALL.sub(lambda match: _MACROS[match[1]].format(match[2]), query)

"""Classify and explode response bodies and file contents that should each contain one JSON array of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    overlay,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from voltlake.functions.array_text import OK, ArraySplitter, Element
from voltlake.functions.json_values import parsed, with_parsed_json
from voltlake.operators.extract import TAG_FIELD, site_uuid

ELEMENT_TYPE = pa.struct(zip(Element._fields, (pa.string(), pa.int32(), pa.int32())))
_CLASSIFICATION_TYPE = pa.struct({"status": pa.string(), "n_docs": pa.int64()})

_CHUNK_CHARS = 1 << 20
# Per-element overhead added to the text length, so that chunks of tiny elements are also bounded.
_ELEMENT_CHARS = 64


def _split_arrays(contents: pa.Array) -> Iterator[tuple[str, list[Element]]]:
    splitter = ArraySplitter(TAG_FIELD)
    return (splitter.split(content.as_py() or b"") for content in contents)


def _classify_contents(contents: pa.Array) -> pa.Array:
    return pa.array(
        [
            (status, len(array_elements))
            for status, array_elements in _split_arrays(contents)
        ],
        _CLASSIFICATION_TYPE,
    )


def _iter_element_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each row's elements, chunked to limit memory since Python objects take several times the raw size."""
    for contents in batches:
        buffer, n_chars = [], 0
        for n_rows, (_, array_elements) in enumerate(_split_arrays(contents), start=1):
            buffer.append(array_elements)
            n_chars += sum(
                len(element.doc) + _ELEMENT_CHARS for element in array_elements
            )
            if n_chars >= _CHUNK_CHARS or n_rows == len(contents):
                yield pa.array(buffer, pa.list_(ELEMENT_TYPE))
                buffer, n_chars = [], 0


def _request_failure_status() -> Column:
    is_network_error = expr("error IS NOT NULL OR http_status IS NULL")
    return when(is_network_error, "network_error").when(
        col("http_status") != 200, "http_error"
    )


def successful_response_body() -> Column:
    """Return ``body`` as binary, or null if the request failed."""
    return when(_request_failure_status().isNull(), col("body").cast("binary"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``n_docs`` to a DataFrame with ``http_status``, ``body`` and ``error`` columns.

    The status is the first match among ``network_error``, ``http_error``, ``invalid_json``,
    ``not_array``, ``empty`` and ``ok``.
    """
    classification = arrow_udf(
        _classify_contents, from_arrow_type(_CLASSIFICATION_TYPE)
    ).asNondeterministic()(successful_response_body())
    status = coalesce(
        _request_failure_status(),
        expr("replace(_verdict.status, 'unreadable', 'invalid_json')"),
    )
    classified_df = responses.withColumn("_verdict", classification)
    return classified_df.withColumns(
        {"status": status, "n_docs": col("_verdict.n_docs")}
    ).drop("_verdict")


def is_successful() -> Column:
    return col("status").isin(OK, "empty")


def elements(df: DataFrame, content: Column, *lineage_cols: str) -> DataFrame:
    """Explode each JSON array in binary ``content`` into rows of ``lineage_cols``, ``pos`` and ``doc`` (the element text)."""
    array_elements = arrow_udf(
        _iter_element_chunks, from_arrow_type(pa.list_(ELEMENT_TYPE))
    )(content)
    return df.select(
        *lineage_cols, posexplode(array_elements).alias("pos", "element")
    ).select(*lineage_cols, "pos", "element.*")


def is_object() -> Column:
    return col("doc").startswith("{")


def with_uuid(elements_df: DataFrame) -> DataFrame:
    """Add each element's ``poi_uuid``, which is null unless the element is a site document."""
    return (
        with_parsed_json(elements_df, "doc")
        .withColumn("poi_uuid", site_uuid(parsed()))
        .drop("parsed")
    )


def tag_with_country_code(country_code: Column) -> Column:
    """Set ``TAG_FIELD`` to a two-letter ``country_code`` in an object element's JSON text, leaving the rest unchanged."""
    value = concat(lit('"'), country_code, lit('"'))
    comma = when(col("doc").rlike(r"\A\{\s*\}"), "").otherwise(",")
    replaced = overlay("doc", value, col("member_start") + 1, "member_length")
    inserted = overlay("doc", concat(lit(f'{{"{TAG_FIELD}":'), value, comma), 1, 1)
    return when(col("member_start") > 0, replaced).otherwise(inserted)

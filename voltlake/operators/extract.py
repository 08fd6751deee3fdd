"""Split site documents into site rows, connection rows and rejected records.

:func:`parse_and_validate` parses each document once; the downstream transformations use its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    transform,
    when,
    zip_with,
)

from voltlake.functions.digests import json_digest
from voltlake.functions.exact_json import canonical_json
from voltlake.functions.json_values import (
    Field,
    Json,
    parsed,
    with_fields,
    with_column_evaluated_once,
    with_parsed_json,
)
from voltlake.operators.ranking import Precedence
from voltlake.schemas import MAX_COUNTRY_LENGTH, SITE_VALUE_COLUMNS

# Output columns and their JSON paths in the source documents.
SITE_FIELDS = (
    Field("country_code", "AddressInfo.Country.ISOCode"),
    Field("title", "AddressInfo.Title"),
    Field("latitude", "AddressInfo.Latitude", "double"),
    Field("longitude", "AddressInfo.Longitude", "double"),
)
CONNECTION_FIELDS = (
    Field("connection_type", "ConnectionType.Title"),
    Field("power_kw", "PowerKW", "double"),
    Field("voltage", "Voltage", "int"),
    Field("amperage", "Amps", "int"),
)
OPERATOR = Field("operator", "OperatorInfo.Title")

# Top-level field holding the country a document was fetched for, as opposed to the country in its address.
TAG_FIELD = "country_code"

WELL_FORMED_COLUMN = "_well_formed"

FIRST_RECORD_PRECEDENCE = Precedence(lowest=("source_file", "pos"))
LATEST_RECORD_PRECEDENCE = Precedence(highest="run_no", lowest=("source_file", "pos"))


def site_uuid(document: Json) -> Column:
    """Return the document's ``UUID`` as a string, or null if it is blank or the document is not an object."""
    return _null_if_blank(document.at("UUID"), "string")


def parse_id(obj: Json) -> Column:
    """Return the object's ``ID`` as a bigint, or null if it is blank (including zero) or not a number."""
    return _null_if_blank(obj.at("ID"), "bigint")


def _null_if_blank(key: Json, data_type: str) -> Column:
    return when(~key.is_blank(), key.read(data_type))


def _with_key(df: DataFrame, col_name: str, key: Json, data_type: str) -> DataFrame:
    return with_column_evaluated_once(
        df.withColumn(col_name, key.text()),
        col_name,
        _null_if_blank(key.known_as(col(col_name)), data_type),
    )


def mark_well_formed(documents: DataFrame) -> DataFrame:
    """Mark documents as valid JSON, so that any nested too deeply to parse are rejected as ``beyond_limits``."""
    return documents.withColumn(WELL_FORMED_COLUMN, lit(True))


def parse_and_validate(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Parse and validate the JSON text in ``doc`` without dropping any rows.

    Adds ``poi_uuid`` (null unless the text is a site document: an object with a non-blank UUID),
    the site fields, ``elements`` (the raw connection array) and ``reason`` (the rejection reason;
    null for valid documents). ``extra_cols`` adds further columns derived from :func:`parsed`.
    """
    document = parsed()
    keyed_df = _with_key(
        with_parsed_json(documents, "doc"), "poi_uuid", document.at("UUID"), "string"
    )
    reason = (
        when(
            isnotnull("poi_uuid"),
            when(length("country_code") > MAX_COUNTRY_LENGTH, "country_too_long"),
        )
        .when(
            isnull("parsed"),
            (
                "beyond_limits"
                if WELL_FORMED_COLUMN in documents.columns
                else "invalid_json"
            ),
        )
        .when(document.is_object(), "blank_uuid")
        .otherwise("not_object")
    )
    derived_cols = {
        "elements": document.at("Connections").elements(),
        "reason": reason,
        **extra_cols,
    }
    return (
        with_fields(keyed_df, document, SITE_FIELDS)
        .withColumns(derived_cols)
        .drop("parsed")
    )


def parse_site_documents(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Parse documents and keep those with a site UUID, including any that fail validation."""
    return parse_and_validate(documents, **extra_cols).filter("poi_uuid IS NOT NULL")


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL")


def element() -> Json:
    """Return a JSON accessor for the array element in the ``element`` column."""
    return Json(col("element"))


def _with_connection_id(elements_df: DataFrame) -> DataFrame:
    return _with_key(elements_df, "connection_id", element().at("ID"), "bigint")


def extract_connection_keys(parsed_df: DataFrame) -> DataFrame:
    """Explode connections into one row per element with a valid ID, adding ``child_pos``, ``element`` and ``connection_id``."""
    # posexplode_outer stops Spark from inferring a non-empty filter that would recompute the array.
    elements_df = parsed_df.selectExpr(
        "*", "posexplode_outer(elements) AS (child_pos, element)"
    )
    keyed_df = _with_connection_id(
        elements_df.drop("doc", "elements", "reason", *SITE_VALUE_COLUMNS)
    )
    return keyed_df.filter("connection_id IS NOT NULL")


def with_connection_fields(connections: DataFrame) -> DataFrame:
    return with_fields(connections, element(), CONNECTION_FIELDS)


def connections_in(parsed_df: DataFrame) -> DataFrame:
    """Return the output of :func:`extract_connection_keys` with each connection's typed fields added."""
    return with_connection_fields(extract_connection_keys(parsed_df))


def connection_ids() -> Column:
    """Return the valid connection ids of a parsed document, preserving order and duplicates."""
    raw_ids = transform("elements", lambda item: Json(item).at("ID").text())
    ids = zip_with(
        "elements",
        raw_ids,
        lambda item, raw_id: _null_if_blank(
            Json(item).at("ID").known_as(raw_id), "bigint"
        ),
    )
    return array_compact(ids)


def with_site_payload(sites: DataFrame) -> DataFrame:
    """Add ``raw_json`` (the original document text) and ``payload_hash``, which is independent of JSON formatting."""
    return sites.withColumns(
        {"raw_json": col("doc"), "payload_hash": json_digest("doc")}
    ).drop("doc")


def with_connection_payload(connections: DataFrame) -> DataFrame:
    """Add ``raw_json`` (the element serialized as canonical JSON) and its ``payload_hash``."""
    serialized_df = connections.withColumn(
        "raw_json", canonical_json(col("element"))
    ).drop("element")
    return serialized_df.withColumn("payload_hash", sha2("raw_json", 256))


def get_rejected_records(parsed_df: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return rejected documents and connections with their ``reason`` and ``text``; ``child_pos`` is -1 for a document."""
    records = parsed_df.selectExpr(
        *lineage_cols,
        "poi_uuid",
        "reason",
        "IF(reason IS NULL, NULL, doc) AS text",
        "posexplode_outer(IF(reason IS NULL, elements, NULL)) AS (child_pos, element)",
    )
    is_rejected = (
        "reason IS NOT NULL OR (child_pos IS NOT NULL AND connection_id IS NULL)"
    )
    rejected_df = _with_connection_id(records).filter(is_rejected)
    element_reason = (
        when(~element().is_object(), "child_not_object")
        .when(element().at("ID").is_blank(), "blank_child_id")
        .otherwise("bad_child_id")
    )
    return rejected_df.select(
        *lineage_cols,
        coalesce("child_pos", lit(-1)).alias("child_pos"),
        "poi_uuid",
        coalesce("reason", element_reason).alias("reason"),
        coalesce("text", canonical_json(col("element"))).alias("text"),
    )

"""Jobs that extract rows from pending documents without touching the stored tables."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from voltlake.functions.digests import value_digest
from voltlake.functions.exact_json import canonical_json
from voltlake.functions.json_values import Json, parsed, with_parsed_json
from voltlake.functions.names import quoted
from voltlake.functions.numbers import parse_number
from voltlake.operators import extract, shapes
from voltlake.operators.joins import skew_join
from voltlake.schemas import CONNECTION_VALUE_COLUMNS, SITE_VALUE_COLUMNS
from voltlake.sources.tables import read_pending_documents
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import materialize, repartition_for_parallelism

LOCATION_COLUMNS = ("source_file", "pos")
# Lineage columns in wide tables are prefixed with an underscore to avoid colliding with JSON field names.
_SOURCE_DOCUMENT_COLUMNS = ("source_file AS _file", "pos AS _pos", "doc")
_COLUMN_MAPPING_TYPE = pa.struct(
    {
        "members": pa.list_(pa.string()),
        "table_name": pa.string(),
        "column_name": pa.string(),
    }
)
COLUMNS_PER_TABLE = 1000


def extract_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed row from each site document, keeping the full document as ``raw_json``."""
    sites_df = extract.parse_site_documents(read_pending_documents(spark, data_dir))
    return sites_df.selectExpr(
        *LOCATION_COLUMNS, "poi_uuid", *SITE_VALUE_COLUMNS, "doc AS raw_json"
    )


def extract_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed row for each connection in the site documents, keeping the array element as ``raw_json``."""
    connections_df = extract.connections_in(
        extract.parse_site_documents(read_pending_documents(spark, data_dir))
    )
    raw_json = canonical_json(col("element")).alias("raw_json")
    return connections_df.select(
        *LOCATION_COLUMNS,
        "child_pos",
        "poi_uuid",
        "connection_id",
        *CONNECTION_VALUE_COLUMNS,
        raw_json,
    )


def drop_missing_parent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending documents that have a UUID, unchanged except for an added ``poi_uuid`` column."""
    documents_df = read_pending_documents(spark, data_dir)
    return extract.parse_site_documents(documents_df).select(
        "poi_uuid", *documents_df.columns
    )


def drop_missing_child_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source location and composite key of each connection that has a valid ID."""
    connections_df = extract.extract_connection_keys(
        extract.parse_site_documents(read_pending_documents(spark, data_dir))
    )
    return connections_df.select(
        *LOCATION_COLUMNS, "child_pos", "poi_uuid", "connection_id"
    )


def rejected_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine every document and connection that a load rejects, with its text and rejection reason."""
    rejected_df = extract.get_rejected_records(
        extract.parse_and_validate(read_pending_documents(spark, data_dir)),
        *LOCATION_COLUMNS,
    )
    return (
        Warehouse(spark, work_dir)
        .write("rejected_records", rejected_df.distinct())
        .drop("text")
    )


def payload_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a canonical content hash for each site document and count the documents that share it."""
    sites_df = extract.parse_site_documents(
        read_pending_documents(spark, data_dir),
        payload_hash=value_digest(parsed().variant()),
    )
    hashed_df = materialize(
        sites_df.select(*LOCATION_COLUMNS, "poi_uuid", "payload_hash").distinct()
    )
    hash_counts_df = hashed_df.groupBy("payload_hash").agg(expr("count(*) AS n_same"))
    return skew_join(hashed_df, hash_counts_df, "payload_hash")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, sites and connections per fetched country and in total, including duplicates."""
    validated_df = extract.parse_and_validate(read_pending_documents(spark, data_dir))
    n_connections = when(isnotnull("poi_uuid"), array_size(extract.connection_ids()))
    country_counts_df = materialize(
        validated_df.groupBy("source_key").agg(
            count("*").alias("n_docs"),
            count("poi_uuid").alias("n_pois"),
            zeroifnull(F.sum(n_connections)).alias("n_connections"),
        )
    )
    count_cols = country_counts_df.columns[1:]
    total_df = country_counts_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    return country_counts_df.selectExpr(
        "false AS is_total", "source_key", *count_cols
    ).unionByName(
        total_df.selectExpr("true AS is_total", "NULL AS source_key", *count_cols)
    )


def _prepare_for_flattening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the documents evenly and parse them. Traversing a document costs far more than shuffling it."""
    return with_parsed_json(
        repartition_for_parallelism(
            read_pending_documents(spark, data_dir).selectExpr(
                *_SOURCE_DOCUMENT_COLUMNS
            )
        ),
        "doc",
    )


def flatten_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``flat_documents`` with one column per nested field in any document, and return the main columns."""
    documents_df = _prepare_for_flattening(spark, data_dir)
    output_types = {
        "ID": "bigint",
        "UUID": "string",
        "AddressInfo_Title": "string",
        "AddressInfo_Latitude": "double",
        "AddressInfo_Country_ISOCode": "string",
        "OperatorInfo_Title": "string",
        "Access_Hours_Note": "string",
    }
    flattened_df = _write_flattened(
        Warehouse(spark, work_dir),
        "flat_documents",
        documents_df,
        parsed(),
        ["_file", "_pos"],
        output_types,
    )
    return flattened_df.toDF(*LOCATION_COLUMNS, *output_types, "n_filled")


def flatten_children(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``flat_connections`` with one column per field in any connection, plus the site's numeric ID."""
    connections_df = _prepare_for_flattening(spark, data_dir).select(
        "_file",
        "_pos",
        parsed().at("ID").read("bigint").alias("_poi_id"),
        posexplode(parsed().at("Connections").elements()).alias(
            "_child_pos", "element"
        ),
    )
    output_types = {
        "ID": "string",
        "ConnectionType_Title": "string",
        "CurrentType_Title": "string",
        "PowerKW": "double",
        "CableLengthM": "double",
    }
    passthrough_cols = ["_file", "_pos", "_child_pos", "_poi_id"]
    flattened_df = _write_flattened(
        Warehouse(spark, work_dir),
        "flat_connections",
        connections_df,
        extract.element(),
        passthrough_cols,
        output_types,
    )
    return flattened_df.toDF(
        *LOCATION_COLUMNS, "child_pos", "POI_ID", *output_types, "n_filled"
    )


def _write_flattened(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    value: Json,
    passthrough_cols: list[str],
    output_types: dict[str, str],
) -> DataFrame:
    """Write flattened objects and return ``passthrough_cols``, the ``output_types`` columns and a non-null leaf count.

    Columns beyond ``COLUMNS_PER_TABLE`` overflow into ``<name>_2`` and subsequent tables, each of which repeats
    the passthrough columns. ``<name>_columns`` maps each path to its table and column.
    """
    leaves = shapes.discover_leaves(df, value, passthrough_cols)
    leaves_by_table = {
        f"{name}_{n}" if n > 1 else name: leaves[start : start + COLUMNS_PER_TABLE]
        for n, start in enumerate(
            range(0, len(leaves) or 1, COLUMNS_PER_TABLE), start=1
        )
    }
    column_mappings = [
        (leaf.members, table, leaf.column)
        for table, table_leaves in leaves_by_table.items()
        for leaf in table_leaves
    ]
    mapping_df = warehouse.spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(column_mappings, _COLUMN_MAPPING_TYPE))
    )
    objects_df = df.filter(value.is_object())
    wide_tables = (
        (table, shapes.flatten(objects_df, value, table_leaves, passthrough_cols))
        for table, table_leaves in leaves_by_table.items()
    )
    warehouse.write_all(*wide_tables, (f"{name}_columns", mapping_df.coalesce(1)))

    def read_summary(table: str) -> DataFrame:
        leaf_cols = [
            col(quoted(leaf.column)).alias(leaf.name)
            for leaf in leaves_by_table[table]
            if leaf.name in output_types
        ]
        non_null_count = shapes.n_filled(
            [leaf.column for leaf in leaves_by_table[table]]
        ).alias(f"_in_{table}")
        return warehouse.read(table).select(
            struct(*passthrough_cols).alias("_row"), *leaf_cols, non_null_count
        )

    joined_df = reduce(
        lambda left, right: skew_join(left, right.distinct(), "_row"),
        map(read_summary, leaves_by_table),
    )
    output_cols = (
        _cast_column_or_null(joined_df, column, data_type)
        for column, data_type in output_types.items()
    )
    return joined_df.select(
        "_row.*", *output_cols, sum(col(f"_in_{table}") for table in leaves_by_table)
    )


def _cast_column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Cast a flattened column to ``data_type`` regardless of its inferred type, or return null if it is missing."""
    string_col = (col(name) if name in df.columns else lit(None)).cast("string")
    return string_col if data_type == "string" else parse_number(string_col, data_type)

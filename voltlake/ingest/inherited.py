"""Read and repair tables written by the legacy loader."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnan, when

from voltlake.functions.digests import json_digest, row_digest
from voltlake.functions.json_values import parsed, with_parsed_json
from voltlake.schemas import CONNECTIONS, SITES, Table
from voltlake.sources.tables import table_path
from voltlake.storage.warehouse import Warehouse

LEGACY_SITES = replace(SITES, foreign_digests=True)
LEGACY_CONNECTIONS = replace(CONNECTIONS, foreign_digests=True)

_JSON_STRING_START = r'\A[ \t\r\n]*"'


def open_legacy_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> Warehouse:
    """Open a warehouse seeded from ``stored_pois`` and ``stored_connections``, which are never modified."""
    warehouse = Warehouse(spark, work_dir)
    warehouse.attach(LEGACY_SITES, table_path(data_dir, "stored_pois"))
    warehouse.attach(LEGACY_CONNECTIONS, table_path(data_dir, "stored_connections"))
    return warehouse


def with_decoded_json(df: DataFrame, output_col: str) -> DataFrame:
    """Copy ``raw_json`` to ``output_col``, unwrapping double-encoded JSON objects."""
    raw_json = col("raw_json")
    parsed_df = with_parsed_json(
        df, when(raw_json.rlike(_JSON_STRING_START), raw_json), "_outer"
    )
    inner_json = parsed("_outer").text()
    decoded = when(parsed("_inner").is_object(), inner_json).otherwise(raw_json)
    return (
        with_parsed_json(parsed_df, inner_json, "_inner")
        .withColumn(output_col, decoded)
        .drop("_outer", "_inner")
    )


def repair_rows(df: DataFrame) -> DataFrame:
    """Decode double-encoded ``raw_json``, replace NaN with null, and flag changed rows as ``repaired``."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    repair_conditions = [
        "NOT _decoded <=> raw_json",
        *(f"isnan({name})" for name in double_columns),
    ]
    nan_replacements = {name: when(~isnan(name), col(name)) for name in double_columns}
    return (
        with_decoded_json(df, "_decoded")
        .withColumns(
            {
                **nan_replacements,
                "raw_json": col("_decoded"),
                "repaired": expr(" OR ".join(repair_conditions)),
            }
        )
        .drop("_decoded")
    )


def with_recomputed_digest(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns with the loader's ``payload_hash``, or a row hash if there is no document."""
    value_columns = [
        name
        for name in table.columns
        if name not in (table.serial, "created_at", "updated_at", "payload_hash")
    ]
    digest = coalesce(json_digest("raw_json"), row_digest(value_columns))
    return df.withColumn("payload_hash", digest).select(*table.columns)

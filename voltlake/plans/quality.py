"""Data quality jobs that check documents and stored tables for consistency and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    expr,
    spark_partition_id,
    struct,
)

from voltlake.functions import geo
from voltlake.functions.digests import value_digest
from voltlake.functions.exact_json import parse_lossless
from voltlake.functions.json_values import (
    Json,
    parsed,
    with_parsed_json,
    without_member,
)
from voltlake.functions.numbers import positive_or_null
from voltlake.operators import extract
from voltlake.operators.joins import skew_join
from voltlake.operators.shapes import count_json_paths
from voltlake.schemas import CONNECTIONS, SITE_VALUE_COLUMNS
from voltlake.sources.tables import (
    read_table,
    stored_connections,
    read_stored_sites,
    read_pending_documents,
)
from voltlake.storage.workspace import materialize

_SKETCH_GROUPS = 64


def raw_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose columns or connection rows do not match the document stored in ``raw_json``."""
    audit_columns = ("poi_uuid", *SITE_VALUE_COLUMNS)
    sites = read_stored_sites(spark, data_dir)
    validated = extract.parse_and_validate(
        sites.select(
            struct(*audit_columns).alias("stored"), col("raw_json").alias("doc")
        )
    )
    diff_sql = ", ".join(
        f"IF(stored.{name} <=> {name}, NULL, '{name}')" for name in audit_columns
    )
    documents = materialize(
        validated.select(
            "stored.poi_uuid",
            expr("poi_uuid IS NOT NULL AS has_document"),
            expr(
                f"IF(poi_uuid IS NULL, array('no_document'), array_compact(array({diff_sql}))) AS problems"
            ),
            array_distinct(extract.connection_ids()).alias("connection_ids"),
        )
    )
    column_mismatches = documents.selectExpr(
        "poi_uuid", "explode(problems) AS problem", "1L AS n"
    )

    valid_documents = documents.filter("has_document")
    document_keys = valid_documents.selectExpr(
        "poi_uuid", "explode(connection_ids) AS connection_id", "true AS listed"
    )
    stored_keys = stored_connections(spark, data_dir).selectExpr(
        *CONNECTIONS.key, "false AS listed"
    )
    by_key = document_keys.unionByName(stored_keys).groupBy(*CONNECTIONS.key)
    key_stats = by_key.agg(
        expr("max(listed) AS listed"),
        expr("count(*) AS n"),
        expr("min(listed) AS unstored"),
    )
    connection_mismatches = (
        key_stats.filter("listed = unstored")
        .groupBy(
            "poi_uuid",
            expr("IF(listed, 'connection_missing', 'connection_extra') AS problem"),
        )
        .agg(F.sum("n").alias("n"))
        .join(valid_documents, "poi_uuid", "left_semi")
    )
    return column_mismatches.unionByName(connection_mismatches)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with conflicting duplicates in a run, where keep-first deduplication loses data.

    The tag field is ignored. Documents are hashed only for sites that occur more than once in a run.
    """
    dedup_key = ["run_no", "poi_uuid"]
    record_key = extract.FIRST_RECORD_PRECEDENCE.columns
    documents = read_pending_documents(spark, data_dir)
    records = materialize(
        extract.parse_site_documents(documents)
        .select(*dedup_key, *record_key)
        .distinct()
    )
    duplicates = skew_join(
        records,
        records.groupBy(*dedup_key).count().filter("count > 1"),
        dedup_key,
        "left_semi",
    )
    untagged = without_member(Json(parse_lossless("doc")).members(), extract.TAG_FIELD)
    hashed_duplicates = skew_join(
        documents.drop("run_no"), duplicates, record_key
    ).select(
        *dedup_key, *record_key, "source_key", value_digest(untagged).alias("digest")
    )
    duplicate_stats = (
        hashed_duplicates.distinct()
        .groupBy(*dedup_key)
        .agg(
            expr("count(*) AS n_copies"),
            expr("count(DISTINCT digest) AS n_variants"),
            expr("count(DISTINCT source_key) AS n_sources"),
            expr("min(struct(source_file AS kept_file, pos AS kept_pos)) AS kept"),
        )
    )
    return duplicate_stats.filter("n_variants > 1").select(
        *dedup_key, "n_copies", "n_variants", "n_sources", "kept.*"
    )


def country_tag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents whose address country differs from the country they were fetched for."""
    group_columns = ["source_key", "country_code"]
    sites = extract.parse_site_documents(
        read_pending_documents(spark, data_dir)
    ).filter("NOT country_code <=> source_key")
    counts = (
        sites.select(*group_columns, "poi_uuid", "source_file", "pos")
        .distinct()
        .groupBy(*group_columns)
        .agg(expr("count(*) AS n_docs"), expr("count(DISTINCT poi_uuid) AS n_sites"))
    )
    kind_sql = """CASE WHEN country_code IS NULL THEN 'missing'
                   WHEN upper(country_code) = source_key THEN 'wrong_case'
                   WHEN iso_code IS NOT NULL THEN 'other_country'
                   ELSE 'invalid' END AS kind"""
    with_countries = counts.join(
        read_table(spark, data_dir, "countries"),
        expr("country_code = iso_code"),
        "left",
    )
    return with_countries.selectExpr(*group_columns, kind_sql, "n_docs", "n_sites")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift with occurrence counts and the first and last run for each JSON path and type."""
    documents = (
        read_table(spark, data_dir, "site_docs")
        .select("source_file", "pos", "run_no", "doc")
        .distinct()
    )
    return (
        count_json_paths(with_parsed_json(documents, "doc"), parsed(), ["run_no"])
        .groupBy("path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_docs").alias("n_docs"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
        )
    )


def completeness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites missing a title, coordinates or connections, and connections missing power, per country."""
    connection_stats = (
        stored_connections(spark, data_dir)
        .groupBy("poi_uuid")
        .agg(
            count("*").alias("n_connections"),
            count_if(positive_or_null("power_kw").isNull()).alias("n_without_power"),
        )
    )
    return (
        read_stored_sites(spark, data_dir)
        .join(connection_stats, "poi_uuid", "left")
        .groupBy("country_code")
        .agg(
            expr("count(*) AS n_sites"),
            expr("count_if(title IS NULL OR title = '') AS n_untitled"),
            (count("*") - count_if(geo.has_valid_coordinates())).alias("n_unlocated"),
            expr("count_if(latitude = 0 AND longitude = 0) AS n_at_origin"),
            expr("count_if(n_connections IS NULL) AS n_childless"),
            expr("zeroifnull(sum(n_connections)) AS n_connections"),
            expr("zeroifnull(sum(n_without_power)) AS n_without_power"),
        )
    )


def frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Detect likely placeholders: titles and UUIDs that occur in at least ``share`` of the site documents.

    Fixed-size frequent-items sketches are merged in two stages to avoid shuffling individual values.
    Their error is under ``share / 4``, so every value with a frequency of at least ``share`` is
    reported and none below ``share / 2``.
    """
    max_tracked = int(16 / share)
    top_k = int(2 / share)
    sites = extract.parse_site_documents(read_pending_documents(spark, data_dir))
    values = sites.selectExpr(
        "stack(2, 'title', title, 'poi_uuid', poi_uuid) AS (field, value)"
    )
    partial_sketches = (
        values.withColumn("part", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("field", "part")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
            expr("count(*) AS n_docs"),
        )
    )
    sketches = partial_sketches.groupBy("field").agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        expr("sum(n_docs) AS n_docs"),
    )
    estimates = sketches.selectExpr(
        "field",
        "n_docs",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, approx_count)",
    )
    return estimates.filter(
        f"value IS NOT NULL AND approx_count >= {0.75 * share}D * n_docs"
    ).drop("n_docs")

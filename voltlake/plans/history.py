"""Jobs that use per-run documents to reconstruct the history that upserts overwrite."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, min_by, struct, when

from voltlake.functions.json_values import parsed, with_parsed_json
from voltlake.functions.times import timestamp_ntz_lit
from voltlake.operators import extract, versions
from voltlake.operators.joins import skew_join
from voltlake.operators.lookups import with_connection_count
from voltlake.operators.shapes import leaf_differences
from voltlake.schemas import SITE_VALUE_COLUMNS
from voltlake.sources.tables import (
    read_table,
    stored_connections,
    read_stored_sites,
    read_pending_documents,
)
from voltlake.storage.warehouse import Warehouse
from voltlake.storage.workspace import materialize


def site_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 site history: one row per version, with its document and valid run range."""
    site_snapshots = versions.deduplicate_per_run(
        extract.filter_valid(
            extract.parse_and_validate(read_pending_documents(spark, data_dir))
        )
    )
    history = versions.site_versions(site_snapshots).select(
        "poi_uuid",
        "version",
        "from_run",
        "to_run",
        "n_runs",
        *SITE_VALUE_COLUMNS,
        "raw_json",
        "payload_hash",
    )
    return (
        Warehouse(spark, work_dir)
        .write("site_history", history)
        .drop("raw_json", "payload_hash")
    )


def rebuild_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    moment: datetime = datetime(2025, 3, 25),
) -> DataFrame:
    """Write a snapshot of the site table as of ``moment``, flagging rows that later documents change."""
    valid_records = extract.filter_valid(
        extract.parse_and_validate(read_pending_documents(spark, data_dir))
    )
    rank = extract.LATEST_RECORD_PRECEDENCE.rank()
    values = struct(*SITE_VALUE_COLUMNS, "run_no")
    latest_records = valid_records.groupBy("poi_uuid").agg(
        min_by(values, when(col("landed_at") <= timestamp_ntz_lit(moment), rank)).alias(
            "landed"
        ),
        min_by(values, rank).alias("newest"),
    )
    stored = read_stored_sites(spark, data_dir).withColumn(
        "run_no", lit(None).cast("int")
    )
    all_sites = latest_records.join(
        stored.select("poi_uuid", values.alias("stored")), "poi_uuid", "full"
    )
    change_condition = " OR ".join(
        f"NOT past.{name} <=> newest.{name}" for name in SITE_VALUE_COLUMNS
    )
    snapshot = (
        all_sites.withColumn("past", coalesce("landed", "stored"))
        .filter("past IS NOT NULL")
        .selectExpr(
            "poi_uuid",
            "past.*",
            f"newest IS NOT NULL AND ({change_condition}) AS changed_since",
        )
    )
    return Warehouse(spark, work_dir).write(
        f"pois_as_of_{moment:%Y%m%d_%H%M%S}", snapshot
    )


def run_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and unchanged sites between each country's consecutive downloads."""
    download_key = ["source_key", "run_no"]
    sites = extract.parse_site_documents(read_pending_documents(spark, data_dir))
    site_window = Window.partitionBy("source_key", "poi_uuid").orderBy("run_no")
    site_diffs = versions.deduplicate_per_run(sites, "source_key").select(
        *download_key,
        lag("run_no").over(site_window).alias("last_seen"),
        (lag("payload_hash").over(site_window) == col("payload_hash")).alias("same"),
    )
    diff_counts = site_diffs.groupBy(*site_diffs.columns).agg(expr("count(*) AS n"))

    # After this aggregation there are only a few rows per country and run.
    country_window = Window.partitionBy("source_key").orderBy("run_no")
    downloads = (
        read_table(spark, data_dir, "site_docs").select(*download_key).distinct()
    )
    download_counts = (
        downloads.withColumn("previous_run", lag("run_no").over(country_window))
        .join(diff_counts, download_key, "left")
        .groupBy(*download_key, "previous_run")
        .agg(
            expr("sum(zeroifnull(n)) AS n_sites"),
            expr("sum(IF(last_seen = previous_run, n, 0)) AS n_both"),
            expr("sum(IF(last_seen = previous_run AND same, n, 0)) AS n_same"),
        )
    )
    return download_counts.withColumn(
        "n_before", lag("n_sites", default=0).over(country_window)
    ).selectExpr(
        *download_key,
        "previous_run",
        "n_sites - n_both AS n_added",
        "n_before - n_both AS n_removed",
        "n_both - n_same AS n_changed",
        "n_same",
    )


def vanished_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sites in fetched countries that are absent from every country's latest download."""
    latest_runs = (
        read_table(spark, data_dir, "site_docs")
        .groupBy("source_key")
        .agg(F.max("run_no").alias("latest_run"))
    )
    latest_runs = materialize(latest_runs)
    site_runs = extract.parse_site_documents(
        read_pending_documents(spark, data_dir)
    ).select("poi_uuid", "source_key", "run_no")
    last_seen = (
        skew_join(site_runs, latest_runs, "source_key")
        .groupBy("poi_uuid")
        .agg(
            expr("max(run_no) AS last_seen_run"),
            expr("bool_or(run_no = latest_run) AS listed"),
        )
    )
    candidates = read_stored_sites(spark, data_dir).join(
        latest_runs, expr("country_code = source_key"), "left_semi"
    )
    missing_sites = candidates.join(last_seen, "poi_uuid", "left").filter(
        "listed IS NOT TRUE"
    )
    return with_connection_count(
        missing_sites.select("poi_uuid", "country_code", "title", "last_seen_run"),
        stored_connections(spark, data_dir),
    )


def change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff between pending and stored documents without applying the changes."""
    incoming = versions.get_latest_site_records(
        extract.parse_and_validate(read_pending_documents(spark, data_dir)), "doc"
    )
    # Use a sort-merge join: documents compress so well that Spark would underestimate their size and broadcast them.
    pairs = (
        read_stored_sites(spark, data_dir)
        .select("poi_uuid", "raw_json")
        .hint("merge")
        .join(incoming, "poi_uuid")
    )
    objects = with_parsed_json(pairs.filter("raw_json != doc"), "raw_json").filter(
        parsed().is_object()
    )
    return leaf_differences(
        objects.selectExpr("poi_uuid", "raw_json AS old", "doc AS new"), ["poi_uuid"]
    )

"""Change history for sites and connections across runs.

Records are deduplicated by key and run before any window function is applied, so a window partition
has at most one row per run, however many documents share a UUID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    row_number,
    when,
)

from voltlake.functions.digests import json_digest
from voltlake.operators.extract import (
    FIRST_RECORD_PRECEDENCE,
    LATEST_RECORD_PRECEDENCE,
    filter_valid,
)
from voltlake.operators.ranking import keep_first
from voltlake.schemas import SITE_VALUE_COLUMNS


def get_latest_site_records(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each site's latest valid record. Ties within a run go to the first file and position."""
    valid_df = filter_valid(validated_df).select(
        "poi_uuid", *LATEST_RECORD_PRECEDENCE.columns, *columns
    )
    return keep_first(valid_df, ["poi_uuid"], LATEST_RECORD_PRECEDENCE)


def deduplicate_per_run(sites_df: DataFrame, *group_cols: str) -> DataFrame:
    """Keep the first record of each validated site per run and group, adding ``raw_json`` and ``payload_hash``.

    Most documents have exactly the same text as in their previous run, so that run's hash is reused
    instead of being recomputed.
    """
    key_cols = [*group_cols, "poi_uuid"]
    records_df = sites_df.selectExpr(
        *key_cols,
        "run_no",
        *FIRST_RECORD_PRECEDENCE.columns,
        *SITE_VALUE_COLUMNS,
        "doc AS raw_json",
    )
    run_window = Window.partitionBy(*key_cols).orderBy("run_no")
    return (
        keep_first(records_df, [*key_cols, "run_no"], FIRST_RECORD_PRECEDENCE)
        .withColumn(
            "_repeated", lag("raw_json").over(run_window).eqNullSafe(col("raw_json"))
        )
        .withColumn("payload_hash", when(~col("_repeated"), json_digest("raw_json")))
        .withColumn(
            "payload_hash", last("payload_hash", ignorenulls=True).over(run_window)
        )
        .drop("_repeated")
    )


def site_versions(deduplicated_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from :func:`deduplicate_per_run` output, keeping rows where ``payload_hash`` changes.

    Adds a 1-based ``version``, ``from_run``, ``to_run`` (the start of the next version; null for the
    current one) and ``n_runs``, the number of runs in which the version appeared.
    """
    run_window = Window.partitionBy("poi_uuid").orderBy("run_no")
    flagged_df = deduplicated_df.withColumns(
        {
            "_starts": ~lag("payload_hash")
            .over(run_window)
            .eqNullSafe(col("payload_hash")),
            "_sighting": row_number().over(run_window),
            "_n_sightings": count("*").over(
                run_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    next_version_start = coalesce(
        lead("_sighting").over(run_window), col("_n_sightings") + 1
    )
    return flagged_df.filter("_starts").select(
        *deduplicated_df.columns,
        row_number().over(run_window).alias("version"),
        col("run_no").alias("from_run"),
        lead("run_no").over(run_window).alias("to_run"),
        (next_version_start - col("_sighting")).cast("int").alias("n_runs"),
    )


def power_changes(readings_df: DataFrame) -> DataFrame:
    """Return changes in ``power_kw`` between consecutive readings. Expects one row per connection and ``run_no``."""
    run_window = Window.partitionBy("poi_uuid", "connection_id").orderBy("run_no")
    lagged_df = readings_df.select(
        "poi_uuid",
        "connection_id",
        "run_no",
        lag("run_no").over(run_window).alias("previous_run"),
        lag("power_kw").over(run_window).alias("old_kw"),
        col("power_kw").alias("new_kw"),
    )
    return lagged_df.filter("previous_run IS NOT NULL AND NOT old_kw <=> new_kw")

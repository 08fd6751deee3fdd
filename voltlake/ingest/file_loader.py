"""Load JSON array files in order, applying each file atomically."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from voltlake.functions.array_text import OK
from voltlake.ingest.consolidate import FILE_REPORT
from voltlake.ingest.loader import connection_batch, build_site_batch, stage_rejects
from voltlake.operators import extract
from voltlake.operators.ranking import Precedence, number_rows
from voltlake.operators.upsert import (
    LoadSequence,
    count_actions,
    get_latest_changes,
    plan_upsert,
)
from voltlake.schemas import CONNECTIONS, SITES
from voltlake.sources.landing import FILE_KEY, LandingZone
from voltlake.storage.warehouse import StagedWrite, Warehouse
from voltlake.storage.workspace import materialize, materialized, run_concurrently

# A placeholder UUID may appear in every file, so each key's loads are compared in blocks to limit skew.
_FILE_LOADS = LoadSequence("load_no", block=65_536)
_POSITION_ORDER = Precedence(lowest=("pos",))


def load_files(
    warehouse: Warehouse,
    landing_zone: LandingZone,
    listing: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Load the listed files in ``modified_at`` order and return the ``file_report``.

    The result is equivalent to upserting each file separately, but all files are processed in one
    pass and committed together. If a site document cannot be stored, its entire file is marked
    ``refused``. Invalid files keep the status reported by ``OpenedArrays``.
    """

    def stage_table(
        table_name: str, batches: DataFrame
    ) -> tuple[StagedWrite, DataFrame]:
        table = warehouse.definition(table_name)
        changes = materialize(
            plan_upsert(
                warehouse.read(table_name),
                batches,
                table,
                loaded_at=loaded_at,
                loads=_FILE_LOADS,
            )
        )
        counts = count_actions(changes, table, "load_no").selectExpr(
            "load_no",
            f"attempted AS {table_name}_attempted",
            f"affected AS {table_name}_affected",
        )
        return warehouse.stage(table, get_latest_changes(changes, table)), counts

    array_files = landing_zone.open(
        number_rows(listing, ["modified_at", *FILE_KEY], "load_no")
    )
    documents = extract.mark_well_formed(
        array_files.elements.select(*FILE_KEY, "load_no", "pos", "doc")
    )
    with materialized(extract.parse_and_validate(documents)) as validated:
        rejected_loads = (
            validated.filter("reason = 'country_too_long'")
            .selectExpr("load_no", "true AS refused")
            .distinct()
        )
        accepted = validated.join(rejected_loads, "load_no", "left_anti")
        rejected_records, (sites, site_counts), (connections, connection_counts) = (
            run_concurrently(
                warehouse.spark,
                partial(stage_rejects, warehouse, validated, [*FILE_KEY, "pos"]),
                partial(
                    stage_table,
                    SITES.name,
                    build_site_batch(accepted, _POSITION_ORDER, "load_no"),
                ),
                partial(
                    stage_table,
                    CONNECTIONS.name,
                    connection_batch(accepted, _POSITION_ORDER, "load_no"),
                ),
            )
        )
        report = warehouse.stage(
            FILE_REPORT,
            _build_file_report(
                array_files.files, rejected_loads, site_counts, connection_counts
            ),
        )
    warehouse.commit(
        changes=[sites, connections, rejected_records], replacements=[report]
    )
    return report.rows


def _build_file_report(
    files: DataFrame, rejected_loads: DataFrame, *counts: DataFrame
) -> DataFrame:
    status = expr(
        f"CASE WHEN status != '{OK}' THEN status WHEN refused THEN 'refused' ELSE 'loaded' END"
    )
    report = files.join(rejected_loads, "load_no", "left").select(
        "load_no", *FILE_KEY, status.alias("status"), "n_docs"
    )
    for table_counts in counts:
        report = report.join(table_counts, "load_no", "left")
    return report.drop("load_no").fillna(0)

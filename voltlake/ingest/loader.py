"""Load batches and documents into warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from voltlake.ingest.reporting import warn_about
from voltlake.operators import extract
from voltlake.operators.conform import prepare_batch
from voltlake.operators.integrity import require_constraints
from voltlake.operators.ranking import Precedence, keep_first
from voltlake.operators.upsert import (
    COUNT_NAMES,
    LoadSequence,
    apply_changes_with_action,
    as_changes,
    count_actions,
    plan_upsert,
)
from voltlake.schemas import CONNECTIONS, SITE_VALUE_COLUMNS, SITES, Table, columns
from voltlake.storage.warehouse import StagedWrite, Warehouse
from voltlake.storage.workspace import (
    materialize,
    materialized,
    scratch,
    run_concurrently,
)

# ``origin`` identifies the source document, as a JSON object of the load's ordering columns.
QUARANTINE = Table(
    "quarantine",
    columns(
        origin="string",
        child_pos="integer",
        poi_uuid="string",
        reason="string",
        text="string",
    ),
    key=("origin", "child_pos"),
)


@dataclass(frozen=True)
class Upsert:
    """An upsert's staged changes, row counts and base warehouse version."""

    changes: StagedWrite
    counts: dict[str, Any]
    version: int | None = None

    def outcome(self, warehouse: Warehouse) -> DataFrame:
        """Return the table snapshot after this upsert, with each row's ``action``."""
        table = self.changes.table
        return apply_changes_with_action(
            warehouse.read(table.name, self.version), self.changes.rows, table
        )


def stage_upsert(
    warehouse: Warehouse, name: str, batch: DataFrame, **options: Any
) -> Upsert:
    """Stage and count the changes from a prepared batch. ``options`` are passed to ``plan_upsert``."""
    table = warehouse.definition(name)
    changes = warehouse.stage(
        table, plan_upsert(warehouse.read_near(name, batch), batch, table, **options)
    )
    counts = count_actions(changes.rows, table).first().asDict()
    return Upsert(changes, {"table_name": name, **counts}, warehouse.version())


def commit_upserts(
    warehouse: Warehouse,
    *upserts: Upsert,
    changes: Iterable[StagedWrite] = (),
    **more: Any,
) -> None:
    """Commit upserts and log their counts. Additional arguments are passed to :meth:`Warehouse.commit`."""
    non_empty_changes = [
        upsert.changes for upsert in upserts if upsert.counts["rows_written"]
    ]
    warehouse.commit(
        changes=[*non_empty_changes, *changes],
        counts=[upsert.counts for upsert in upserts],
        **more,
    )


def upsert_rows(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    precedence: Precedence,
    **options: Any,
) -> Upsert:
    """Conform rows to the target table's schema and upsert them on its key."""
    upsert = stage_upsert(
        warehouse,
        name,
        prepare_batch(rows, warehouse.definition(name), precedence),
        **options,
    )
    commit_upserts(warehouse, upsert)
    return upsert


def build_site_batch(
    screened: DataFrame, precedence: Precedence, *load_columns: str
) -> DataFrame:
    """Deduplicate valid sites within each load by ``precedence``. Only retained records are hashed."""
    records = extract.filter_valid(screened).select(
        *SITES.key, *load_columns, *precedence.columns, *SITE_VALUE_COLUMNS, "doc"
    )
    return extract.with_site_payload(
        keep_first(records, [*SITES.key, *load_columns], precedence)
    )


def connection_batch(
    screened: DataFrame, precedence: Precedence, *load_columns: str
) -> DataFrame:
    """Deduplicate connections within each load, including those from duplicate site records."""
    keys = [*CONNECTIONS.key, *load_columns]
    order = precedence.then("child_pos")
    records = extract.extract_connection_keys(extract.filter_valid(screened)).select(
        *keys, *order.columns, "element"
    )
    return extract.with_connection_payload(
        extract.with_connection_fields(keep_first(records, keys, order))
    )


def stage_rejects(
    warehouse: Warehouse, screened: DataFrame, origin: Iterable[str]
) -> StagedWrite:
    """Stage rejected records for quarantine. ``origin`` lists the columns that identify the source document."""
    records_with_origin = screened.withColumn("origin", to_json(struct(*origin)))
    staged = warehouse.stage(
        QUARANTINE,
        as_changes(
            extract.get_rejected_records(records_with_origin, "origin").distinct()
        ),
    )
    warn_about(staged.rows, "reason", "records quarantined")
    return staged


def split_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    precedence: Precedence,
    *load_columns: str,
) -> tuple[StagedWrite, DataFrame, DataFrame]:
    """Parse documents once and return the staged rejects and the materialized site and connection batches."""
    origin = [*load_columns, *precedence.columns]
    required_columns = [
        name
        for name in documents.columns
        if name in (*origin, "doc", extract.WELL_FORMED_COLUMN)
    ]
    with materialized(
        extract.parse_and_validate(documents.select(*required_columns))
    ) as screened:
        return run_concurrently(
            warehouse.spark,
            lambda: stage_rejects(warehouse, screened, origin),
            lambda: materialize(build_site_batch(screened, precedence, *load_columns)),
            lambda: materialize(connection_batch(screened, precedence, *load_columns)),
        )


def stage_upserts(
    warehouse: Warehouse, sites: DataFrame, connections: DataFrame, **options: Any
) -> tuple[Upsert, Upsert]:
    """Validate constraints on the site and connection batches, then stage both upserts."""
    require_constraints(sites, connections)
    stage_table = partial(stage_upsert, warehouse, **options)
    return run_concurrently(
        warehouse.spark,
        partial(stage_table, SITES.name, sites),
        partial(stage_table, CONNECTIONS.name, connections),
    )


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    precedence: Precedence = extract.LATEST_RECORD_PRECEDENCE,
    *,
    loaded_at: datetime,
    touch_updated_at: bool = False,
) -> tuple[Upsert, Upsert]:
    """Load documents into the site and connection tables in one commit, and return both upserts.

    Invalid records are quarantined, and constraints are checked before any table row is written.
    Unchanged rows are skipped, so the load is idempotent.
    """
    with scratch(warehouse.spark):
        rejected, sites, connections = split_documents(warehouse, documents, precedence)
        upserts = stage_upserts(
            warehouse,
            sites,
            connections,
            loaded_at=loaded_at,
            touch_updated_at=touch_updated_at,
        )
        commit_upserts(warehouse, *upserts, changes=[rejected])
    return upserts


def load_runs(
    warehouse: Warehouse,
    documents: DataFrame,
    *,
    loaded_at: datetime,
    runs_per_pass: int = 12,
) -> None:
    """Load each pending ``run_no`` in ascending order, with one commit per run.

    Up to ``runs_per_pass`` runs are processed together, so a backlog needs one join with the target
    tables per pass instead of per run. Resuming after an interruption produces the same result.
    """
    while True:
        last_committed_run = warehouse.progress("run_no")
        pending = (
            documents
            if last_committed_run is None
            else documents.filter(col("run_no") > last_committed_run)
        )
        runs = [
            row.run_no
            for row in pending.select("run_no")
            .distinct()
            .orderBy("run_no")
            .take(runs_per_pass)
        ]
        if runs:
            _load_run_batch(
                warehouse, pending.filter(col("run_no") <= runs[-1]), runs, loaded_at
            )
        if len(runs) < runs_per_pass:
            return


def _load_run_batch(
    warehouse: Warehouse, documents: DataFrame, runs: list[int], loaded_at: datetime
) -> None:
    def stage_table(name: str, batch: DataFrame) -> dict[int, Upsert]:
        table = warehouse.definition(name)
        changes = plan_upsert(
            warehouse.read(name),
            batch,
            table,
            loaded_at=loaded_at,
            loads=LoadSequence("run_no"),
        )
        staged = warehouse.stage(table, changes, partition_by=["load_no"])
        counts = {
            row.load_no: row.asDict()
            for row in count_actions(staged.rows, table, "load_no").collect()
        }
        zero_counts = dict.fromkeys((*COUNT_NAMES, "rows_written"), 0)
        return {
            run: Upsert(
                replace(
                    staged,
                    folder=f"{staged.folder}/load_no={run}",
                    rows=staged.rows.filter(f"load_no = {run}"),
                ),
                {"table_name": name, "load_no": run, **counts.get(run, zero_counts)},
            )
            for run in runs
        }

    rejected, site_batches, connection_batches = split_documents(
        warehouse, documents, extract.FIRST_RECORD_PRECEDENCE, "run_no"
    )
    site_upserts, connection_upserts = run_concurrently(
        warehouse.spark,
        partial(stage_table, SITES.name, site_batches),
        partial(stage_table, CONNECTIONS.name, connection_batches),
    )
    warehouse.commit(changes=[rejected])
    for run in runs:
        commit_upserts(
            warehouse,
            site_upserts[run],
            connection_upserts[run],
            progress={"run_no": run},
        )

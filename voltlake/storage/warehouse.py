"""File-based tables with atomic multi-table commits.

Data is always written to a new directory. A small commit manifest then lists the directories that make
up each table, so a failed job leaves the committed tables unchanged. Upserts are merge-on-read: only
changed rows are written, and readers apply them to the base data until the next compaction. Compaction
buckets a table by a hash of its key; after that, loads read and compactions rewrite only the affected
buckets. Files are never overwritten or deleted, and only one writer is supported at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    regexp_replace,
    row_number,
    split,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from voltlake.functions.digests import KEEP_NULLS
from voltlake.functions.names import quoted
from voltlake.operators.upsert import COUNT_NAMES, SKIPPED, apply_changes
from voltlake.schemas import Table, columns
from voltlake.storage.filesystem import SharedPath
from voltlake.storage.workspace import run_concurrently, resolve_work_folder

log = logging.getLogger(__name__)

MAX_CHANGE_FOLDERS = 12
BUCKETS_SETTING = "spark.voltlake.warehouse.buckets"

_DEFAULT_BUCKETS = "32"


@dataclass(frozen=True)
class StagedWrite:
    """Rows written for a table but not visible to readers until committed."""

    table: Table
    folder: str
    rows: DataFrame


class Warehouse:
    """A set of tables stored under ``root``, which defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_work_folder(spark, root)
        self._version = 0

    def version(self) -> int:
        """Return the latest commit version, using an exponential search from the last known version."""
        version, step = self._version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._version = version
        return version

    def __contains__(self, name: str) -> bool:
        return name in self._state()["tables"]

    def definition(self, name: str) -> Table:
        return _parse_table_definition(self._state()["tables"][name])

    def progress(self, name: str) -> int | None:
        """Return the last offset committed under ``name``, such as a run or batch number."""
        return self._state()["progress"].get(name)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read the latest snapshot of a table, or its snapshot as of ``version``."""
        return self._rows(self._state(version)["tables"][name])

    def read_near(self, name: str, batch: DataFrame) -> DataFrame:
        """Read only the buckets that the batch's keys hash to, or the full table if it is not bucketed."""
        entry = self._state()["tables"][name]
        return self._rows(
            entry, _collect_bucket_ids(entry, batch) if "n_buckets" in entry else None
        )

    def _rows(
        self, entry: Mapping[str, Any], buckets: set[int] | None = None
    ) -> DataFrame:
        table = _parse_table_definition(entry)
        bucket_paths = [
            path
            for bucket, path in entry.get("buckets", {}).items()
            if buckets is None or int(bucket) in buckets
        ]
        rows = self._scan(table, entry["folders"] + bucket_paths)
        if not entry["changes"]:
            return rows
        changes = self._changes(entry)
        if buckets is not None:
            changes = changes.filter(_bucket_id(entry).isin(buckets))
        if len(entry["changes"]) > 1:
            # Each row has at most one change per layer. Deduplicating with a window preserves column pruning.
            newest_first = Window.partitionBy(*table.identity).orderBy(desc("_layer"))
            changes = changes.withColumn(
                "_layer", row_number().over(newest_first)
            ).filter("_layer = 1")
        return apply_changes(rows, changes, table)

    def _changes(self, entry: Mapping[str, Any]) -> DataFrame:
        change_table = _parse_table_definition(entry).adding(columns(action="string"))
        layers = [
            self._scan(change_table, [folder]).withColumn("_layer", lit(layer_index))
            for layer_index, folder in enumerate(entry["changes"])
        ]
        return reduce(DataFrame.unionByName, layers).filter(col("action") != SKIPPED)

    def load_log(self) -> DataFrame:
        """Return the row counts of all committed loads, with one row per table and load."""
        count_fields = ", ".join(f"{name}: bigint" for name in COUNT_NAMES)
        schema = f"version bigint, counts array<struct<table_name: string, load_no: bigint, {count_fields}>>"
        commits = self.spark.read.schema(schema).json(
            f"{self.root}/commits", pathGlobFilter="*.json"
        )
        return commits.select("version", inline("counts"))

    def create(self, table: Table, rows: DataFrame | None = None) -> None:
        """Create a table if it does not exist, optionally seeded with ``rows``."""
        if table.name in self:
            return
        if rows is None:
            self.attach(table)
        else:
            self.write(table, rows)

    def attach(self, table: Table, *folders: str) -> None:
        """Register existing files as a table if it does not exist. The files are never copied or modified."""
        state = self._state()
        if table.name not in state["tables"]:
            state["tables"][table.name] = _build_manifest_entry(
                table, [SharedPath(self.spark, path).uri() for path in folders]
            )
            self._publish(state)

    def add_columns(self, name: str, new_fields: StructType) -> None:
        """Add any missing columns as nullable. No data is rewritten: existing files read them as null."""
        state = self._state()
        entry = state["tables"][name]
        table = _parse_table_definition(entry)
        missing_fields = StructType(
            [field for field in new_fields if field.name not in table.columns]
        )
        if missing_fields:
            entry["definition"]["schema"] = table.adding(
                missing_fields
            ).schema.jsonValue()
            self._publish(state)

    def write(
        self, table: Table | str, rows: DataFrame, **layout: Sequence[str]
    ) -> DataFrame:
        """Overwrite a table and return its new contents. ``layout`` is passed to :meth:`stage`."""
        staged = self.stage(table, rows, **layout)
        self.commit(replacements=[staged])
        return self.read(staged.table.name)

    def write_all(self, *writes: tuple[Table | str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables in a single commit and return their new contents."""
        staged_writes = run_concurrently(
            self.spark, *(partial(self.stage, table, rows) for table, rows in writes)
        )
        self.commit(replacements=staged_writes)
        return [self.read(staged.table.name) for staged in staged_writes]

    def stage(
        self,
        table: Table | str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> StagedWrite:
        """Write rows to a new directory for a later :meth:`commit`.

        If ``table`` is a name, the schema is taken from ``rows``. With ``partition_by``, rows are rebalanced
        first, so small partitions produce a single file and skewed partitions are split across tasks.
        """
        if isinstance(table, str):
            table = Table(table, rows.schema)
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        folder = SharedPath(
            self.spark, f"{self.root}/{table.name}/{uuid.uuid4().hex}"
        ).uri()
        if table.embedded:
            rows.select(_to_json_line(table), *partition_by).write.partitionBy(
                *partition_by
            ).text(folder)
            return StagedWrite(table, folder, self._scan(table, [folder]))
        rows.write.format(table.format).partitionBy(*partition_by).option(
            "ignoreNullFields", False
        ).save(folder)
        return StagedWrite(
            table, folder, self._scan(replace(table, schema=rows.schema), [folder])
        )

    def commit(
        self,
        *,
        replacements: Iterable[StagedWrite] = (),
        appends: Iterable[StagedWrite] = (),
        changes: Iterable[StagedWrite] = (),
        progress: Mapping[str, int] | None = None,
        counts: Sequence[Mapping[str, Any]] = (),
    ) -> None:
        """Atomically commit staged writes together with the job's progress and row counts.

        ``changes`` must contain full rows with an ``action`` column, at most one per target row.
        """
        state = self._state()
        tables = state["tables"]
        for staged in replacements:
            table = replace(
                staged.table,
                last_serial=self._last_serial(tables.get(staged.table.name)),
            )
            tables[table.name] = _build_manifest_entry(table, [staged.folder])
        for manifest_key, staged_writes in (("folders", appends), ("changes", changes)):
            for staged in staged_writes:
                tables.setdefault(
                    staged.table.name, _build_manifest_entry(staged.table, [])
                )[manifest_key].append(staged.folder)
                if "n_buckets" in (entry := tables[staged.table.name]):
                    entry["definition"]["last_serial"] = self._last_serial(entry)
        state["progress"].update(progress or {})
        self._publish(state, counts)
        for load_counts in counts:
            log.info(
                "%(table_name)s: attempted %(attempted)d, affected %(affected)d, skipped %(skipped)d",
                load_counts,
            )
        for name, entry in tables.items():
            if len(entry["changes"]) > MAX_CHANGE_FOLDERS:
                self.compact(name)

    def compact(self, name: str) -> None:
        """Merge a keyed table's changes into its buckets so that reads no longer need a join."""
        state = self._state()
        entry = state["tables"][name]
        entry.setdefault(
            "n_buckets", int(self.spark.conf.get(BUCKETS_SETTING, _DEFAULT_BUCKETS))
        )
        is_incremental = entry["changes"] and not entry["folders"]
        affected_buckets = (
            _collect_bucket_ids(entry, self._changes(entry))
            if is_incremental
            else set(range(entry["n_buckets"]))
        )
        rows = self._rows(entry, affected_buckets).withColumn(
            "bucket_no", _bucket_id(entry)
        )
        folder = self.stage(
            _parse_table_definition(entry), rows, partition_by=["bucket_no"]
        ).folder
        rewritten_paths = {
            str(bucket): f"{folder}/bucket_no={bucket}" for bucket in affected_buckets
        }
        buckets = {
            bucket: path
            for bucket, path in entry.get("buckets", {}).items()
            if bucket not in rewritten_paths
        }
        buckets |= {
            bucket: path
            for bucket, path in rewritten_paths.items()
            if SharedPath(self.spark, path).exists()
        }
        entry["definition"]["last_serial"] = self._last_serial(entry)
        entry.update(buckets=buckets, folders=[], changes=[])
        self._publish(state)

    def _last_serial(self, entry: Mapping[str, Any] | None) -> int | None:
        """Return a table's serial high-water mark. Buckets are not scanned, as the manifest records their maximum."""
        table = entry and _parse_table_definition(entry)
        if not table or not table.serial:
            return None
        rows = self._scan(table, entry["folders"] + entry["changes"])
        return rows.agg(greatest(F.max(table.serial), lit(table.last_serial))).first()[
            0
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table)
        if table.embedded:
            return _from_json_lines(self.spark.read.text(folders), table)
        rows = self.spark.read.schema(table.schema).format(table.format).load(folders)
        return rows.selectExpr(*map(quoted, table.columns))

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:012d}.json")

    def _state(self, version: int | None = None) -> dict[str, Any]:
        version = self.version() if version is None else version
        if version == 0:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads(self._commit_file(version).read_text())

    def _publish(
        self, state: dict[str, Any], counts: Sequence[Mapping[str, Any]] = ()
    ) -> None:
        version = state["version"] + 1
        self._commit_file(version).publish_text(
            json.dumps({**state, "version": version, "counts": counts})
        )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in table.schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _bucket_id(entry: Mapping[str, Any]) -> Column:
    """Compute a row's bucket from at most the first two key columns, so longer keys support prefix lookups."""
    return pmod(xxhash64(*entry["definition"]["key"][:2]), lit(entry["n_buckets"]))


def _collect_bucket_ids(entry: Mapping[str, Any], rows: DataFrame) -> set[int]:
    return {bucket for (bucket,) in rows.select(_bucket_id(entry)).distinct().collect()}


def _to_json_line(table: Table) -> Column:
    envelope = to_json(struct(*table.dropping(table.embedded).columns), KEEP_NULLS)
    return concat(
        regexp_replace(envelope, r"\}\z", ""),
        lit(f',"{table.embedded}":'),
        table.embedded,
        lit("}"),
    )


def _from_json_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse only the envelope columns, preserving the embedded JSON regardless of size, depth or numeric precision."""
    parts = split("value", f',"{table.embedded}":', 2)
    envelope = from_json(
        concat(parts[0], lit("}")), table.dropping(table.embedded).schema
    )
    parsed = lines.select(envelope.alias("head"), parts[1].alias("rest"))
    return parsed.selectExpr(
        "head.*", f"left(rest, length(rest) - 1) AS {table.embedded}"
    )


def _build_manifest_entry(table: Table, folders: list[str]) -> dict[str, Any]:
    return {
        "definition": {**vars(table), "schema": table.schema.jsonValue()},
        "folders": folders,
        "changes": [],
    }


def _parse_table_definition(entry: Mapping[str, Any]) -> Table:
    fields = entry["definition"]
    return Table(
        **{
            **fields,
            "schema": StructType.fromJson(fields["schema"]),
            "key": tuple(fields["key"]),
        }
    )

"""Join-based upserts with change detection.

:func:`plan_upsert` compares a batch with the target table and returns a *change set*: full table
rows with an ``action`` column. Writing only these keeps a load's output proportional to the number
of changes rather than to the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    greatest,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from voltlake.functions.digests import json_digest
from voltlake.functions.names import quoted
from voltlake.functions.times import timestamp_ntz_lit, utc_now
from voltlake.operators.joins import skew_join
from voltlake.operators.ranking import (
    Precedence,
    keep_first,
    number_rows,
    with_previous,
)
from voltlake.schemas import Table

INSERTED = "inserted"
UPDATED = "updated"
SKIPPED = "skipped"
DELETED = "deleted"
RETAINED = "retained"

COUNT_NAMES = ("attempted", "inserted", "updated", "affected", "skipped")

_STORED_PREFIX = "_stored_"


@dataclass(frozen=True)
class LoadSequence:
    """Describes a batch containing several successive loads that are processed in one pass.

    Attributes:
        number: the integer column that orders the loads.
        time: the column with each load's timestamp, if the loads have their own.
        block: the block size for comparing each key's loads. Set it when a hot key may appear in more
            loads than a single task should handle.
    """

    number: str
    time: str | None = None
    block: int | None = None


def content_differs(table: Table) -> Column:
    """Return the default update condition: the payload hashes differ. Always true without a hash column."""
    if "payload_hash" not in table.columns:
        return lit(True)
    incoming_hash = col("payload_hash")
    stored_hash = col(f"{_STORED_PREFIX}payload_hash")
    differs = ~incoming_hash.eqNullSafe(stored_hash)
    if table.foreign_digests:
        differs &= stored_hash.isNull() | ~incoming_hash.eqNullSafe(
            json_digest(f"{_STORED_PREFIX}raw_json")
        )
    return differs


def outranks_stored(precedence: Precedence) -> Column:
    """Return the update condition for out-of-order batches. The table must store the precedence columns."""
    return isnull(_STORED_PREFIX + precedence.columns[0]) | (
        precedence.rank() < precedence.rank(_STORED_PREFIX)
    )


def _get_matched_rows(
    stored_df: DataFrame, batch: DataFrame, table: Table
) -> DataFrame:
    """Return the stored rows matching the batch's keys. A small batch's keys are broadcast to avoid shuffling the table."""
    keys_df = batch.select(*table.key).distinct()
    # Only tables with a surrogate ID can have duplicate keys, and therefore skew.
    if table.serial:
        return skew_join(stored_df, keys_df, table.key, "left_semi")
    return stored_df.join(keys_df, list(table.key), "left_semi")


def assign_surrogate_ids(
    stored_df: DataFrame,
    batch: DataFrame,
    table: Table,
    loads: LoadSequence | None = None,
) -> DataFrame:
    """Assign consecutive IDs to the batch's new keys in load and key order, after the highest ID ever issued."""
    key_cols = list(table.key)
    first_load = F.min(loads.number) if loads else lit(0)
    existing_keys_df = (
        _get_matched_rows(stored_df, batch, table).select(*key_cols).distinct()
    )
    new_keys_df = (
        batch.groupBy(*key_cols)
        .agg(first_load.alias("_load"))
        .join(existing_keys_df, key_cols, "left_anti")
    )
    max_id = stored_df.agg(
        zeroifnull(greatest(F.max(table.serial), lit(table.last_serial)))
    ).scalar()
    numbered_df = number_rows(new_keys_df, ["_load", *key_cols], "_rank")
    return numbered_df.select(*key_cols, (max_id + col("_rank")).alias(table.serial))


def plan_upsert(
    stored_df: DataFrame,
    batch: DataFrame,
    table: Table,
    *,
    loaded_at: datetime | None = None,
    changed: Column | None = None,
    loads: LoadSequence | None = None,
    touch_updated_at: bool = False,
) -> DataFrame:
    """Compute the change set for upserting a batch, which must have at most one row per key and load.

    New keys are inserted. Existing keys are updated if ``changed`` is true (by default
    :func:`content_differs`) and skipped otherwise. Written rows take every column present in the
    batch, including nulls, and keep their other stored values. Skipped rows contain only their key and ID.
    ``created_at`` and ``updated_at`` are set on insert; with ``touch_updated_at``, updates also
    refresh ``updated_at``. The batch is read more than once, so materialize it first if it is expensive.
    """
    key_cols = list(table.key)
    target_df = _get_matched_rows(stored_df, batch, table).withColumn(
        "_found", lit(True)
    )
    if table.serial:
        target_df = target_df.unionByName(
            assign_surrogate_ids(stored_df, batch, table, loads),
            allowMissingColumns=True,
        )
    target_df = target_df.withColumnsRenamed(
        {
            name: _STORED_PREFIX + name
            for name in stored_df.columns
            if name not in key_cols
        }
    )

    changed = content_differs(table) if changed is None else changed
    action = when(isnull("_found"), INSERTED).when(changed, UPDATED).otherwise(SKIPPED)
    load_time = timestamp_ntz_lit(loaded_at or utc_now())
    incoming_df = batch.withColumns(
        {"_loaded_at": load_time, "_first_loaded_at": load_time}
    )
    if loads:
        incoming_df = _with_load_history(incoming_df, key_cols, loads)
        subsequent_action = when(
            col("_previous_hash") == col("payload_hash"), SKIPPED
        ).otherwise(UPDATED)
        action = when(isnull("_previous_hash"), action).otherwise(subsequent_action)

    # With surrogate IDs assigned, every key has a match, and an inner join can split skewed partitions on either side.
    actions_df = incoming_df.join(
        target_df, key_cols, "inner" if table.serial else "left"
    ).withColumn("action", action)
    select_exprs = [
        f"{_change_column_sql(name, table, batch.columns, touch_updated_at)} AS {quoted(name)}"
        for name in table.columns
    ]
    return actions_df.selectExpr(
        *select_exprs, "action", *([f"{loads.number} AS load_no"] if loads else [])
    )


def _with_load_history(
    batch: DataFrame, key_cols: list[str], loads: LoadSequence
) -> DataFrame:
    load_window = Window.partitionBy(*key_cols).orderBy(loads.number)
    if loads.time:
        first_load_time = first(loads.time).over(load_window)
        batch = batch.withColumns(
            {"_loaded_at": col(loads.time), "_first_loaded_at": first_load_time}
        )
    if loads.block:
        return with_previous(
            batch, key_cols, loads.number, "payload_hash", "_previous_hash", loads.block
        )
    return batch.withColumn("_previous_hash", lag("payload_hash").over(load_window))


def _change_column_sql(
    name: str, table: Table, batch_cols: Sequence[str], touch_updated_at: bool
) -> str:
    """Build the SQL expression for one column of a change row."""
    incoming_col = quoted(name)
    stored_col = quoted(_STORED_PREFIX + name)
    if name in table.key:
        return incoming_col
    if name == table.serial:
        return stored_col
    if name in batch_cols:
        value_sql = incoming_col
    elif name == "updated_at" and touch_updated_at:
        value_sql = "_loaded_at"
    elif name in ("created_at", "updated_at"):
        value_sql = f"IF(_found, {stored_col}, _first_loaded_at)"
    else:
        value_sql = stored_col
    return f"IF(action = '{SKIPPED}', NULL, {value_sql})"


def apply_changes(
    stored_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Return the table with a change set applied. There must be at most one change per row."""
    effective_df = changes_df.filter(col("action") != SKIPPED)
    columns = [quoted(name) for name in table.columns]
    unchanged_df = stored_df.join(effective_df, table.identity, "left_anti")
    return unchanged_df.selectExpr(*columns).unionByName(
        effective_df.filter(col("action") != DELETED).selectExpr(*columns)
    )


def as_changes(df: DataFrame) -> DataFrame:
    """Convert rows to a change set that upserts them, overwriting any stored rows with the same identity."""
    return df.withColumn("action", lit(UPDATED))


def plan_replacement(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Compute the change set that replaces ``old_df``, a subset of the table's rows, with ``new_df``."""
    joined_df = old_df.select(*table.identity).join(
        as_changes(new_df), table.identity, "full"
    )
    return joined_df.fillna({"action": DELETED})


def get_latest_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest non-skipped change for each row across multiple loads."""
    effective_df = changes_df.filter(col("action") != SKIPPED)
    return keep_first(effective_df, table.identity, Precedence(highest="load_no")).drop(
        "load_no"
    )


def with_action(
    df: DataFrame, changes_df: DataFrame, table: Table, action_col: str = "action"
) -> DataFrame:
    """Add each row's action from a single load. Rows not in the batch are marked ``retained``."""
    actions_df = changes_df.select(*table.identity, col("action").alias(action_col))
    return df.join(actions_df, table.identity, "left").fillna({action_col: RETAINED})


def apply_changes_with_action(
    stored_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Apply a single load's changes and include each row's ``action``. The stored rows are joined only once."""
    unchanged_df = with_action(stored_df, changes_df, table).filter(
        col("action").isin(SKIPPED, RETAINED)
    )
    upserted_df = changes_df.filter(col("action").isin(INSERTED, UPDATED))
    return upserted_df.unionByName(unchanged_df).select(
        *map(quoted, table.columns), "action"
    )


def count_actions(changes_df: DataFrame, table: Table, *group_cols: str) -> DataFrame:
    """Compute the ``COUNT_NAMES`` metrics, which count keys, and ``rows_written``.

    Existing rows may have duplicate keys. Such a key counts as skipped if any of its rows is up to date.
    """
    flagged_df = changes_df.withColumn(
        "_written", (col("action") != SKIPPED).cast("bigint")
    )
    if table.serial:
        flagged_df = flagged_df.groupBy(*group_cols, *table.key).agg(
            expr(f"bool_or(action = '{INSERTED}') AS _new"),
            expr("min(_written) = 0 AS _same"),
            expr("sum(_written) AS _written"),
        )
    else:
        flagged_df = flagged_df.withColumns(
            {"_new": col("action") == INSERTED, "_same": col("action") == SKIPPED}
        )
    return flagged_df.groupBy(*group_cols).agg(
        expr("count(*) AS attempted"),
        expr("count_if(_new) AS inserted"),
        expr("count_if(NOT _new AND NOT _same) AS updated"),
        expr("count_if(NOT _same) AS affected"),
        expr("count_if(_same) AS skipped"),
        expr("coalesce(sum(_written), 0) AS rows_written"),
    )

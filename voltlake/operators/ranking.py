"""Deduplication, ranking and lag operations that avoid processing a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from voltlake.functions.names import quoted
from voltlake.operators.joins import skew_join
from voltlake.storage.workspace import materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33
_N_SALTS = 256


@dataclass(frozen=True)
class Precedence:
    """Row priority: descending by the integer column ``highest``, then ascending by the ``lowest`` columns."""

    highest: str | None = None
    lowest: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.highest, *self.lowest] if self.highest else list(self.lowest)

    def then(self, column: str) -> Precedence:
        return replace(self, lowest=(*self.lowest, column))

    def rank(self, prefix: str = "") -> Column:
        """Build a sort key that is smallest for the highest-priority row, from columns named ``prefix + column``."""
        parts = [quoted(prefix + column) for column in self.columns]
        if self.highest:
            parts[0] = f"~{parts[0]}"
        return expr(
            f"struct({', '.join(f'{part} AS part_{i}' for i, part in enumerate(parts))})"
        )


def keep_first(
    df: DataFrame, keys: Sequence[str], precedence: Precedence, *aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the entire highest-priority row and adding ``aggregates`` over all the key's rows.

    Map-side aggregation means that a hot key shuffles only one row per task.
    """
    value_cols = [quoted(column) for column in df.columns if column not in keys]
    first_row = min_by(
        expr(f"struct({', '.join(value_cols)})"), precedence.rank()
    ).alias("_winner")
    grouped = df.groupBy(*keys).agg(first_row, *aggregates)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int | None
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``place``; ``None`` or 0 keeps all rows.

    For small ``n``, Spark limits each task to ``n`` rows per key before the shuffle. Above its window
    group limit threshold, the keys are salted and the limit is applied within each salt bucket first.
    """
    if not n:
        return _rank_all_rows(df, keys, order_by)

    def limit_per_group(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return rows.withColumn("place", rank).filter(col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, pmod(xxhash64(*df.columns), lit(_N_SALTS)))
    return limit_per_group(df, *keys)


def hash_sample(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest hash of ``columns``. A prefilter sends only about ``2 * n`` to the final task."""
    row_hash = xxhash64(*columns)
    fraction = (2 * n + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash <= int(min((fraction - 0.5) * 2**64, 2**63 - 1)))
        .orderBy(row_hash)
        .limit(n)
    )


def _rank_all_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    numbered = number_rows(df, [*keys, *order_by], "_row").withColumn(
        "_key", struct(*keys)
    )
    key_offsets = numbered.groupBy("_key").agg(F.min("_row").alias("_start"))
    rank = (col("_row") - col("_start") + 1).cast("int")
    return skew_join(numbered, key_offsets, "_key").select(
        *df.columns, rank.alias("place")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, without moving all rows to one partition.

    Rows are range-partitioned, sorted and materialized, so each row's position in its partition is stable
    even if executors are lost. Only partition sizes are collected, to compute each partition's offset.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        partitioned.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return with_ids.withColumn(
        output_col, partition_offset + col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_slot")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block: int,
) -> DataFrame:
    """Add the lag of ``value_col`` within each key, for keys with too many rows for one window partition.

    ``order_col`` must be an integer that is unique within a key, and ``value_col`` must be non-null. The lag is
    computed within ``order_col`` ranges of size ``block``; a second window carries over only each block's last value.
    """
    block_keys = [*keys, "_block"]
    bucketed = materialize(df.withColumn("_block", floor(col(order_col) / block)))
    previous_block_values = (
        bucketed.groupBy(*block_keys)
        .agg(max_by(value_col, order_col).alias("_last"))
        .select(
            *block_keys,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_block"))
            .alias("_carried"),
        )
    )
    lag_in_block = lag(value_col).over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    )
    return bucketed.join(previous_block_values, block_keys).select(
        *df.columns, coalesce(lag_in_block, "_carried").alias(output_col)
    )

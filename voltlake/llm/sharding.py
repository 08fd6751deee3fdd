"""Jump consistent hashing (Lamping and Veach, 2014), in built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from voltlake.functions.names import quoted
from voltlake.llm.frames import with_group_row_number

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key makes about ln(n) jumps; the chance of this many is below 1e-50 for any 32-bit n.
_MAX_JUMPS = 128


def _next_random(state: Column) -> Column:
    """``state * multiplier + 1`` modulo 2^64, from products of halves that cannot overflow in ANSI mode."""
    factor_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    factor_high = (_MULTIPLIER >> 32) + 1
    low = state.bitwiseAND(_LOW_32_MASK)
    high = shiftrightunsigned(state, 32)
    bottom = low * factor_low + 1
    top = (
        shiftright(bottom, 32)
        + (low * factor_high).bitwiseAND(_LOW_32_MASK)
        + (high * factor_low).bitwiseAND(_LOW_32_MASK)
    )
    return shiftleft(top, 32).bitwiseOR(bottom.bitwiseAND(_LOW_32_MASK))


def jump_hash(seed: Column, n_shards: int) -> Column:
    """The shard, from 0 to ``n_shards - 1``, of a 64-bit ``seed``."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive 32-bit number, not {n_shards}")

    def position(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(at: Column, _: Column) -> Column:
        state = _next_random(at.state)
        target = (at.target + 1) * (float(2**31) / (shiftrightunsigned(state, 33) + 1))
        return when(at.target < n_shards, position(state, at.target, target)).otherwise(
            at
        )

    steps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(
        steps, position(seed, lit(0), lit(0)), jump, lambda at: at.shard.cast("int")
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """The shard of a key, decided by its text alone. Null is a key like any other.

    With one more shard, a key either stays or moves to the new one, and ``1 / (n_shards + 1)`` of all keys move.
    """
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(
    rows: DataFrame, key: str, n_shards: int, identity: Sequence[str] | None = None
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, gapless from 0, replacing columns of these names.

    Slots follow a hash of the ``identity`` columns, by default all, so a shard is evenly shuffled and
    even a key with most of the rows is numbered by many tasks. Repeated rows get adjacent slots.
    """
    sharded = rows.withColumn("shard", shard_for_key(col(quoted(key)), n_shards))
    return with_group_row_number(sharded, "shard", identity or rows.columns, "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet folder, in files that each hold a range of slots."""
    ranged = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ranged.write.partitionBy("shard").parquet(path)

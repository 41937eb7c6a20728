"""Sharding by jump consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Adding a shard moves only
a proportional fraction of the rows, all of them to the new shard. Everything is implemented as Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.operators.numbering import add_row_numbers

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# Longer loops are nested, so a key that has reached its final shard skips the remaining jumps in logarithmic time.
JUMPS_PER_LOOP = 16

_LOW_32_MASK = 2**32 - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a BIGINT key, interpreted as unsigned, to a shard from 0 to `n_shards - 1`. A null key returns null."""
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be positive and fit in 31 bits")
    zero = F.lit(0).cast("long")
    initial_state = F.struct(
        key.cast("long").alias("random"), zero.alias("shard"), zero.alias("next")
    )
    return F.when(
        key.isNotNull(),
        _jump_until_past(initial_state, n_shards, n_shards)["shard"].cast("int"),
    )


def shard_of(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any hashable type. Null keys are assigned a shard like any other value."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, its contiguous zero-based index within the shard in key order.

    Slots are numbered by range partition, so no task has to hold a whole shard or all rows of a duplicate key. Rows
    with the same key get the same shard and adjacent slots, and null keys sort first in their shard. Other columns of
    any type are preserved, but existing `shard` and `slot` columns are overwritten. Empty input yields empty output.
    """
    keyed = df.select(
        shard_of(key, n_shards).alias("shard"),
        F.col(key).alias("key"),
        F.spark_partition_id().alias("lane"),
        F.struct("*").alias("row"),
    )
    numbered = add_row_numbers(keyed, ["shard", "key", "lane"], "number").select(
        "shard", "number", "row"
    )
    shard_offsets = materialize(
        numbered.groupBy("shard").agg(F.min("number").alias("first")), "shard-starts"
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - F.col("first"))
    )
    return (
        lookup_join(numbered, shard_offsets, ["shard"])
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, target: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet partitions `<target>/shard=...`. Large shards are split across multiple tasks."""
    sharded = df.withColumn("shard", shard_of(key, n_shards))
    sharded.hint("rebalance", "shard").write.parquet(target, partitionBy="shard")


def rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when shards are added, with their old `shard` and new `grown_shard`."""
    sharded = df.withColumns(
        {"shard": shard_of(key, n_shards), "grown_shard": shard_of(key, new_n_shards)}
    )
    return sharded.filter(F.col("shard") != F.col("grown_shard"))


def _jump_until_past(state: Column, n_shards: int, n_jumps: int) -> Column:
    """Jump until past the last shard, allowing at least `n_jumps`. Each jump advances, so `n_shards` always suffice."""

    def advance(acc: Column, _: Column) -> Column:
        inner_jumps = -(-n_jumps // JUMPS_PER_LOOP)
        next_state = (
            _jump(acc)
            if inner_jumps == 1
            else _jump_until_past(acc, n_shards, inner_jumps)
        )
        return F.when(acc["next"] < n_shards, next_state).otherwise(acc)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(n_jumps, JUMPS_PER_LOOP))), state, advance
    )


def _jump(state: Column) -> Column:
    random = _next_random(state["random"])
    stride = F.lit(float(2**31)) / (F.shiftrightunsigned(random, 33) + 1)
    next_shard = ((state["next"] + 1) * stride).cast("long")
    return F.struct(
        random.alias("random"), state["next"].alias("shard"), next_shard.alias("next")
    )


def _next_random(value: Column) -> Column:
    """Compute `value * MULTIPLIER + 1` modulo 2^64 in 32-bit halves, since overflow raises an error in ANSI mode.

    The multiplier's low half is treated as signed, which keeps every product within 63 bits.
    """
    multiplier_high = (MULTIPLIER + 2**31) >> 32
    multiplier_low = MULTIPLIER - (multiplier_high << 32)
    high = F.shiftright(value, 32)
    low = value.bitwiseAND(_LOW_32_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        (high * multiplier_low).bitwiseAND(_LOW_32_MASK)
        + low * multiplier_high
        + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))

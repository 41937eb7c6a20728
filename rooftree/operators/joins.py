"""Skew-aware and null-safe joins."""

import json
from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rooftree.operators.lineage import materialize
from rooftree.operators.sizes import fits_in_memory, shuffle_partitions

# Number of salt buckets in one task's even share of the rows. A key with more rows than one bucket holds is hot.
SALTS_PER_TASK = 4

# Minimum salt bucket size. Keys with fewer rows are not worth salting.
LEAST_ROWS_PER_LANE = 10_000

# Key counts are estimated by sampling one in this many rows. This affects only a join's balance, never its result.
WEIGHED_ONE_IN = 1_000

# A day with at most this many rows stays in one partition, and so in one file.
LEAST_ROWS_PER_PART = 250_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    counted_in: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large `df` to a materialized lookup `table` with few rows per key (inner, left, semi or anti join).

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, with hot keys salted and
    their lookup rows replicated to every salt bucket. Detecting hot keys takes a pass over the key columns of `df`,
    or of `counted_in` if that has the same keys and is cheaper to compute. Callers that already know the row `count`
    per key can pass `key_counts` instead.

    A join hint is always set: Spark estimates exploded rows at the size of their source and would broadcast them.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if nulls_match
            else left.join(right, list(on), how)
        )

    if fits_in_memory(table):
        return join(df, F.broadcast(table), keys)

    strategy = _choose_join_strategy(table)
    if key_counts is None:
        sampled_keys = (
            (df if counted_in is None else counted_in)
            .select(*keys)
            .sample(1 / WEIGHED_ONE_IN, seed=0)
        )
        key_counts = sampled_keys.groupBy(*keys).agg(
            (F.count("*") * WEIGHED_ONE_IN).alias("count")
        )
    hot_keys = _find_hot_keys(key_counts, keys)
    if hot_keys is None:
        return join(df, table.hint(strategy), keys)

    df, table = (
        null_safe_join(side, F.broadcast(hot_keys), keys, "left")
        for side in (df, table)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted = df.withColumn("_lane", F.pmod(_salt(df, keys), num_salts)).drop("_lanes")
    replicated = table.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_lanes")
    return join(salted, replicated.hint(strategy), [*keys, "_lane"]).drop("_lane")


def join_lookups_by_day(
    df: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    day_column: str,
    hash_columns: Sequence[str],
) -> DataFrame:
    """Left-join a wide `df` to materialized `tables` on their keys, in one shuffle that also partitions it by day.

    Each day is split across its own partitions by `hash_columns`, so hot keys cause no skew. Only a partition's
    distinct keys are joined to a table, and the matching rows are then shuffled back to that partition.
    """
    partition_id, num_partitions = _assign_day_partitions(df, day_column, hash_columns)
    df = df.withColumn("_part", partition_id)
    joined = df.repartitionById(num_partitions, "_part")
    for table, keys in tables:
        keys_df = df.select("_part", *keys).distinct()
        # Each key appears at most once per partition, so none is hot.
        matches = keys_df.join(
            table.hint(_choose_join_strategy(table)), list(keys)
        ).repartitionById(num_partitions, "_part")
        joined = joined.join(matches.hint("shuffle_hash"), ["_part", *keys], "left")
    return joined.drop("_part")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality (inner, left, semi or anti). Key columns appear once."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _choose_join_strategy(table: DataFrame) -> str:
    return (
        "shuffle_hash"
        if fits_in_memory(table, shuffle_partitions(table.sparkSession))
        else "merge"
    )


def _assign_day_partitions(
    df: DataFrame, day_column: str, hash_columns: Sequence[str]
) -> tuple[Column, int]:
    """Return a partition id expression and the partition count. Each day gets consecutive ids based on its size."""
    day = F.coalesce(F.col(day_column).cast("string"), F.lit(""))
    rows_per_day = dict(df.groupBy(day).count().collect())
    target_rows = max(
        LEAST_ROWS_PER_PART,
        sum(rows_per_day.values()) / shuffle_partitions(df.sparkSession),
    )
    partition_counts = [
        ceil(num_rows / target_rows) for num_rows in rows_per_day.values()
    ]
    id_ranges = dict(
        zip(
            rows_per_day, zip(accumulate(partition_counts, initial=0), partition_counts)
        )
    )
    id_range = F.from_json(F.lit(json.dumps(id_ranges)), "map<string, array<int>>")[day]
    return F.zeroifnull(id_range[0] + F.pmod(F.hash(*hash_columns), id_range[1])), max(
        1, sum(partition_counts)
    )


def _salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies across a key's rows and, unlike a random one, is stable across task retries.

    The input partition id spreads even exact duplicates. One non-key column spreads the rows within a partition;
    hashing every column would defeat column pruning.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    return F.xxhash64(F.spark_partition_id(), *non_key_columns[:1])


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their number of salt buckets (`_lanes`), or None if there are none.

    Each holds more than one bucket's share of all rows, so there are fewer than `SALTS_PER_TASK` per shuffle
    partition, regardless of input size. That bounds their broadcast size.
    """
    count, metrics = F.col("count"), Observation()
    observed = key_counts.observe(
        metrics, F.sum(count).alias("total"), F.max(count).alias("heaviest")
    )
    candidates = materialize(observed.filter(count > LEAST_ROWS_PER_LANE), "heavy-keys")

    total, max_count = (metrics.get[name] or 0 for name in ("total", "heaviest"))
    bucket_size = max(
        LEAST_ROWS_PER_LANE,
        total / (SALTS_PER_TASK * shuffle_partitions(key_counts.sparkSession)),
    )
    return (
        candidates.filter(count > bucket_size).select(
            *keys, F.ceil(count / bucket_size).alias("_lanes")
        )
        if max_count > bucket_size
        else None
    )

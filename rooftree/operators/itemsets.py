"""Level-wise frequent itemset mining. Baskets are materialized once as bitmap blocks, used for support counting."""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.lineage import materialize, materialize_with_count
from rooftree.operators.sizes import fits_in_memory, choose_partition_count

# A block is flushed once its bitmaps reach this size.
BLOCK_BYTES = 512 * 1024

# Approximate number of itemsets extended against a block at a time.
SETS_PER_CHUNK = 2_000


def frequent_itemsets(baskets: DataFrame, one_in: int) -> DataFrame:
    """Return the sorted `items`, `count` and `support` of every itemset with support of at least 1 / `one_in`.

    Each basket's `items` must be a non-empty array of distinct, non-null strings. Itemsets can be exponentially many
    and stay in Spark. Only frequent single items are collected: at most `one_in` times the average basket size.
    """
    by_item = baskets.select(F.posexplode("items").alias("place", "item")).groupBy(
        "item"
    )
    stats = materialize(
        by_item.agg(
            F.count("*").alias("count"), F.count_if(F.col("place") == 0).alias("leads")
        ),
        "items",
    )
    num_baskets = stats.agg(F.zeroifnull(F.sum("leads"))).first()[0]
    is_frequent = F.col("count") * one_in >= num_baskets

    names = [name for (name,) in stats.filter(is_frequent).select("item").collect()]
    blocks = materialize(
        baskets.select("items").mapInArrow(
            partial(_build_bitmaps, names), "bitmaps binary"
        ),
        "baskets",
    )
    blocks = blocks.repartition(choose_partition_count(blocks))

    levels = [stats.filter(is_frequent).select(F.array("item").alias("items"), "count")]
    num_frequent = len(names)
    # Apriori property: an itemset of size n is frequent only if all n of its subsets of size n - 1 are.
    while num_frequent > len(levels):
        block_chunks = blocks.crossJoin(
            _group_by_prefix(levels[-1], ceil(num_frequent / SETS_PER_CHUNK))
        )
        block_counts = block_chunks.mapInArrow(
            partial(_count_unions, names), "items array<string>, count bigint"
        )
        candidate_counts = block_counts.groupBy("items").agg(
            F.sum("count").alias("count")
        )
        level, num_frequent = materialize_with_count(
            candidate_counts.filter(is_frequent), "item-sets"
        )
        levels.append(level)
    return reduce(DataFrame.union, levels).withColumn(
        "support", F.col("count") / num_baskets
    )


def _group_by_prefix(itemsets: DataFrame, num_chunks: int) -> DataFrame:
    """Group same-size itemsets into chunks of `families`, each a shared `prefix` and its final items (`lasts`)."""
    prefix = F.slice("items", 1, F.array_size("items") - 1).alias("prefix")
    chunks = (
        itemsets.groupBy(prefix)
        .agg(F.sort_array(F.collect_list(F.element_at("items", -1))).alias("lasts"))
        .groupBy(F.pmod(F.hash("prefix"), F.lit(num_chunks)))
        .agg(F.collect_list(F.struct("prefix", "lasts")).alias("families"))
    )
    return chunks.select("families").hint(
        "broadcast" if fits_in_memory(itemsets) else "shuffle_replicate_nl"
    )


def _build_bitmaps(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode baskets as blocks of `bitmaps`: one row of 64-bit words per item in `names`, with one bit per basket."""

    def build_block() -> pa.RecordBatch:
        return pa.record_batch({"bitmaps": [np.hstack(buffer).tobytes()]})

    vocabulary, buffer, buffered_bytes = pa.array(names, pa.string()), [], 0
    for batch in batches:
        baskets = batch["items"]
        item_indices = (
            pc.index_in(baskets.flatten(), vocabulary).fill_null(len(names)).to_numpy()
        )
        basket_indices = np.repeat(
            np.arange(len(baskets)), baskets.value_lengths().fill_null(0).to_numpy()
        )
        membership = np.zeros((len(names) + 1, 64 * ceil(len(baskets) / 64)), bool)
        membership[item_indices, basket_indices] = True
        buffer.append(np.packbits(membership[:-1], axis=1))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield build_block()
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield build_block()


def _count_unions(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the baskets per block that contain each union of two itemsets sharing a prefix. Omit zero counts."""
    item_index = {name: index for index, name in enumerate(names)}
    for batch in batches:
        for block, prefix_groups in zip(batch["bitmaps"], batch["families"]):
            bitmaps = np.frombuffer(block.as_py(), np.uint64).reshape(len(names), -1)
            unions, counts = [], []
            for group in prefix_groups.as_py():
                prefix, suffixes = group["prefix"], group["lasts"]
                prefix_bitmap = np.bitwise_and.reduce(
                    bitmaps[[item_index[name] for name in prefix]]
                )
                itemset_bitmaps = (
                    bitmaps[[item_index[name] for name in suffixes]] & prefix_bitmap
                )
                for j in range(1, len(suffixes)):
                    support_counts = np.bitwise_count(
                        itemset_bitmaps[:j] & itemset_bitmaps[j]
                    ).sum(axis=1)
                    unions += (
                        [*prefix, suffixes[i], suffixes[j]]
                        for i in np.flatnonzero(support_counts)
                    )
                    counts += support_counts[support_counts > 0].tolist()
            if unions:
                yield pa.record_batch({"items": unions, "count": counts})

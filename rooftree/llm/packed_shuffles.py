"""Count and look up tuples of word ids with far less shuffle data than one row per tuple would take.

Tuples are first deduplicated within each text block, so even the most frequent n-gram costs one entry per block.
They are then hash-partitioned into *shards*. A block's entries for one shard are sorted and packed into a single row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftree.llm.arrays import run_offsets, mix64
from rooftree.llm.blocks import (
    ROW_BY_ROW,
    ROW_OVERHEAD_BYTES,
    Blocks,
    Columns,
    map_blocks,
    map_groups,
    rebatch,
    split_leading_nulls,
)
from rooftree.llm.varints import pack_runs, unpack_runs
from rooftree.operators.sizes import shuffle_partitions

# Composite keys of non-negative integers, stored as one array per key column.
Keys = Sequence[np.ndarray]

# Approximate maximum number of distinct keys per shard, which bounds worker memory.
KEYS_PER_SHARD = 2**20

# Shards are hash-partitioned across tasks, so each task needs several to avoid skew.
SHARDS_PER_TASK = 4

_MESSAGE_SCHEMA = "shard long, block long, entries binary"
_DTYPES = {"bigint": np.int64, "double": np.float64}


class LookupTable(NamedTuple):
    """A stored table whose first `key_width` BIGINT columns form a unique key, followed by BIGINT or DOUBLE values."""

    rows: DataFrame
    key_width: int


def count_keys(
    blocks: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Keys],
    key_cols: Sequence[str],
    max_keys: int,
) -> DataFrame:
    """Return the `count` of each key that `extract_keys` finds in `blocks`, assuming at most `max_keys` keys."""
    n_shards = _num_shards(blocks, max_keys)
    n_cols = len(key_cols) + 1

    def count_block(rows: Blocks) -> Iterator[Columns]:
        for row in rows:
            keys, counts = _unique_with_counts(extract_keys(row))
            yield _pack_by_shard(keys, [counts], n_shards)

    def merge_counts(messages: Blocks) -> Iterator[Columns]:
        totals = [np.empty(0, np.int64)] * n_cols
        for batch in rebatch(messages, 4 * KEYS_PER_SHARD):
            *keys, counts = map(
                np.concatenate,
                zip(totals, unpack_runs(batch["entries"], n_cols, ascending=True)[0]),
            )
            keys, inverse = _unique_with_inverse(keys)
            totals = [*keys, np.bincount(inverse, counts).astype(np.int64)]
        yield totals

    messages = map_blocks(blocks, count_block, "shard long, entries binary", ROW_BY_ROW)
    return map_groups(
        messages,
        "shard",
        [],
        merge_counts,
        ", ".join(f"{name} long" for name in [*key_cols, "count"]),
    )


def look_up_keys(
    blocks: DataFrame,
    tables: Sequence[LookupTable],
    extract_keys: Callable[[pa.RecordBatch], Sequence[Keys]],
    build_output: Callable[[pa.RecordBatch, list[list[np.ndarray]]], Columns],
    schema: str,
) -> DataFrame:
    """Look up the keys of each row in the stored `blocks`, then call `build_output` to produce rows of `schema`.

    Each row must have a unique `block` id, and `extract_keys` must return at least one key for each of the `tables`.
    `build_output` receives each table's value columns in the order of those keys, with zeros for missing keys.
    """
    n_shards = _num_shards(
        blocks, max((table.rows.count() for table in tables), default=0)
    )
    layouts = [
        (key_width, [_DTYPES[sql_type] for _, sql_type in df.dtypes[key_width:]])
        for df, key_width in tables
    ]

    def build_messages(
        table_index: int, keys: Keys, values: Sequence[np.ndarray], block_id: int | None
    ) -> Columns:
        shard_ids, entries = _pack_by_shard(keys, values, n_shards)
        return (
            table_index * n_shards + shard_ids,
            pa.repeat(pa.scalar(block_id, pa.int64()), len(shard_ids)),
            entries,
        )

    def make_table_packer(table_index: int) -> Callable[[Blocks], Iterator[Columns]]:
        def pack_table_rows(batches: Blocks) -> Iterator[Columns]:
            for batch in batches:
                key_width, _ = layouts[table_index]
                columns = _sort_by_key(
                    [column.to_numpy() for column in batch.columns], key_width
                )
                yield build_messages(
                    table_index, columns[:key_width], columns[key_width:], None
                )

        return pack_table_rows

    def build_requests(rows: Blocks) -> Iterator[Columns]:
        for row in rows:
            for table_index, keys in enumerate(extract_keys(row)):
                yield build_messages(
                    table_index,
                    _unique_with_counts(keys)[0],
                    [],
                    row["block"][0].as_py(),
                )

    def handle_requests(messages: Blocks) -> Iterator[Columns]:
        (table_rows, requests), lookup = split_leading_nulls(messages, "block"), None
        for batch in rebatch(requests, 2 * KEYS_PER_SHARD):
            key_width, dtypes = layouts[batch["shard"][0].as_py() // n_shards]
            if lookup is None:
                lookup = _sort_by_key(
                    unpack_runs(
                        table_rows["entries"], key_width + len(dtypes), ascending=True
                    )[0],
                    key_width,
                )
            yield batch["shard"], batch["block"], _build_responses(
                lookup[:key_width], lookup[key_width:], batch["entries"]
            )

    def merge_responses(messages: Blocks) -> Iterable[Columns]:
        batch = pa.concat_batches(list(messages))
        row, responses, values = batch[:1], batch[1:], []
        for table_index, (keys, (_, dtypes)) in enumerate(
            zip(extract_keys(row), layouts)
        ):
            keys, inverse = _unique_with_inverse(keys)
            indices = np.empty(len(keys[0]), np.int64)
            indices[_argsort_by_shard(keys, n_shards)[0]] = np.arange(len(indices))
            entries = responses["entries"].filter(
                responses["shard"].to_numpy() // n_shards == table_index
            )
            columns, indices = unpack_runs(entries, len(dtypes))[0], indices[inverse]
            values.append(
                [column[indices].view(dtype) for column, dtype in zip(columns, dtypes)]
            )
        return [build_output(row, values)]

    packed_tables = (
        map_blocks(
            table.rows,
            make_table_packer(index),
            _MESSAGE_SCHEMA,
            ROW_OVERHEAD_BYTES * KEYS_PER_SHARD // 2,
        )
        for index, table in enumerate(tables)
    )
    messages = reduce(
        DataFrame.union,
        packed_tables,
        map_blocks(blocks, build_requests, _MESSAGE_SCHEMA, ROW_BY_ROW),
    )
    responses = map_groups(
        messages, "shard", ["block"], handle_requests, _MESSAGE_SCHEMA
    )
    return map_groups(
        blocks.unionByName(responses, allowMissingColumns=True),
        "block",
        ["shard"],
        merge_responses,
        schema,
    )


def _build_responses(
    keys: Keys, values: Sequence[np.ndarray], requests: pa.Array
) -> pa.Array:
    """Return the packed `values` for the keys in each request. `keys` must be sorted."""
    query_keys, offsets = unpack_runs(requests, len(keys), ascending=True)
    table_codes, query_codes = np.split(
        _encode_keys([np.concatenate(pair) for pair in zip(keys, query_keys)]),
        [len(keys[0])],
    )
    insertion_points = np.searchsorted(table_codes, query_codes)
    indices = np.where(
        np.append(table_codes, -1)[insertion_points] == query_codes,
        insertion_points,
        -1,
    )
    return pack_runs([np.append(column, 0)[indices] for column in values], offsets)


def _sort_by_key(columns: Sequence[np.ndarray], key_width: int) -> list[np.ndarray]:
    order = np.argsort(_encode_keys(columns[:key_width]), kind="stable")
    return [column[order] for column in columns]


def _encode_keys(keys: Keys) -> np.ndarray:
    """Encode each composite key as a single integer, preserving lexicographic order."""
    codes = keys[0]
    for column in keys[1:]:
        if (int(codes.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >= 2**63:
            codes, column = (
                np.unique(values, return_inverse=True)[1] for values in (codes, column)
            )
        codes = codes * (int(column.max(initial=0)) + 1) + column
    return codes


def _unique_with_counts(keys: Keys) -> tuple[Keys, np.ndarray]:
    """Return the sorted distinct keys and their counts.

    Keys that fit into one integer are bit-packed and sorted directly, which is much faster than an argsort.
    """
    bit_widths = [int(column.max(initial=0)).bit_length() for column in keys]
    if sum(bit_widths) > 63:
        unique_keys, inverse = _unique_with_inverse(keys)
        return unique_keys, np.bincount(inverse)
    shifts = [sum(bit_widths[index + 1 :]) for index in range(len(keys))]
    codes = reduce(np.bitwise_or, map(np.left_shift, keys, shifts))
    codes.sort()
    offsets = run_offsets(codes)
    codes = codes[offsets[:-1]]
    return [
        (codes >> shift) & (2**width - 1) for shift, width in zip(shifts, bit_widths)
    ], np.diff(offsets)


def _unique_with_inverse(keys: Keys) -> tuple[Keys, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    codes, order = _sort_with_indices(_encode_keys(keys))
    is_new = np.ones(len(codes), bool)
    inverse = np.empty_like(order)
    is_new[1:] = codes[1:] != codes[:-1]
    inverse[order] = np.cumsum(is_new) - 1
    unique_indices = order.compress(is_new)
    return [column.take(unique_indices) for column in keys], inverse


def _sort_with_indices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted codes and their original indices. If they fit, indices are packed into the low bits to sort."""
    index_bits = len(codes).bit_length()
    if int(codes.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(codes)
        return codes.take(order), order
    packed = codes << index_bits | np.arange(len(codes))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def _argsort_by_shard(keys: Keys, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by shard, and the sorted shard ids. Each shard covers a hash range."""
    hashes = reduce(
        lambda acc, column: mix64(acc + column.view(np.uint64)), keys, np.uint64(1)
    )
    shard_ids = (((hashes >> 32) * n_shards) >> 32).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _pack_by_shard(
    keys: Keys, values: Sequence[np.ndarray], n_shards: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids of the non-empty shards and the packed entries for each. `keys` must be sorted."""
    order, shard_ids = _argsort_by_shard(keys, n_shards)
    offsets = run_offsets(shard_ids)
    entries = pack_runs(
        [column[order] for column in (*keys, *values)], offsets, ascending=True
    )
    return shard_ids[offsets[:-1]].astype(np.int64), entries


def _num_shards(blocks: DataFrame, n_keys: int) -> int:
    return max(
        SHARDS_PER_TASK * shuffle_partitions(blocks.sparkSession),
        -(-n_keys // KEYS_PER_SHARD),
    )

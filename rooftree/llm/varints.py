"""Varint encoding for runs of integer rows. Each byte holds seven value bits, so small integers use fewer bytes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from rooftree.llm.arrays import lengths_to_offsets, to_byte_buffers, from_byte_buffers

# Encode and decode in batches so that intermediate arrays fit in the CPU cache.
VALUES_PER_BATCH = 2**14


def pack_runs(
    columns: Sequence[np.ndarray], offsets: np.ndarray, ascending: bool = False
) -> pa.Array:
    """Pack each run of 64-bit rows into a binary value. Delta-encode the first column if `ascending` within runs."""
    table = np.stack([column.view(np.uint64) for column in columns], axis=1)
    if ascending:
        run_starts = offsets[:-1][np.diff(offsets) > 0]
        table[1:, 0] = np.diff(columns[0])
        table[run_starts, 0] = columns[0][run_starts]

    data, byte_lengths = map(
        np.concatenate, zip(*map(_encode, _split_batches(table.ravel())))
    )
    return from_byte_buffers(
        data, lengths_to_offsets(byte_lengths)[offsets * len(columns)]
    )


def unpack_runs(
    runs: pa.Array, n_columns: int = 1, ascending: bool = False
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode all runs into `n_columns` signed 64-bit integer columns and return them with the run offsets."""
    data, byte_offsets = to_byte_buffers(runs)
    values = np.flatnonzero(data < 0x80)
    offsets = np.searchsorted(values, byte_offsets) // n_columns
    # `values` initially holds the index of each varint's last byte and is overwritten with the decoded values.
    for batch in _split_batches(values):
        batch[:] = _decode(data, batch)

    columns = list(values.reshape(-1, n_columns).T)
    if ascending:
        prefix_sums = lengths_to_offsets(columns[0])
        columns[0] = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return columns, offsets


def _split_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(VALUES_PER_BATCH, len(values), VALUES_PER_BATCH))


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint-encoded bytes and the encoded length of each value."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 2**bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) * np.uint8(
            0x80
        )
        pending = np.flatnonzero(has_more)
        values = values.take(pending) >> 7
        positions = positions.take(pending) + 1
    return data, byte_lengths


def _decode(data: np.ndarray, end_indices: np.ndarray) -> np.ndarray:
    """Decode the varints whose last bytes are at `end_indices`."""
    values = data.take(end_indices).astype(np.int64)
    pending = np.arange(len(end_indices))
    positions = end_indices - 1
    while len(pending):
        prev_bytes = data.take(positions)
        continuations = np.flatnonzero(prev_bytes >= 0x80)
        pending = pending.take(continuations)
        positions = positions.take(continuations) - 1
        values[pending] = (
            values.take(pending) << 7 | prev_bytes.take(continuations) & 0x7F
        )
    return values

"""Pack documents into training sequences by power-of-two decomposition, with no padding or cross-document mixing.

A document of 2,700 tokens is split into sequences of 1024, 1024, 512, 128, 8 and 4: as many maximum-length sequences
as fit, then one for each set bit of the remainder. Sequences of equal length form a bucket, from which a trainer
samples batches (Pouransari et al., "Dataset Decomposition", 2024).
"""

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffers,
    run_indices,
    concat_ranges,
)
from rooftree.llm.blocks import Blocks, Columns, map_blocks, select_texts
from rooftree.llm.stored import store
from rooftree.llm.tokenizing import Encoder, TokenizerFile
from rooftree.operators.joins import lookup_join
from rooftree.sources.scratch import scratch_folder

_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, task int, serial long, length long"


def pack_documents(
    documents: DataFrame,
    target: str | None = None,
    *,
    max_length: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and write the chunks to `<target>/buckets/length=...`.

    Returns one row per chunk: `doc_id`, the chunk's `start` and `length` within the document's `doc_tokens` tokens,
    its token `ids` as little-endian uint32, and its `sequence_id`. Each chunk fills a whole sequence, so `offset` is
    always 0. Sequence ids are contiguous, ordered by bucket from longest to shortest, and `bucket_slot` is the index
    within a bucket. Token ids are written by the task that reads the text; only counts are shuffled for the numbering.

    A null or empty text yields one chunk containing only `end_id`. Every row is packed, including duplicates and rows
    with a null `doc_id`. Other columns are ignored, and empty input yields no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def tokenize_and_chunk(blocks: Blocks) -> Iterator[Columns]:
        encoder = Encoder(tokenizer_file, end_id)
        running_counts = np.zeros(len(bucket_lengths), np.int64)
        for block in blocks:
            token_ids, doc_lengths = encoder.encode(block["text"])
            doc_idx, bucket_idx = decompose(doc_lengths, bucket_lengths)
            offsets = lengths_to_offsets(bucket_lengths[bucket_idx])
            counts = np.bincount(bucket_idx, minlength=len(bucket_lengths))
            local_slots = np.empty_like(bucket_idx)
            local_slots[np.argsort(bucket_idx, kind="stable")] = concat_ranges(
                running_counts, counts
            )
            running_counts += counts
            yield (
                block["doc_id"].take(doc_idx),
                offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_idx],
                doc_lengths[doc_idx],
                from_byte_buffers(token_ids.astype("<u4", copy=False), 4 * offsets),
                np.full(len(bucket_idx), TaskContext.get().partitionId()),
                local_slots,
                bucket_lengths[bucket_idx],
            )

    target = target or scratch_folder(documents.sparkSession, "sequences")
    chunks = store(
        map_blocks(select_texts(documents), tokenize_and_chunk, _PIECE_SCHEMA),
        f"{target}/buckets",
        "length",
    )
    task_offsets = store(_task_bucket_offsets(chunks), f"{target}/numbering")
    slot = F.col("first_slot") + F.col("serial")
    bucket_sizes = task_offsets.groupBy("length").sum("count").collect()
    preceding_sizes = (
        F.when(F.col("length") < length, size).otherwise(0)
        for length, size in bucket_sizes
    )
    return lookup_join(chunks, task_offsets, ["length", "task"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        sum(preceding_sizes, slot).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        slot.alias("bucket_slot"),
        "ids",
    )


def decompose(
    doc_lengths: np.ndarray, bucket_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's index into `doc_lengths` and into the descending `bucket_lengths`, in text order."""
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] &= 1
    return np.divmod(run_indices(chunk_counts.ravel()), len(bucket_lengths))


def _task_bucket_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each task's starting offset in each bucket: one row per (bucket, task), regardless of data volume."""
    start_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    return (
        chunks.groupBy("length", "task").count().withColumn("first_slot", start_offset)
    )

"""Write a corpus as compact binary token files in ascending `doc_id` order, and read them back.

The output folder contains `files` in the `patched_frames` format and a `manifest` table with each file's offset in the
global token stream. The manifest is written last and lists only files from successful tasks, so executor loss and
task retries never expose duplicate or partially written data.
"""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.llm.arrays import from_byte_buffers
from rooftree.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Columns,
    map_blocks,
    select_texts,
    rebatch,
)
from rooftree.llm.patched_frames import TokenFile, encode_file
from rooftree.llm.stored import store, stored_briefly
from rooftree.llm.tokenizing import Encoder, TokenizerFile
from rooftree.operators.sizes import shuffle_partitions
from rooftree.sources import storage

TEXT_BYTES_PER_FILE = 8 * 1024**2

_WRITTEN_FILES_SCHEMA = "task int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, n_bytes long"


def write_token_files(
    documents: DataFrame,
    target: str,
    *,
    end_id: int = 2,
    percentile: float = 90,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the token ids of each full `text`, followed by `end_id`, to a new folder and return the manifest.

    Each block is bit-packed at the width that fits `percentile` percent of its ids. Executors write through PyArrow,
    so `target` can be on a shared mount, HDFS, S3 or GCS.

    Null or empty text is encoded as `end_id` alone, and documents are never split across files. Rows with a null
    `doc_id` sort first. Rows with the same `doc_id` are all written, ordered by text hash. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = documents.sparkSession
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    if storage.exists(spark, f"{target}/manifest"):
        raise FileExistsError(f"{target} holds token files already")
    storage.make_folder(spark, f"{target}/files")
    files_uri = _files_uri(spark, target)

    def write_partition(batches: Blocks) -> Iterator[Columns]:
        encoder = Encoder(tokenizer_file, end_id)
        partition_id = TaskContext.get().partitionId()
        file_system, files_path = FileSystem.from_uri(files_uri)
        for batch_index, batch in enumerate(batches):
            parts = (
                encoder.encode(part["text"]) for part in rebatch([batch], BLOCK_BYTES)
            )
            ids, lengths = map(np.concatenate, zip(*parts))
            file_name = f"{partition_id:07d}-{batch_index:05d}-{uuid4().hex[:8]}.pfor"
            doc_ids = batch["doc_id"]
            with file_system.open_output_stream(f"{files_path}/{file_name}") as stream:
                n_bytes = stream.write(encode_file(doc_ids, lengths, ids, percentile))
            yield [partition_id], [file_name], doc_ids[:1], doc_ids[-1:], [
                len(batch)
            ], [len(ids)], [n_bytes]

    # Salt with the input partition id to spread even exact duplicates, so a hot `doc_id` cannot overload one task.
    texts = select_texts(documents).withColumns(
        {"digest": F.xxhash64("text"), "lane": F.spark_partition_id()}
    )
    ordered = texts.repartitionByRange("doc_id", "digest", "lane").sortWithinPartitions(
        "doc_id", "digest"
    )
    metadata = map_blocks(
        ordered.select("doc_id", "text"),
        write_partition,
        _WRITTEN_FILES_SCHEMA,
        text_bytes_per_file,
    )
    with stored_briefly(metadata, "token-files") as files:
        return store(_with_start_offsets(files), f"{target}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens`, `file` and `ids`.

    The ids are little-endian unsigned 32-bit integers. The read fails if a file is missing or corrupt.
    """
    files_uri = _files_uri(spark, folder)

    def read_partition(batches: Blocks) -> Iterator[Columns]:
        file_system, files_path = FileSystem.from_uri(files_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{files_path}/{entry['file']}") as stream:
                file = TokenFile(stream.read())
            ids = from_byte_buffers(file.ids(0, file.bounds[-1]), 4 * file.bounds)
            lengths = np.diff(file.bounds)
            yield file.doc_ids, entry["start"] + file.bounds[:-1], lengths, [
                entry["file"]
            ] * len(lengths), ids

    manifest = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    schema = "doc_id long, start long, n_tokens long, file string, ids binary"
    return map_blocks(
        manifest.repartition(shuffle_partitions(spark), "file"), read_partition, schema
    )


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's `start` token offset, using a prefix sum over task totals plus a prefix sum within its task."""
    n_tokens = F.col("n_tokens")
    tasks = files.groupBy("task").agg(F.sum(n_tokens).alias("n_tokens"))
    tasks = tasks.select(
        "task",
        (F.sum(n_tokens).over(Window.orderBy("task")) - n_tokens).alias("task_start"),
    )
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("task").orderBy("file")) - n_tokens
    )
    return (
        files.join(tasks, "task")
        .withColumn("start", F.col("task_start") + local_offset)
        .drop("task", "task_start")
    )


def _files_uri(spark: SparkSession, folder: str) -> str:
    """Return the PyArrow URI of the `files` folder, mapping Hadoop's `s3a` scheme to `s3`."""
    scheme, _, path = storage.qualify_path(spark, f"{folder}/files").partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"

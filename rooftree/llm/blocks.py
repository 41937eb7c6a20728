"""Stream rows to Python workers in size-bounded blocks, so memory use is independent of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftree.llm.arrays import lengths_to_offsets, run_offsets
from rooftree.session import set_defaults

Blocks = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]
BlockTransform = Callable[[Blocks], Iterable[Columns]]

# Soft limit: a block ends with the row that crosses this size. Longer texts are never split.
BLOCK_BYTES = 2 * 1024**2

# Estimated row size excluding text. Caps the row count of a block of empty texts.
ROW_OVERHEAD_BYTES = 32

# Block size that yields one row per block.
ROW_BY_ROW = 1

ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}

_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, sanitized `text` and `extra_cols`, pruning other columns to avoid reads and name collisions."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
        *extra_cols
    )


def map_blocks(
    df: DataFrame, func: BlockTransform, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply `func` to the blocks of each partition, producing columns that match `schema`."""
    return _map_batches(df, lambda batches: func(rebatch(batches, block_bytes)), schema)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: BlockTransform,
    schema: str,
) -> DataFrame:
    """Call `func` once per value of the integer column `key`, streaming the group's rows sorted by `order_by`."""

    def apply_per_group(batches: Blocks) -> Iterator[Columns]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(run_offsets(batch[key].to_numpy()))
        )
        for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
            yield from func(group)

    return _map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        apply_per_group,
        schema,
    )


def map_texts(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
) -> Column:
    """Apply `func` to blocks of sanitized text, returning one value per row. Other columns stay in the JVM."""
    set_defaults(SparkSession.active(), ARROW_SETTINGS)

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = rebatch(
            (pa.record_batch({"text": texts}) for texts in batches), BLOCK_BYTES
        )
        yield from func(block["text"] for block in blocks)

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return F.arrow_udf(apply_to_blocks, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def rebatch(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Blocks:
    """Regroup batches into blocks of about `block_bytes`, preserving row order."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_estimate_row_bytes(batch))
        start = 0
        while start < len(batch):
            end = min(
                len(batch), np.searchsorted(offsets, offsets[start] + remaining_bytes)
            )
            pending.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                block = pa.concat_batches(pending)
                pending = []
                remaining_bytes = block_bytes
                yield block
    if pending:
        yield pa.concat_batches(pending)


def split_leading_nulls(blocks: Blocks, column: str) -> tuple[pa.RecordBatch, Blocks]:
    """Split a group into a batch of leading rows where `column` is null and a lazy iterator over the rest."""
    leading, rest = [], iter(())
    for block in blocks:
        null_count = block[column].null_count
        leading.append(block[:null_count])
        if null_count < len(block):
            rest = chain([block[null_count:]], blocks)
            break
    return pa.concat_batches(leading), rest


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    texts = (column for column in batch.columns if column.type in _TEXT_TYPES)
    return sum(
        (pc.binary_length(text).fill_null(0).to_numpy() for text in texts),
        np.full(len(batch), ROW_OVERHEAD_BYTES),
    )


def _map_batches(df: DataFrame, func: BlockTransform, schema: str) -> DataFrame:
    set_defaults(df.sparkSession, ARROW_SETTINGS)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(batches: Blocks) -> Blocks:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(transform_batches, spark_schema)

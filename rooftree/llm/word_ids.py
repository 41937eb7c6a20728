"""Build a vocabulary of any size, with ids assigned by descending frequency, and encode texts as blocks of ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.blocks import ROW_BY_ROW, Blocks, Columns, map_blocks, select_texts
from rooftree.llm.stored import store, stored_briefly
from rooftree.llm.varints import pack_runs, unpack_runs
from rooftree.operators.joins import lookup_join
from rooftree.operators.numbering import add_row_numbers

# Reserved ids for out-of-vocabulary words and the start of a text. Word ids begin after these.
UNKNOWN, START = 0, 1

# End-of-text token. It cannot collide with a word because words never contain spaces.
END_TOKEN = "<end of text>"

TEXT_BYTES_PER_BLOCK = 6 * 1024**2

# Words with an id below COMMON_WORDS and at most COMMON_WORD_BYTES bytes are broadcast (under 24 MB in total).
COMMON_WORDS, COMMON_WORD_BYTES = 2**19, 32

_ENCODED_TEXTS_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, sizes array<long>, ids binary"
)


def build_vocabulary(documents: DataFrame, folder: str) -> DataFrame:
    """Store each `word`, including `END_TOKEN`, with its `count` and `word_id`. Counts are pre-aggregated per block."""

    def count_words(blocks: Blocks) -> Iterator[Columns]:
        for block in blocks:
            words, tokens, _ = split_tokens(block["text"])
            yield words, np.bincount(tokens)

    counts = map_blocks(
        select_texts(documents).drop("doc_id"),
        count_words,
        "word string, count long",
        TEXT_BYTES_PER_BLOCK,
    )
    with stored_briefly(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    ) as totals:
        ranked = add_row_numbers(
            totals.withColumn("rank", -F.col("count")),
            ["rank", "word"],
            "word_id",
            after=START,
        )
        return store(ranked.drop("rank"), folder)


def store_encoded(
    documents: DataFrame, held_out: Column, vocabulary: DataFrame, folder: str
) -> DataFrame:
    """Encode texts and store one row per `block` with its `doc_ids`, `held_out` flags, `sizes` and packed `ids`.

    Common words, which account for nearly all tokens, are encoded map-side with a broadcast lookup. Rare words get
    placeholder ids, and only the distinct rare words of each block are joined with the vocabulary.
    """
    first_rare_id = COMMON_WORDS
    is_common = (F.col("word_id") < first_rare_id) & (
        F.octet_length("word") <= COMMON_WORD_BYTES
    )
    word_lookup = vocabulary.select("word", "word_id")
    common_broadcast = documents.sparkSession.sparkContext.broadcast(
        word_lookup.filter(is_common).toArrow()
    )

    def encode_common(blocks: Blocks) -> Iterator[Columns]:
        common_words, common_ids = (
            column.combine_chunks() for column in common_broadcast.value.columns
        )
        for block in blocks:
            words, tokens, sizes = split_tokens(block["text"])
            indices = pc.index_in(common_words.cast(words.type), words)
            ids = np.full(len(words), UNKNOWN)
            ids[indices.drop_null().to_numpy()] = common_ids.filter(
                indices.is_valid()
            ).to_numpy()
            rare_indices = np.flatnonzero(ids == UNKNOWN)
            ids[rare_indices] = first_rare_id + np.arange(len(rare_indices))
            metadata = map(_as_single_list, (block["doc_id"], block["held_out"], sizes))
            yield *metadata, _pack_single_run(ids[tokens]), _as_single_list(
                words.take(rare_indices)
            ), [len(rare_indices)]

    def encode_rare(rows: Blocks) -> Iterator[Columns]:
        for row in rows:
            (ids,), _ = unpack_runs(row["ids"])
            rare_ids = np.full(row["n_rare"][0].as_py(), UNKNOWN)
            placeholders = np.flatnonzero(ids >= first_rare_id)
            word_ids, indices = np.divmod(
                row["patches"].flatten().to_numpy(), len(rare_ids)
            )
            rare_ids[indices] = word_ids
            ids[placeholders] = rare_ids[ids[placeholders] - first_rare_id]
            yield row["block"], row["doc_ids"], row["held_out"], row[
                "sizes"
            ], _pack_single_run(ids)

    texts = select_texts(documents, held_out.alias("held_out"))
    partially_encoded = map_blocks(
        texts,
        encode_common,
        f"{_ENCODED_TEXTS_SCHEMA}, rare array<string>, n_rare long",
        TEXT_BYTES_PER_BLOCK,
    )
    with stored_briefly(
        partially_encoded.withColumn("block", F.monotonically_increasing_id()),
        "text-blocks",
    ) as blocks:
        common_broadcast.destroy()
        rare_words = blocks.select(
            "block", "n_rare", F.posexplode("rare").alias("place", "word")
        )
        # Pack the word id and position into one integer, since `collect_list` is much cheaper on scalars than structs.
        patches = F.collect_list(
            F.col("word_id") * F.col("n_rare") + F.col("place")
        ).alias("patches")
        block_patches = (
            lookup_join(rare_words, word_lookup.filter(~is_common), ["word"])
            .groupBy("block")
            .agg(patches)
        )
        joined = blocks.drop("rare").join(block_patches.hint("merge"), "block", "left")
        return store(
            map_blocks(
                joined, encode_rare, f"block long, {_ENCODED_TEXTS_SCHEMA}", ROW_BY_ROW
            ),
            folder,
        )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each token's index into them, and token counts per text, including `END_TOKEN`."""
    # Append a space and trim leading whitespace so that only the last token of each text is empty.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(terminated))
    encoded = tokens.flatten().dictionary_encode()
    words = pc.if_else(pc.equal(encoded.dictionary, ""), END_TOKEN, encoded.dictionary)
    return words, encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()


def _as_single_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _pack_single_run(ids: np.ndarray) -> pa.Array:
    return pack_runs([ids], np.array([0, len(ids)]))

"""Count BPE tokens without materializing them: a word's token count is its byte length minus the number of merges."""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from rooftree.llm.arrays import run_sums
from rooftree.llm.blocks import map_texts, sanitize_text
from rooftree.llm.tokenizing import ChunkCache, TokenizerFile, word_chunks

# Maximum number of words cached per task. The same word recurs across chunks with different trailing punctuation.
WORD_CACHE_SIZE = 2**17


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for the full `text` of each row, without a shuffle.

    Counts match the `tokenizers` library for a byte-level BPE tokenizer with `add_special_tokens=False`. A special
    token within the text counts as one token. Null or empty text has 0 bytes and 0 tokens. Duplicate rows are
    counted independently. Other columns are preserved, including nulls, but existing `n_bytes` and `n_tokens` columns
    are overwritten. Empty input produces empty output.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    if not tokenizer_file.plain_byte_pairs:
        raise ValueError(
            "tokens can be counted only for a plain byte-level BPE tokenizer"
        )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(_ChunkCounter(tokenizer_file), pa.int32())
        for texts in batches:
            chunks, offsets = word_chunks(texts)
            yield pa.array(run_sums(cache.results(chunks).to_numpy(), offsets))

    n_bytes = F.octet_length(sanitize_text("text")).cast("long")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": map_texts("text", count_batch_tokens, "long")}
    )


def merged_length(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Uses a doubly linked list of symbols and a heap of candidate pairs, so a word of n symbols takes O(n log n) time.
    Stale heap entries are skipped when popped.
    """
    get_rank, size = ranks.get, len(word)
    heap = [
        (rank, index)
        for index, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is the sentinel for both ends of the list and also marks symbols removed by a merge.
    symbols = [*word, ""]
    next_indices = list(range(1, size + 2))
    prev_indices = list(range(-1, size))

    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return size - n_merges


class _ChunkCounter:
    """Counts tokens per chunk by splitting it into special tokens and byte-level words, then applying BPE merges."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        config = json.loads(tokenizer_file.content)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )

        self._between_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._length = lru_cache(WORD_CACHE_SIZE)(partial(merged_length, ranks=ranks))

    def __call__(self, chunks: pa.Array) -> pa.Array:
        return pa.array(map(self._count, chunks.to_pylist()), pa.int32())

    def _count(self, chunk: str) -> int:
        parts = self._between_specials(chunk)
        return (
            len(parts)
            - 1
            + sum(
                [self._length(word) for part in parts for word, _ in self._words(part)]
            )
        )

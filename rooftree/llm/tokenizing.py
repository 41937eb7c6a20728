"""Token ids of whole texts, from a file of the `tokenizers` library.

A byte-level tokenizer never merges across the end of a word. Texts are therefore cut there into *chunks*, and a task
asks the library only about chunks that it has not met before. The ids are those of the uncut text.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rooftree.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffers,
    from_byte_buffers,
    slices_by_weight,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task forgets the later half of its chunks when they and their results outgrow this size.
MEMO_BYTES = 32 * 1024**2

# The library needs some hundred bytes per token while it works, so it gets this much text at a time.
BYTES_PER_CALL = 32 * 1024

# In UTF-8, the last byte but one of every white space character beyond ASCII.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file. It travels with the tasks, so executors need no copy of the file."""

    content: str
    plain_byte_pairs: bool

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read `path`, or else the byte-level tokenizer in the folder that `TOKENIZER_DIR` names."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        return cls(content, _is_plain_byte_pair_encoding(json.loads(content)))


class ChunkCache:
    """Remembers what `compute` gave for each chunk, within `MEMO_BYTES`."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._chunks = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def results(self, chunks: pa.LargeStringArray) -> pa.Array:
        if self._chunks.nbytes + self._results.nbytes > MEMO_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]

        coded = chunks.dictionary_encode()
        met_again = pc.index_in(self._chunks, coded.dictionary)
        places = np.full(len(coded.dictionary), -1)
        places[met_again.drop_null().to_numpy()] = pc.indices_nonzero(
            met_again.is_valid()
        ).to_numpy()

        new = coded.dictionary.filter(places < 0)
        places[places < 0] = len(self._chunks) + np.arange(len(new))
        calls = slices_by_weight(pc.binary_length(new).to_numpy(), BYTES_PER_CALL)
        self._results = pa.concat_arrays(
            [self._results, *(self._compute(new[call]) for call in calls)]
        )
        self._chunks = pa.concat_arrays([self._chunks, new])
        return self._results.take(places[coded.indices.to_numpy()])


class Encoder:
    """Encodes the blocks of one task, without added special tokens, truncation or padding."""

    def __init__(self, file: TokenizerFile, end_id: int) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._end_id = end_id
        self._memo = (
            ChunkCache(self._encode_chunks, pa.large_list(pa.uint32()))
            if file.plain_byte_pairs
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and how many ids each text has with it."""
        if self._memo is None:
            ids, bounds = self._ask_library(texts)
        else:
            chunks, first_chunks = word_chunks(texts)
            encoded = self._memo.results(chunks)
            ids = encoded.values.to_numpy()
            bounds = encoded.offsets.to_numpy()[first_chunks]
        return np.insert(ids, bounds[1:], self._end_id), np.diff(bounds) + 1

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """The library is twice as fast on running text, so chunks are joined wherever they would part again."""
        data, bounds = to_byte_buffers(chunks)
        ids, _ = self._ask_library(
            from_byte_buffers(data, bounds[~_word_ends(data)[bounds]]).view(
                pa.large_string()
            )
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds), ids
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = [
            text.ids
            for text in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(lists), np.uint32), lengths_to_offsets(
            list(map(len, lists))
        )


def word_chunks(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The texts cut wherever a space or line feed follows a word, and the bounds of each text among the chunks."""
    data, bounds = to_byte_buffers(texts)
    is_cut = _word_ends(data)
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    return from_byte_buffers(data, cuts).view(pa.large_string()), np.searchsorted(
        cuts, bounds
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Marks each space or line feed whose character before is certainly not white space."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last = data[spaces - 1]
    ends = np.zeros(len(data) + 1, bool)
    ends[spaces] = (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(data[spaces - 2], _MULTIBYTE_SPACE_BYTES)
    )
    return ends


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes of text each id of a byte-level tokenizer stands for."""
    lengths = {number: len(token) for token, number in tokenizer.get_vocab().items()}
    lengths |= {
        number: len(token.content.encode())
        for number, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(number, 0) for number in range(max(lengths) + 1)])


def _is_plain_byte_pair_encoding(settings: dict) -> bool:
    """Whether the unchanged text is split by the usual byte-level pattern, and then only merged."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    byte_level = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    if (
        not byte_level
        or splitter["add_prefix_space"]
        or settings["normalizer"]
        or "merges" not in model
    ):
        return False
    marks_words = any(
        map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        )
    )
    spans_space = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in settings["added_tokens"]
    )
    return (
        model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not marks_words
        and not spans_space
    )

"""Token file format based on patched frame-of-reference (PFOR) encoding (Zukowski et al., "Super-Scalar RAM-CPU Cache
Compression", 2006).

Each block of 256 token ids is stored as offsets from its minimum id, bit-packed at the width that fits a chosen
percentile of them. Values that need more bits store their high bits in an exception list. A block index records where
each block starts, which allows random access to any range of ids. All numbers are little-endian:

    header       `_HEADER`
    doc ids      int64 per document, ascending; the first `unnamed` documents have a null id
    doc bounds   int64 per document, plus an end entry: offset of its first token
    block index  `_INDEX` per block, plus an end entry: minimum id, bit width, first packed word and first exception
    words        uint64: the packed low bits of each block, with its first id in the least significant bits
    slots        uint8 per exception: its position within its block
    high bits    `high_bytes` bytes per exception
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rooftree.llm.arrays import lengths_to_offsets, run_indices

BLOCK_IDS = 256
MAGIC = b"PFORIDS1"

_WORD_BITS = 64
_WORDS_PER_BIT = BLOCK_IDS // _WORD_BITS
_HEADER = np.dtype(
    [
        ("magic", "S8"),
        ("documents", "<u4"),
        ("unnamed", "<u4"),
        ("high_bytes", "<u4"),
        ("body_crc32", "<u4"),
    ]
)
_INDEX = np.dtype(
    [("least", "<u4"), ("width", "u1"), ("word", "<u4"), ("exception", "<u4")]
)


def encode_file(
    doc_ids: pa.Array, doc_lengths: np.ndarray, token_ids: np.ndarray, percentile: float
) -> bytes:
    """Encode concatenated uint32 `token_ids`, split by `doc_lengths`, as a file. Null `doc_ids` must come first."""
    frames = np.concatenate(
        [token_ids, np.repeat(token_ids[-1:], -len(token_ids) % BLOCK_IDS)]
    ).reshape(-1, BLOCK_IDS)
    min_ids = frames.min(axis=1)
    frames -= min_ids[:, None]
    percentile_idx = math.ceil(BLOCK_IDS * percentile / 100) - 1
    widths = np.frexp(np.partition(frames, percentile_idx, axis=1)[:, percentile_idx])[
        1
    ].astype(np.uint32)

    high_bits = frames >> widths[:, None]
    frames -= high_bits << widths[:, None]
    exception_idx = np.flatnonzero(high_bits != 0)
    high_bits = high_bits.ravel()[exception_idx].astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(frames) + 1, _INDEX)
    index["least"][:-1], index["width"][:-1] = min_ids, widths
    index["word"] = lengths_to_offsets(widths * _WORDS_PER_BIT)
    index["exception"] = np.searchsorted(
        exception_idx, BLOCK_IDS * np.arange(len(index))
    )
    words = np.empty(index["word"][-1], "<u8")
    for width, block_idx, word_idx in _group_by_width(index[:-1]):
        words[word_idx] = _pack(frames[block_idx], width)

    doc_sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths_to_offsets(doc_lengths).astype("<i8"),
    ]
    body = b"".join(
        part.tobytes()
        for part in [
            *doc_sections,
            index,
            words,
            (exception_idx % BLOCK_IDS).astype("u1"),
            high_bits,
        ]
    )
    header = np.array(
        (MAGIC, len(doc_ids), doc_ids.null_count, high_bits.itemsize, zlib.crc32(body)),
        _HEADER,
    )
    return header.tobytes() + body


class TokenFile:
    """Token file reader over any buffer, such as a memory map. `verify` scans it once to validate the checksum."""

    def __init__(
        self, content: bytes | memoryview | pa.Buffer, verify: bool = True
    ) -> None:
        self._unread = memoryview(content)
        if bytes(self._unread[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token file")
        _, n_docs, n_null_ids, high_bytes, checksum = self._section(_HEADER, 1).item()
        if verify and zlib.crc32(self._unread) != checksum:
            raise ValueError("the token file is damaged")

        self.doc_ids = pa.array(
            self._section("<i8", n_docs).copy(), mask=np.arange(n_docs) < n_null_ids
        )
        self.bounds = self._section("<i8", n_docs + 1)
        self.index = self._section(_INDEX, -(-self.bounds[-1] // BLOCK_IDS) + 1)
        self._words = self._section("<u8", self.index["word"][-1])
        self._slots = self._section("u1", self.index["exception"][-1])
        self._high = self._section(f"<u{high_bytes}", len(self._slots))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, decoding only the blocks that contain them."""
        index = self.index[start // BLOCK_IDS : -(-end // BLOCK_IDS) + 1]
        frames = np.zeros((len(index) - 1, BLOCK_IDS), "<u4")
        for width, block_idx, word_idx in _group_by_width(index[:-1]):
            frames[block_idx] = _unpack(self._words[word_idx], width)

        patches = slice(*index["exception"][[0, -1]])
        patch_blocks = run_indices(np.diff(index["exception"]))
        frames[patch_blocks, self._slots[patches]] |= (
            self._high[patches].astype(np.uint32) << index["width"][patch_blocks]
        )
        frames += index["least"][:-1, None]
        return frames.ravel()[start % BLOCK_IDS :][: end - start]

    def _section(self, dtype: np.dtype | str, count: int) -> np.ndarray:
        section = np.frombuffer(self._unread, dtype, count)
        self._unread = self._unread[section.nbytes :]
        return section


def _group_by_width(index: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each nonzero bit width with the indices of its blocks and of their packed words."""
    for width in filter(None, np.unique(index["width"]).tolist()):
        block_idx = np.flatnonzero(index["width"] == width)
        yield width, block_idx, index["word"][block_idx, None] + np.arange(
            width * _WORDS_PER_BIT
        )


def _pack(frames: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the frames. Every 64 values fill `width` words, so each lane uses the same shift across all blocks."""
    lanes = np.ascontiguousarray(frames.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, _WORD_BITS)
        words[word] |= values.astype(np.uint64) << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= values >> (_WORD_BITS - shift)
    return words.T.reshape(len(frames), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane in range(_WORD_BITS):
        word, shift = divmod(lane * width, _WORD_BITS)
        values = words[word] >> shift
        if shift + width > _WORD_BITS:
            values |= words[word + 1] << (_WORD_BITS - shift)
        lanes[lane] = values & (2**width - 1)
    return lanes.T.reshape(len(packed), BLOCK_IDS)

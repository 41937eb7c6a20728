"""Extract text features for a linear classifier: hashed words, word stems and style measures."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftree.llm.arrays import (
    NON_ALPHANUMERIC,
    WHITESPACE,
    lengths_to_offsets,
    to_byte_buffers,
    run_indices,
    concat_ranges,
    mix64,
    split_words,
)

# Byte lengths of the prefixes used as stems, so a word shares features with its inflections and compounds.
STEM_BYTES = np.arange(3, 9)

STYLE_MEASURES = ("length", "variety", "capitals", "symbols")

_CAPITALS = bytes(chr(byte).isascii() and chr(byte).isupper() for byte in range(256))
_SYMBOLS = bytes(
    byte in NON_ALPHANUMERIC and byte not in WHITESPACE for byte in range(256)
)


class Features(NamedTuple):
    """Features of a batch of texts.

    `document`, `feature` and `count` form a sparse COO matrix with unique entries, sorted by document. `n_words` and
    `style` have one row per document.
    """

    document: np.ndarray
    feature: np.ndarray
    count: np.ndarray
    n_words: np.ndarray
    style: np.ndarray


def text_features(
    texts: pa.Array, selected_features: Collection[int] | None = None
) -> Features:
    """Extract features from full texts as signed 64-bit hashes, optionally restricted to `selected_features`."""
    words, n_words = split_words(texts, NON_ALPHANUMERIC)
    encoded = words.dictionary_encode()
    radix = max(len(encoded.dictionary), 1)
    pairs, pair_counts = np.unique(
        run_indices(n_words) * radix + encoded.indices.to_numpy(), return_counts=True
    )
    doc_indices, word_indices = np.divmod(pairs, radix)

    hashes, mask = _stem_hashes(encoded.dictionary)
    if selected_features is not None:
        is_selected = pc.is_in(
            hashes.ravel(), pa.array(list(selected_features), pa.int64())
        )
        mask &= is_selected.to_numpy(zero_copy_only=False).reshape(mask.shape)
    features, feature_indices = np.unique(hashes[mask], return_inverse=True)
    features_per_word = mask.sum(axis=1)
    sizes = features_per_word[word_indices]
    radix = max(len(features), 1)
    entries = (
        np.repeat(doc_indices, sizes) * radix
        + feature_indices[
            concat_ranges(lengths_to_offsets(features_per_word)[word_indices], sizes)
        ]
    )
    entries, inverse = np.unique(entries, return_inverse=True)
    counts = np.bincount(inverse, np.repeat(pair_counts, sizes)).astype(np.int32)

    diversity = np.log(np.bincount(doc_indices, minlength=len(texts)) + 2) / np.log(
        n_words + 2
    )
    style = np.column_stack(
        [
            np.log10(n_words + 1) - 2,
            1 - diversity,
            _byte_fraction(texts, _CAPITALS),
            _byte_fraction(texts, _SYMBOLS),
        ]
    )
    return Features(entries // radix, features[entries % radix], counts, n_words, style)


def _stem_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem and full-word hashes of each word, with a mask that excludes stems longer than the word."""
    data, offsets = to_byte_buffers(words)
    lengths = np.diff(offsets)
    bytes_with_positions = concat_ranges(np.ones_like(lengths), lengths) << 8 | data
    prefix_sums = lengths_to_offsets(
        mix64(bytes_with_positions.view(np.uint64)).view(np.int64)
    )
    prefix_lengths = np.column_stack(
        [np.minimum(lengths[:, None], STEM_BYTES), lengths]
    )
    hashes = (
        prefix_sums[offsets[:-1, None] + prefix_lengths]
        - prefix_sums[offsets[:-1, None]]
    )
    hashes[:, -1] = ~hashes[:, -1]
    return hashes, np.column_stack([lengths[:, None] >= STEM_BYTES, lengths > 0])


def _byte_fraction(texts: pa.Array, byte_mask: bytes) -> np.ndarray:
    data, offsets = to_byte_buffers(texts)
    positions = np.flatnonzero(np.frombuffer(data.tobytes().translate(byte_mask), bool))
    return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
        np.diff(offsets), 1
    )

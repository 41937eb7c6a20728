"""Text fingerprinting with polynomial prefix hashes.

Entry i of a prefix array is the sum of `(code point + 1) * base^position` over the first i characters, modulo a prime.
The difference of two entries is the hash of the span between them, so any two spans can be compared in constant time,
and the longest common extension of two positions is found by binary search. Three primes give a 93-bit hash: a false
positive requires a collision under all three.

The prefix arrays are twelve times the size of the text, so only text is transferred and the arrays are built locally.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.arrays import lengths_to_offsets, to_byte_buffers
from rooftree.llm.blocks import Blocks, Columns, map_blocks, select_texts, sanitize_text
from rooftree.operators.joins import lookup_join

# The three largest primes below 2^31, each with an arbitrary base larger than any code point.
PRIMES = np.array([[2147483647], [2147483629], [2147483587]], np.uint64)
BASES = np.array([[1103515245], [1664525021], [1812433253]], np.uint64)

# Use small blocks for CPU cache locality.
_BLOCK_BYTES = 512 * 1024

_COMPARISON_SCHEMA = "struct<fingerprint string, common_prefix long, common_suffix long, likeness double>"
_QUERY_COLUMNS = ["left_id", "left_start", "right_id", "right_start", "length"]


def fingerprint_texts(
    documents: DataFrame,
    others: Sequence[str] = (),
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols`, `n_chars` and a `fingerprint` of each full `text` (its length and hashes in hex).

    Each text column in `others` is compared with `text`, producing a struct of the same name: its own `fingerprint`,
    the `common_prefix` and non-overlapping `common_suffix` in code points, and `likeness`, the fraction of the longer
    text that the two cover. Identical texts have a `likeness` of 1. No shuffle is required.

    A null text is treated as empty. Every input row yields one output row, including duplicates and rows with a null
    `doc_id`. Other columns are ignored, and empty input yields empty output.
    """

    def fingerprint_blocks(blocks: Blocks) -> Iterator[Columns]:
        powers = PowerCache()
        for block in blocks:
            hashes, *other_hashes = (
                PrefixHashes(texts, powers) for texts in block.columns[1:]
            )
            yield block["kept"], hashes.lengths, hashes.fingerprints(), *(
                _compare_prefix_and_suffix(hashes, other) for other in other_hashes
            )

    aliases = {f"other_{i}": name for i, name in enumerate(others)}
    text_cols = [
        sanitize_text(name).alias(alias)
        for alias, name in {"text": "text", **aliases}.items()
    ]
    input_df = documents.select(F.struct(*keep_cols).alias("kept"), *text_cols)
    comparison_fields = [f"{alias} {_COMPARISON_SCHEMA}" for alias in aliases]
    schema = ", ".join(
        [
            input_df.schema[:1].toDDL(),
            "n_chars long, fingerprint string",
            *comparison_fields,
        ]
    )
    result = map_blocks(input_df, fingerprint_blocks, schema, _BLOCK_BYTES)
    return result.select(
        "kept.*",
        "n_chars",
        "fingerprint",
        *(F.col(alias).alias(aliases[alias]) for alias in aliases),
    )


def compare_spans(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Compare the spans in materialized `queries` (`left_id`, `left_start`, `right_id`, `right_start`, `length`).

    Adds `equal`, whether the two spans of that length are identical, and `extension`, the longest common extension
    from the two starts. Positions are zero-based code point offsets. A span that runs past the end of its text is
    never equal. Both results are null if a query value is null or negative, a start is out of bounds, or a document is
    missing. A null text is treated as empty, a duplicate `doc_id` yields a result per row, and other columns are
    ignored.
    """

    def compare_blocks(blocks: Blocks) -> Iterator[Columns]:
        powers = PowerCache()
        for block in blocks:
            is_valid = block["valid"].to_numpy(zero_copy_only=False)
            left, left_pos, left_remaining = _locate_spans(
                block["left"], block["left_start"], is_valid, powers
            )
            right, right_pos, right_remaining = _locate_spans(
                block["right"], block["right_start"], is_valid, powers
            )
            max_length = np.minimum(left_remaining, right_remaining)
            length = block["length"].fill_null(0).to_numpy() * is_valid
            is_equal = (length <= max_length) & left.equal(
                left_pos, right, right_pos, np.minimum(length, max_length)
            )
            extension = _longest_match_length(
                lambda size: left.equal(left_pos, right, right_pos, size), max_length
            )
            yield *block.select(_QUERY_COLUMNS).columns, pa.array(
                is_equal, mask=~is_valid
            ), pa.array(extension, mask=~is_valid)

    joined = typed_queries = queries.select(
        *(F.col(name).cast("long").alias(name) for name in _QUERY_COLUMNS)
    )
    is_valid = F.col("length") >= 0
    for side in ("left", "right"):
        joined = lookup_join(
            joined,
            select_texts(documents).toDF(f"{side}_id", side),
            [f"{side}_id"],
            "left",
            counted_in=typed_queries,
        )
        is_valid &= F.col(f"{side}_start").between(0, F.length(side))
    schema = ", ".join(
        [*(f"{name} long" for name in _QUERY_COLUMNS), "equal boolean, extension long"]
    )
    return map_blocks(
        joined.withColumn("valid", is_valid.eqNullSafe(True)),
        compare_blocks,
        schema,
        _BLOCK_BYTES,
    )


class PowerCache:
    """Per-task cache of the powers of the hash bases, extended on demand."""

    def __init__(self) -> None:
        self._table = np.ones_like(BASES, np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        while (n_cached := self._table.shape[1]) <= exponent:
            new_powers = (
                self._table[:, : exponent + 1 - n_cached]
                * (self._table[:, -1:] * BASES % PRIMES)
                % PRIMES
            )
            self._table = np.hstack([self._table, new_powers.astype(np.uint32)])
        return self._table[:, : exponent + 1]


class PrefixHashes:
    """Prefix hash arrays over concatenated texts. Text i starts at `starts[i]` and has `lengths[i]` characters."""

    def __init__(self, texts: pa.Array, powers: PowerCache) -> None:
        symbols = np.frombuffer(
            str(to_byte_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._powers = powers.up_to(len(symbols))
        self._prefixes = np.zeros((len(PRIMES), len(symbols) + 1), np.uint32)
        for prefixes, weights, (prime,) in zip(
            self._prefixes, self._powers[:, :-1], PRIMES
        ):
            prefixes[1:] = _modulo(np.cumsum(_modulo(symbols * weights, prime)), prime)

    def equal(
        self,
        pos: np.ndarray,
        other: "PrefixHashes",
        other_pos: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return whether the spans are equal. Each sum is shifted by the other's position to avoid modular division."""
        shifted = self._sums(pos, length) * other._powers[:, other_pos] % PRIMES
        return (
            shifted == other._sums(other_pos, length) * self._powers[:, pos] % PRIMES
        ).all(axis=0)

    def fingerprints(self) -> list[str]:
        """Return the length and hashes of each full text in hex, with the hashes normalized to position 0."""
        primes = PRIMES.ravel().tolist()
        sums = self._sums(self.starts, self.lengths)
        shifts = self._powers[:, self.starts]
        return [
            f"{length:08x}"
            + "".join(
                f"{total * pow(shift, -1, p) % p:08x}"
                for total, shift, p in zip(*parts, primes)
            )
            for length, *parts in zip(
                self.lengths.tolist(), sums.T.tolist(), shifts.T.tolist()
            )
        ]

    def _sums(self, pos: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self._prefixes[:, pos + length] + PRIMES - self._prefixes[:, pos]


def _longest_match_length(
    spans_equal: Callable[[np.ndarray], np.ndarray], upper: np.ndarray
) -> np.ndarray:
    """Binary search, element-wise, for the largest length up to `upper` at which the spans are equal."""
    lower = np.zeros_like(upper)
    while (lower < upper).any():
        mid = (lower + upper + 1) // 2
        is_equal = spans_equal(mid)
        lower = np.where(is_equal, mid, lower)
        upper = np.where(is_equal, upper, mid - 1)
    return lower


def _compare_prefix_and_suffix(
    left: PrefixHashes, right: PrefixHashes
) -> pa.StructArray:
    min_length = np.minimum(left.lengths, right.lengths)
    max_length = np.maximum(left.lengths, right.lengths)
    left_end = left.starts + left.lengths
    right_end = right.starts + right.lengths
    prefix = _longest_match_length(
        lambda size: left.equal(left.starts, right, right.starts, size), min_length
    )
    suffix = _longest_match_length(
        lambda size: left.equal(left_end - size, right, right_end - size, size),
        min_length - prefix,
    )
    similarity = np.divide(
        prefix + suffix, max_length, out=np.ones(len(max_length)), where=max_length > 0
    )
    field_names = ["fingerprint", "common_prefix", "common_suffix", "likeness"]
    return pa.StructArray.from_arrays(
        [right.fingerprints(), prefix, suffix, similarity], field_names
    )


def _locate_spans(
    texts: pa.Array, starts: pa.Array, is_valid: np.ndarray, powers: PowerCache
) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return prefix hashes of the distinct texts, each start's position in them, and the remaining text length."""
    encoded = texts.fill_null("").dictionary_encode()
    hashes = PrefixHashes(encoded.dictionary, powers)
    text_idx = encoded.indices.to_numpy()
    start = starts.fill_null(0).to_numpy() * is_valid
    return hashes, hashes.starts[text_idx] + start, hashes.lengths[text_idx] - start


def _modulo(values: np.ndarray, prime: np.uint64) -> np.ndarray:
    """Compute `values % prime` via floor division, which NumPy runs several times faster for a constant divisor."""
    return values - values // prime * prime

"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rooftree.llm.blocks import map_texts
from rooftree.llm.hamming_balls import find_connecting_edges
from rooftree.operators.components import connected_components
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Matches up to 64 KiB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a BIGINT fingerprint whose bits are those set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with fewer
    than `shingle_words` words forms a single shingle. Returns 0 for a text that is null or has no words.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [
                    _fingerprint(raw, shingle_words)
                    for raw in texts.cast(pa.binary()).to_pylist()
                ]
            )

    return map_texts(text, compute_fingerprints, "long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents and return `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the smallest id reachable through edges with a Hamming distance of at most `max_distance`.
    Fingerprints are deduplicated before the search, so exact duplicates generate no candidate pairs. Null texts and
    texts without words share fingerprint 0 and are matched like any other. Returns one row per input row, including
    duplicates. `component_id` is null only if every `doc_id` in the group is null. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    groups = materialize(
        _group_representatives(fingerprints, max_distance).select(
            "fingerprint", "leader.doc_id"
        ),
        "simhash-groups",
    )
    return lookup_join(
        fingerprints, groups.toDF("fingerprint", "component_id"), ["fingerprint"]
    ).select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each of the `near_duplicate_groups`, preserving all columns.

    Exactly one row per group is kept, even with duplicate rows or different texts with the same or a null id.
    Empty input produces empty output.
    """
    groups = _group_representatives(
        _materialize_fingerprints(documents, shingle_words), max_distance
    )
    representatives = groups.filter(F.col("identity") == F.col("leader"))
    # Non-null scalar join keys let the join reuse the deduplication shuffle.
    keys = {
        name: F.zeroifnull(F.col("identity")[name].cast("long"))
        for name in ("unnamed", "doc_id", "digest")
    }
    deduped = (
        documents.select(_row_identity(), F.struct("*").alias("row"))
        .withColumns(keys)
        .dropDuplicates(list(keys))
    )
    return deduped.join(
        representatives.withColumns(keys).hint("merge"), list(keys), "left_semi"
    ).select("row.*")


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids and sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )
    return F.struct(*fields).alias("identity")


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        documents.select(
            _row_identity(), simhash("text", shingle_words).alias("fingerprint")
        ),
        "simhashes",
    )


def _group_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `identity` and its group's minimum identity as `leader`."""
    min_identities = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("identity")
    )
    distinct, count = materialize_with_count(min_identities, "distinct-simhashes")
    labels = connected_components(
        find_connecting_edges(distinct.select("fingerprint"), count, max_distance)
    )

    members = materialize(
        lookup_join(
            distinct, labels.toDF("fingerprint", "label"), ["fingerprint"], "left"
        ),
        "members",
    )
    connected = members.filter(F.col("label").isNotNull())
    singletons = members.filter(F.col("label").isNull())
    representatives = materialize(
        connected.groupBy("label").agg(F.min("identity").alias("leader")), "leaders"
    )
    return (
        lookup_join(connected, representatives, ["label"])
        .unionByName(singletons.withColumn("leader", F.col("identity")))
        .drop("label")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _shingles(text: bytes, length: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles chunk by chunk to avoid holding every word of a large text in memory."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= length:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
            words, is_short = words[len(words) - length + 1 :], False
    if words and is_short:
        yield [b" ".join(words)]

"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of consecutive texts and has one postings list
per term, so even the most frequent term is spread across all segments. Each phrase is routed only to the segments that
contain its rarest term, where its postings lists are shifted by each term's offset and intersected, shortest first.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.arrays import (
    NON_ALPHANUMERIC,
    lengths_to_offsets,
    run_indices,
    slices_by_weight,
    concat_ranges,
    run_sums,
    split_words,
)
from rooftree.llm.blocks import (
    Blocks,
    Columns,
    map_blocks,
    map_groups,
    select_texts,
    split_leading_nulls,
)
from rooftree.llm.stored import store, store_scratch
from rooftree.llm.varints import pack_runs, unpack_runs
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize

SEGMENT_BYTES = 6 * 1024**2

# Approximate number of candidate positions per batch when a task intersects postings lists.
CANDIDATES_AT_ONCE = 2**19

# Reserved term (real terms are never empty). Its row holds the segment's doc ids and, as positions, their offsets.
_DOCUMENTS_TERM = ""
_POSTINGS_SCHEMA = (
    "segment long, term string, frequency long, positions binary, doc_ids array<long>"
)

# Greater than any valid position in a segment.
_SENTINEL_POSITION = 2**32


class Matches(NamedTuple):
    """Phrase matches in one segment: the phrase id, document index, and start and end position of each."""

    phrase_ids: pa.Array
    documents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PhraseIndex:
    """An index stored in `folder`. Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Search methods accept any number of `phrases` (`phrase_id`, `terms`). Ids are cast to string and need not be unique.
    Phrases are deduplicated, and a null or empty phrase matches nothing. With `slop`, the terms must still appear in
    order, but up to that many other words may occur between them. Matches never cross document boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(folder)

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of every `text`, without a shuffle.

        A null text has no words. Every row is indexed as a document, including duplicates and rows with a null
        `doc_id`. Other columns are ignored, and empty input yields an empty index.
        """
        store(
            map_blocks(
                select_texts(documents),
                _build_postings,
                _POSTINGS_SCHEMA,
                segment_bytes,
            ),
            folder,
        )
        return cls(documents.sparkSession, folder)

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return one row per match start: `doc_id`, `phrase_id`, word offset `start` and earliest `end` (exclusive)."""
        return self._search(
            phrases,
            slop,
            _list_matches,
            "doc_id long, phrase_id string, start long, end long",
        )

    def coverage(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return one row per document: `doc_id`, `n_words`, `n_hit` (words in a match), their `spans`, `phrase_ids`.

        Phrase ids are distinct and sorted as strings. Null ids are omitted, but their matched words still count.
        """
        schema = "doc_id long, n_words long, n_hit long, spans array<struct<start long, end long>>"
        return self._search(
            phrases, slop, _match_coverage, f"{schema}, phrase_ids array<string>"
        )

    def _search(
        self,
        phrases: DataFrame,
        slop: int,
        build_output: Callable[["_Segment", Iterable[Matches]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        def search_segment(blocks: Blocks) -> Iterable[Columns]:
            segment_postings, query_blocks = split_leading_nulls(blocks, "terms")
            segment = _Segment(segment_postings)
            return build_output(
                segment,
                (
                    matches
                    for block in query_blocks
                    for matches in segment.find(block, slop)
                ),
            )

        phrases = materialize(
            phrases.select(F.col("phrase_id").cast("string"), "terms").distinct(),
            "phrases",
        )
        phrase_terms = phrases.withColumn("term", F.explode(F.array_distinct("terms")))
        reserved_term = phrases.sparkSession.range(1).select(F.lit(_DOCUMENTS_TERM))
        query_terms = materialize(
            phrase_terms.select("term").union(reserved_term).distinct(), "terms"
        )
        postings = store_scratch(
            lookup_join(self._postings, query_terms, ["term"], "left_semi"),
            "wanted-postings",
        )

        term_totals = materialize(
            postings.groupBy("term").agg(F.sum("frequency").alias("total")),
            "term-totals",
        )
        rarest_term = F.min_by("term", F.coalesce("total", F.lit(0))).alias("term")
        anchored = (
            lookup_join(phrase_terms, term_totals, ["term"], "left")
            .groupBy("phrase_id", "terms")
            .agg(rarest_term)
        )
        routed = lookup_join(
            postings.select("segment", "term"),
            materialize(anchored, "anchored-phrases"),
            ["term"],
        )
        search_input = postings.unionByName(
            routed.drop("term"), allowMissingColumns=True
        )
        return map_groups(
            search_input, "segment", [F.col("term").isNull()], search_segment, schema
        )


def _build_postings(blocks: Blocks) -> Iterator[Columns]:
    for segment, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        words, doc_lengths = split_words(block["text"], NON_ALPHANUMERIC)
        doc_offsets = pack_runs(
            [lengths_to_offsets(doc_lengths)],
            np.array([0, len(doc_lengths) + 1]),
            ascending=True,
        )
        yield [segment], [_DOCUMENTS_TERM], [0], doc_offsets, pa.ListArray.from_arrays(
            [0, len(block)], block["doc_id"]
        )

        encoded = words.dictionary_encode()
        terms = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
        frequencies = np.bincount(term_ids, minlength=len(terms))
        positions = np.sort(
            term_ids * np.int64(_SENTINEL_POSITION) + np.arange(len(term_ids))
        ) & (_SENTINEL_POSITION - 1)
        postings = pack_runs(
            [positions], lengths_to_offsets(frequencies), ascending=True
        )
        yield np.full(len(terms), segment), terms, frequencies, postings, pa.nulls(
            len(terms)
        )


class _Segment:
    """A segment's postings for the query terms, as one sorted array so that one binary search covers many lists."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        is_metadata = pc.equal(batch["term"], _DOCUMENTS_TERM)
        metadata = batch.filter(is_metadata)
        postings = batch.filter(pc.invert(is_metadata))
        self.doc_ids = metadata["doc_ids"].flatten()
        (self.bounds,), _ = unpack_runs(metadata["positions"], ascending=True)

        # Terms missing from the segment map to one past the last term id, which has an empty postings list.
        (self._positions,), self._list_starts = unpack_runs(
            postings["positions"], ascending=True
        )
        self._terms, self._sizes = postings["term"], np.append(
            np.diff(self._list_starts), 0
        )
        self._keys = np.append(
            run_indices(self._sizes) * 2 * _SENTINEL_POSITION + self._positions,
            np.iinfo(np.int64).max,
        )

    def find(self, phrases: pa.RecordBatch, slop: int) -> Iterator[Matches]:
        lengths = pc.list_value_length(phrases["terms"]).to_numpy()
        term_ids = pc.index_in(phrases["terms"].flatten(), self._terms).fill_null(
            len(self._terms)
        )
        term_ids = term_ids.to_numpy().astype(np.int64)
        phrase_offsets = lengths_to_offsets(lengths)[:-1]
        by_frequency = np.lexsort((self._sizes[term_ids], run_indices(lengths)))
        rarest_terms = term_ids[by_frequency[phrase_offsets]]

        for batch in slices_by_weight(
            self._sizes[rarest_terms] * (slop + 1), CANDIDATES_AT_ONCE
        ):
            frequencies = self._sizes[rarest_terms[batch]]
            phrase_idx = batch.start + run_indices(frequencies)
            start = self._positions[
                concat_ranges(self._list_starts[rarest_terms[batch]], frequencies)
            ]
            phrase_idx, start = _candidate_starts(
                phrase_idx,
                start - (by_frequency[phrase_offsets] - phrase_offsets)[phrase_idx],
                slop,
            )

            for rank in range(1, lengths[batch].max()):
                term_idx = by_frequency[
                    phrase_offsets[phrase_idx]
                    + np.minimum(rank, lengths[phrase_idx] - 1)
                ]
                expected = start + term_idx - phrase_offsets[phrase_idx]
                within_slop = (
                    self._next(term_ids[term_idx], expected) <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]

            # Terms within the slop may still be out of order, so verify the remaining candidates term by term.
            end = start
            for offset in range(lengths[batch].max()):
                term_idx = phrase_offsets[phrase_idx] + np.minimum(
                    offset, lengths[phrase_idx] - 1
                )
                end = np.where(
                    offset < lengths[phrase_idx],
                    self._next(term_ids[term_idx], end) + 1,
                    end,
                )
            doc_idx = np.searchsorted(self.bounds, start, side="right") - 1
            max_end = np.minimum(
                start + lengths[phrase_idx] + slop, self.bounds[doc_idx + 1]
            )
            is_match = (end <= max_end) & (
                self._next(term_ids[phrase_offsets[phrase_idx]], start) == start
            )
            yield Matches(
                phrases["phrase_id"].take(phrase_idx[is_match]),
                doc_idx[is_match],
                start[is_match],
                end[is_match],
            )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or `_SENTINEL_POSITION` if none."""
        key_base = term_ids * 2 * _SENTINEL_POSITION
        return np.minimum(
            self._keys[np.searchsorted(self._keys, key_base + positions)] - key_base,
            _SENTINEL_POSITION,
        )


def _candidate_starts(
    phrase_idx: np.ndarray, max_starts: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (phrase index, start) pairs for segment positions up to `slop` words before `max_starts`."""
    starts = max_starts[:, None] - np.arange(slop + 1)
    return np.divmod(
        np.unique((phrase_idx[:, None] * _SENTINEL_POSITION + starts)[starts >= 0]),
        _SENTINEL_POSITION,
    )


def _list_matches(segment: _Segment, found: Iterable[Matches]) -> Iterator[Columns]:
    for phrase_ids, doc_idx, starts, ends in found:
        doc_starts = segment.bounds[doc_idx]
        yield segment.doc_ids.take(
            doc_idx
        ), phrase_ids, starts - doc_starts, ends - doc_starts


def _match_coverage(segment: _Segment, found: Iterable[Matches]) -> Iterator[Columns]:
    doc_offsets = segment.bounds
    deltas = np.zeros(doc_offsets[-1] + 1, np.int64)
    doc_phrase_ids = [set() for _ in segment.doc_ids]
    for phrase_ids, doc_idx, starts, ends in found:
        np.add.at(deltas, starts, 1)
        np.add.at(deltas, ends, -1)
        pairs = pa.table({"document": doc_idx, "id": phrase_ids}).drop_null()
        for pair in (
            pairs.group_by(["document", "id"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            doc_phrase_ids[pair["document"]].add(pair["id"])

    is_hit = np.cumsum(deltas) > 0
    continues_span = is_hit & np.roll(is_hit, 1)
    continues_span[doc_offsets] = False
    starts = np.flatnonzero(is_hit & ~continues_span)
    ends = np.flatnonzero(np.roll(is_hit, 1) & ~continues_span)
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    spans = pa.LargeListArray.from_arrays(span_offsets, spans)
    yield segment.doc_ids, np.diff(doc_offsets), run_sums(
        is_hit, doc_offsets
    ), spans, list(map(sorted, doc_phrase_ids))

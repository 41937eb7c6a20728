"""Detect and drop training documents that overlap a benchmark, using the positional index in `phrase_index`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.blocks import sanitize_text
from rooftree.llm.phrase_index import PhraseIndex
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import evaluate_once, materialize
from rooftree.sources.scratch import scratch_folder

WINDOW_WORDS = 10

# Matches an index term after A-Z are lowercased: digits, a-z and any non-ASCII character.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return sliding windows of `window_words` words over each item's `text`, as phrases keyed by its `item_id`.

    Shorter items yield a single window. Items with null text or no words yield none.
    """
    lowercased = F.translate(sanitize_text("text"), ascii_uppercase, ascii_lowercase)
    items = benchmark.select(
        "item_id",
        evaluate_once(F.regexp_extract_all(lowercased, F.lit(_WORD), 0)).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", F.explode(windows))
        .toDF("phrase_id", "terms")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    index_folder: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count), matched `spans` and `item_ids` for each document.

    `slop` is the maximum number of inserted words allowed in a match. The index is persisted in `index_folder` and
    can be reused for other benchmarks without rescanning the texts.

    Null or empty text has no words. Each input row yields one output row, including duplicates and null `doc_id`s.
    Duplicate items count once, and items with a null ID match but are not listed. Other columns are ignored. An empty
    benchmark matches nothing, and empty `documents` yields no rows. Texts and items are never truncated.
    """
    index = PhraseIndex.build(
        documents,
        index_folder or scratch_folder(documents.sparkSession, "phrase-index"),
    )
    return index.coverage(
        benchmark_windows(benchmark, window_words), slop
    ).withColumnRenamed("phrase_ids", "item_ids")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop all rows whose `doc_id` has a benchmark match, preserving all columns. The ID comparison is null-safe."""
    contaminated = find_contamination(documents, benchmark, window_words, slop).filter(
        F.col("n_hit") > 0
    )
    contaminated_ids = materialize(
        contaminated.select("doc_id").distinct(), "contaminated"
    )
    keyed_docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    return lookup_join(
        keyed_docs, contaminated_ids, ["doc_id"], "left_anti", nulls_match=True
    ).select("row.*")

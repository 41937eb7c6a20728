"""Build training sequences from raw documents: filter toxic text, deduplicate, decontaminate, then pack.

Each stage takes the session, the previous stage's output, and the data directory. Its result is checkpointed to
Parquet before the next stage reads it, so losing an executor never recomputes more than one stage.

No stage truncates text, and empty input yields empty output. The filtering stages preserve all columns, regardless of
their names or null values. Duplicate rows are treated identically until the second stage deduplicates them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rooftree.llm.decontamination import drop_contaminated
from rooftree.llm.jobs import read_corpus_table, toxicity_model, with_checksums
from rooftree.llm.packing import pack_documents
from rooftree.llm.simhash import drop_near_duplicates
from rooftree.llm.stored import store, store_scratch
from rooftree.llm.toxicity import drop_toxic
from rooftree.session import get_or_create_session
from rooftree.sources.scratch import clean_up_scratch


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in `sf_dir`. Null text counts as empty."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), ["toxic"])


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into sequences with power-of-two lengths. Null text yields only an end token."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_scratch(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="new folder for the sequences, with a subfolder per length",
    )
    args = parser.parse_args()
    spark = get_or_create_session("corpus-pipeline")
    try:
        store(run(spark, args.data), args.out, "length")
    finally:
        clean_up_scratch(spark)


if __name__ == "__main__":
    main()

"""Jobs that run the operators on the tables in a data directory: `documents`, `pages`, `benchmark` and `labels`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.blocks import sanitize_text
from rooftree.llm.decontamination import find_contamination
from rooftree.llm.katz import KatzModel
from rooftree.llm.main_text import extract_main_text, learn_weights
from rooftree.llm.packing import pack_documents
from rooftree.llm.prefix_hashes import fingerprint_texts
from rooftree.llm.sharding import assign_shards, shard_of
from rooftree.llm.simhash import near_duplicate_groups
from rooftree.llm.token_counts import count_tokens
from rooftree.llm.token_files import read_token_files, write_token_files
from rooftree.llm.toxicity import ToxicityModel, rate_toxicity, train_toxicity_model
from rooftree.operators.lineage import materialize
from rooftree.operators.sizes import repartition_if_small
from rooftree.sources.scratch import scratch_folder

SHARDS = 16

# The fold of documents excluded from language model training, and the total number of folds.
HELD_OUT_FOLD, FOLDS = 1, 5

# Documents with more tokens than this exceed the context window of a typical embedding model.
TOKEN_LIMIT = 512


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_sequences(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of up to 1024 token ids and return each segment with a checksum of its ids."""
    return with_checksums(
        pack_documents(_read_documents(spark, data_dir), target)
    ).drop("ids")


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to each packed segment so that a trainer can verify the ids it reads."""
    position_cols = ["doc_id", "start", "length"]
    return segments.select(
        *position_cols,
        F.crc32("ids").alias("ids_crc32"),
        *segments.drop(*position_cols).columns,
    )


def exported_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document with a checksum of its ids."""
    target = target or scratch_folder(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), target)
    documents = read_token_files(spark, target)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using weights trained on pages with explicit article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        repartition_if_small(pages, "page_id"), learn_weights(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score all documents with a Katz bigram model trained on 80% of them, flagging the rest as `held_out`."""
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    model, scores = KatzModel.train_and_score(
        _read_documents(spark, data_dir), held_out, target
    )
    train_tokens = F.lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and polynomial fingerprint. Identical texts have the same fingerprint."""
    return fingerprint_texts(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count each document's words that overlap the benchmark and the items matched, with a digest of the item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, index_folder=target
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size (including a separator), checksum, shard, slot, and shard if one shard is added.

    `law` tells consumers the sharding strategy: assignment depends only on the key, not on sizes or counts.
    """
    text = sanitize_text("text").cast("binary")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    # Row numbering takes two passes, so materialize first to avoid reading the texts twice.
    sharded = assign_shards(materialize(documents, "document-sizes"), SHARDS)
    return sharded.withColumn("grown_shard", shard_of("doc_id", SHARDS + 1))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a classifier chain on the `labels` table that predicts `low_quality`, then uses it to predict `toxic`."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "low_quality", 1 - F.col("quality").cast("int")
    )
    return train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        labels,
        ["low_quality", "toxic"],
    )


def toxicity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `toxic` flag and its predicted probabilities of being toxic and low quality."""
    rated = rate_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir), ["toxic"]
    )
    return rated.select(
        "doc_id",
        F.col("rejected").alias("toxic"),
        F.col("probabilities.toxic").alias("toxic_probability"),
        F.col("probabilities.low_quality").alias("low_quality_probability"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts = count_tokens(_read_documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table to parallelize compute-heavy work."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")

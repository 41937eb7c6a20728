import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rooftree.llm import jobs
from rooftree.llm.cli import main
from rooftree.llm.duckdb_sql import BENCHMARK_HITS
from rooftree.llm.token_files import read_token_files
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def texts(small_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def write_folder(spark, data_dir, documents, labels, benchmark):
    with_clashing_columns(create_documents_df(spark, documents)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_cli_persists_token_files_and_lists_checksums(
    spark, small_dir, texts, tmp_path
):
    expected, offset = [], 0
    for doc_id in sorted(texts):
        token_ids = [*reference_token_ids(texts[doc_id]), 2]
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    main(
        [
            "exported_tokens",
            "--data",
            small_dir,
            "--out",
            f"{tmp_path}/list",
            "--target",
            f"{tmp_path}/tokens",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/list"), expected)
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == len(texts)


def test_page_texts_extracts_article_blocks(spark, small_dir):
    expected = []
    for page in pq.read_table(f"{small_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, small_dir), expected)


def test_language_model_trains_on_four_folds_and_scores_all_documents(
    spark, small_dir, texts
):
    rows = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 1, len(text.encode().split()) + 1)
        for doc_id, text in texts.items()
    ]
    train_tokens = sum(n_tokens for _, held_out, n_tokens in rows if not held_out)
    scores_df = jobs.language_model_scores(spark, small_dir)
    assert_same_rows(
        scores_df.select("doc_id", "held_out", "n_tokens", "train_tokens"),
        [(*row, train_tokens) for row in rows],
    )


def test_contamination_matches_reference_sql(spark, small_dir):
    contamination_df = jobs.benchmark_contamination(spark, small_dir)
    assert_matches_sql(contamination_df, BENCHMARK_HITS, small_dir)
    assert (
        contamination_df.filter("NOT contaminated").first().items_sha256
        == hashlib.sha256().hexdigest()
    )


def test_digest_columns_handle_boundary_values(spark, tmp_path):
    data_dir = write_folder(
        spark, tmp_path, [(1, None), (2, " a" * 512), (3, " a" * 513), (4, "é")], [], []
    )
    assert_same_rows(
        jobs.token_counts(spark, data_dir).filter("over_limit"), [(3, 1_026, 513, True)]
    )
    shards_df = (
        jobs.document_shards(spark, data_dir)
        .filter("doc_id IN (1, 4)")
        .select("size", "text_crc32", "law")
    )
    assert_same_rows(shards_df, [(1, 0, "key"), (3, zlib.crc32("é".encode()), "key")])
    groups = sorted(jobs.near_duplicates(spark, data_dir).collect())
    assert [row.component_id for row in groups] == [1, 2, 2, 4] and groups[
        0
    ].fingerprint == "0" * 16
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in groups)


def test_pipeline_packs_only_clean_documents(spark, tmp_path):
    # "blorg" is a made-up placeholder for a toxic word. The benchmark is also synthetic.
    question = generate_text(-1, 25, 5_000)
    clean = {
        **{n: generate_text(1_000 + n, 300, 5_000) for n in range(60)},
        60: None,
        61: generate_text(2_000, 20_000, 5_000),
    }
    toxic = {
        n: f"{generate_text(1_000 + n, 300, 5_000)} blorg blorg"
        for n in range(100, 130)
    }
    duplicates = {
        200: clean[1],
        201: clean[2].upper(),
        202: f"{clean[61]} more",
        203: "",
    }
    contaminated = {300: f"{generate_text(3_000, 200, 5_000)} {question}"}
    labels = [
        (n, None if n == 3 else 1, int(n in toxic))
        for n in [*range(40), *range(100, 120)]
    ]
    documents = [*(clean | toxic | duplicates | contaminated).items(), (5, clean[5])]
    chunks_df = corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, documents, labels, [(1, question)])
    )

    token_counts_df = chunks_df.groupBy("doc_id").agg(F.sum("length"))
    assert_same_rows(
        token_counts_df,
        [
            (doc_id, len(reference_token_ids(text)) + 1)
            for doc_id, text in clean.items()
        ],
    )
    assert chunks_df.filter(
        "doc_id = 61 AND start = 1024"
    ).first().ids_crc32 == checksum(reference_token_ids(clean[61])[1024:2048])


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [], [])).collect()
        == []
    )

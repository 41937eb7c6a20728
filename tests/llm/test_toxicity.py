"""Tests for toxicity filtering. Made-up nonsense words stand in for abusive terms."""

import random

import numpy as np
import pytest

from rooftree.llm.classifier_chain import (
    Input,
    fit_chain,
    fit_link,
    predict_out_of_fold,
    predict_chain,
)
from rooftree.llm.sampling import bounded_sample
from rooftree.llm.toxicity import drop_toxic, rate_toxicity, train_toxicity_model
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, insult int, threat int"


def make_labelled_document(doc_id):
    """Return a (doc_id, text, insult, threat) row. Toxic stems get random suffixes, so exact words rarely repeat."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(5, 400)).split()
    is_insult = rng.random() < 0.15
    is_threat = rng.random() < 0.1
    for stem in ["Blorg", "blorg"] * is_insult + ["zarnk"] * 2 * is_threat:
        words.insert(rng.randint(0, len(words)), f"{stem}{rng.randrange(10_000)}!")
    return doc_id, " ".join(words), int(is_insult), int(is_threat)


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_labelled_document(doc_id) for doc_id in range(1_000, 1_700)]
    labels = [(doc_id, *label_values) for doc_id, _, *label_values in rows]
    edge_case_labels = [
        labels[0],
        (0, None, 0),
        (1, 0, None),
        (None, 1, 1),
        (99_999, 1, 1),
    ]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [row[:2] for row in rows] + edge_case_documents())
    )
    labels_df = with_clashing_columns(
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )
    return train_toxicity_model(
        documents_df, labels_df, ["insult", "threat"], max_rows=600
    )


def test_predicts_categories_of_held_out_documents(spark, model):
    rows = [make_labelled_document(doc_id) for doc_id in range(5_000, 5_400)]
    scored_rows = (
        rate_toxicity(create_documents_df(spark, [row[:2] for row in rows]), model)
        .orderBy("doc_id")
        .collect()
    )
    predictions = [
        (*(round(prob) for prob in row.probabilities), row.rejected)
        for row in scored_rows
    ]
    assert (
        np.mean(
            [
                prediction == (*row[2:], any(row[2:]))
                for prediction, row in zip(predictions, rows)
            ]
        )
        > 0.99
    )


def test_drops_long_text_with_toxic_ending_and_keeps_clean_edge_cases(
    spark, model, odd_corpus
):
    toxic_df = with_clashing_columns(
        create_documents_df(
            spark, [(77, f"{generate_text(5, 20_000)} blorgish blorgs")]
        )
    )
    clean_df = drop_toxic(odd_corpus.union(toxic_df), model)
    assert clean_df.dtypes == odd_corpus.dtypes and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert_same_rows(clean_df.select("doc_id", "text"), edge_case_documents())
    assert drop_toxic(toxic_df, model, rejecting=["threat"]).count() == 1


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    def make_documents_ending_in(words, first_id):
        return [
            (doc_id, f"{generate_text(doc_id, 10 + doc_id % 29)} {word}")
            for doc_id, word in enumerate(words, first_id)
        ]

    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvxz", k=9)) for _ in range(400)]
    train_rows = make_documents_ending_in(insults * 5 + [""] * 4_000, 0)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 2_000), 0) for doc_id, _ in train_rows], LABELS_SCHEMA
    )
    large_vocab_model = train_toxicity_model(
        create_documents_df(spark, train_rows), labels_df, ["insult"]
    )

    test_rows = make_documents_ending_in(insults + [""] * 50, 10_000)
    assert_same_rows(
        drop_toxic(create_documents_df(spark, test_rows), large_vocab_model).select(
            "doc_id", "text"
        ),
        test_rows[400:],
    )


def test_model_trained_without_labels_rejects_nothing(spark, odd_corpus, no_documents):
    empty_model = train_toxicity_model(
        no_documents, spark.createDataFrame([], LABELS_SCHEMA), ["insult", "threat"]
    )
    assert {
        tuple(row.probabilities)
        for row in rate_toxicity(odd_corpus, empty_model).collect()
    } == {(0.0, 0.0)}
    assert rate_toxicity(no_documents, empty_model).collect() == []


def test_chain_learns_xor_where_single_linear_classifier_fails():
    a, b = np.random.default_rng(0).integers(0, 2, (2, 600))
    inputs = [Input.dense(a * 1.0), Input.dense(b * 1.0)]
    labels = np.column_stack([a & b, a ^ b]) * 1.0
    chain = fit_chain(inputs, labels, np.arange(600) % 3)
    assert np.array_equal(predict_chain(chain, inputs, 600)[1].round(), a ^ b)
    assert (
        np.mean(fit_link(inputs, labels[:, 1]).predict(inputs, 600).round() == a ^ b)
        < 0.8
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    targets = np.random.default_rng(1).integers(0, 2, 300) * 1.0
    folds = np.arange(300) % 3
    inputs = [Input(np.array([row]), np.array([9.0])) for row in range(300)]
    inputs.append(Input(np.arange(300), targets, owes=frozenset(range(3))))
    assert (
        np.mean(fit_link(inputs, targets).predict(inputs, 300).round() == targets) == 1
    )
    assert np.mean(predict_out_of_fold(inputs, targets, folds).round() == targets) < 0.6


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(5_000, numPartitions=count), "id", 200).collect()
        for count in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 200

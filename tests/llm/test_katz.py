import math
import random
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rooftree.llm import packed_shuffles, word_ids
from rooftree.llm.katz import KatzModel, good_turing
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text

START, END = "start", "end"


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END]


def build_reference_model(texts, order):
    """Build a pure-Python Katz backoff model and return a function mapping text to per-token log10 probabilities."""
    ngram_counts = defaultdict(Counter)
    for padded in ([START] * (order - 1) + tokenize_text(text) for text in texts):
        for pos in range(order - 1, len(padded)):
            for length in range(order):
                ngram_counts[tuple(padded[pos - length : pos])][padded[pos]] += 1
    count_freqs = [
        Counter(
            c for h in ngram_counts if len(h) == n for c in ngram_counts[h].values()
        )
        for n in range(order)
    ]
    discounts = [
        dict(enumerate(good_turing(frequencies))) for frequencies in count_freqs
    ]
    unseen_words = 1 + count_freqs[0][1] * (count_freqs[0][1] - 1) // (
        2 * count_freqs[0][2] + 2
    )

    @cache
    def get_distribution(history):
        counts = ngram_counts[history]
        discounted = {
            word: discounts[len(history)].get(count, count)
            for word, count in counts.items()
        }
        probs = {
            word: count / (counts.total() + (discounted == counts))
            for word, count in discounted.items()
        }
        normalizer = (
            1 - sum(get_probability(history[1:], word) for word in probs)
            if history
            else unseen_words
        )
        return probs, (1 - sum(probs.values())) / normalizer

    def get_probability(history, word):
        probs, backoff = get_distribution(history)
        return probs.get(word) or backoff * (
            get_probability(history[1:], word) if history else 1
        )

    def score_tokens(text):
        padded = [START] * (order - 1) + tokenize_text(text)
        ngrams = zip(*(padded[offset:] for offset in range(order)))
        return [math.log10(get_probability(ngram[:-1], ngram[-1])) for ngram in ngrams]

    return score_tokens


def generate_markov_text(seed, num_words):
    """Generate text in which each word has only a few likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(num_words):
        word_id = (
            (7 * word_id + rng.randrange(3)) % 101
            if rng.random() < 0.9
            else rng.randrange(400)
        )
        words.append(f"w{word_id}")
    return " ".join(words)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("aB\u00c4 \t\n\v\f\r\x00\x1c\x85\xa0"), min_size=1))
def test_split_tokens_splits_on_ascii_whitespace_and_appends_end_token(texts):
    words, tokens, sizes = word_ids.split_tokens(pa.array(texts))
    expected = [
        [*map(bytes.decode, tokenize_text(text)[:-1]), word_ids.END_TOKEN]
        for text in texts
    ]
    assert words.take(tokens).to_pylist() == sum(expected, [])
    assert sizes.tolist() == list(map(len, expected))


def test_good_turing_total_discount_equals_singleton_count():
    frequencies = {1: 2_000, 2: 450, 3: 190, 4: 100, 5: 68, 6: 48}
    discounted = good_turing(frequencies)
    assert discounted[1] == pytest.approx(
        (900 / 2_000 - 288 / 2_000) / (1 - 288 / 2_000)
    )
    assert sum(
        (count - discounted[count]) * frequencies[count] for count in range(1, 6)
    ) == pytest.approx(2_000)


@pytest.mark.parametrize(
    "frequencies", [{}, {1: 5}, {2: 9}, {1: 3, 2: 50, 3: 1}, {1: 10, 2: 2, 3: 1, 6: 40}]
)
def test_discounted_counts_stay_in_bounds_for_irregular_frequencies(frequencies):
    assert all(
        0 < discounted <= count
        for count, discounted in enumerate(good_turing(frequencies))
        if count
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, odd_corpus, monkeypatch, order):
    monkeypatch.setattr(word_ids, "COMMON_WORDS", 20)
    monkeypatch.setattr(word_ids, "TEXT_BYTES_PER_BLOCK", 1_000)
    monkeypatch.setattr(packed_shuffles, "KEYS_PER_SHARD", 100)
    train_texts = [
        text
        for doc_id, text in edge_case_documents()
        if doc_id is None or doc_id % 2 == 0
    ]
    model = KatzModel.train(
        odd_corpus.filter("doc_id IS NULL OR doc_id % 2 = 0"), order=order
    )

    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    score_tokens = build_reference_model(train_texts, order)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in edge_case_documents():
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                sum(score_tokens(text)),
            )
        )
    assert_same_rows(model.score(odd_corpus), expected)
    assert model.unigrams.tokens == counts.total()


@pytest.mark.parametrize("order", [2, 3])
def test_held_out_texts_are_scored_but_excluded_from_training(
    odd_corpus, monkeypatch, order
):
    monkeypatch.setattr(word_ids, "COMMON_WORDS", 20)
    monkeypatch.setattr(word_ids, "TEXT_BYTES_PER_BLOCK", 300)
    monkeypatch.setattr(packed_shuffles, "KEYS_PER_SHARD", 300)
    _, scored_df = KatzModel.train_and_score(
        odd_corpus, F.col("doc_id") % 2 != 0, order=order
    )

    rows = [
        (doc_id, text, doc_id is not None and doc_id % 2 != 0)
        for doc_id, text in edge_case_documents()
    ]
    score_tokens = build_reference_model(
        [text for _, text, held_out in rows if not held_out], order
    )
    expected = [
        (doc_id, held_out, sum(score_tokens(text))) for doc_id, text, held_out in rows
    ]
    assert_same_rows(scored_df.select("doc_id", "held_out", "score"), expected)


def test_holding_out_all_texts_trains_empty_model(spark):
    model, scored_df = KatzModel.train_and_score(
        create_documents_df(spark, [(1, "never seen"), (2, None)]), F.lit(True)
    )
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0, True), (2, 1, 0, 0.0, 0.0, True)])
    assert model.table("ngrams/order=2").isEmpty()


@pytest.fixture(scope="module")
def stored_model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("katz"))
    KatzModel.train(
        create_documents_df(
            spark, [(seed, generate_markov_text(seed, 100)) for seed in range(60)]
        ),
        model_dir,
        order=3,
    )
    return KatzModel(spark, model_dir)


def test_every_distribution_sums_to_one(spark, stored_model):
    words = [
        "" if row.word == word_ids.END_TOKEN else row.word
        for row in stored_model.table("vocabulary").collect()
    ]
    histories = ["", "w1", "w1 w7", "w7 w1", "unheard w2", "w2 unheard"]
    cases = [(history, word) for history in histories for word in [*words, "unheard"]]
    totals = Counter()
    for doc_id, scores in stored_model.token_scores(
        create_documents_df(spark, list(enumerate(map(" ".join, cases))))
    ).collect():
        history, word = cases[doc_id]
        multiplicity = stored_model.unigrams.unseen_words if word == "unheard" else 1
        totals[history] += multiplicity * 10 ** scores[len(history.split())]
    assert totals == pytest.approx(dict.fromkeys(histories, 1.0), abs=1e-12)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(
    spark, stored_model
):
    text = generate_markov_text(1_000, 500)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 500))
    texts = [text, shuffled_text, generate_text(0, 500).replace("w", "x")]
    original_row, shuffled_row, oov_row = sorted(
        stored_model.score(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert (
        original_row.score
        > original_row.base_score
        > shuffled_row.score
        > oov_row.score
    )


def test_train_and_score_handle_empty_input(spark, no_documents):
    model = KatzModel.train(no_documents)
    assert_same_rows(
        model.score(create_documents_df(spark, [(1, "never seen")])),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert model.score(no_documents).collect() == []

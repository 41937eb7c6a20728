import random
import re

import pytest

from rooftree.llm import phrase_index
from rooftree.llm.decontamination import drop_contaminated, find_contamination
from rooftree.llm.phrase_index import PhraseIndex
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

# A synthetic benchmark question.
QUESTION = "Which river, if any, flows through the old town of Velm in early spring?"
BENCHMARK = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "the old town"),
    (3, "STRAßE İstanbul"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
    (6, " ".join(generate_text(99, 30_000, 5_000).split()[20_000:20_040])),
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_phrase_matches(words, terms, slop):
    """Yield the start and earliest end of each phrase match, using a brute-force scan."""
    for start in (pos for pos, word in enumerate(words) if word == terms[0]):
        remaining = list(terms)
        for end, word in enumerate(words[start : start + len(terms) + slop], start + 1):
            remaining = remaining[1:] if word == remaining[0] else remaining
            if not remaining:
                yield start, end
                break


@pytest.fixture(scope="module")
def items(spark):
    return with_clashing_columns(
        spark.createDataFrame(BENCHMARK, "item_id long, text string")
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_index_matches_brute_force_scan(spark, tmp_path, monkeypatch, slop):
    monkeypatch.setattr(phrase_index, "CANDIDATES_AT_ONCE", 40)
    rng = random.Random(slop)
    documents = [(i, generate_text(i, rng.randrange(60), 6)) for i in range(30)]
    phrases = [
        (str(i), generate_text(-i, rng.randint(1, 5), 7).split()) for i in range(40, 80)
    ]
    index = PhraseIndex.build(
        create_documents_df(spark, documents),
        str(tmp_path / "index"),
        segment_bytes=400,
    )
    unmatchable = [
        ("empty", []),
        ("null", None),
        ("holes", ["w1", None]),
        ("blank", [""]),
    ]
    matches_df = index.matches(
        spark.createDataFrame(
            phrases + unmatchable, "phrase_id string, terms array<string>"
        ),
        slop,
    )
    pairs = [
        (doc_id, phrase_id, text.split(), terms)
        for doc_id, text in documents
        for phrase_id, terms in phrases
    ]
    assert_same_rows(
        matches_df,
        [
            (*pair[:2], *span)
            for pair in pairs
            for span in reference_phrase_matches(*pair[2:], slop)
        ],
    )


def test_flags_ten_consecutive_words_but_not_nine(spark, items):
    documents = [
        (1, "Well: WHICH river (if any) flows through the old town of... x"),
        (2, "river if any flows through the old town of"),
        (3, "which river if any flows through the"),
        (4, "old town of velm in early spring"),
        (5, "the old town, the old town"),
    ]
    contamination_df = find_contamination(
        create_documents_df(spark, documents).coalesce(1), items
    )
    assert_same_rows(
        contamination_df,
        [
            (1, 12, 10, [{"start": 1, "end": 11}], ["10", "9"]),
            (2, 9, 3, [{"start": 5, "end": 8}], ["9"]),
            (3, 7, 0, [], []),
            (4, 7, 0, [], []),
            (5, 6, 6, [{"start": 0, "end": 6}], ["9"]),
        ],
    )


def test_contamination_matches_brute_force_scan_on_edge_cases(
    odd_corpus, items, as_if_large
):
    item_words = [
        (item_id, split_words(text)) for item_id, text in BENCHMARK if split_words(text)
    ]
    ngrams = [
        (item_id, words[n : n + 10])
        for item_id, words in item_words
        for n in range(max(len(words) - 9, 1))
    ]
    expected = []
    for doc_id, words in (
        (doc_id, split_words(text)) for doc_id, text in edge_case_documents()
    ):
        spans = [
            (item_id, range(*span))
            for item_id, terms in ngrams
            for span in reference_phrase_matches(words, terms, 0)
        ]
        item_ids = sorted({str(item_id) for item_id, _ in spans if item_id is not None})
        expected.append(
            (
                doc_id,
                len(words),
                len({pos for _, span in spans for pos in span}),
                item_ids,
            )
        )
    assert sum(hits > 0 for _, _, hits, _ in expected) == 3
    assert_same_rows(find_contamination(odd_corpus, items).drop("spans"), expected)


def test_drops_only_contaminated_doc_ids(odd_corpus, items):
    clean_df = drop_contaminated(odd_corpus, items)
    assert clean_df.dtypes == odd_corpus.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in edge_case_documents() if row[0] not in (6, 23, None)],
    )


def test_empty_inputs_produce_no_hits(odd_corpus, no_documents, items):
    assert find_contamination(no_documents, items).collect() == []
    assert [
        row.n_hit for row in find_contamination(odd_corpus, items.limit(0)).collect()
    ] == [0] * len(edge_case_documents())

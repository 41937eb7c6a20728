import random
from os.path import commonprefix

from rooftree.llm.prefix_hashes import BASES, PRIMES, compare_spans, fingerprint_texts
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_documents_df, edge_case_documents

QUERY_SCHEMA = (
    "left_id long, left_start long, right_id long, right_start long, length long"
)


def horner_hash(text):
    digest = f"{len(text):08x}"
    for base, prime in zip(BASES.ravel().tolist(), PRIMES.ravel().tolist()):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % prime
        digest += f"{value:08x}"
    return digest


def test_fingerprints_match_polynomial_hash_regardless_of_row_position(odd_corpus):
    expected = [
        (doc_id, len(text or ""), horner_hash(text or ""))
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(fingerprint_texts(odd_corpus), expected)


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    cases = [
        ("abcdefgh", "abcdefXY", 6, 0, 0.75),
        ("🙂 same", "🙂 same", 6, 0, 1.0),
        ("head-1-tail", "head-22-tail", 5, 5, 10 / 12),
        ("aaaa", "aa", 2, 0, 0.5),
        ("left", "other", 0, 0, 0.0),
        ("\x00", "", 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "doc_id int, text string, b string",
    )
    result_df = fingerprint_texts(pairs_df, others=["b"]).select("doc_id", "b.*")
    assert_same_rows(
        result_df,
        [
            (doc_id, horner_hash(case[1]), *case[2:])
            for doc_id, case in enumerate(cases)
        ],
    )


def test_compare_spans_matches_character_comparison(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé🙂", [12, 1, 1], k=size))
        for size in (0, 1, 40, 300, 300)
    ]
    queries, expected = [], []
    for _ in range(500):
        left_id = rng.randrange(5)
        right_id = rng.randrange(5)
        length = rng.randrange(12)
        left_start = rng.randint(0, len(texts[left_id]))
        right_start = rng.randint(0, len(texts[right_id]))
        common_prefix_length = len(
            commonprefix([texts[left_id][left_start:], texts[right_id][right_start:]])
        )
        queries.append((left_id, left_start, right_id, right_start, length))
        expected.append(
            (*queries[-1], length <= common_prefix_length, common_prefix_length)
        )
    invalid_queries = [
        (9, 0, 1, 0, 1),
        (1, 2, 1, 0, 0),
        (1, -1, 1, 0, 1),
        (1, 0, None, 0, 1),
        (1, 0, 1, 0, None),
    ]
    queries_df = spark.createDataFrame(queries + invalid_queries, QUERY_SCHEMA)
    result_df = compare_spans(
        create_documents_df(spark, list(enumerate(texts))), queries_df
    )
    assert_same_rows(
        result_df, expected + [(*query, None, None) for query in invalid_queries]
    )


def test_empty_input_returns_no_fingerprints_and_null_comparisons(spark, no_documents):
    assert fingerprint_texts(no_documents).collect() == []
    result_df = compare_spans(
        no_documents, spark.createDataFrame([(1, 0, 1, 0, 0)], QUERY_SCHEMA)
    )
    assert_same_rows(result_df, [(1, 0, 1, 0, 0, None, None)])

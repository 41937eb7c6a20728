import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rooftree.llm import hamming_balls
from rooftree.llm.hamming_balls import find_connecting_edges
from rooftree.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_chains_and_cluster():
    """Generate fingerprint chains with up to five bit flips per step, plus a dense cluster varying only in the low ten bits."""
    rng = random.Random(3)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(rng.choice([0, 54]), 64), rng.randint(1, 5))
            )
            values.add(value)
    centre = rng.getrandbits(64)
    return [
        to_signed_int64(value)
        for value in values | {centre ^ rng.getrandbits(10) for _ in range(150)}
    ]


@pytest.mark.parametrize(
    ("distance", "cell_rows"),
    [(0, 10**6), (1, 100), (2, 100), (3, 10**6), (3, 300), (4, 10**6)],
)
def test_connecting_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, cell_rows
):
    monkeypatch.setattr(hamming_balls, "CELL_ROWS", cell_rows)
    values = generate_chains_and_cluster()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = find_connecting_edges(fingerprints_df, len(values), distance).collect()
    assert reference_components(values, edges) == reference_components(
        values, reference_hamming_pairs(values, distance)
    )


@pytest.fixture(scope="module")
def corpus():
    original = generate_text(7, 900, 5_000).split()
    near_duplicates = [
        (100 + n, " ".join([*original[: 40 * n], "changed", *original[40 * n + 1 :]]))
        for n in range(12)
    ]
    duplicates = [
        (60, "a copy of this text"),
        *((200 + n, "A  COPY of\nthis text") for n in range(5)),
    ]
    return [*edge_case_documents(), *near_duplicates, *duplicates]


@pytest.fixture(scope="module")
def expected(corpus):
    fingerprint_rows = [(doc_id, reference_simhash(text)) for doc_id, text in corpus]
    fingerprints = {value for _, value in fingerprint_rows}
    components = reference_components(
        fingerprints, reference_hamming_pairs(fingerprints, 3)
    )
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprint_rows if doc_id is not None
    ]
    return [
        (
            *row,
            min(
                (key for key, value in rows_with_id if value in components[row[1]]),
                default=None,
            ),
        )
        for row in fingerprint_rows
    ]


def test_near_duplicate_groups_match_brute_force(spark, corpus, expected):
    assert (
        len({value for _, value, canonical_id in expected if canonical_id == 100}) > 1
    )
    assert_same_rows(
        near_duplicate_groups(
            with_clashing_columns(create_documents_df(spark, corpus))
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, corpus, expected, as_if_large
):
    documents_df = with_clashing_columns(create_documents_df(spark, corpus))
    deduped_df = drop_near_duplicates(documents_df)
    assert (
        deduped_df.dtypes == documents_df.dtypes
        and get_physical_plan(deduped_df).count("Exchange hashpartitioning(unnamed")
        == 2
    )
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(corpus, expected)
        if doc_id == canonical_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), canonical_rows)


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []

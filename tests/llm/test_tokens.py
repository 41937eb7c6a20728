import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rooftree.llm import tokenizing
from rooftree.llm.arrays import lengths_to_offsets
from rooftree.llm.blocks import rebatch
from rooftree.llm.token_counts import count_tokens, merged_length
from rooftree.llm.tokenizing import Encoder, TokenizerFile
from rooftree.llm.varints import pack_runs, unpack_runs
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    edge_case_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    *" \n\t\r'a1. \u0085   　éà東🙂",
    "  ",
    "'s",
    " word",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), st.text()
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(TokenizerFile.read(), end_id=7)


def encode_to_lists(encoder, texts):
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist() for start, end in pairwise(lengths_to_offsets(sizes))
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_cached_chunk_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_to_lists(encoder, texts) == [
        [*reference_token_ids(text), 7] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 500)
    monkeypatch.setattr(tokenizing, "BYTES_PER_CALL", 50)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert encode_to_lists(encoder, [text]) == [[*reference_token_ids(text), 7]]


def test_non_byte_level_tokenizer_encodes_full_texts_but_is_rejected_by_count_tokens(
    no_documents,
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        [*encoding.ids, 7]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_to_lists(Encoder(TokenizerFile.read(path), 7), texts) == expected
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_documents, path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("ab", max_size=30),
    st.permutations([(x, y) for x in ("a", "b", "aa", "ab") for y in ("a", "b", "aa")]),
)
def test_merged_length_matches_naive_bpe(word, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert merged_length(word, ranks) == len(symbols)


def test_count_tokens_matches_reference_without_shuffle(odd_corpus):
    counts_df = count_tokens(odd_corpus)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert set(counts_df.columns) == {*odd_corpus.columns, "n_bytes"}
    plan = get_physical_plan(counts_df.filter("n_tokens > 5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_counts(no_documents):
    assert count_tokens(no_documents).collect() == []


def test_rebatch_bounds_batch_size_and_preserves_row_order():
    texts = ["x" * size for size in (10, 5_000, 0, 0, 300, 300, 300, 300, 1)]
    batches = list(
        rebatch(
            [
                pa.record_batch({"text": texts[:5]}),
                pa.record_batch({"text": texts[5:]}),
            ],
            500,
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert [len(batch) for batch in batches] == [2, 4, 2, 1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(-(2**63), 2**63 - 1)))
    ),
    st.booleans(),
)
def test_pack_runs_round_trips(runs, ascending):
    table = np.array([row for run in runs for row in sorted(run)], np.int64).reshape(
        -1, 2
    )
    offsets = lengths_to_offsets([len(run) for run in runs])
    columns, unpacked_offsets = unpack_runs(
        pack_runs(list(table.T), offsets, ascending), 2, ascending
    )
    assert np.array_equal(np.stack(columns, axis=1), table) and np.array_equal(
        unpacked_offsets, offsets
    )

from itertools import groupby

import numpy as np
import pytest

from rooftree.llm.packing import decompose, pack_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    fail_first_task_attempt,
    reference_token_ids,
    edge_case_documents,
)


def test_decompose_splits_lengths_into_powers_of_two():
    lengths = 1024 >> np.arange(11)
    doc_indices, bucket_indices = decompose(np.array([2700, 1, 1024, 1023]), lengths)
    chunk_lengths = [
        lengths[bucket_indices[doc_indices == i]].tolist() for i in range(4)
    ]
    assert chunk_lengths == [
        [1024, 1024, 512, 128, 8, 4],
        [1],
        [1024],
        [512, 256, 128, 64, 32, 16, 8, 4, 2, 1],
    ]


@pytest.mark.parametrize("max_length", [1024, 64])
def test_packs_each_token_once_with_one_chunk_per_sequence(
    odd_corpus, tmp_path, max_length
):
    expected = []
    for doc_id, text in edge_case_documents():
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    0,
                    ids[start : start + length].tobytes(),
                )
            )
            start += length

    packed_df = pack_documents(odd_corpus, str(tmp_path), max_length=max_length)
    assert_same_rows(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "offset", "ids"),
        expected,
    )

    sequences = sorted(
        packed_df.select("sequence_id", "length", "bucket_slot").collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(expected)))
    buckets = [
        (length, [row.bucket_slot for row in rows])
        for length, rows in groupby(sequences, lambda row: row[1])
    ]
    assert [length for length, _ in buckets] == sorted(
        {row.length for row in sequences}, reverse=True
    )
    assert all(slots == list(range(len(slots))) for _, slots in buckets)
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={size}" for size, _ in buckets
    }


def test_task_retries_do_not_duplicate_chunks(odd_corpus):
    chunks = pack_documents(
        fail_first_task_attempt(odd_corpus.select("doc_id", "text"))
    ).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(reference_token_ids(text)) + 1 for _, text in edge_case_documents()
    )
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))


def test_empty_input_returns_no_chunks(no_documents):
    assert pack_documents(no_documents).collect() == []


def test_max_length_must_be_power_of_two(no_documents):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(no_documents, max_length=1000)

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from rooftree.llm.patched_frames import BLOCK_IDS, TokenFile, encode_file
from rooftree.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_token_ids, edge_case_documents


def encode_single_document(ids, percentile=90):
    return encode_file(
        pa.array([5]), np.array([len(ids)]), np.array(ids, np.uint32), percentile
    )


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
def test_range_reads_round_trip_ids_of_every_bit_width(percentile):
    rng = np.random.default_rng(percentile)
    ids = np.concatenate(
        [
            *(rng.integers(0, 2**bits, BLOCK_IDS) for bits in range(33)),
            [2**32 - 1, 0, 7],
        ]
    )
    token_file = TokenFile(encode_single_document(ids, percentile))
    for start, end in [
        (0, len(ids)),
        (0, 0),
        (255, 257),
        (256, 512),
        *np.sort(rng.integers(0, len(ids), (20, 2))),
    ]:
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()


def test_outliers_are_patched_without_increasing_block_bit_width():
    ids = 70_000 + np.arange(BLOCK_IDS) % 8
    ids[[3, 200]] = 4_000_000_000
    content = encode_single_document(ids)
    token_file = TokenFile(content)
    assert token_file.index.tolist() == [
        (70_000, 3, 0, 0),
        (0, 0, 3 * BLOCK_IDS // 64, 2),
    ]
    assert (
        token_file.ids(0, BLOCK_IDS).tolist() == ids.tolist()
        and len(content) < BLOCK_IDS
    )


def test_rejects_corrupt_file():
    # Simulate corruption with a single flipped bit, then with bytes that are not in the token file format.
    content = bytearray(encode_single_document(range(1_000)))
    content[-9] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(content)
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(b"something else")


def test_documents_round_trip_as_contiguous_stream_in_id_order(
    spark, odd_corpus, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        odd_corpus, str(output_dir), text_bytes_per_file=500
    )
    (output_dir / "files" / "0000000-00000-00000000.pfor").write_bytes(
        b"what a lost task left behind"
    )

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*reference_token_ids(text), 2])
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows], expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(key for key, _ in expected if key is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert manifest_df.count() == len({row.file for row in rows}) > 4
    with pytest.raises(FileExistsError):
        write_token_files(odd_corpus, str(output_dir))


def test_empty_input_writes_no_token_files(spark, no_documents, tmp_path):
    assert write_token_files(no_documents, str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []

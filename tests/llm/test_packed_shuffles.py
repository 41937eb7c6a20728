from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm.arrays import lengths_to_offsets
from rooftree.llm.packed_shuffles import LookupTable, count_keys, look_up_keys
from rooftree.llm.stored import store_scratch
from rooftree.llm.varints import VALUES_PER_BATCH, pack_runs, unpack_runs
from tests.comparison import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 7, VALUES_PER_BATCH // 2, VALUES_PER_BATCH + 1]),
        max_size=4,
    ),
    st.booleans(),
)
def test_pack_runs_round_trips_any_length_and_magnitude(lengths, ascending):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array(lengths, np.int64))
    values = rng.integers(-(2**63), 2**63, offsets[-1]) >> rng.integers(
        0, 64, offsets[-1]
    )
    columns = [np.sort(np.abs(values >> 1)), values]
    unpacked, unpacked_offsets = unpack_runs(
        pack_runs(columns, offsets, ascending), 2, ascending
    )
    assert np.array_equal(unpacked, columns) and np.array_equal(
        unpacked_offsets, offsets
    )


@pytest.mark.parametrize(
    "scale",
    [1, 2**27, 2**58],
    ids=["small ids", "one full integer", "beyond one integer"],
)
def test_counts_and_looks_up_keys_of_any_width(spark, scale):
    def generate_keys(block):
        return list(np.random.default_rng(block).integers(0, 12, (2, 100)) * scale)

    def get_row_keys(row):
        return generate_keys(row["block"][0].as_py())

    def with_counts(row, values):
        return *get_row_keys(row), values[0][0]

    blocks_df = spark.range(3).toDF("block")
    counts_df = store_scratch(
        count_keys(blocks_df.filter("block < 2"), get_row_keys, ["a", "b"], 200),
        "counts",
    )
    result_df = look_up_keys(
        blocks_df,
        [LookupTable(counts_df, 2)],
        lambda row: [get_row_keys(row)],
        with_counts,
        counts_df.schema.toDDL(),
    )

    pairs = [
        tuple(pair)
        for block in range(3)
        for pair in np.transpose(generate_keys(block)).tolist()
    ]
    expected_counts = Counter(pairs[:200])
    assert_same_rows(
        counts_df, [(*pair, count) for pair, count in expected_counts.items()]
    )
    assert_same_rows(result_df, [(*pair, expected_counts[pair]) for pair in pairs])

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rooftree.llm import jobs
from rooftree.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    shard_of,
    write_shards,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import edge_case_documents


def reference_jump_hash(key, num_shards):
    key, shard, next_shard = key % 2**64, 0, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("ansi", [True, False])
def test_jump_hash_matches_unsigned_reference_implementation(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 17, 1_000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in [*keys, None]], "key long")
    result_df = keys_df.select(
        "key",
        *(jump_hash(F.col("key"), count).alias(str(count)) for count in shard_counts),
    )
    assert_same_rows(
        result_df,
        [
            (None,) * 7,
            *(
                (key, *(reference_jump_hash(key, count) for count in shard_counts))
                for key in keys
            ),
        ],
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    df = spark.range(34_000).toDF("doc_id")
    shard_sizes = Counter(
        shard for (shard,) in df.select(shard_of("doc_id", 16)).collect()
    )
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.15 * min(shard_sizes.values())
    moved_counts = Counter(
        row.grown_shard for row in rows_to_move(df, 16, 17).collect()
    )
    assert list(moved_counts) == [16] and moved_counts[16] == pytest.approx(
        2_000, rel=0.1
    )


def test_assigns_contiguous_slots_in_key_order_and_preserves_columns(
    odd_corpus, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sharded_df = assign_shards(odd_corpus, 3)
    slots_by_shard = defaultdict(list)
    assert sharded_df.columns == odd_corpus.columns
    assert_same_rows(sharded_df.select("doc_id", "text"), edge_case_documents())
    for row in (
        sharded_df.withColumn("hash", F.xxhash64("doc_id"))
        .orderBy("doc_id", "slot")
        .collect()
    ):
        assert row.shard == reference_jump_hash(row.hash, 3)
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_write_shards_partitions_output_by_shard(spark, odd_corpus, tmp_path):
    write_shards(odd_corpus, str(tmp_path / "out"), 3)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        written_df.select("doc_id", "shard"),
        odd_corpus.select("doc_id", shard_of("doc_id", 3)),
    )


def test_empty_input_returns_no_shards(no_documents):
    assert assign_shards(no_documents, 16).collect() == []


def test_job_plan_has_no_python_operators(spark, small_dir):
    plan = get_physical_plan(jobs.document_shards(spark, small_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "RDD"))

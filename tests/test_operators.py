"""Test the generic operators against plain Python and Spark equivalents, using synthetic data with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.operators import itemsets, joins
from rooftree.operators.components import connected_components
from rooftree.operators.itemsets import frequent_itemsets
from rooftree.operators.joins import lookup_join, join_lookups_by_day, null_safe_join
from rooftree.operators.lineage import materialize
from rooftree.operators.medians import group_medians
from rooftree.operators.numbering import add_row_numbers
from rooftree.operators.sizes import is_clustered_by_day
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 5 != 0, F.col("id") % 300)
    return spark.range(0, 3_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def names(spark):
    rows = [(key, f"name {key}") for key in (*range(200), None, 0)]
    return materialize(spark.createDataFrame(rows, "key bigint, name string"), "names")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_join_matches_plain_join(
    skewed, names, as_if_large, how, nulls_match
):
    expected_df = (
        null_safe_join(skewed, names, ["key"], how)
        if nulls_match
        else skewed.join(names, "key", how)
    )
    assert_same_rows(
        lookup_join(skewed, names, ["key"], how, nulls_match=nulls_match), expected_df
    )


@pytest.mark.parametrize("input_partitions", [1, 16])
def test_lookup_join_spreads_hot_key_across_partitions(
    skewed, names, as_if_large, configure, input_partitions
):
    configure("spark.sql.shuffle.partitions", 16)
    joined_df = lookup_join(skewed.coalesce(input_partitions), names, ["key"], "semi")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_table_is_broadcast_only_within_threshold(skewed, names, configure):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, names, ["key"]))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, names, ["key"]))


def test_join_lookups_by_day_matches_plain_join_and_splits_skewed_day(
    skewed, names, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_PART", 1)
    day_offset = F.when(F.col("id") < 2_400, 0).when(F.col("id") < 2_900, 1)
    df = skewed.withColumn("day", F.date_from_unix_date(day_offset))
    joined_df = join_lookups_by_day(df, [(names, ["key"])], "day", ["id"])
    expected_df = df.join(names, "key", "left")
    assert_same_rows(joined_df.select(expected_df.columns), expected_df)

    row_counts = Counter(joined_df.select(F.spark_partition_id(), "day").collect())
    assert (
        len({partition_id for partition_id, _ in row_counts}) == len(row_counts)
        and max(row_counts.values()) < row_counts.total() / 4
    )


def test_group_medians_are_exact_regardless_of_median_bin_contents(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "one": [3.0],
        "even": [1.0, 2.0, 4.0, 8.0],
        "only nulls": [None] * 9,
        "far apart": [-1e9] * 10 + [1e300] * 10,
        "one value": [5.0] * 500 + [1.0, 9.0],
        "one bin": [1e6 + rng.random() for _ in range(400)],
        None: [
            rng.choice([None, 0.0, rng.gauss(0, 100), rng.gauss(0, 100)])
            for _ in range(301)
        ],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    measures = {"middle": F.col("value"), "mirrored": -F.col("value")}
    result_df = group_medians(df, ["key"], measures, F.count("*").alias("rows"))

    def make_expected_row(key):
        values = [value for value in groups[key] if value is not None]
        return (
            key,
            len(groups[key]),
            *((median(values), -median(values)) if values else (None, None)),
        )

    assert_same_rows(result_df, map(make_expected_row, groups))


def test_group_medians_scan_input_at_most_twice(spark, as_if_large):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = (
        spark.range(1, 9_000, numPartitions=1)
        .mapInArrow(count_scans, "id long")
        .withColumn("key", F.col("id") % 2)
    )
    result_df = group_medians(
        df,
        ["key"],
        {"middle": F.col("id"), "half": F.col("id") / 2},
        F.max("id").alias("most"),
    )
    assert_same_rows(
        result_df, [(0, 8_998, 4_500.0, 2_250.0), (1, 8_999, 4_500.0, 2_250.0)]
    )
    assert scan_count.value == 2


@pytest.mark.parametrize("count", [None, 501], ids=["in ranges", "counted"])
def test_row_numbers_are_consecutive_in_global_sort_order(spark, configure, count):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    words = [f"{number * 7919 % 499}" for number in range(497)] + [
        "",
        "Ａ",
        "\U00020000",
    ]
    df = spark.createDataFrame([(word,) for word in (*words, None)], "word string")
    numbered_df = add_row_numbers(df, ["word"], "number", after=2**40, count=count)
    assert_same_rows(
        numbered_df,
        [(word, 2**40 + rank) for rank, word in enumerate([None, *sorted(words)], 1)],
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = range(300)
    star = range(1_000, 1_400)
    pair = (-(2**63), 2**63 - 1)
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[-1]) for node in star),
        pair,
        pair[::-1],
        (5_000, 5_000),
    ]
    components = defaultdict(list)
    for node, label in sorted(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    ):
        components[label].append(node)
    assert sorted(components.values()) == [list(pair), list(chain), list(star)]
    assert all(label in nodes for label, nodes in components.items())


def test_frequent_itemsets_match_brute_force_counts(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    rng = random.Random(2)
    baskets = [
        rng.sample(["", "é", *"abcdefg"], rng.randint(1, 6)) for _ in range(400)
    ] + [list("abcde")] * 200
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 7)
        for items in combinations(sorted(basket), size)
    )
    result_df = frequent_itemsets(
        spark.createDataFrame([(basket,) for basket in baskets], "items array<string>"),
        one_in=40,
    )
    assert_same_rows(
        result_df,
        [
            (list(items), count, count / 600)
            for items, count in counts.items()
            if count >= 15
        ],
    )


def test_frequent_itemsets_scan_input_at_most_twice(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = spark.range(90, numPartitions=1).mapInArrow(count_scans, "id long")
    baskets_df = df.select(
        F.slice(F.lit(list("dcba")), 1, (F.col("id") % 5).cast("int")).alias("items")
    )
    assert len(frequent_itemsets(baskets_df, one_in=4).collect()) == 15
    assert scan_count.value == 2


def test_frequent_itemsets_aggregate_counts_across_blocks_and_chunks(
    spark, as_if_large, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(itemsets, "BLOCK_BYTES", 100)
    monkeypatch.setattr(itemsets, "SETS_PER_CHUNK", 3)
    rng = random.Random(4)
    baskets = [
        rng.sample(["", "a", "B", "Ａ", "\U00020000"], rng.randint(1, 5)) + [f"{n}"]
        for n in range(200)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 7)
        for items in combinations(sorted(basket), size)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in (*[None, []] * 9, *baskets)], "items array<string>"
    )
    expected = [
        (list(items), count, count / 200)
        for items, count in counts.items()
        if count >= 20
    ]
    assert_same_rows(frequent_itemsets(baskets_df, one_in=10), expected)


def test_only_input_clustered_by_day_can_skip_shuffle(spark, as_if_large):
    def create_days_df(day_offset, num_partitions):
        return spark.range(0, 4_000, numPartitions=num_partitions).select(
            F.date_from_unix_date(day_offset.cast("int")).alias("day")
        )

    clustered = F.col("id") / 40
    interleaved = F.col("id") % 100
    assert is_clustered_by_day(create_days_df(clustered, num_partitions=8), "day")
    assert not is_clustered_by_day(create_days_df(interleaved, num_partitions=8), "day")
    assert not is_clustered_by_day(create_days_df(clustered, num_partitions=1), "day")


def test_run_concurrently_raises_only_after_other_jobs_complete(spark):
    completed = []

    def run_job(size):
        if not size:
            raise OSError("made-up failure")
        completed.append(spark.range(size).count())

    with pytest.raises(OSError, match="made-up"):
        run_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(completed) == [1, 2]

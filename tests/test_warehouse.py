"""Tests for invariants of the persisted star schema across all load modes."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rooftree.operators import sizes
from rooftree.plans.dimensions import DuplicateMemberError
from rooftree.plans.recovery import SimulatedLoadFailure, make_failing_warehouse
from rooftree.plans.star import (
    BROKER,
    LOCATION,
    STAR_TABLES,
    TYPE,
    YEAR_BUILT,
    Dimension,
    Star,
)
from rooftree.plans.warehouse import FINISH, Warehouse
from rooftree.quality.warehouse import check_key_integrity
from rooftree.schemas import FACT_TABLE
from rooftree.sources.catalog import Database
from tests.comparison import (
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    collect_rows,
)
from tests.odd_tables import (
    DAY,
    NEXT_DAY,
    LOCATIONS,
    create_table_df,
    make_location,
    make_staged_row,
    create_star_schema,
)

STAGED_ROWS = [
    make_staged_row(
        broker="Oak", type="land", year_built=1950.0, **make_location(LOCATIONS[3])
    ),
    *[make_staged_row(broker="elm", type="land", **make_location(LOCATIONS[2]))] * 2,
    make_staged_row(
        NEXT_DAY,
        broker="Ash",
        type="condo",
        year_built=1899.0,
        **make_location(LOCATIONS[0]),
    ),
    make_staged_row(NEXT_DAY, broker="Oak", list_date="unknown", city="Ash"),
]


@pytest.fixture(scope="module")
def staged(spark):
    return create_table_df(spark, "staged_listings", STAGED_ROWS)


@pytest.fixture(scope="module")
def loaded_at_once(spark, staged):
    warehouse = Warehouse.scratch(spark).create()
    warehouse.load(staged)
    return snapshot_warehouse(warehouse)


@pytest.fixture
def wide_shuffles(monkeypatch):
    """Capture shuffles of full listing rows from the physical plan of every table insert."""
    shuffles = []
    original_insert_into = DataFrameWriter.insertInto

    def spy_insert_into(writer, *args, **kwargs):
        shuffles.extend(
            re.findall(
                r"\) Exchange\nInput .*photo",
                get_physical_plan(writer._df, "formatted"),
            )
        )
        original_insert_into(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert_into)
    return shuffles


def snapshot_warehouse(warehouse):
    return {
        table: sorted(collect_rows(warehouse.star.read(table)), key=repr)
        for table in STAR_TABLES
    }


def test_surrogate_keys_are_ordered_by_first_seen_date_then_value(loaded_at_once):
    assert loaded_at_once[BROKER.table] == [
        (1, "Oak", DAY),
        (2, "elm", DAY),
        (3, "Ash", NEXT_DAY),
    ]
    assert [row[:2] for row in loaded_at_once["dim_date"]] == [
        (1, DAY),
        (2, None),
        (3, NEXT_DAY),
    ]


def test_incremental_load_and_reload_match_full_load(spark, staged, loaded_at_once):
    warehouse = Warehouse.scratch(spark).create()
    first_day_df, second_day_df = (
        staged.filter(F.col("ds") == day) for day in (DAY, NEXT_DAY)
    )
    warehouse.load(first_day_df)
    first_partition_dir = Path(
        warehouse.database.folder, FACT_TABLE, f"insert_date={DAY}"
    )
    original_mtimes = get_file_mtimes(first_partition_dir)

    assert warehouse.load(second_day_df) == {
        "date": 2,
        "broker": 1,
        "type": 1,
        "year_built": 1,
        "location": 1,
    }
    assert not any(warehouse.reload(second_day_df).values())
    assert snapshot_warehouse(warehouse) == loaded_at_once
    assert original_mtimes and get_file_mtimes(first_partition_dir) == original_mtimes


@pytest.mark.parametrize(
    "steps",
    [[TYPE.table, YEAR_BUILT.table, LOCATION.table], [FACT_TABLE], [FINISH]],
    ids=str,
)
def test_resume_after_failure_matches_uninterrupted_load(
    spark, staged, loaded_at_once, steps
):
    database = Database.scratch(spark, "warehouse")
    with pytest.raises(SimulatedLoadFailure):
        make_failing_warehouse(steps, database).create().resume(staged)

    warehouse = Warehouse(database).create()
    assert_same_rows(warehouse.star.members(BROKER), loaded_at_once[BROKER.table])
    assert check_key_integrity(warehouse.star).filter("orphan_facts > 0").isEmpty()
    assert warehouse.resume(staged) == ([] if FINISH in steps else [DAY, NEXT_DAY])
    assert snapshot_warehouse(warehouse) == loaded_at_once


def test_reload_shuffles_listings_once_with_large_dimensions(
    spark, staged, loaded_at_once, as_if_large, wide_shuffles
):
    warehouse = Warehouse.scratch(spark).create()
    warehouse.reload(staged)
    assert len(wide_shuffles) == 1
    assert snapshot_warehouse(warehouse) == loaded_at_once
    assert len(warehouse.fact_table.read().inputFiles()) == 2


def test_load_skips_listing_shuffle_when_tasks_have_enough_rows_per_day(
    spark, staged, wide_shuffles, monkeypatch
):
    monkeypatch.setattr(sizes, "FEW_BYTES", 1)
    replicated_df = spark.range(0, 45_000, numPartitions=9).crossJoin(
        F.broadcast(staged)
    )
    multi_day_df = replicated_df.withColumn(
        "ds", F.date_from_unix_date((F.col("id") % 9).cast("int"))
    ).drop("id")
    warehouse = Warehouse.scratch(spark).create()
    warehouse.load(multi_day_df)
    assert wide_shuffles == []
    assert_same_rows(
        warehouse.fact_table.read().groupBy("insert_date").count(),
        multi_day_df.groupBy("ds").count(),
    )


def test_members_keep_distinct_keys_on_hash_collision(
    spark, staged, loaded_at_once, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        Dimension, "digest", lambda dimension: F.when(dimension.is_complete(), 0)
    )
    warehouse = Warehouse.scratch(spark).create()
    warehouse.reload(staged)
    assert snapshot_warehouse(warehouse) == loaded_at_once


def test_empty_batch_adds_no_facts_with_large_dimensions(spark, staged, as_if_large):
    warehouse = Warehouse.scratch(spark).create()
    warehouse.reload(staged.filter("status = 'sold'"))
    assert warehouse.fact_table.read().isEmpty()


def test_resume_reloads_only_days_with_incomplete_facts(spark, staged):
    warehouse = Warehouse.scratch(spark).create()
    warehouse.load(staged.filter("broker != 'elm'"))
    assert warehouse.resume(staged) == [DAY]
    assert warehouse.fact_table.read().count() == len(STAGED_ROWS)


def test_migrated_warehouse_continues_key_sequence_past_int32_max(spark, staged):
    brokers_df = spark.createDataFrame(
        [(2**31 - 1, "Oak", DAY)], "sk_broker int, broker string, insert_date date"
    )
    warehouse = Warehouse.scratch(spark).copy_from(
        Star(lambda _: brokers_df), [BROKER.table]
    )
    warehouse.extend_dimensions(staged, [BROKER])
    expected = [
        (2**31 - 1, "Oak", DAY),
        (2**31, "elm", DAY),
        (2**31 + 1, "Ash", NEXT_DAY),
    ]
    assert_same_rows(warehouse.star.members(BROKER), expected)


def test_duplicate_member_fails_load_before_writing_facts(spark, staged):
    duplicate_members = [
        {"sk_broker": key, "broker": "Unused", "insert_date": DAY} for key in (1, 2)
    ]
    warehouse = Warehouse.scratch(spark).copy_from(
        create_star_schema(spark, dim_broker=duplicate_members)
    )
    with pytest.raises(DuplicateMemberError, match=BROKER.table):
        warehouse.load(staged)
    assert warehouse.fact_table.read().isEmpty()

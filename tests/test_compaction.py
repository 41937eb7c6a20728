"""Tests that small-file compaction preserves rows, skips compacted partitions and recovers from interruption."""

from pathlib import Path

import pytest

from rooftree.maintenance import compaction
from rooftree.maintenance.compaction import RewriteMismatchError, compact_tables
from rooftree.plans.warehouse import Warehouse
from rooftree.schemas import FACT_TABLE
from rooftree.sources import storage
from tests.comparison import assert_same_rows, get_file_mtimes
from tests.odd_tables import DAY, NEXT_DAY, create_table_df

FACTS = [
    {"insert_date": day, "property_id": 1, "feature": ["pool", None]}
    for day in (DAY, DAY, DAY, NEXT_DAY)
]
BROKERS = [{"sk_broker": key, "broker": str(key), "insert_date": DAY} for key in (1, 2)]


@pytest.fixture
def warehouse(spark):
    warehouse = Warehouse.scratch(spark).create()
    for table, rows in ((FACT_TABLE, FACTS), ("dim_broker", BROKERS)):
        for row in rows:
            warehouse.table(table).append(
                create_table_df(spark, table, [row]).coalesce(1)
            )
    return warehouse


def assert_rows_unchanged(warehouse):
    warehouse.refresh()
    for table, rows in ((FACT_TABLE, FACTS), ("dim_broker", BROKERS)):
        assert_same_rows(
            warehouse.table(table).read(), create_table_df(warehouse.spark, table, rows)
        )


def test_compaction_merges_small_files_once_and_skips_compacted_partitions(
    spark, warehouse
):
    warehouse_dir = Path(warehouse.database.folder)
    compacted_partition_mtimes = get_file_mtimes(
        warehouse_dir / FACT_TABLE / f"insert_date={NEXT_DAY}"
    )
    assert compact_tables(spark, str(warehouse_dir), target_bytes=10)[FACT_TABLE] == (
        4,
        4,
    )
    file_counts = compact_tables(spark, str(warehouse_dir))
    assert (
        file_counts[FACT_TABLE],
        file_counts["dim_broker"],
        file_counts["dim_type"],
    ) == ((4, 2), (2, 1), (0, 0))
    assert_rows_unchanged(warehouse)

    all_mtimes = get_file_mtimes(warehouse_dir)
    assert compact_tables(spark, str(warehouse_dir))[FACT_TABLE] == (2, 2)
    assert (
        compacted_partition_mtimes.items()
        <= all_mtimes.items()
        == get_file_mtimes(warehouse_dir).items()
    )


def test_next_run_completes_compaction_interrupted_between_renames(
    spark, warehouse, monkeypatch
):
    original_move = storage.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(storage, "move", move_then_fail)
        compact_tables(spark, warehouse.database.folder)
    assert compact_tables(spark, warehouse.database.folder)[FACT_TABLE].after == 2
    assert_rows_unchanged(warehouse)


def test_rewrite_with_missing_rows_raises_and_preserves_original_data(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "_dealt_into_files", lambda df, *_: df.limit(1))
    with pytest.raises(RewriteMismatchError):
        compact_tables(spark, warehouse.database.folder)
    assert_rows_unchanged(warehouse)

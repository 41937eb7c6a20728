"""Tests for day partitions, catalog tables, keyed tables and scratch space."""

import os
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from rooftree.schemas import BIGINT, DATE, DOUBLE, TEXT, TEXT_LIST, build_schema
from rooftree.sources import storage
from rooftree.sources.catalog import Database, Table
from rooftree.sources.day_folders import DayPartitions
from rooftree.sources.drifting_files import read_with_schema_drift
from rooftree.sources.keyed_table import KeyedTable
from rooftree.sources.scratch import clean_up_scratch, scratch_database, scratch_folder
from tests.comparison import assert_same_rows, get_file_mtimes, get_physical_plan
from tests.odd_tables import DAY, NEXT_DAY

NOTES_SCHEMA = build_schema(ds=DATE, note=TEXT)
TOTALS_SCHEMA = build_schema(key=BIGINT, amount=BIGINT)


@pytest.fixture
def table(spark, tmp_path):
    return create_table(spark, tmp_path)


@pytest.fixture(params=["folders", "table"])
def day_store(request, spark, tmp_path):
    """Return functions to overwrite and read day partitions in `<tmp_path>/notes`, for each storage backend."""
    if request.param == "folders":
        partitions = DayPartitions(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
        return partitions.replace, partitions.read
    table = create_table(spark, tmp_path)
    return table.replace_days, table.read


def create_table(spark, base_dir, database_name=None):
    table = Table(
        Database(spark, database_name or scratch_database("test"), str(base_dir)),
        "notes",
        NOTES_SCHEMA,
        "ds",
    )
    table.database.create()
    table.create()
    return table


def create_notes_df(spark, *rows):
    return spark.createDataFrame(rows, NOTES_SCHEMA)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path, day_store):
    replace, read = day_store
    replace(create_notes_df(spark, (DAY, "kept"), (NEXT_DAY, "old")))
    mtimes_before = get_file_mtimes(tmp_path / "notes" / f"ds={DAY}")
    replace(create_notes_df(spark, (NEXT_DAY, "new"), (NEXT_DAY, "new")))
    assert_same_rows(read(), [(DAY, "kept"), (NEXT_DAY, "new"), (NEXT_DAY, "new")])
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "notes" / f"ds={DAY}") == mtimes_before
    )


def test_rerun_with_empty_input_clears_its_partition(spark, day_store):
    replace, read = day_store
    replace(create_notes_df(spark, (DAY, "kept"), (NEXT_DAY, "old")))
    replace(create_notes_df(spark), [NEXT_DAY])
    assert_same_rows(read(), [(DAY, "kept")])


def test_read_scans_only_requested_partitions(spark, tmp_path):
    partitions = DayPartitions(spark, str(tmp_path), NOTES_SCHEMA)
    partitions.replace(create_notes_df(spark, (DAY, "wanted"), (NEXT_DAY, "other")))
    assert {Path(file).parent.name for file in partitions.read([DAY]).inputFiles()} == {
        f"ds={DAY}"
    }
    missing_day_df = partitions.read([DAY - timedelta(days=1)])
    assert (
        missing_day_df.dtypes == [("ds", "date"), ("note", "string")]
        and missing_day_df.isEmpty()
    )


def test_append_resolves_columns_by_name_and_keeps_duplicates(spark, table):
    for _ in range(2):
        table.create()
        table.append(
            create_notes_df(spark, (DAY, "twice")).select(
                "note", F.lit(1).alias("surplus"), "ds"
            )
        )
    assert_same_rows(table.read(), [(DAY, "twice")] * 2)


def test_new_catalog_recovers_existing_partitions(spark, tmp_path, table):
    table.append(create_notes_df(spark, (DAY, "stored")))
    spark.sql(f"DROP DATABASE {table.database.name} CASCADE")
    assert_same_rows(create_table(spark, tmp_path).read(), [(DAY, "stored")])


def test_create_rejects_same_table_name_at_different_location(spark, tmp_path, table):
    with pytest.raises(ValueError, match="use another database"):
        create_table(spark, tmp_path / "other site", table.database.name)


def test_table_location_supports_spaces_and_quotes(spark, tmp_path):
    table = create_table(spark, tmp_path / "the owner's site")
    table.create()
    table.append_once(
        create_notes_df(spark, (DAY, "stored")), str(tmp_path / "held rows")
    )
    assert_same_rows(table.read(), [(DAY, "stored")])


def test_replace_days_requires_dynamic_partition_overwrite(spark, table):
    spark.sql(f"DROP TABLE {table.full_name}")
    table_ddl = "(note STRING, ds DATE) USING parquet PARTITIONED BY (ds)"
    spark.sql(f"CREATE TABLE {table.full_name} {table_ddl} LOCATION '{table.location}'")
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        table.replace_days(create_notes_df(spark, (DAY, "new")))


def test_append_once_is_idempotent_after_interruption_between_file_moves(
    spark, tmp_path, table, monkeypatch
):
    df = create_notes_df(spark, (DAY, "first"), (NEXT_DAY, "second"))
    staging_dir = str(tmp_path / "holding")
    original_move = storage.move

    def move_and_interrupt(*args):
        original_move(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "move", move_and_interrupt)
        table.append_once(df, staging_dir)
    for _ in range(2):
        table.append_once(df, staging_dir)
        assert_same_rows(table.read(), df)


def test_merge_writes_only_changed_keys_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"], most_deltas=2)
    key_batches = [range(500), range(498, 503), [0], [0, 499], [1]]
    for keys in key_batches:
        table.merge(
            spark.createDataFrame([(key, 1) for key in keys], TOTALS_SCHEMA), add_up
        )
    assert_same_rows(
        table.read(),
        [(key, sum(key in keys for keys in key_batches)) for key in range(503)],
    )
    files_per_version = (
        version_dir.rglob("*.parquet") for version_dir in sorted(tmp_path.iterdir())
    )
    assert [
        sum(pa.parquet.read_metadata(file).num_rows for file in files)
        for files in files_per_version
    ] == [500, 5, 1, 503, 1]
    assert "Exchange hashpartitioning" not in get_physical_plan(table.read())
    assert not spark.catalog.listDatabases("merge_*")


def test_merge_is_correct_for_any_shuffle_partition_count(spark, tmp_path, configure):
    table = KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"])
    for num_partitions in (13, 3, 3, 1):
        configure("spark.sql.shuffle.partitions", num_partitions)
        table.merge(
            add_up(
                spark.createDataFrame(
                    [(key, 1) for key in (*range(40), None)], TOTALS_SCHEMA
                )
            ),
            add_up,
        )
    assert_same_rows(table.read(), [(key, 4) for key in (*range(40), None)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"])
    changes_df = spark.createDataFrame([(1, 1)], TOTALS_SCHEMA)
    table.merge(changes_df, add_up)
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(
            changes_df,
            lambda rows: rows.withColumn(
                "amount", F.raise_error("made-up failure").cast("bigint")
            ),
        )
    assert_same_rows(table.read(), [(1, 1)])
    table.merge(changes_df, add_up)
    assert_same_rows(table.read(), [(1, 2)])


def test_read_with_schema_drift_casts_each_file_to_target_schema(spark, tmp_path):
    files = {
        f"ds={DAY}/integers": {"price": [5], "tags": pa.array([None], pa.int32())},
        f"ds={DAY}/doubles": {"price": [2.5], "tags": [["pool", None]]},
        f"ds={NEXT_DAY}/untyped": {
            "price": pa.nulls(1),
            "tags": pa.array([[]], pa.list_(pa.null())),
        },
        f"ds={NEXT_DAY}/text": {"price": ["7", "on request"]},
        f"ds={NEXT_DAY}/no columns": {},
    }
    (tmp_path / "ds=2024-01-01").mkdir()
    for name, columns in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pa.parquet.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    result_df = read_with_schema_drift(
        spark, str(tmp_path), build_schema(ds=DATE, price=DOUBLE, tags=TEXT_LIST)
    )
    next_day_rows = [
        (NEXT_DAY, None, []),
        (NEXT_DAY, 7.0, None),
        (NEXT_DAY, None, None),
    ]
    assert_same_rows(
        result_df, [(DAY, 5.0, None), (DAY, 2.5, ["pool", None]), *next_day_rows]
    )


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_runs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "rooftree-of-another-run").mkdir()
    database = Database.scratch(spark, "test")
    scratch_dir = Path(scratch_folder(spark, "test"))
    database.create()
    spark.range(1).write.parquet(str(scratch_dir))
    assert scratch_dir.is_relative_to(checkpoint_dir) and scratch_dir.exists()

    clean_up_scratch(spark)
    assert [path.name for path in checkpoint_dir.glob("rooftree-*")] == [
        "rooftree-of-another-run"
    ]
    assert not spark.catalog.databaseExists(database.name)


def test_scratch_cleanup_preserves_merged_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"])
    for _ in range(2):
        table.merge(spark.createDataFrame([(1, 1)], TOTALS_SCHEMA), add_up)
        mtimes_before = get_file_mtimes(tmp_path)
        clean_up_scratch(spark)
        assert get_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(table.read(), [(1, 2)])


def test_tables_support_relative_paths(spark, tmp_path):
    relative_dir = os.path.relpath(tmp_path)
    create_table(spark, relative_dir).append(create_notes_df(spark, (DAY, "stored")))
    assert (tmp_path / "notes" / f"ds={DAY}").exists()

    table = KeyedTable(spark, f"{relative_dir}/keyed", TOTALS_SCHEMA, ["key"])
    for _ in range(2):
        table.merge(spark.createDataFrame([(1, 1)], TOTALS_SCHEMA), add_up)
    assert_same_rows(table.read(), [(1, 2)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")

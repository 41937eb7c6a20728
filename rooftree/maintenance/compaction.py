"""Compact the small files that appends leave in the six warehouse tables, without changing any rows.

A compaction *unit* is a dimension table or one daily fact partition. A unit with more files than its size requires
is rewritten to a staging folder, validated against the original, and only then swapped in with two renames. The old
files are kept in `_compaction/<table>/<version>/former`. Like a load, this must be the warehouse's only writer.
"""

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree import schemas
from rooftree.concurrency import run_concurrently
from rooftree.operators.sizes import shuffle_partitions
from rooftree.plans.star import STAR_TABLES
from rooftree.sources import storage

TARGET_BYTES = 128 * 1024**2


class FileCounts(NamedTuple):
    before: int
    after: int


class RewriteMismatchError(RuntimeError):
    """Raised when the rewritten rows differ from the originals. The original files are left in place."""


def compact_tables(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_BYTES
) -> dict[str, FileCounts]:
    """Compact the tables in `folder` to files of about `target_bytes`, skipping units that are already compact.

    A run interrupted between its two renames leaves a unit missing from the table. The next run recovers it first.
    """
    return dict(
        zip(
            STAR_TABLES,
            run_concurrently(
                spark, partial(_compact_table, spark, folder, target_bytes), STAR_TABLES
            ),
        )
    )


def _compact_table(
    spark: SparkSession, folder: str, target_bytes: int, table: str
) -> FileCounts:
    staging_dir = f"{folder}/_compaction/{table}"
    partition_columns = ["insert_date"] if table == schemas.FACT_TABLE else []
    units = "/".join([table, *(f"{column}=*" for column in partition_columns)])
    for version_dir in storage.list_complete_versions(spark, staging_dir)[-1:]:
        backed_up, pending = (
            storage.find(spark, f"{version_dir}/{subdir}", units)
            for subdir in ("former", "new")
        )
        for unit in set(backed_up).intersection(pending):
            storage.move_into(spark, f"{version_dir}/new/{unit}", f"{folder}/{unit}")

    sizes = _sizes(spark, folder, units)
    files_before = sum(file_count for file_count, _ in sizes.values())
    target_file_counts = {
        unit: -(-size // target_bytes) for unit, (_, size) in sizes.items()
    }
    target_file_counts = {
        unit: file_count
        for unit, file_count in target_file_counts.items()
        if file_count < sizes[unit][0]
    }
    if not target_file_counts:
        return FileCounts(files_before, files_before)

    def read_units(root: str) -> DataFrame:
        options = (
            {"basePath": f"{root}/{table}"}
            if partition_columns
            else {"recursiveFileLookup": True}
        )
        paths = (f"{root}/{unit}" for unit in target_file_counts)
        return (
            spark.read.schema(schemas.TABLES[table]).options(**options).parquet(*paths)
        )

    def rewrite_units(version_dir: str) -> None:
        df = read_units(folder)
        _dealt_into_files(
            df, table, partition_columns, target_file_counts
        ).write.parquet(f"{version_dir}/new/{table}", partitionBy=partition_columns)
        for empty_unit in set(target_file_counts).difference(
            storage.find(spark, f"{version_dir}/new", units)
        ):
            storage.make_folder(spark, f"{version_dir}/new/{empty_unit}")
        if _digest(read_units(f"{version_dir}/new")) != _digest(df):
            raise RewriteMismatchError(
                f"the rewritten rows of {table} differ from the stored ones"
            )

    def swap_unit(unit: str) -> None:
        storage.move(spark, f"{folder}/{unit}", f"{validated_dir}/former/{unit}")
        storage.move(spark, f"{validated_dir}/new/{unit}", f"{folder}/{unit}")

    validated_dir = storage.write_version(spark, staging_dir, rewrite_units)
    run_concurrently(spark, swap_unit, target_file_counts)
    return FileCounts(
        files_before,
        sum(file_count for file_count, _ in _sizes(spark, folder, units).values()),
    )


def _sizes(spark: SparkSession, folder: str, units: str) -> dict[str, tuple[int, int]]:
    """Return the file count and total bytes of each unit without opening any files."""
    table, _, partition_glob = units.partition("/")
    if not storage.exists(spark, f"{folder}/{table}"):
        return {}
    files = spark.read.load(
        f"{folder}/{table}",
        "binaryFile",
        pathGlobFilter="*.parquet",
        recursiveFileLookup=True,
    )
    unit = F.concat_ws(
        "/",
        F.lit(table),
        *([F.split_part("path", F.lit("/"), F.lit(-2))] if partition_glob else []),
    )
    totals = files.groupBy(unit).agg(F.count("*"), F.sum("length"))
    return {name: (file_count, size) for name, file_count, size in totals.collect()}


def _dealt_into_files(
    df: DataFrame, table: str, day: list[str], target_file_counts: dict[str, int]
) -> DataFrame:
    """Repartition each unit to its target file count. The partitioning is deterministic, so task retries are safe."""
    row_id_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    if not day:
        return df.repartition(target_file_counts[table], row_id_hash)
    unit = F.concat(F.lit(f"{table}/{day[0]}="), F.col(day[0]).cast("string"))
    bucket = F.pmod(
        row_id_hash,
        F.from_json(F.lit(json.dumps(target_file_counts)), "map<string, int>")[unit],
    )
    return df.repartition(
        max(shuffle_partitions(df.sparkSession), 4 * max(target_file_counts.values())),
        *day,
        bucket,
    )


def _digest(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes: an order-independent checksum where duplicates do not cancel out."""
    row_json = F.to_json(F.struct(*sorted(df.columns)))
    return tuple(
        df.agg(F.count("*"), F.sum(F.xxhash64(row_json).cast("decimal(38, 0)"))).first()
    )

"""Estimate the size and data layout of materialized tables to choose between execution strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Data this small does not justify its own task, or a scan to check whether it needs a shuffle.
FEW_BYTES = 16 * 1024**2

# Skipping a shuffle may produce up to this many times the files that perfectly sorted rows would.
MAX_FILE_AMPLIFICATION = 4

# More files are acceptable if they average at least this many rows, since a shuffle writes several times their bytes.
MIN_ROWS_PER_FILE = 2_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_scan_bytes(table: DataFrame) -> int:
    """Return the size of the scanned files, scaled down to the selected columns."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_memory(table: DataFrame, num_partitions: int = 1) -> bool:
    """Whether the table, or each of so many even `parts` of it, is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_scan_bytes(table)
        <= num_partitions * table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def choose_partition_count(table: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer if the table would leave most partitions nearly empty."""
    spark = table.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, estimate_scan_bytes(table) // FEW_BYTES
    )
    return min(shuffle_partitions(spark), target_partitions)


def repartition_if_small(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table by `keys` ahead of expensive per-row work if its scan would leave most cores idle.

    A larger table is returned unchanged to avoid a shuffle.
    """
    spark = table.sparkSession
    if estimate_scan_bytes(table) > spark._jconf.filesMaxPartitionBytes():
        return table
    return table.repartition(spark.sparkContext.defaultParallelism, *keys)


def is_clustered_by_day(table: DataFrame, day_column: str) -> bool:
    """Return whether a materialized table is clustered well enough to write to day partitions without a shuffle.

    This holds when there are multiple scan tasks and each reads few days, or enough rows per day to justify a file.
    Only the day column is scanned for this check.
    """
    if estimate_scan_bytes(table) <= FEW_BYTES:
        return False
    task_day_counts = (
        table.select(F.spark_partition_id().alias("task"), day_column)
        .groupBy("task", day_column)
        .count()
    )
    num_rows, num_files, num_tasks, num_days = task_day_counts.agg(
        F.sum("count"),
        F.count("*"),
        F.count_distinct("task"),
        F.count_distinct(day_column),
    ).first()
    return num_tasks > 1 and num_files <= max(
        MAX_FILE_AMPLIFICATION * (num_tasks + num_days), num_rows / MIN_ROWS_PER_FILE
    )

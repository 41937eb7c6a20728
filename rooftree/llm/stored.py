"""Write this package's large tables as compressed Parquet and free disk space as soon as each step finishes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rooftree.session import briefly_set
from rooftree.sources import storage
from rooftree.sources.scratch import scratch_folder

# Without this setting, shuffle files from a completed write remain until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write `rows` to `folder`, which must not exist yet, and return a DataFrame that reads the written table."""
    spark = rows.sparkSession
    with briefly_set(spark, _SHUFFLE_CLEANUP_CONF, True):
        rows.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def store_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Store `rows` in the shared checkpoint folder so they survive executor loss."""
    return store(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def brief_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = scratch_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = storage.get_fs_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary folder that is deleted when the context exits."""
    with brief_folder(rows.sparkSession, label) as folder:
        yield store(rows, folder)

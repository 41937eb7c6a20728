"""Room for intermediate results, in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

from rooftree.sources import storage

# Uniquely identifies the scratch directories and databases created by this process.
_RUN_ID = uuid4().hex[:16]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors."""
    return f"{_run_folder(spark)}/{label}-{uuid4().hex[:12]}"


def scratch_database(label: str) -> str:
    """Return a unique database name."""
    return f"{label}_{_RUN_ID}_{uuid4().hex[:12]}"


def clean_up_scratch(spark: SparkSession) -> None:
    """Delete the scratch directories and databases created by this process, including any results stored there."""
    for database in spark.catalog.listDatabases(f"*_{_RUN_ID}_*"):
        spark.sql(f"DROP DATABASE `{database.name}` CASCADE")
    fs, run_dir = storage.get_fs_and_path(spark, _run_folder(spark))
    fs.delete(run_dir, True)


def _run_folder(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/rooftree-{_RUN_ID}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rooftree-"))
    return sc.getCheckpointDir()

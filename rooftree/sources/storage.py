"""Helpers for any Hadoop-compatible file system. None of them delete data."""

from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from rooftree.concurrency import run_concurrently

_COMPLETION_MARKER = "_complete"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{pattern}")
    return bool(fs.globStatus(hadoop_path))


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = len(pattern.split("/"))
    matches = fs.globStatus(hadoop_path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file or directory to `target`, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory of Parquet files with a single rename, or file by file if `target` already exists."""
    if not exists(spark, target):
        move(spark, source, target)
    else:
        names = find(spark, source, "*.parquet")
        run_concurrently(
            spark,
            lambda name: move(spark, f"{source}/{name}", f"{target}/{name}"),
            names,
        )


def list_complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the version directories under `root` that `write_version` marked complete, oldest first."""
    return [
        f"{root}/{marker.split('/')[0]}"
        for marker in find(spark, root, f"v*/{_COMPLETION_MARKER}")
    ]


def write_version(
    spark: SparkSession, root: str, write: Callable[[str], object]
) -> str:
    """Call `write` on a new version directory under `root`, then mark it complete. Interrupted writes are ignored."""
    versions = list_complete_versions(spark, root)
    next_version = (
        int(versions[-1].rsplit("/v", 1)[1].split("-")[0]) + 1 if versions else 1
    )
    version_dir = f"{root}/v{next_version:08d}-{uuid4().hex[:12]}"
    write(version_dir)
    make_folder(spark, f"{version_dir}/{_COMPLETION_MARKER}")
    return version_dir

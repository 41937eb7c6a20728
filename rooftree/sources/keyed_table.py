"""A merge-on-read table with atomic upserts on plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.schemas import INT
from rooftree.sources import storage
from rooftree.sources.tables import create_empty_df


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table under `root`. Each merge writes a new version, visible to readers only once complete.

    A version is either a full snapshot (`whole`) or a `delta` with only the rows of the changed keys, which supersede
    all earlier rows of those keys. After `most_deltas` consecutive deltas, the next merge compacts to a new snapshot.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    most_deltas: int = 14

    def read(self) -> DataFrame:
        base_paths, delta_paths = self._current_folders()
        if not delta_paths:
            return self._rows(base_paths).drop("_delta")
        delta_df = self._rows(delta_paths)
        return (
            self._outside(self._rows(base_paths), delta_df)
            .unionByName(self._newest(delta_df, len(delta_paths)))
            .to(self.schema)
        )

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert the result of applying `combine` to `changes` and the existing rows with matching keys.

        `combine` must work per key, and `changes` must have few rows per key. Missing columns are filled with null.
        """
        base_paths, delta_paths = self._current_folders()
        if not base_paths:
            return self._write(
                combine(self.read().unionByName(changes, allowMissingColumns=True))
            )

        changes = materialize(changes, "changes")
        matched_df = lookup_join(
            self._rows(base_paths + delta_paths),
            changes.select(*self.keys),
            self.keys,
            "semi",
            nulls_match=True,
        )
        existing_df = self._newest(matched_df, len(delta_paths) + 1).to(self.schema)
        merged_df = combine(existing_df.unionByName(changes, allowMissingColumns=True))
        if len(delta_paths) < self.most_deltas:
            return self._write(merged_df, delta=len(delta_paths) + 1)
        return self._write(
            self._outside(self.read(), changes).unionByName(merged_df.to(self.schema))
        )

    def _write(self, df: DataFrame, delta: int = 0) -> None:
        writer = df.to(self.schema).withColumn("_delta", F.lit(delta)).write
        version_type = "delta" if delta else "whole"
        storage.write_version(
            self.spark,
            self.root,
            lambda version_dir: writer.parquet(f"{version_dir}/{version_type}"),
        )

    def _current_folders(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest full snapshot, if any, and of the deltas written after it."""
        delta_paths = []
        for version_dir in reversed(
            storage.list_complete_versions(self.spark, self.root)
        ):
            if not storage.exists(self.spark, f"{version_dir}/delta"):
                return [
                    f"{version_dir}/{name}"
                    for name in storage.find(self.spark, version_dir, "[^_.]*")
                ], delta_paths
            delta_paths.append(f"{version_dir}/delta")
        return [], delta_paths

    def _rows(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("_delta", INT)])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _outside(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        return lookup_join(
            df, changes.select(*self.keys), self.keys, "anti", nulls_match=True
        )

    def _newest(self, df: DataFrame, num_versions: int) -> DataFrame:
        """Return each key's rows from the latest version that contains the key."""
        if num_versions == 1:
            return df
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_delta"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )

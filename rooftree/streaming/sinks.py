"""Idempotent streaming sinks: rerunning a micro-batch after a restart produces no duplicate rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from rooftree.schemas import BIGINT
from rooftree.sources import storage
from rooftree.sources.tables import create_empty_df


@dataclass(frozen=True)
class AppendSink:
    """Append-only file sink, optionally partitioned by `day_column`. Spark's metadata log tracks committed files."""

    spark: SparkSession
    root: str
    schema: StructType
    day_column: str | None = None
    file_format: str = "parquet"

    @property
    def folder(self) -> str:
        """The output directory, which another stream can use as its source."""
        return f"{self.root}/data"

    def writer(self, df: DataFrame) -> DataStreamWriter:
        df = df.select(self.schema.names)
        if self.day_column:
            writer = df.hint("rebalance", self.day_column).writeStream.partitionBy(
                self.day_column
            )
        else:
            writer = df.writeStream
        path_options = {
            "path": self.folder,
            "checkpointLocation": f"{self.root}/checkpoint",
        }
        return writer.format(self.file_format).options(**path_options)

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.folder):
            return create_empty_df(self.spark, self.schema)
        file_schema = StructType(
            [field for field in self.schema if field.name != self.day_column]
        )
        df = (
            self.spark.read.format(self.file_format)
            .schema(file_schema)
            .load(self.folder)
        )
        if self.day_column in df.columns:
            df = df.withColumn(self.day_column, F.col(self.day_column).cast("date"))
        return df.to(self.schema)


@dataclass(frozen=True)
class UpsertSink:
    """Merge-on-read sink that exposes the latest row per key after every micro-batch.

    Each batch writes only its changed rows, to a directory named after the batch ID. Every `whole_every` batches,
    a full snapshot is written instead, so readers can skip all earlier batches.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    whole_every: int = 24

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.foreachBatch(self.store_batch)

    def store_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        df = updates_df.select(
            *self.schema.names, F.lit(batch_id).cast(BIGINT).alias("_batch")
        )
        name = f"{batch_id:012d}"
        if (batch_id + 1) % self.whole_every == 0:
            previous_df = self._versions(
                updates_df.sparkSession,
                [batch for batch in self._batches() if batch < name],
            )
            df, name = self._latest(previous_df.unionByName(df)), f"{name}-whole"
        # Write a retried batch again as a new version: the stream's state is only committed if the batch is computed.
        storage.write_version(self.spark, f"{self.root}/data/{name}", df.write.parquet)

    def read(self) -> DataFrame:
        return self._latest(self._versions(self.spark, self._batches())).drop("_batch")

    def _batches(self) -> list[str]:
        return storage.find(self.spark, f"{self.root}/data", "*")

    def _versions(self, spark: SparkSession, batches: list[str]) -> DataFrame:
        """Read the given batches, going back no further than the latest committed full snapshot."""
        paths = []
        for batch in reversed(batches):
            if complete_versions := storage.list_complete_versions(
                spark, f"{self.root}/data/{batch}"
            ):
                paths.append(complete_versions[-1])
                if batch.endswith("-whole"):
                    break
        schema = StructType([*self.schema, StructField("_batch", BIGINT)])
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        return (
            versions_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

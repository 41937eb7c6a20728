"""Date-partitioned datasets, where a rerun overwrites only its own partitions."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.sources import storage
from rooftree.sources.tables import create_empty_df


class WriteResult(NamedTuple):
    rows: int
    days: set[date]


def write_by_day(
    df: DataFrame,
    day_column: str,
    save: Callable[[DataFrameWriter], None],
    clustered: bool = False,
) -> WriteResult:
    """Write a few evenly sized files per day, and return the write metrics without a second pass.

    Rebalancing assigns a small day to one task and splits a large one across several. Set `clustered` to skip that
    shuffle when `df` is already clustered by day, because it covers a single day or was read from date partitions.
    """
    observation = Observation()
    balanced_df = df if clustered else df.hint("rebalance", day_column)
    save(
        balanced_df.observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(day_column).alias("days"),
        ).write
    )
    metrics = observation.get
    return WriteResult(metrics["rows"], set(metrics["days"]))


@dataclass(frozen=True)
class DayPartitions:
    """Partitions at `<root>/<day_column>=yyyy-MM-dd`. `schema` includes the partition column; the files do not."""

    spark: SparkSession
    root: str
    schema: StructType
    day_column: str = "ds"
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def folder(self, day: date) -> str:
        return f"{self.root}/{self.day_column}={day.isoformat()}"

    def stored_days(self) -> set[date]:
        names = storage.find(self.spark, self.root, f"{self.day_column}=????-??-??")
        return {date.fromisoformat(name.split("=")[1]) for name in names}

    def append(self, df: DataFrame) -> int:
        """Append rows to their date partitions and return the row count."""

        def save(writer: DataFrameWriter) -> None:
            self._in_format(writer).save(
                self.root, mode="append", partitionBy=self.day_column
            )

        return write_by_day(df.to(self.schema), self.day_column, save).rows

    def append_once(
        self, df: DataFrame, holding_folder: str, *, clustered: bool = False
    ) -> None:
        """Append to Parquet partitions idempotently: a retry with the same `holding_folder` adds no duplicates.

        Rows are staged in `holding_folder`, then each partition is moved into place. After a failure at any point,
        a retry either repeats the incomplete staging write or moves the remaining partitions.
        """

        def write(path: str) -> None:
            save = partial(
                DataFrameWriter.parquet, path=path, partitionBy=self.day_column
            )
            write_by_day(df.to(self.schema), self.day_column, save, clustered)

        complete_versions = storage.list_complete_versions(self.spark, holding_folder)
        staging_dir = (
            complete_versions[0]
            if complete_versions
            else storage.write_version(self.spark, holding_folder, write)
        )
        for partition in storage.find(self.spark, staging_dir, f"{self.day_column}=*"):
            storage.move_into(
                self.spark, f"{staging_dir}/{partition}", f"{self.root}/{partition}"
            )

    def replace(
        self, df: DataFrame, days: Collection[date] = (), *, clustered: bool = False
    ) -> int:
        """Overwrite the partitions present in `df`, truncate any others listed in `days`, and return the row count."""

        def save(writer: DataFrameWriter) -> None:
            dynamic_writer = self._in_format(writer).option(
                "partitionOverwriteMode", "dynamic"
            )
            dynamic_writer.save(
                self.root, mode="overwrite", partitionBy=self.day_column
            )

        result = write_by_day(df.to(self.schema), self.day_column, save, clustered)
        for day in sorted(set(days) - result.days):
            empty_df = create_empty_df(self.spark, self.schema).drop(self.day_column)
            self._in_format(empty_df.write).save(self.folder(day), mode="overwrite")
        return result.rows

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all) without listing any others. Missing partitions are skipped."""
        if days is None:
            paths = (
                [self.root]
                if storage.has_glob_match(self.spark, self.root, f"{self.day_column}=*")
                else []
            )
        else:
            paths = [
                self.folder(day)
                for day in sorted(set(days))
                if storage.exists(self.spark, self.folder(day))
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .options(**self.options)
        )
        return (
            reader.option("basePath", self.root).load(paths).select(self.schema.names)
        )

    def _in_format(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format(self.file_format).options(**self.options)

"""External Parquet tables in the session catalog, with or without a metastore."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rooftree.sources import storage
from rooftree.sources.day_folders import DayPartitions, WriteResult, write_by_day
from rooftree.sources.scratch import scratch_database, scratch_folder


@dataclass(frozen=True)
class Database:
    """A database with tables stored under `folder`. Its own location is separate, so dropping it deletes no data."""

    spark: SparkSession
    name: str
    folder: str

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"{self.name!r} is not a plain database name")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Database":
        """Return a uniquely named temporary database in the shared checkpoint directory, for working on a copy."""
        return cls(spark, scratch_database(label), scratch_folder(spark, label))

    def create(self) -> None:
        location = storage.qualify_path(self.spark, f"{self.folder}/_{self.name}.db")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION :location",
            {"location": location},
        )


@dataclass(frozen=True)
class Table:
    """An external table in its own directory, optionally partitioned by `day_column`.

    Writes resolve columns by name, never by position.
    """

    database: Database
    name: str
    schema: StructType
    day_column: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def full_name(self) -> str:
        return f"`{self.database.name}`.`{self.name}`"

    @property
    def location(self) -> str:
        return storage.qualify_path(self.spark, f"{self.database.folder}/{self.name}")

    def create(self) -> None:
        """Create the table if it does not exist, recovering any partitions already at its location."""
        if self.spark.catalog.tableExists(self.full_name):
            if (actual_location := self._detail("Location")) != self.location:
                raise ValueError(
                    f"{self.full_name} lies in {actual_location}, not in {self.location}; use another database"
                )
            return
        location_existed = storage.exists(self.spark, self.location)
        storage.make_folder(self.spark, self.location)
        partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self.day_column})"
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self.full_name} ({self.schema.toDDL()}) USING parquet "
            f"{partition_clause if self.day_column else ''} LOCATION :location",
            {"location": self.location},
        )
        if location_existed and self.day_column:
            self.spark.catalog.recoverPartitions(self.full_name)

    def read(self) -> DataFrame:
        return self.spark.table(self.full_name).select(self.schema.names)

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        if self.day_column:
            self._write_days(
                df, lambda writer: writer.insertInto(self.full_name), clustered
            )
        else:
            self._in_stored_order(df).write.insertInto(self.full_name)

    def replace_days(
        self, df: DataFrame, days: Collection[date] = (), *, clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any other partitions listed in `days`."""
        self._require_daywise_overwrite()
        result = self._write_days(
            df,
            lambda writer: writer.insertInto(self.full_name, overwrite=True),
            clustered,
        )
        nulls = ", ".join(["NULL"] * (len(self.schema) - 1))
        for day in sorted(set(days) - result.days):
            self.spark.sql(
                f"INSERT OVERWRITE {self.full_name} {self._partition(day)} SELECT {nulls} WHERE false"
            )

    def append_once(
        self, df: DataFrame, holding_folder: str, *, clustered: bool = False
    ) -> None:
        """Append to a date-partitioned table idempotently: a retry with the same `holding_folder` adds no duplicates."""
        dataset = DayPartitions(self.spark, self.location, self.schema, self.day_column)
        dataset.append_once(df, holding_folder, clustered=clustered)
        if partition_specs := " ".join(map(self._partition, dataset.stored_days())):
            self.spark.sql(
                f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {partition_specs}"
            )
            self.spark.catalog.refreshTable(self.full_name)

    def _write_days(
        self, df: DataFrame, save: Callable[[DataFrameWriter], None], clustered: bool
    ) -> WriteResult:
        return write_by_day(self._in_stored_order(df), self.day_column, save, clustered)

    def _partition(self, day: date) -> str:
        return f"PARTITION ({self.day_column} = DATE '{day.isoformat()}')"

    def _in_stored_order(self, df: DataFrame) -> DataFrame:
        """Align `df` with the table schema. Spark puts the partition column last, wherever it was declared."""
        return df.to(
            StructType(
                sorted(self.schema, key=lambda field: field.name == self.day_column)
            )
        )

    def _require_daywise_overwrite(self) -> None:
        """Require dynamic partition overwrite. A table created elsewhere without it would lose all other partitions."""
        if (
            "partitionoverwritemode=dynamic"
            not in self._detail("Storage Properties").lower()
        ):
            raise ValueError(
                f"{self.full_name} must be declared with OPTIONS (partitionOverwriteMode 'dynamic')"
            )

    def _detail(self, name: str) -> str:
        """Return the named value from DESCRIBE TABLE EXTENDED, or an empty string if it is missing."""
        description = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name}"
        ).collect()
        return next((row.data_type for row in description if row.col_name == name), "")

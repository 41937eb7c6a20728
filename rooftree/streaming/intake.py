"""Streaming versions of the daily pipeline stages: landing, loading and export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from rooftree.plans.documents import DOCUMENT_LINES, JSON_OPTIONS
from rooftree.plans.landing import split_landed_and_unusable
from rooftree.plans.star import DIMENSIONS
from rooftree.plans.warehouse import Warehouse
from rooftree.schemas import FACT, LISTING_RESPONSES, STAGED_LISTINGS, TEXT
from rooftree.sources.catalog import Database
from rooftree.sources.day_folders import DayPartitions
from rooftree.streaming.inbox import StreamJob
from rooftree.streaming.sinks import AppendSink

UNUSABLE_RESPONSES = StructType([*LISTING_RESPONSES, StructField("outcome", TEXT)])


class LandingJob(StreamJob):
    """Parse incoming responses into date-partitioned listings and quarantine unusable responses in full."""

    SOURCE = LISTING_RESPONSES

    @property
    def listings(self) -> DayPartitions:
        return DayPartitions(self.spark, f"{self.root}/listings/data", STAGED_LISTINGS)

    @property
    def unusable(self) -> DayPartitions:
        return DayPartitions(
            self.spark, f"{self.root}/unusable/data", UNUSABLE_RESPONSES
        )

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        writer = split_landed_and_unusable(stream_df).writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return [writer.foreachBatch(self.land_batch)]

    def land_batch(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to both sinks, parsing it only once. Both writes are idempotent across restarts."""
        try:
            parsed_df.persist()
            for struct_col, sink in (
                ("landed", self.listings),
                ("unusable", self.unusable),
            ):
                output_df = parsed_df.dropna(subset=struct_col).select(
                    f"{struct_col}.*"
                )
                sink.append_once(
                    output_df, f"{self.root}/checkpoint/{struct_col}/{batch_id}"
                )
        finally:
            parsed_df.unpersist()

    def read(self) -> DataFrame:
        return self.listings.read()


@dataclass(frozen=True)
class WarehouseLoadJob(StreamJob):
    """Load incoming staged rows into the warehouse at `root`, dimensions before facts. Must be its only writer."""

    database: str = "warehouse"

    SOURCE = STAGED_LISTINGS

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        self._warehouse(self.spark).create()
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.root}/loading/checkpoint"
        )
        return [writer.foreachBatch(self.load_batch)]

    def load_batch(self, staged_df: DataFrame, batch_id: int) -> None:
        """Load a micro-batch idempotently: a rerun after a restart duplicates neither dimension members nor facts."""
        self._warehouse(staged_df.sparkSession).load_batch(
            staged_df, f"{self.root}/loading/checkpoint/facts/{batch_id}"
        )
        # The micro-batch runs in a separate session with its own file listing cache, so refresh this session's.
        self._warehouse(self.spark).refresh()

    def read(self) -> DataFrame:
        """Return the stored facts with their dimension keys and joined dimension attributes."""
        return self._warehouse(self.spark).create().star.facts(optional=DIMENSIONS)

    def _warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(Database(spark, self.database, self.root))


class ExportJob(StreamJob):
    """Export incoming facts as JSON Lines, partitioned by date."""

    SOURCE = FACT
    DAY_COLUMN = "insert_date"

    @property
    def sink(self) -> AppendSink:
        return AppendSink(
            self.spark, self.root, DOCUMENT_LINES, "ds", file_format="text"
        )

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        document = F.to_json(F.struct(*FACT.names), JSON_OPTIONS)
        return [
            self.sink.writer(
                stream_df.select(
                    document.alias("document"), F.col("insert_date").alias("ds")
                )
            )
        ]

    def read(self) -> DataFrame:
        return self.sink.read()

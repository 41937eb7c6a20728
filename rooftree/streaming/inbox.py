"""Base class for file-source streaming jobs, with support for replaying a stored table as a stream."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rooftree.operators.sizes import choose_partition_count, shuffle_partitions
from rooftree.schemas import DATE
from rooftree.session import STATE_STORE_SETTINGS, briefly_set, set_defaults
from rooftree.sources import storage
from rooftree.sources.scratch import scratch_folder

# Process a backlog in micro-batches of roughly this size rather than all at once.
BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoints under `root` and resumes from them on each run."""

    spark: SparkSession
    root: str

    # The input schema, and the date column that may come from partition directories instead of the files.
    SOURCE: ClassVar[StructType]
    DAY_COLUMN: ClassVar[str] = "ds"

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the job's configured but unstarted writers for a stream of `SOURCE` rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def run(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        """Process the Parquet files in `input_dir` or its date partitions, then stop or poll every `trigger_interval`.

        The first run fixes the number of state store `partitions`, which defaults to the session's shuffle partition
        count. State is stored in RocksDB unless the session is configured with another provider.
        """
        set_defaults(self.spark, STATE_STORE_SETTINGS)
        writers = self.writers(self._arrivals(input_dir))
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        active_queries = []
        try:
            with briefly_set(
                self.spark,
                "spark.sql.shuffle.partitions",
                partitions or shuffle_partitions(self.spark),
            ):
                for writer in writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def replay(
        self, df: DataFrame, arrive_together: str, deliveries: int = 3
    ) -> DataFrame:
        """Replay a stored table through the job in several deliveries and return the result.

        Rows are hash-partitioned into deliveries by the `arrive_together` column, regardless of event time. The job
        stops after each delivery and resumes from its checkpoints for the next, like a scheduled streaming job.
        """
        replay_dir = scratch_folder(self.spark, "replay")
        delivery = F.pmod(F.xxhash64(arrive_together), F.lit(deliveries)).alias(
            "delivery"
        )
        df.select(*self.SOURCE.names, delivery).write.partitionBy("delivery").parquet(
            f"{replay_dir}/waiting"
        )
        for name in storage.find(self.spark, f"{replay_dir}/waiting", "delivery=*"):
            storage.move(
                self.spark, f"{replay_dir}/waiting/{name}", f"{replay_dir}/inbox/{name}"
            )
            self.run(f"{replay_dir}/inbox", partitions=choose_partition_count(df))
        return self.read()

    def _arrivals(self, input_dir: str) -> DataFrame:
        # Put the date column last, which is where Spark places it once the first partition directory appears.
        schema = StructType(
            [field for field in self.SOURCE if field.name != self.DAY_COLUMN]
        ).add(self.DAY_COLUMN, DATE)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(schema).options(
            maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d"
        )
        return reader.parquet(input_dir).select(self.SOURCE.names)

"""Export warehouse rows as flat JSON documents partitioned by table and day, and publish them to the search index."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rooftree import schemas
from rooftree.concurrency import run_concurrently
from rooftree.operators.calendar import date_filter
from rooftree.operators.sizes import (
    fits_in_memory,
    is_clustered_by_day,
    repartition_if_small,
)
from rooftree.plans.star import DIMENSIONS, STAR_TABLES, Star
from rooftree.sources.day_folders import DayPartitions
from rooftree.sources.search_index import SearchIndex

# Always omit null fields from documents, regardless of the session default.
JSON_OPTIONS = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}

DOCUMENT_LINES = schemas.build_schema(document=schemas.TEXT, ds=schemas.DATE)

DAY_COLUMNS = {
    **{dim.table: dim.day_column for dim in DIMENSIONS},
    schemas.FACT_TABLE: "insert_date",
}
ID_COLUMNS = {
    **{dim.table: dim.key for dim in DIMENSIONS},
    schemas.FACT_TABLE: "property_id",
}


@dataclass(frozen=True)
class DocumentStore:
    """Search documents stored as JSON Lines files at `<root>/<table>/ds=yyyy-MM-dd/*.json`."""

    spark: SparkSession
    root: str

    def export(
        self, star: Star, days: Collection[date] | None = None
    ) -> dict[str, int]:
        """Overwrite the documents for `days` (default: all days) and return the document count per table."""

        def export_table(table: str) -> tuple[str, int]:
            schema = StructType(
                [*schemas.TABLES[table], StructField("ds", schemas.DATE)]
            )
            sink = DayPartitions(
                self.spark,
                f"{self.root}/{table}",
                schema,
                file_format="json",
                options=JSON_OPTIONS,
            )
            # Partition by a copy of the day column so that the original stays in the documents.
            df = star.read(table).withColumn("ds", F.col(DAY_COLUMNS[table]))
            df = df.filter(
                F.col("ds").isNotNull() if days is None else date_filter("ds", days)
            )
            stale_days = (
                sink.stored_days() if days is None else sink.stored_days() & set(days)
            )
            if table != schemas.FACT_TABLE and fits_in_memory(df):
                # With few rows over many days, opening files dominates the cost. Repartition to open them in parallel.
                return table, sink.replace(
                    repartition_if_small(df, "ds"), stale_days, clustered=True
                )
            return table, sink.replace(
                df, stale_days, clustered=is_clustered_by_day(df, "ds")
            )

        return dict(run_concurrently(self.spark, export_table, STAR_TABLES))

    def read(self, table: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a table's exported JSON lines into `document` and `ds` columns."""
        return self._lines(table).read(days)

    def inventory(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the documents of all six tables, each with its table name, day, row ID and field names."""

        def read_with_metadata(table: str) -> DataFrame:
            return self.read(table, days).select(
                F.lit(table).alias("table_name"),
                "ds",
                F.get_json_object("document", f"$.{ID_COLUMNS[table]}")
                .cast("bigint")
                .alias("row_id"),
                field_names().alias("field_names"),
                "document",
            )

        return reduce(
            DataFrame.unionByName,
            run_concurrently(self.spark, read_with_metadata, STAR_TABLES),
        )

    def publish(
        self, index: SearchIndex, days: Collection[date] | None = None
    ) -> dict[str, int]:
        """Publish the exported documents to one collection per table and return the document count for each."""
        published_counts = {}
        for table in STAR_TABLES:
            index.ensure_collection(table)
            days_to_replace = self._lines(table).stored_days() if days is None else days
            published_counts[table] = index.replace_days(
                table, self.read(table, days), days_to_replace
            )
        return published_counts

    def _lines(self, table: str) -> DayPartitions:
        return DayPartitions(
            self.spark, f"{self.root}/{table}", DOCUMENT_LINES, file_format="text"
        )


def field_names() -> Column:
    """Return the JSON keys of `document` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.json_object_keys("document")), ",")


def parse_fact_documents(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse documents into the fact schema. Missing fields become null, and a malformed line fails the job."""
    fact = F.from_json("document", schemas.FACT, {**JSON_OPTIONS, "mode": "FAILFAST"})
    return documents.select(F.inline(F.array(fact)), *extra_columns)

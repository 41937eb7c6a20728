"""Storage layout of a single deployment."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rooftree.plans.documents import DocumentStore
from rooftree.plans.requests import build_missing_plans
from rooftree.plans.warehouse import Warehouse
from rooftree.schemas import PAGED_RESPONSES, STAGED_LISTINGS
from rooftree.sources import storage
from rooftree.sources.catalog import Database, Table
from rooftree.sources.day_folders import DayPartitions
from rooftree.sources.scratch import scratch_database, scratch_folder
from rooftree.sources.tables import read_table, read_table_or_empty


@dataclass(frozen=True)
class Site:
    """A root directory and two databases. Tables are stored at `<root>/<table>`, so `root` works as any job's `data_dir`."""

    spark: SparkSession
    root: str
    staging_database: str = "staging"
    warehouse_database: str = "warehouse"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Site":
        """Return an empty site in the shared checkpoint directory."""
        return cls(
            spark,
            scratch_folder(spark, "site"),
            scratch_database("staging"),
            scratch_database("warehouse"),
        )

    @property
    def responses(self) -> DayPartitions:
        return DayPartitions(
            self.spark, f"{self.root}/listing_responses", PAGED_RESPONSES
        )

    @property
    def day_files(self) -> DayPartitions:
        return DayPartitions(self.spark, f"{self.root}/day_files", STAGED_LISTINGS)

    @property
    def staging(self) -> Table:
        database = Database(self.spark, self.staging_database, self.root)
        return Table(database, "staged_listings", STAGED_LISTINGS, day_column="ds")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(Database(self.spark, self.warehouse_database, self.root))

    @property
    def documents(self) -> DocumentStore:
        return DocumentStore(self.spark, f"{self.root}/documents")

    def fetch_plans(self) -> DataFrame:
        return read_table(self.spark, self.root, "fetch_plans")

    def register_markets(self, endpoints: Collection[str], markets: DataFrame) -> None:
        """Add fetch plans for any combinations of `endpoints` and `markets` (`state_code`, `city`) not yet covered."""
        plans_dir = f"{self.root}/fetch_plans"
        plans = read_table_or_empty(self.spark, self.root, "fetch_plans")
        new_plans = build_missing_plans(plans, endpoints, markets)
        # The directory takes precedence over a single `fetch_plans.parquet` file, so seed it with the existing plans.
        (
            new_plans
            if storage.exists(self.spark, plans_dir)
            else plans.union(new_plans)
        ).write.parquet(plans_dir, mode="append")

    def create_staging(self) -> None:
        self.staging.database.create()
        self.staging.create()

    def create(self) -> None:
        """Create the databases and tables if they do not exist."""
        self.create_staging()
        self.warehouse.create()

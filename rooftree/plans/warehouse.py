"""The persisted star schema and its load strategies.

Only one writer may run at a time, as concurrent writers would assign the same surrogate keys. Dimension members are
written before the facts that reference them, and only new members are appended, so a load can be rerun after a
failure at any step.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree import schemas
from rooftree.concurrency import run_concurrently
from rooftree.operators.calendar import date_filter
from rooftree.operators.sizes import is_clustered_by_day
from rooftree.plans.conform import conform
from rooftree.plans.dimensions import new_members, resolve_keys
from rooftree.plans.star import DIMENSIONS, STAR_TABLES, Dimension, Star
from rooftree.sources.catalog import Database, Table

log = logging.getLogger(__name__)

# The step that follows a load's last write. Every other step is named after the table it writes.
FINISH = "finish"


def log_step(step: str) -> None:
    log.info("load step: %s", step)


@dataclass(frozen=True)
class Warehouse:
    database: Database
    # Hook called before each load step. It may report progress, or raise to abort the load.
    before_step: Callable[[str], None] = log_step

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        return cls(Database.scratch(spark, "warehouse"))

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def star(self) -> Star:
        return Star(lambda name: self.table(name).read())

    @property
    def fact_table(self) -> Table:
        return self.table(schemas.FACT_TABLE)

    def table(self, name: str) -> Table:
        return Table(
            self.database,
            name,
            schemas.TABLES[name],
            "insert_date" if name == schemas.FACT_TABLE else None,
        )

    def create(self, tables: Sequence[str] = STAR_TABLES) -> "Warehouse":
        """Create the database and tables if they do not exist."""
        self.database.create()
        run_concurrently(self.spark, lambda name: self.table(name).create(), tables)
        return self

    def refresh(self) -> None:
        """Refresh cached table metadata to pick up writes from other sessions."""
        for name in STAR_TABLES:
            self.spark.catalog.refreshTable(self.table(name).full_name)

    def copy_from(
        self, source: Star, tables: Sequence[str] = STAR_TABLES
    ) -> "Warehouse":
        """Populate a new warehouse by copying `tables` from `source`."""

        def copy_table(name: str) -> None:
            df = source.read(name)
            self.table(name).append(
                df,
                clustered=name == schemas.FACT_TABLE
                and is_clustered_by_day(df, "insert_date"),
            )

        self.create(tables)
        run_concurrently(self.spark, copy_table, tables)
        return self

    def extend_dimensions(
        self, listings: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> dict[str, int]:
        """Append the new members found in conformed `listings` and return the insert count per dimension.

        Fails before any facts are written if a dimension contains duplicate members. Each dimension reads only
        its own columns from the staged files, so the combined cost is less than one full scan.
        """

        def extend_dimension(dimension: Dimension) -> tuple[str, int]:
            self.before_step(dimension.table)
            table = self.table(dimension.table)
            members, count = new_members(dimension, listings, table.read())
            if count:
                table.append(members)
            return dimension.name, count

        return dict(run_concurrently(self.spark, extend_dimension, dimensions))

    def load(self, staged: DataFrame) -> dict[str, int]:
        """Append every staged row as a fact, even if its day is already loaded. Return the insert count per dimension."""
        insert_counts = self.extend_dimensions(conform(staged))
        self._store_facts(
            staged, self.fact_table.append, clustered=is_clustered_by_day(staged, "ds")
        )
        return insert_counts

    def load_batch(self, batch: DataFrame, holding_folder: str) -> dict[str, int]:
        """Append a streaming micro-batch of a few daily files. Retries with the same `holding_folder` are idempotent."""
        # Spark cannot prune columns from a micro-batch's source, so cache the few that the dimensions need.
        natural_keys = conform(batch).select(
            "ds",
            *(column for dimension in DIMENSIONS for column in dimension.natural_key)
        )
        try:
            insert_counts = self.extend_dimensions(natural_keys.persist())
        finally:
            natural_keys.unpersist()
        self._store_facts(
            batch,
            partial(self.fact_table.append_once, holding_folder=holding_folder),
            clustered=True,
        )
        return insert_counts

    def reload(self, staged: DataFrame, days: Collection[date] = ()) -> dict[str, int]:
        """Overwrite the fact partitions for the staged days and `days` with `staged`. Other partitions are untouched."""
        insert_counts = self.extend_dimensions(conform(staged))
        clustered = len(days) == 1 or is_clustered_by_day(staged, "ds")
        self._store_facts(
            staged,
            partial(self.fact_table.replace_days, days=days),
            clustered=clustered,
        )
        return insert_counts

    def resume(self, staged: DataFrame) -> list[date]:
        """Resume an interrupted initial load of the staged days and return the days that were incomplete.

        Progress is inferred from the stored tables alone: a day is complete when its fact and staged row counts
        match. A refetched day may have different rows with the same count, so it must be loaded with `reload`.
        """
        fact_dates = self.fact_table.read().select(
            F.col("insert_date").alias("ds"), F.lit(False).alias("is_staged")
        )
        daily_counts = (
            staged.select("ds", F.lit(True).alias("is_staged"))
            .unionByName(fact_dates)
            .groupBy("ds")
            .agg(F.count_if("is_staged"), F.count_if(~F.col("is_staged")))
        )
        incomplete_days = sorted(
            day
            for day, staged_count, fact_count in daily_counts.collect()
            if staged_count and staged_count != fact_count
        )
        if incomplete_days:
            self.reload(
                staged.filter(date_filter("ds", incomplete_days)), incomplete_days
            )
        return incomplete_days

    def _store_facts(
        self, staged: DataFrame, write_facts: Callable[..., None], *, clustered: bool
    ) -> None:
        self.before_step(schemas.FACT_TABLE)
        write_facts(
            resolve_keys(conform(staged), self.star, clustered=clustered),
            clustered=True,
        )
        self.before_step(FINISH)

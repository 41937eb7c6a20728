"""The star schema: five insert-only dimensions around one fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.listings import all_not_null
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.operators.sizes import fits_in_memory
from rooftree.schemas import FACT_TABLE
from rooftree.sources.tables import read_table


@dataclass(frozen=True)
class Dimension:
    name: str
    natural_key: tuple[str, ...]
    # Sort order for assigning surrogate keys to a day's new members.
    key_order: tuple[str, ...]
    # The column that assigns a member to a day.
    day_column: str = "insert_date"
    # Whether a null natural key is stored as a member. Facts never reference that member's surrogate key.
    keeps_null: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"sk_{self.name}"

    def is_complete(self) -> Column:
        """Return true where all natural key columns are non-null."""
        return all_not_null(*self.natural_key)

    def digest(self) -> Column:
        """Return a 64-bit hash of the natural key, or null if any key column is null."""
        return F.when(self.is_complete(), F.xxhash64(*self.natural_key))

    def is_member(self) -> Column:
        return F.lit(True) if self.keeps_null else self.is_complete()


DATE = Dimension("date", ("date",), ("date",), day_column="date", keeps_null=True)
BROKER = Dimension("broker", ("broker",), ("broker",))
TYPE = Dimension("type", ("type",), ("type",))
YEAR_BUILT = Dimension("year_built", ("year_built",), ("year_built",))
LOCATION = Dimension(
    "location",
    ("state", "county", "city", "postal_code"),
    ("city", "state", "county", "postal_code"),
)

DIMENSIONS = (DATE, BROKER, TYPE, YEAR_BUILT, LOCATION)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)


@dataclass(frozen=True)
class Star:
    """Storage-agnostic read access to the six star schema tables."""

    read: Callable[[str], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(partial(read_table, spark, data_dir))

    def members(self, dimension: Dimension) -> DataFrame:
        return self.read(dimension.table)

    def joins_in_place(self, dimensions: Sequence[Dimension] = DIMENSIONS) -> bool:
        """Return whether all `dimensions` are small enough to broadcast, so joining them needs no shuffle."""
        return all(fits_in_memory(self.members(dimension)) for dimension in dimensions)

    def facts(
        self,
        *required: Dimension,
        optional: tuple[Dimension, ...] = (),
        where: Column | None = None,
        reread: Sequence[str] = (),
    ) -> DataFrame:
        """Return the facts matching `where`, a predicate on fact columns, joined to their dimension attributes.

        `required` dimensions are inner-joined and `optional` ones left-joined. Jobs that scan the result repeatedly
        list the columns to select in `reread`; these are materialized if the joins require a shuffle.
        """
        filtered_facts = (
            self.read(FACT_TABLE)
            if where is None
            else self.read(FACT_TABLE).filter(where)
        )
        facts = filtered_facts
        dimensions = (*required, *optional)
        for dimension in dimensions:
            how = "inner" if dimension in required else "left"
            facts = lookup_join(
                facts,
                self.members(dimension).drop("insert_date"),
                [dimension.key],
                how,
                counted_in=filtered_facts,
            )
        if not reread:
            return facts
        facts = facts.select(*reread)
        return (
            facts
            if self.joins_in_place(dimensions)
            else materialize(facts, "joined-facts")
        )

    def all_members(
        self, **column_builders: Callable[[Dimension], Column]
    ) -> DataFrame:
        """Union the five dimensions, selecting `dimension`, `sk` and one column per entry in `column_builders`."""
        dimension_dfs = (
            self.members(dimension).select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.key).alias("sk"),
                *(
                    build_column(dimension).alias(name)
                    for name, build_column in column_builders.items()
                ),
            )
            for dimension in DIMENSIONS
        )
        return reduce(DataFrame.unionByName, dimension_dfs)

    def key_uses(self) -> DataFrame:
        """Unpivot each fact's five foreign keys into rows of `insert_date`, `dimension` and nullable `sk` in one scan."""
        keys = [F.col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS]
        return self.facts().unpivot("insert_date", keys, "dimension", "sk")

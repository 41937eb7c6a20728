"""Deduplicated and denormalized copies of the fact table, partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.lineage import materialize
from rooftree.operators.sizes import is_clustered_by_day
from rooftree.plans.star import BROKER, DATE, LOCATION, TYPE, YEAR_BUILT, Star
from rooftree.schemas import FACT
from rooftree.sources.day_folders import DayPartitions


def write_deduplicated_facts(facts: DataFrame, target: str) -> DataFrame:
    """Write the deduplicated facts to `target` and return them with their occurrence count in `copies`."""
    deduplicated = facts.groupBy(FACT.names).agg(F.count("*").alias("copies"))
    rebalanced = materialize(
        deduplicated.hint("rebalance", "insert_date"), "counted-facts"
    )
    DayPartitions(facts.sparkSession, target, FACT, day_column="insert_date").replace(
        rebalanced, clustered=True
    )
    return rebalanced


def denormalize_listings(star: Star) -> DataFrame:
    """Replace each fact's surrogate keys with dimension attributes. Unmatched keys yield nulls."""
    dimensions = (DATE, LOCATION, TYPE, YEAR_BUILT, BROKER)
    return star.facts(optional=dimensions).drop(
        *(dimension.key for dimension in dimensions)
    )


def write_wide_listings(star: Star, target: str) -> DataFrame:
    """Write the output of `denormalize_listings` to `target` and read it back."""
    listings = denormalize_listings(star)
    table = DayPartitions(
        listings.sparkSession, target, listings.schema, day_column="insert_date"
    )
    table.replace(
        listings,
        clustered=is_clustered_by_day(star.facts(), "insert_date")
        and star.joins_in_place(),
    )
    return table.read()

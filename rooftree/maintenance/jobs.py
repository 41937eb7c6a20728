"""Maintenance jobs that run on a data folder. They write to `target`, by default under the shared checkpoint folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.maintenance.change_feed import changes_between_pages
from rooftree.maintenance.current_listings import CurrentListings
from rooftree.maintenance.fact_copies import (
    write_wide_listings,
    write_deduplicated_facts,
)
from rooftree.maintenance.market_totals import MarketTotals
from rooftree.maintenance.price_history import PriceHistory
from rooftree.operators.calendar import date_bounds
from rooftree.plans.star import Star
from rooftree.sources.scratch import scratch_folder
from rooftree.sources.tables import read_facts, read_responses, read_staged


def remove_repeated_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a copy of the fact table without the duplicates from reruns. Return each row with its occurrence count."""
    return write_deduplicated_facts(
        read_facts(spark, data_dir), target or scratch_folder(spark, "repaired-facts")
    )


def wide_listing_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write denormalized listings for search and reporting: the facts joined to all five dimensions."""
    return write_wide_listings(
        Star.in_folder(spark, data_dir),
        target or scratch_folder(spark, "wide-listings"),
    )


def upsert_current_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the table of latest offers from the facts, then upsert the staged listings."""
    table = CurrentListings(spark, target or scratch_folder(spark, "current-listings"))
    table.merge_facts(read_facts(spark, data_dir))
    table.merge_staged(read_staged(spark, data_dir))
    return table.read()


def listing_price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the versioned price history up to the last week, then merge that week as a weekly run would."""
    facts = read_facts(spark, data_dir)
    _, last_day = date_bounds(facts, "insert_date")
    in_last_week = F.col("insert_date") > F.date_sub(last_day, 7)
    history = PriceHistory(spark, target or scratch_folder(spark, "price-history"))
    history.merge(facts.filter(~in_last_week))
    history.merge(facts.filter(in_last_week))
    return history.read()


def refresh_market_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the monthly market totals from the facts, then merge in the staged listings."""
    totals = MarketTotals(spark, target or scratch_folder(spark, "market-totals"))
    totals.start(Star.in_folder(spark, data_dir))
    totals.merge(read_staged(spark, data_dir))
    return totals.read()


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the daily pages: properties added, removed or repriced in each market."""
    return changes_between_pages(read_responses(spark, data_dir))

"""Detect late-arriving listings and backfill them into their daily partitions without losing existing rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.conversions import parse_date_prefix
from rooftree.functions.json_values import json_number, json_string
from rooftree.functions.listings import LISTING_KEY
from rooftree.operators.calendar import distinct_days, date_filter
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.plans.landing import LISTING_RECORD_SCHEMA, staged_columns
from rooftree.plans.paging import deduplicate_across_sources
from rooftree.plans.responses import explode_listing_records
from rooftree.schemas import STAGED_LISTINGS

LISTING_DAY_KEYS = [*LISTING_KEY, "ds"]


def find_late_listings(responses: DataFrame) -> DataFrame:
    """Return complete listings that daily landing misses because they appear only in later days' responses."""
    return (
        _find_first_late_occurrences(responses)
        .drop("position")
        .withColumn("days_late", F.datediff("seen_ds", "list_day"))
    )


def build_late_staged_rows(responses: DataFrame) -> DataFrame:
    """Build a staged row from each late listing's first occurrence, with `ds` set to its listing date."""
    first_occurrences = materialize(
        _find_first_late_occurrences(responses), "late-sightings"
    )
    late_positions = first_occurrences.select(
        "response_id", "position", F.col("list_day").alias("ds")
    )
    records = explode_listing_records(responses, LISTING_RECORD_SCHEMA)
    rows = records.select("response_id", "position", *staged_columns(F.col("record")))
    return lookup_join(rows, late_positions, ["response_id", "position"]).select(
        STAGED_LISTINGS.names
    )


def merge_late_rows(
    late_rows: DataFrame, existing_dfs: Sequence[DataFrame]
) -> DataFrame:
    """For each day in `late_rows`, return its rows from `existing_dfs` plus the late rows not already present.

    The result can overwrite those partitions idempotently and without data loss.
    """
    late_rows = materialize(late_rows, "late-rows")
    is_affected_day = date_filter("ds", distinct_days(late_rows, "ds"))
    sources = (
        df.filter(is_affected_day).withColumn("source", F.lit(index))
        for index, df in enumerate(existing_dfs)
    )
    existing = materialize(
        deduplicate_across_sources(
            reduce(DataFrame.unionByName, sources), late_rows.columns, "source"
        ),
        "held-rows",
    )
    return existing.unionByName(_exclude_existing(existing, late_rows))


def preserve_late_rows(
    landed: DataFrame, staged: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the newly `landed` rows plus previously `staged` rows that `responses` identify as late arrivals."""
    late_keys = find_late_listings(responses).select(
        *LISTING_KEY, F.col("list_day").alias("ds")
    )
    recovered = lookup_join(
        staged, materialize(late_keys, "late-listings"), LISTING_DAY_KEYS, "semi"
    )
    return landed.unionByName(_exclude_existing(landed, recovered))


def _exclude_existing(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    return candidates.join(
        existing.select(LISTING_DAY_KEYS).distinct().hint("merge"),
        LISTING_DAY_KEYS,
        "anti",
    )


def _find_first_late_occurrences(responses: DataFrame) -> DataFrame:
    record_schema = """struct<property_id: variant, status: variant, list_date: variant, list_price: variant,
                      location: struct<address: struct<line: variant>>>"""
    occurrences = (
        explode_listing_records(responses, record_schema)
        .filter(F.col("record.location.address.line").isNotNull())
        .withColumns({key: json_string(F.col("record")[key]) for key in LISTING_KEY})
        .withColumn("list_price", json_number(F.col("record.list_price")))
        .withColumn("list_day", parse_date_prefix(F.col("list_date")))
        .dropna(subset=LISTING_KEY)
        .filter(F.col("ds") >= F.col("list_day"))
    )
    occurrence = F.struct(
        F.col("ds").alias("seen_ds"), "response_id", "position", "list_price"
    )
    return (
        occurrences.groupBy(*LISTING_KEY, "list_day")
        .agg(F.min(occurrence).alias("first"))
        .select(*LISTING_KEY, "list_day", "first.*")
        .filter(F.col("seen_ds") > F.col("list_day"))
    )

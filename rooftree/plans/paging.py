"""Pagination of a market's daily listings: find the next page to fetch and merge the fetched pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.conversions import parse_date_prefix
from rooftree.operators.calendar import distinct_days
from rooftree.operators.joins import lookup_join
from rooftree.operators.sizes import repartition_if_small
from rooftree.plans.landing import flatten_listings
from rooftree.plans.requests import MARKET_REQUEST_KEYS, PAGE_LIMIT, REQUEST_KEYS
from rooftree.plans.responses import OK, parse_responses
from rooftree.schemas import STAGED_LISTINGS
from rooftree.sources.day_folders import DayPartitions

REQUEST_DAY_KEYS = [*REQUEST_KEYS, "ds"]


def summarize_usable_pages(responses: DataFrame) -> DataFrame:
    """Return usable responses with their record count (`records`), hash (`digest`), listing `days` and `oldest_day`.

    `reaches_back` flags pages with a listing older than the business date. Results are sorted newest first, so
    subsequent pages contain no more listings for that date.
    """
    return (
        parse_responses(responses, "struct<property_id: string, list_date: string>")
        .filter(F.col("outcome") == OK)
        .withColumn(
            "days",
            F.transform(
                "results", lambda record: parse_date_prefix(record["list_date"])
            ),
        )
        .withColumns(
            {"records": F.array_size("results"), "digest": F.xxhash64("results")}
        )
        .withColumn("oldest_day", F.array_min("days"))
        .withColumn(
            "reaches_back", (F.col("oldest_day") < F.col("ds")).eqNullSafe(True)
        )
    )


def find_next_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the `requests` whose day is still incomplete, with the next `page_offset` to fetch.

    `pages` is the output of `summarize_usable_pages`. The next offset is the end of the contiguous range fetched
    from offset 0. A day is complete if a page in that range includes an earlier date, or if the last page is not
    full. An empty retry of a previously full page therefore does not end pagination.
    """

    def advance_state(state: Column, page: Column) -> Column:
        end = page["page_offset"] + page["records"]
        is_full = page["records"] >= PAGE_LIMIT
        has_more = F.when(end > state["reach"], is_full).otherwise(
            state["goes_on"] & (is_full | (end < state["reach"]))
        )
        next_state = _paging_state(
            F.greatest(end, state["reach"]),
            has_more,
            state["past_day"] | page["reaches_back"],
        )
        return F.when(page["page_offset"] <= state["reach"], next_state).otherwise(
            state
        )

    sorted_pages = F.sort_array(
        F.collect_set(F.struct("page_offset", "records", "reaches_back"))
    )
    initial_state = _paging_state(F.lit(0), F.lit(True), F.lit(False))
    request_progress = pages.groupBy(REQUEST_DAY_KEYS).agg(
        F.aggregate(sorted_pages, initial_state, advance_state).alias("progress")
    )
    progress = F.coalesce("progress", initial_state)
    incomplete = requests.join(request_progress, REQUEST_DAY_KEYS, "left").filter(
        progress["goes_on"] & ~progress["past_day"]
    )
    return incomplete.withColumn("page_offset", progress["reach"]).select(
        requests.columns
    )


def stitch_pages(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Flatten pages into staged rows, removing duplicates caused by overlapping or refetched pages.

    Within each market and day, a distinct row is kept as many times as its maximum count in any single response.
    """
    rows = flatten_listings(
        responses,
        strict,
        F.struct(*MARKET_REQUEST_KEYS).alias("request"),
        F.col("response_id"),
    )
    return deduplicate_across_sources(
        rows, [*STAGED_LISTINGS.names, "request"], "response_id"
    ).drop("request")


def land_new_pages(
    pages: DataFrame, archive: DayPartitions, day_files: DayPartitions
) -> None:
    """Append new responses to `archive` and rebuild the affected daily partitions from all archived pages."""
    days = distinct_days(pages, "ds")
    join_keys = ["ds", "response_id"]
    archive.append(
        lookup_join(pages, archive.read(days).select(join_keys), join_keys, "anti")
    )
    day_files.replace(
        stitch_pages(repartition_if_small(archive.read(days), "response_id")), days
    )


def deduplicate_across_sources(
    df: DataFrame, columns: Sequence[str], source_column: str
) -> DataFrame:
    """Return each distinct combination of `columns` as many times as its maximum count in any single source."""
    max_counts = (
        df.groupBy(*columns, source_column)
        .count()
        .groupBy(*columns)
        .agg(F.max("count").alias("count"))
    )
    return max_counts.withColumn(
        "count", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")


def _paging_state(
    next_offset: Column, has_more: Column, reached_earlier_day: Column
) -> Column:
    return F.struct(
        next_offset.alias("reach"),
        has_more.alias("goes_on"),
        reached_earlier_day.alias("past_day"),
    )

"""Fetch each day's raw responses, failing any day for which the service returned no usable response."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.calendar import day_literal, date_bounds, distinct_days
from rooftree.operators.lineage import materialize, materialize_with_count
from rooftree.plans.paging import (
    REQUEST_DAY_KEYS,
    find_next_pages,
    summarize_usable_pages,
)
from rooftree.plans.requests import REQUEST_KEYS, expand_plans
from rooftree.plans.responses import OK, parse_responses
from rooftree.sources.day_folders import DayPartitions
from rooftree.sources.listing_service import ListingService


class UnansweredDayError(ConnectionError):
    """A day has planned requests, but none of them has a usable response."""

    def __init__(self, day: date) -> None:
        super().__init__(
            f"no request of {day} was answered: the listing service is out of reach or refuses them all"
        )


def fetch_missing_pages(
    service: ListingService,
    plans: DataFrame,
    archive: DayPartitions,
    days: Sequence[date],
) -> DataFrame:
    """Fetch and append the planned pages missing from `archive`, paginating until each day is complete.

    The service returns only its newest listings, so responses are not reproducible and are never overwritten: a rerun
    fetches only the missing pages. Pagination stops for a request when a page fails or duplicates an earlier one.
    Returns the previously archived usable responses for `days` plus the new ones. A failing market does not affect the
    others, but a day with no usable response raises `UnansweredDayError` after its responses are archived.
    """

    def summarize_pages(responses: DataFrame) -> DataFrame:
        columns = [
            *REQUEST_DAY_KEYS,
            "page_offset",
            "records",
            "reaches_back",
            "digest",
        ]
        return materialize(summarize_usable_pages(responses).select(columns), "pages")

    stored = archive.read(days).fillna({"page_offset": 0})
    responses, pages = parse_responses(stored).filter(F.col("outcome") == OK).select(
        stored.columns
    ), summarize_pages(stored)
    pending = planned = expand_plans(plans).withColumn(
        "ds", F.explode(F.array(*map(day_literal, days)))
    )
    while True:
        requests, request_count = materialize_with_count(
            find_next_pages(pending, pages), "requests"
        )
        if not request_count:
            break
        fetched = service.fetch(requests)
        archive.append(fetched)
        new_pages = summarize_pages(fetched)
        pending = requests.join(
            new_pages.join(pages, [*REQUEST_DAY_KEYS, "digest"], "anti"),
            REQUEST_DAY_KEYS,
            "semi",
        )
        responses, pages = responses.unionByName(fetched), pages.unionByName(new_pages)

    answered_days = distinct_days(planned.join(pages, REQUEST_DAY_KEYS, "semi"), "ds")
    if (
        unanswered_days := set(days).difference(answered_days)
    ) and not planned.isEmpty():
        raise UnansweredDayError(min(unanswered_days))
    return responses


def compute_day_outcomes(
    plans: DataFrame, responses: DataFrame, day: date | None = None
) -> DataFrame:
    """Count planned `requests`, `answered` requests and `responses`, and derive the `outcome`: failed, partial or ok.

    Returns one row for `day` if given, otherwise one row per day from the earliest to the latest response date.
    """
    planned, request_count = materialize_with_count(
        expand_plans(plans).select(REQUEST_KEYS).distinct(), "planned"
    )
    daily_counts = (
        parse_responses(responses)
        .groupBy(REQUEST_DAY_KEYS)
        .agg(
            F.count("*").alias("responses"),
            F.bool_or(F.col("outcome") == OK).alias("usable"),
        )
        .join(planned.withColumn("planned", F.lit(True)), REQUEST_KEYS, "left")
        .groupBy("ds")
        .agg(
            F.count_if(F.col("usable") & F.col("planned")).alias("answered"),
            F.sum("responses").alias("responses"),
        )
    )
    start, end = [day_literal(day)] * 2 if day else date_bounds(responses, "ds")
    calendar = plans.sparkSession.range(1).select(
        F.explode(F.sequence(start, end)), F.lit(request_count).cast("long")
    )
    answered = F.col("answered")
    outcome = (
        F.when(answered >= request_count, "ok")
        .when(answered > 0, "partial")
        .otherwise("failed")
    )
    return (
        calendar.toDF("ds", "requests")
        .join(daily_counts, "ds", "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )

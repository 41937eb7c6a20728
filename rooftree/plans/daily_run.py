"""The daily run: requests to raw responses, day file, staging table, dimensions, facts and search documents."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame

from rooftree.functions.dates import business_date
from rooftree.operators.calendar import date_filter
from rooftree.plans.fetching import fetch_missing_pages
from rooftree.plans.landing import flatten_listings
from rooftree.plans.late_listings import preserve_late_rows
from rooftree.plans.paging import stitch_pages
from rooftree.plans.site import Site
from rooftree.sources.listing_service import ListingService
from rooftree.sources.search_index import SearchIndex

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RunReport:
    days: list[date]
    listings: int
    new_members: dict[str, int]
    documents: dict[str, int]


def run_with_retry(
    work: Callable[[], Result], delay: timedelta = timedelta(0)
) -> Result:
    """Do the work, and once more after `delay` if it fails."""
    try:
        return work()
    except Exception:
        log.exception(
            "stage %s failed and is tried once more in %s", work.__name__, delay
        )
        time.sleep(delay.total_seconds())
        return work()


def run_daily(
    site: Site,
    source: ListingService | DataFrame,
    *business_dates: date,
    strict: bool = False,
    index: SearchIndex | None = None,
    retry_delay: timedelta = timedelta(0),
) -> RunReport:
    """Take a business date, by default UTC yesterday, all the way to search documents, and on to `index` if given.

    `source` is the service to ask for the site's planned pages, or responses that were fetched already. Several dates
    catch up in one pass, with the result of running them one by one in ascending order. Responses that have a
    `page_offset` may overlap and are stitched. Late listings that were staged for these days stay.

    Each stage reads what the one before it stored, and replaces only these days or appends only what is missing.
    That makes it safe to give a failed stage a second try after `retry_delay`, and to run a whole day again.
    """
    days = sorted(set(business_dates)) or [business_date()]

    def stage(work: Callable[[], Result]) -> Result:
        log.info("%s to %s: %s", days[0], days[-1], work.__name__)
        return run_with_retry(work, retry_delay)

    def fetch() -> DataFrame:
        return fetch_missing_pages(source, site.fetch_plans(), site.responses, days)

    def land() -> int:
        flatten = (
            stitch_pages if "page_offset" in responses.columns else flatten_listings
        )
        landed = flatten(responses.filter(date_filter("ds", days)), strict)
        staged = site.staging.read().filter(date_filter("ds", days))
        if not staged.isEmpty():
            later = site.responses.read(
                {day for day in site.responses.stored_days() if day > days[0]}
            )
            landed = preserve_late_rows(
                landed, staged, responses.unionByName(later, allowMissingColumns=True)
            )
        return site.day_files.replace(landed, days, clustered=len(days) == 1)

    def load_staging() -> None:
        site.staging.replace_days(site.day_files.read(days), days, clustered=True)

    def load_warehouse() -> dict[str, int]:
        return site.warehouse.reload(
            site.staging.read().filter(date_filter("ds", days)), days
        )

    def export() -> dict[str, int]:
        return site.documents.export(site.warehouse.star, days)

    def publish() -> None:
        site.documents.publish(index, days)

    stage(site.create)
    responses = stage(fetch) if isinstance(source, ListingService) else source
    listings = stage(land)
    stage(load_staging)
    members = stage(load_warehouse)
    documents = stage(export)
    if index:
        stage(publish)
    return RunReport(days, listings, members, documents)

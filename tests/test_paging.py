"""Tests for pagination, days with no successful response, late-arriving listings and market registration."""

from datetime import timedelta

import pytest
from rooftree.plans import jobs
from rooftree.plans.daily_run import run_daily
from rooftree.plans.fetching import UnansweredDayError, fetch_missing_pages
from rooftree.plans.requests import create_markets_df
from rooftree.plans.site import Site
from rooftree.quality.responses import build_follow_up_requests
from rooftree.sources.http import HttpResponse
from rooftree.sources.listing_service import ListingService
from tests.comparison import assert_same_rows, get_file_mtimes
from tests.fake_servers import FakeListingService, PagingListingService
from tests.odd_tables import (
    DAY,
    NEXT_DAY,
    create_table_df,
    make_listing,
    make_page_json,
    make_response,
    write_tables,
)

DAY_BEFORE = DAY - timedelta(days=1)
PLAN = {
    "plan_id": 1,
    "endpoints": ["for-sale"],
    "state_codes": ["NO"],
    "cities": ["Ash"],
}


@pytest.fixture
def site(spark):
    site = Site.scratch(spark)
    site.register_markets(["for-sale"], create_markets_df(spark, [("NO", "Ash")]))
    return site


def listings(start, stop, day=DAY):
    return [make_listing(str(property_id), day) for property_id in range(start, stop)]


def test_daily_run_loads_all_450_listings_from_three_pages(site, tmp_path):
    server = PagingListingService(
        tmp_path, listings(0, 450) + listings(450, 900, DAY_BEFORE)
    )
    assert run_daily(site, ListingService(server.client()), DAY).listings == 450
    assert_same_rows(
        site.warehouse.fact_table.read().select("property_id"), zip(range(450))
    )
    fetch_missing_pages(
        ListingService(server.client()), site.fetch_plans(), site.responses, [DAY]
    )
    assert [call["query"]["offset"] for call in server.calls()] == ["0", "200", "400"]


def test_pagination_stops_when_service_ignores_offset(site, tmp_path):
    server = FakeListingService(
        tmp_path, {"Ash": HttpResponse(200, make_page_json(*listings(0, 200)))}
    )
    fetch_missing_pages(
        ListingService(server.client()), site.fetch_plans(), site.responses, [DAY]
    )
    assert [call["query"]["offset"] for call in server.calls()] == ["0", "200"]


def test_next_offset_is_end_of_contiguous_pages(spark):
    full_page = listings(0, 200)
    partial_page = listings(0, 199)
    cross_day_page = [*listings(0, 199), make_listing(day=DAY_BEFORE)]
    cases = {
        "one full": ([(0, full_page)], 200),
        "three full": ([(0, full_page), (200, full_page), (400, full_page)], 600),
        "overlap": ([(0, full_page), (150, full_page)], 350),
        "empty retry": ([(0, full_page), (0, [])], 200),
        "middle missing": ([(0, full_page), (400, partial_page)], 200),
        "first missing": ([(200, partial_page)], 0),
        "never asked": ([], 0),
        "199": ([(0, partial_page)], None),
        "empty": ([(0, [])], None),
        "beyond the end": ([(0, full_page), (200, [])], None),
        "reaches back": ([(0, full_page), (200, cross_day_page)], None),
    }
    plan = {**PLAN, "state_codes": ["NO"] * len(cases), "cities": list(cases)}
    pages = [
        make_response(0, make_page_json(*page), city=city, page_offset=offset)
        for city in cases
        for offset, page in cases[city][0]
    ]
    requests_df = build_follow_up_requests(
        create_table_df(spark, "fetch_plans", [plan]),
        create_table_df(spark, "paged_responses", pages),
    )
    expected = [
        (city, offset) for city, (_, offset) in cases.items() if offset is not None
    ]
    assert_same_rows(requests_df.select("city", "page_offset"), expected)


def test_late_pages_complete_stored_day_without_adding_duplicates(spark, tmp_path):
    duplicate_listing = make_listing("1")
    other_listing = make_listing("2")
    initial_pages = [
        make_response(
            1,
            make_page_json(duplicate_listing, duplicate_listing, other_listing),
            page_offset=0,
        )
    ]
    late_pages = [
        make_response(
            2, make_page_json(duplicate_listing, make_listing("3")), page_offset=2
        ),
        make_response(3, make_page_json(other_listing), city="Elm", page_offset=0),
    ]
    for pages in (initial_pages, late_pages, late_pages):
        result_df = jobs.stitch_paged_listings(
            spark,
            write_tables(tmp_path, {"paged_responses": pages}),
            f"{tmp_path}/days",
        )
    assert_same_rows(result_df.select("property_id"), zip("11223"))


@pytest.mark.parametrize("status", [403, 429, 500])
def test_daily_run_fails_after_retry_on_persistent_http_error(site, tmp_path, status):
    server = FakeListingService(
        tmp_path,
        {"Ash": HttpResponse(status, make_page_json(make_listing(), status=status))},
    )
    with pytest.raises(UnansweredDayError, match=str(DAY)):
        run_daily(site, ListingService(server.client()), DAY)
    assert site.responses.read().count() == 2 and not site.day_files.stored_days()


def test_failed_day_is_reported_or_raises_and_preserves_existing_partition(
    spark, tmp_path, caplog
):
    def land_responses(*responses, day=None):
        data_dir = write_tables(
            tmp_path, {"fetch_plans": [PLAN], "listing_responses": list(responses)}
        )
        return jobs.fail_unanswered_days(spark, data_dir, str(tmp_path / "days"), day)

    assert_same_rows(
        land_responses(make_response(1, make_page_json(make_listing())), day=DAY),
        [(DAY, 1, 1, 1, "ok", 1)],
    )
    mtimes_before = get_file_mtimes(tmp_path / "days" / f"ds={DAY}")
    outage_responses = [
        make_response(2, make_page_json(status=403)),
        make_response(3, make_page_json(make_listing()), city="Elm"),
        make_response(4, make_page_json(), NEXT_DAY),
    ]
    assert_same_rows(
        land_responses(*outage_responses),
        [(DAY, 1, 0, 2, "failed", None), (NEXT_DAY, 1, 1, 1, "ok", 0)],
    )
    with pytest.raises(UnansweredDayError):
        land_responses(*outage_responses, day=DAY)
    assert sum("tried once more" in message for message in caplog.messages) == 1
    assert get_file_mtimes(tmp_path / "days" / f"ds={DAY}") == mtimes_before

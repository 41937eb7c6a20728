"""End-to-end tests for the daily run."""

from dataclasses import replace

import pytest

from rooftree.plans import daily_run
from rooftree.plans.daily_run import run_daily
from rooftree.plans.site import Site
from rooftree.plans.star import BROKER, STAR_TABLES
from rooftree.plans.warehouse import Warehouse
from rooftree.schemas import FACT_TABLE
from rooftree.sources.http import HttpResponse
from rooftree.sources.listing_service import ListingService
from rooftree.sources.search_index import SearchIndex
from tests.comparison import collect_rows
from tests.fake_servers import FakeListingService, FakeSearchServer
from tests.odd_tables import (
    DAY,
    NEXT_DAY,
    create_table_df,
    make_listing,
    make_page_json,
    make_response,
)

PAGE = make_page_json(
    make_listing("1", branding=[{"name": "Oak"}]),
    make_listing("2"),
    make_listing("3", NEXT_DAY),
)
PLAN = {
    "plan_id": 1,
    "endpoints": ["for-sale"],
    "state_codes": ["NO", "NO"],
    "cities": ["Ash", "Birch"],
}


@pytest.fixture
def site(spark):
    return Site.scratch(spark)


@pytest.fixture
def responses(spark):
    return create_table_df(
        spark,
        "listing_responses",
        [make_response(1, PAGE), make_response(2, PAGE, NEXT_DAY)],
    )


def snapshot_site(site):
    stored_dfs = [
        site.day_files.read(),
        site.staging.read(),
        *map(site.warehouse.star.read, STAR_TABLES),
    ]
    return [
        sorted(collect_rows(df), key=repr)
        for df in (*stored_dfs, site.documents.inventory())
    ]


def test_daily_run_loads_from_service_to_index_and_is_idempotent(spark, site, tmp_path):
    create_table_df(spark, "fetch_plans", [PLAN]).write.parquet(
        f"{site.root}/fetch_plans"
    )
    service = FakeListingService(
        tmp_path / "service",
        {"Ash": HttpResponse(200, PAGE), "Birch": HttpResponse(404, "<html>")},
    )
    search_server = FakeSearchServer(tmp_path / "search")

    def run_pipeline(server):
        return run_daily(
            site,
            ListingService(server.client()),
            DAY,
            index=SearchIndex(search_server.client()),
        )

    report = run_pipeline(service)
    assert (
        report.listings,
        report.new_members["broker"],
        report.documents[FACT_TABLE],
    ) == (2, 1, 2)
    first_run_snapshot = snapshot_site(site)

    # The service is down during the second rerun, which must not delete the data already fetched for that day.
    for server in (service, replace(service, replies={})):
        run_pipeline(server)
        assert snapshot_site(site) == first_run_snapshot
        assert sorted(
            document["property_id"] for document in search_server.searchable(FACT_TABLE)
        ) == [1, 2]
    assert sorted(search_server.created()) == sorted(STAR_TABLES)


def test_empty_refetch_deletes_facts_for_that_day_but_keeps_dimension_members(
    spark, site, responses
):
    run_daily(site, responses, DAY, NEXT_DAY)
    report = run_daily(
        site,
        create_table_df(
            spark, "listing_responses", [make_response(3, make_page_json())]
        ),
        DAY,
    )
    assert report.listings == 0 and not any(report.new_members.values())
    for stored_df in (
        site.staging.read(),
        site.warehouse.fact_table.read(),
        site.documents.read(FACT_TABLE),
    ):
        assert stored_df.count() == 1
    assert site.warehouse.star.members(BROKER).collect() == [(1, "Oak", DAY)]


def test_daily_run_defaults_to_yesterday_and_retries_failed_stage(
    site, responses, monkeypatch
):
    original_reload = Warehouse.reload
    failures = [OSError("made-up failure")]

    def reload_then_fail_once(*args):
        result = original_reload(*args)
        if failures:
            raise failures.pop()
        return result

    monkeypatch.setattr(Warehouse, "reload", reload_then_fail_once)
    monkeypatch.setattr(daily_run, "business_date", lambda: DAY)
    report = run_daily(site, responses)
    assert not failures and (report.days, report.documents[FACT_TABLE]) == ([DAY], 2)


def test_stage_failing_twice_blocks_downstream_stages(spark, site, caplog):
    # The second response has a synthetic malformed body.
    responses_df = create_table_df(
        spark, "listing_responses", [make_response(1, PAGE), make_response(2, "<html>")]
    )
    with pytest.raises(Exception, match="malformed"):
        run_daily(site, responses_df, DAY, strict=True)
    assert sum("tried once more" in message for message in caplog.messages) == 1
    assert not any(snapshot_site(site))

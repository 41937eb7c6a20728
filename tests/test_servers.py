"""Tests for the listing service and search server clients, with the network mocked."""

import io
from dataclasses import replace
from urllib.error import HTTPError, URLError

import pytest

from rooftree.plans.documents import DocumentStore
from rooftree.plans.fetching import fetch_missing_pages
from rooftree.plans.site import Site
from rooftree.quality.responses import build_follow_up_requests
from rooftree.schemas import FACT_TABLE
from rooftree.sources import http
from rooftree.sources.http import HttpClient, HttpResponse
from rooftree.sources.listing_service import ListingService
from rooftree.sources.search_index import SearchIndex
from tests.fake_servers import FakeListingService, FakeSearchServer
from tests.odd_tables import (
    DAY,
    NEXT_DAY,
    create_table_df,
    make_listing,
    make_page_json,
    make_response,
    create_star_schema,
)

# Dummy credential used only in tests.
API_KEY = "not-a-real-key"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a store with five identical documents for one day and one document for the next."""
    facts = [{"insert_date": DAY, "name": 'The "Mews" 100%s'}] * 5 + [
        {"insert_date": NEXT_DAY}
    ]
    store = DocumentStore(spark, str(tmp_path_factory.mktemp("documents")))
    store.export(create_star_schema(spark, facts=facts))
    return store


@pytest.mark.parametrize(
    ("statuses", "pauses"),
    [([None, 429, 200], [1, 2]), ([404], []), ([503] * 4, [1, 2, 4])],
)
def test_client_retries_transient_errors_with_exponential_backoff(
    monkeypatch, statuses, pauses
):
    sleep_calls = []
    responses = (HttpResponse(status, "") for status in statuses)
    monkeypatch.setattr(http.time, "sleep", sleep_calls.append)
    response = HttpClient(
        "http://server.invalid", transport=lambda _: next(responses)
    ).call("path", {})
    assert (response.status, sleep_calls) == (statuses[-1], pauses)


def test_client_returns_network_errors_as_responses(monkeypatch):
    errors = [
        URLError("no route"),
        HTTPError("url", 403, "Forbidden", {}, io.BytesIO(b"no key")),
    ]

    def raise_next_error(request, timeout):
        raise errors.pop(0)

    monkeypatch.setattr(http, "urlopen", raise_next_error)
    client = HttpClient("http://server.invalid", {"Key": API_KEY}, attempts=1)
    assert client.call("path", {}).status is None
    assert client.call("path", {}) == (403, "no key")
    assert API_KEY not in repr(client)


def test_fetch_deduplicates_calls_and_returns_one_response_per_request(spark, tmp_path):
    plans = [
        {
            "plan_id": 1,
            "endpoints": ["for-sale"],
            "state_codes": ["NO"] * 3,
            "cities": ["Île & Bay", "Gone", "Far"],
        },
        {
            "plan_id": 2,
            "endpoints": ["for-sale"],
            "state_codes": ["NO"] * 2,
            "cities": ["Île & Bay"] * 2,
        },
    ]
    server = FakeListingService(
        tmp_path,
        {
            "Île & Bay": HttpResponse(200, make_page_json()),
            "Gone": HttpResponse(404, "<html>"),
        },
    )
    service = ListingService(server.client(Key=API_KEY))
    archive = Site.scratch(spark).responses
    responses_df = fetch_missing_pages(
        service, create_table_df(spark, "fetch_plans", plans), archive, [DAY]
    )

    expected = [
        (1, "Far", None),
        (1, "Gone", "<html>"),
        (1, "Île & Bay", make_page_json()),
        *[(2, "Île & Bay", make_page_json())] * 2,
    ]
    assert sorted(responses_df.select("plan_id", "city", "body").collect()) == expected
    assert responses_df.select("response_id").distinct().count() == len(expected)
    (call,) = (call for call in server.calls() if call["query"]["city"] == "Île & Bay")
    assert (call["path"], call["headers"]) == ("/for-sale", [["Key", API_KEY]])
    assert call["query"] == {
        "state_code": "NO",
        "city": "Île & Bay",
        "offset": "0",
        "limit": "200",
        "sort": "newest",
    }


def test_fetch_fails_during_outage_and_reruns_fetch_only_missing_pages(spark, tmp_path):
    plan = {
        "plan_id": 1,
        "endpoints": ["for-sale"],
        "state_codes": ["NO"] * 2,
        "cities": ["Ash", "Birch"],
    }
    plans_df = create_table_df(spark, "fetch_plans", [plan])
    archive = Site.scratch(spark).responses

    def fetch(**responses_by_city):
        service = ListingService(
            FakeListingService(tmp_path, responses_by_city).client()
        )
        return fetch_missing_pages(service, plans_df, archive, [DAY])

    with pytest.raises(ConnectionError, match="out of reach"):
        fetch()
    fetch(
        Ash=HttpResponse(200, make_page_json("first")),
        Birch=HttpResponse(200, make_page_json(status=429)),
    )
    responses_df = fetch(
        Ash=HttpResponse(200, make_page_json("second")),
        Birch=HttpResponse(200, make_page_json("second")),
    )
    assert sorted(responses_df.select("city", "body").collect()) == [
        ("Ash", make_page_json("first")),
        ("Birch", make_page_json("second")),
    ]
    assert sorted(archive.read().groupBy("city").count().collect()) == [
        ("Ash", 2),
        ("Birch", 3),
    ]


def test_follow_up_request_for_full_page_fetches_next_page(spark, tmp_path):
    plan = {
        "plan_id": 1,
        "endpoints": ["for-sale"],
        "state_codes": ["NO"],
        "cities": ["Ash"],
    }
    full_page = make_response(1, make_page_json(*[make_listing()] * 200), page_offset=0)
    requests_df = build_follow_up_requests(
        create_table_df(spark, "fetch_plans", [plan]),
        create_table_df(spark, "paged_responses", [full_page]),
    )
    server = FakeListingService(tmp_path, {"Ash": HttpResponse(200, make_page_json())})
    assert ListingService(server.client()).fetch(requests_df).select(
        "ds", "body"
    ).collect() == [(DAY, make_page_json())]
    assert [call["query"]["offset"] for call in server.calls()] == ["200"]


def test_publish_preserves_identical_documents_and_is_idempotent_on_task_retry(
    store, tmp_path
):
    server = FakeSearchServer(tmp_path, failing_attempts=1)
    index = SearchIndex(server.client(), connections=1, documents_per_request=2)
    assert store.publish(index)[FACT_TABLE] == 6
    assert store.publish(index, [NEXT_DAY])[FACT_TABLE] == 1
    expected = [{"insert_date": str(DAY), "name": 'The "Mews" 100%s'}] * 5 + [
        {"insert_date": str(NEXT_DAY)}
    ]
    assert sorted(server.searchable(FACT_TABLE), key=str) == expected
    assert max(len(call["body"] or ()) for call in server.calls()) == 2


def test_nothing_is_committed_when_documents_are_rejected(store, tmp_path):
    server = FakeSearchServer(tmp_path, failing_attempts=99)
    with pytest.raises(Exception, match="HTTP status 400"):
        SearchIndex(server.client()).replace_days(
            FACT_TABLE, store.read(FACT_TABLE), [DAY, NEXT_DAY]
        )
    assert server.searchable(FACT_TABLE) == []


def test_failed_republish_preserves_existing_documents_after_another_day_commits(
    store, tmp_path
):
    server = FakeSearchServer(tmp_path)
    store.publish(SearchIndex(server.client()))
    documents_before = sorted(server.searchable(FACT_TABLE), key=str)
    with pytest.raises(Exception, match="HTTP status 400"):
        store.publish(
            SearchIndex(
                replace(server, failing_attempts=99).client(), documents_per_request=2
            ),
            [DAY],
        )
    store.publish(SearchIndex(server.client()), [NEXT_DAY])
    assert sorted(server.searchable(FACT_TABLE), key=str) == documents_before

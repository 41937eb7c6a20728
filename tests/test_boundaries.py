"""Boundary tests with rows on both sides of each job threshold and hand-computed expected results."""

from datetime import timedelta

import pytest

from rooftree.maintenance import jobs as maintenance
from rooftree.quality import jobs as quality
from rooftree.reports import jobs as reports
from rooftree.schemas import FACT_TABLE
from tests.comparison import assert_same_rows
from tests.odd_tables import (
    DAY,
    NEXT_DAY,
    LOCATIONS,
    make_listing,
    make_page_json,
    make_location,
    make_response,
    make_staged_row,
    write_tables,
)

LOCATION = make_location(LOCATIONS[0])


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, facts=(), **tables):
        locations = [{"sk_location": 1, "insert_date": DAY, **LOCATION}]
        return job(
            spark,
            write_tables(
                tmp_path, {FACT_TABLE: list(facts), "dim_location": locations, **tables}
            ),
        )

    return run_job


def day(offset):
    return DAY + timedelta(days=offset)


def fact(offset=0, price=100.0, **more):
    defaults = {
        "property_id": 1,
        "status": "for_sale",
        "sk_location": 1,
        "building_sqft": 10.0,
    }
    return {"insert_date": day(offset), "list_price": price, **defaults, **more}


def test_new_episode_starts_only_after_gap_over_30_days(run):
    episodes_df = run(reports.listing_episodes, [fact(0), fact(30), fact(30), fact(61)])
    actual_df = episodes_df.select(
        "episode", "first_day", "last_day", "days_on_market", "listings"
    )
    assert_same_rows(
        actual_df, [(1, day(0), day(30), 31, 3), (2, day(61), day(61), 1, 1)]
    )


def test_sale_matches_rent_up_to_90_days_earlier(run):
    sales_df = run(
        reports.last_rent_before_sale,
        [fact(0, 1.0, status="for_rent"), *map(fact, (-1, 0, 90, 91))],
    )
    expected = [
        (day(-1), None, None),
        (day(0), DAY, 0.12),
        (day(90), DAY, 0.12),
        (day(91), None, None),
    ]
    assert_same_rows(sales_df.select("sale_day", "rent_day", "gross_yield"), expected)


def test_recent_market_window_covers_previous_90_days_excluding_current_day(run):
    facts = [fact(-91, 9e6), fact(-90, 100.0), fact(-1, 300.0), fact(0, 9e6)]
    staged_rows = [make_staged_row(list_price=400.0, building_sqft=10.0, **LOCATION)]
    scores_df = run(
        reports.price_against_recent_market, facts, staged_listings=staged_rows
    )
    assert_same_rows(scores_df, [(DAY, "1", "for_sale", 40.0, 2, 20.0, 2.0)])


def test_outlier_requires_over_5x_deviation_from_median_and_at_least_10_peers(run):
    boundary_prices = [500.0, 500.5, 20.0, 19.5]
    facts = [
        fact(0, price, sk_type=peer_count)
        for peer_count in (9, 10)
        for price in [*boundary_prices, *[100.0] * (peer_count - 4)]
    ]
    actual_df = run(reports.price_outliers, facts).select(
        "list_price", "peers", "median_price", "side"
    )
    assert_same_rows(actual_df, [(500.5, 10, 100.0, "high"), (19.5, 10, 100.0, "low")])


def test_page_is_full_at_200_records_and_complete_if_it_includes_previous_day(run):
    pages = [
        [make_listing()] * 199,
        [make_listing()] * 200,
        [*[make_listing()] * 199, make_listing(day=day(-1))],
    ]
    actual_df = run(
        quality.truncated_pages,
        listing_responses=[
            make_response(n, make_page_json(*records))
            for n, records in enumerate(pages)
        ],
    )
    assert_same_rows(
        actual_df.select("response_id", "day_records", "may_miss"),
        [(1, 200, True), (2, 199, False)],
    )


@pytest.mark.parametrize(
    ("baskets", "rare_sets"), [(100, [["lift"], ["lift", "pool"]]), (101, [])]
)
def test_itemset_is_frequent_at_exactly_two_percent_support_among_tagged_listings(
    run, baskets, rare_sets
):
    tag_lists = (
        [["pool", "lift", "lift"]] * 2 + [["pool"]] * (baskets - 2) + [None, [], [None]]
    )
    actual_df = run(
        reports.frequent_feature_sets, [fact(feature=tags) for tags in tag_lists]
    ).drop("set_size")
    assert_same_rows(
        actual_df,
        [(["pool"], baskets, 1.0), *((itemset, 2, 0.02) for itemset in rare_sets)],
    )


def test_market_summary_counts_all_listings_but_aggregates_only_valid_prices(run):
    facts = [
        fact(0, price)
        for price in (100.0, 200.0, 300.0, 1_000.0, 0.0, float("nan"), None)
    ]
    actual_df = run(reports.market_price_summary, facts).drop(
        "state", "city", "type", "status"
    )
    assert_same_rows(actual_df, [(7, 1, 400.0, 250.0, 25.0)])


def test_page_changes_detects_added_removed_and_repriced_properties(run):
    before = make_page_json(
        *(make_listing(property_id, list_price=1) for property_id in "abc")
    )
    after = make_page_json(
        make_listing("b", list_price=1),
        make_listing("c", list_price=2),
        make_listing("d", list_price=1),
    )
    changes_df = run(
        maintenance.page_changes,
        listing_responses=[make_response(1, before), make_response(2, after, NEXT_DAY)],
    )
    assert_same_rows(
        changes_df.select("property_id", "change"),
        [("a", "removed"), ("c", "repriced"), ("d", "added")],
    )


def test_daily_volume_is_anomalous_only_outside_50_to_150_percent_of_baseline(run):
    volumes = [10, 10, 10, 10, 5, 4, 15, 16, 0, 10]
    actual_df = run(
        quality.daily_volume_anomalies,
        [fact(n) for n, count in enumerate(volumes) for _ in range(count)],
    )
    expected = [
        (day(5), 4, 10.0, "low"),
        (day(7), 16, 10.0, "high"),
        (day(8), 0, 10.0, "missing"),
    ]
    assert_same_rows(actual_df.filter("verdict != 'normal'"), expected)


def test_rolling_supply_windows_span_7_and_28_days_including_current_day(run):
    rows = (
        run(reports.rolling_market_supply, [fact(0), fact(0), fact(29, property_id=2)])
        .orderBy("ds")
        .collect()
    )
    assert [row.listings_7d for row in rows] == [2] * 7 + [0] * 22 + [1]
    assert [row.properties_28d for row in rows] == [1] * 28 + [0, 1]


def test_month_ratio_compares_only_with_previous_calendar_month(run):
    prices = {1: 100.0, 2: 150.0, 4: 300.0}
    months = [
        {"sk_date": month, "month": DAY.replace(month=month, day=1)} for month in prices
    ]
    actual_df = run(
        reports.monthly_price_trend,
        [fact(0, prices[key], sk_date=key) for key in prices],
        dim_date=months,
    )
    assert_same_rows(
        actual_df.select("month_ratio", "start_ratio"),
        [(None, 1.0), (1.5, 1.5), (None, 3.0)],
    )


def test_null_decade_is_grouped_separately_from_grand_total(run):
    years = [
        {"sk_year_built": year, "year_built": year, "insert_date": DAY}
        for year in (1950, 1959, 1960)
    ]
    facts = [
        fact(0, price, sk_year_built=key)
        for key, price in [(1950, 1.0), (1959, 2.0), (1960, 4.0), (None, 9.0)]
    ]
    actual_df = run(
        reports.price_by_type_and_decade, facts, dim_year_built=years
    ).filter("all_types")
    expected = [
        (False, 1950, 1.5),
        (False, 1960, 4.0),
        (False, None, 9.0),
        (True, None, 3.0),
    ]
    assert_same_rows(
        actual_df.select("all_decades", "decade", "median_price"), expected
    )


def test_feature_premium_baseline_includes_untagged_listings(run):
    facts = [
        fact(0, 100.0),
        fact(0, 200.0, feature=["lift", None]),
        fact(0, 600.0, feature=["lift", "pool", "pool"]),
    ]
    expected = [("for_sale", "lift", 2, 2.0), ("for_sale", "pool", 1, 3.0)]
    assert_same_rows(run(reports.feature_price_premium, facts), expected)


def test_price_cut_rates_use_only_latest_price_per_day(run):
    facts = [
        fact(0, 100.0),
        fact(1, 10.0),
        fact(1, 80.0, list_time="00:00:00"),
        fact(2, 80.0),
        fact(3, 90.0),
    ]
    actual_df = run(reports.price_cut_rates, facts).select(
        "relistings", "cuts", "raises", "mean_cut_ratio"
    )
    assert_same_rows(actual_df, [(3, 1, 1, 0.8)])


def test_loss_report_counts_nulled_and_truncated_values_separately(run):
    staged_rows = [
        make_staged_row(beds=beds)
        for beds in (2.0, 2.5, 2147483647.5, 2147483648.0, float("nan"), None)
    ]
    actual_df = run(quality.conform_loss_report, staged_listings=staged_rows).filter(
        "column_name = 'beds'"
    )
    assert_same_rows(actual_df, [(DAY, "beds", 5, 2, 2)])


def test_integrity_audit_counts_matched_orphaned_null_key_and_early_arriving_facts(run):
    facts = [fact(0), fact(-1), fact(sk_location=2), fact(sk_location=None)]
    actual_df = run(quality.audit_warehouse_integrity, facts).filter(
        "dimension = 'location'"
    )
    assert_same_rows(actual_df, [("location", 1, 0, 1, 1, 2, 1)])

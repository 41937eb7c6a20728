"""Test the approximate reports against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from rooftree.reports.duckdb_sql import DOMINANT_BROKERS
from rooftree.reports.jobs import (
    approx_distinct_properties,
    approx_dominant_brokers,
    approx_price_quantiles,
)
from rooftree.reports.sketches import QUANTILES
from rooftree.schemas import FACT_TABLE
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.odd_tables import make_staged_row, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, odd):
    """Write the edge-case tables plus one synthetic city too large for any sketch to represent exactly."""
    rng = random.Random(5)
    facts = [
        {
            "insert_date": date(2024, rng.randint(1, 3), 9),
            "sk_location": 4,
            "property_id": rng.randrange(40_000),
        }
        for _ in range(60_000)
    ]
    staged_rows = [
        make_staged_row(
            state="South",
            city="Ash",
            list_price=rng.expovariate(1),
            broker=f"{rng.paretovariate(0.3):.0f}",
        )
        for _ in range(60_000)
    ]
    tables = {
        **odd,
        FACT_TABLE: odd[FACT_TABLE] + facts,
        "staged_listings": odd["staged_listings"] + staged_rows,
    }
    return write_tables(tmp_path_factory.mktemp("large-city"), tables)


def test_distinct_properties_are_estimated_within_five_percent(spark, data_dir):
    exact_result = connect_duckdb(data_dir).execute("""
        SELECT state, city, date_trunc('month', f.insert_date)::DATE AS month, count(*), count(DISTINCT property_id)
        FROM fact_property_listing f JOIN dim_location USING (sk_location) WHERE property_id IS NOT NULL
        GROUP BY state, city, ROLLUP (month)""")
    expected_counts = {row[:3]: row[3:] for row in exact_result.fetchall()}
    for row in approx_distinct_properties(spark, data_dir).collect():
        listing_count, property_count = expected_counts.pop(row[:3])
        assert (row.listings, row.properties) == (
            listing_count,
            pytest.approx(property_count, rel=0.05, abs=2),
        )
    assert not expected_counts


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    exact_result = connect_duckdb(data_dir).execute(
        """
        SELECT state, city, status, list(list_price ORDER BY list_price) FROM staged_listings
        WHERE state || city || status IS NOT NULL AND isfinite(list_price) AND list_price > 0 GROUP BY ALL"""
    )
    prices_by_group = {row[:3]: row[3] for row in exact_result.fetchall()}
    for row in approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_group.pop(row[:3])
        assert row.listings == len(prices) and row.p10 <= row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            first_rank = bisect_left(prices, row[name]) + 1
            last_rank = bisect_right(prices, row[name])
            lower_bound = math.floor((quantile - 0.01) * len(prices))
            upper_bound = math.ceil((quantile + 0.01) * len(prices))
            assert max(first_rank, lower_bound) <= min(last_rank, upper_bound)
    assert not prices_by_group


def test_all_dominant_brokers_are_found_in_long_tailed_data(spark, data_dir):
    assert_matches_sql(
        approx_dominant_brokers(spark, data_dir), DOMINANT_BROKERS, data_dir
    )

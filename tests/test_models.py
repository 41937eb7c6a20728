"""Model tests: accuracy on holdout days and valid predictions for edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.models import jobs
from rooftree.models.forecast import backtest_forecast, forecast_totals
from rooftree.models.list_price import PriceModel
from rooftree.models.property_type import TypeModel
from rooftree.plans.conform import conform
from rooftree.plans.star import Star
from rooftree.schemas import FACT_TABLE
from rooftree.sources.tables import read_staged
from tests.comparison import assert_same_rows, connect_duckdb
from tests.odd_tables import (
    FACT_DAYS,
    PROPERTY_TYPES,
    create_table_df,
    make_staged_row,
    create_star_schema,
)

PRICED_SALES_SQL = """
    fact_property_listing f JOIN dim_location USING (sk_location)
    WHERE status = 'for_sale' AND isfinite(list_price) AND list_price > 0"""


def query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_price_model_outperforms_city_median_baseline(spark, medium_dir):
    medians = query(
        medium_dir,
        f"SELECT state, city, median(list_price) FROM {PRICED_SALES_SQL} GROUP BY CUBE (1, 2)",
    )
    city_medians = {row[:2]: row[2] for row in medians}
    rows = [
        row
        for row in jobs.predict_list_price(spark, medium_dir).collect()
        if 0 < (row.list_price or 0) < math.inf
    ]
    model_error = median(abs(row.predicted_price / row.list_price - 1) for row in rows)
    baseline_error = median(
        abs(
            city_medians.get((row.state, row.city), city_medians[None, None])
            / row.list_price
            - 1
        )
        for row in rows
    )
    assert model_error <= 0.75 * baseline_error


def test_price_model_scores_every_row_without_target_or_id_leakage(spark, odd_dir):
    model = PriceModel.fit(Star.in_folder(spark, odd_dir))
    listings_df = conform(read_staged(spark, odd_dir))
    masked_df = listings_df.withColumns(
        {"list_price": F.lit(1.0), "property_id": F.lit(1), "tax_id": F.lit("")}
    )
    prices = model.predict(listings_df).select("predicted_price").collect()
    assert len(prices) == listings_df.count() and all(
        0 < price < math.inf for (price,) in prices
    )
    assert_same_rows(model.predict(masked_df).select("predicted_price"), prices)


def test_type_model_outperforms_majority_class_baseline(spark, medium_dir):
    ((majority_class,),) = query(
        medium_dir,
        "SELECT mode(type) FROM fact_property_listing JOIN dim_type USING (sk_type)",
    )
    rows = jobs.predict_property_type(spark, medium_dir).dropna(subset="type").collect()
    assert (
        mean(row.type == row.predicted_type for row in rows)
        >= mean(row.type == majority_class for row in rows) + 0.2
    )


def test_type_model_predicts_known_class_for_every_row_without_target_leakage(
    spark, odd_dir
):
    model = TypeModel.fit(Star.in_folder(spark, odd_dir))
    staged_df = read_staged(spark, odd_dir)
    predictions_df = model.predict(staged_df)
    assert_same_rows(
        predictions_df.drop("predicted_type"),
        staged_df.select("ds", "property_id", "type"),
    )
    assert {row.predicted_type for row in predictions_df.collect()} <= set(
        PROPERTY_TYPES
    )
    assert_same_rows(
        model.predict(staged_df.withColumn("type", F.lit("land"))).drop("type"),
        predictions_df.drop("type"),
    )


def test_type_model_predicts_rarest_class_and_falls_back_for_unseen_size(spark):
    def make_size_features(key):
        return {
            "building_sqft": 2.0 ** (key % 15 + 1),
            "total_sqft": 2.0 ** (key // 15 + 1),
        }

    facts = [
        {"sk_type": key, **make_size_features(key)}
        for key in [0, *range(150), *range(149)]
    ]
    model = TypeModel.fit(
        create_star_schema(
            spark,
            facts=facts,
            dim_type=[{"sk_type": n, "type": str(n)} for n in range(150)],
        )
    )
    staged_rows = [
        *(
            make_staged_row(type=str(key), **make_size_features(key))
            for key in range(150)
        ),
        make_staged_row(type="0", **make_size_features(900)),
    ]
    predictions_df = model.predict(
        create_table_df(spark, "staged_listings", staged_rows)
    )
    assert_same_rows(
        predictions_df.select("type", "predicted_type"),
        [(row["type"],) * 2 for row in staged_rows],
    )


def test_price_model_fits_land_and_luxury_and_is_robust_to_placeholder_prices(spark):
    prices = {"house": 300_000.0, "land": 3_000.0, "estate": 30_000_000.0}
    sales = (
        [(0, 300_000.0)] * 300
        + [(1, 3_000.0), (2, 30_000_000.0)] * 40
        + [(0, 1.0)] * 10
    )
    facts = [
        dict(insert_date=FACT_DAYS[0], status="for_sale", sk_type=key, list_price=price)
        for key, price in sales
    ]
    star = create_star_schema(
        spark,
        facts=facts,
        dim_type=[
            {"sk_type": key, "type": property_type}
            for key, property_type in enumerate(prices)
        ],
    )
    staged_df = create_table_df(
        spark,
        "staged_listings",
        [make_staged_row(FACT_DAYS[0], type=property_type) for property_type in prices],
    )
    predictions_df = PriceModel.fit(star).predict(conform(staged_df))
    assert dict(
        predictions_df.select("type", "predicted_price").collect()
    ) == pytest.approx(prices, rel=0.1)


def test_segmentation_converges_to_compact_clusters(spark, medium_dir):
    areas = jobs.segment_postal_areas(spark, medium_dir).collect()
    features = np.array(
        [
            (math.log(area.median_price), math.log(area.median_sqft), area.median_year)
            for area in areas
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([area.segment for area in areas])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_segmented_areas_have_exact_medians(spark, odd_dir):
    expected_sql = """
        SELECT sk_location, count(*), median(list_price), median(building_sqft), median(year_built)
        FROM fact_property_listing JOIN dim_year_built USING (sk_year_built)
        WHERE status = 'for_sale' AND sk_location IS NOT NULL AND isfinite(list_price + building_sqft)
          AND list_price > 0 AND building_sqft > 0
        GROUP BY ALL HAVING count(*) >= 3"""
    assert_same_rows(
        jobs.segment_postal_areas(spark, odd_dir).drop("segment"),
        query(odd_dir, expected_sql),
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    rows = jobs.forecast_market_listings(spark, medium_dir).collect()
    listings_sql = "SELECT state, city, f.insert_date FROM fact_property_listing f JOIN dim_location USING (sk_location)"
    counts = Counter(query(medium_dir, listings_sql))
    forecast_start = min(row.ds for row in rows)
    cities = {(state, city) for state, city, day in counts if day < forecast_start}
    assert len({row[:3] for row in rows}) == len(rows) == 14 * len(cities)
    assert all(row.listings == counts[row[:3]] and row.forecast >= 0 for row in rows)

    def predict_seasonal_naive(row):
        return counts[
            row.state,
            row.city,
            forecast_start + timedelta(days=(row.ds - forecast_start).days % 7 - 7),
        ]

    model_error = sum(abs(row.forecast - row.listings) for row in rows)
    assert model_error <= 0.95 * sum(
        abs(predict_seasonal_naive(row) - row.listings) for row in rows
    )


def test_forecast_has_no_leakage_from_holdout_period(spark, odd):
    def run_backtest(facts):
        return backtest_forecast(
            create_star_schema(spark, facts=facts, dim_location=odd["dim_location"])
        ).drop("listings")

    steady_facts = [
        {"insert_date": FACT_DAYS[-1] - timedelta(days=days_ago), "sk_location": 1}
        for days_ago in range(60)
    ] * 9
    spike_facts = [
        {"insert_date": FACT_DAYS[-1] - timedelta(days=13), "sk_location": 4}
    ] * 500
    baseline_rows = run_backtest(odd[FACT_TABLE] + steady_facts).collect()
    assert any(row.forecast for row in baseline_rows)
    assert_same_rows(
        run_backtest(odd[FACT_TABLE] + steady_facts + spike_facts), baseline_rows
    )


def test_forecast_totals_follow_seasonality_and_trend_despite_missing_and_doubled_days():
    true_totals = [100 + 2 * day + 50 * (day % 7 == 4) for day in range(56)]
    observed = [
        {20: 0, 33: 2 * total}.get(day, total)
        for day, total in enumerate(true_totals[:42])
    ]
    assert forecast_totals(observed, 14) == true_totals[42:]


def test_seasonality_uses_older_weeks_when_recent_weeks_are_inconsistent():
    recent_totals = [
        total for level in (10, 90, 10, 90, 90, 10) for total in (level, *[50] * 6)
    ]
    low_forecast, high_forecast = (
        forecast_totals([level, *[50] * 6] * 20 + recent_totals, 1)
        for level in (10, 90)
    )
    assert (low_forecast, high_forecast) == ([10], [90])


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_price_index_matches_least_squares_on_individual_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    monthly_prices_sql = f"""
        SELECT state, property_id, date_trunc('month', f.insert_date)::DATE, median(list_price)
        FROM {PRICED_SALES_SQL} AND property_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    pairs_by_state = defaultdict(list)
    for earlier, later in pairwise(query(data_dir, monthly_prices_sql)):
        if earlier[:2] == later[:2] and 0.5 <= later[3] / earlier[3] <= 2:
            pairs_by_state[later[0]].append(
                (earlier[2], later[2], math.log(later[3] / earlier[3]))
            )
    expected = [
        (state, *index_row)
        for state in pairs_by_state
        for index_row in fit_price_index(pairs_by_state[state])
    ]
    assert expected
    assert_same_rows(jobs.repeat_listing_price_index(spark, data_dir), expected)


def fit_price_index(pairs):
    edges = {pair[:2] for pair in pairs}
    connected_months = {min(edges)[0]}
    for _ in edges:
        connected_months |= {
            month for edge in edges if connected_months & set(edge) for month in edge
        }
    months = sorted(connected_months)
    design_matrix = [
        [(month == later) - (month == earlier) for month in months[1:]]
        for earlier, later, _ in pairs
    ]
    log_levels = [
        0,
        *np.linalg.lstsq(design_matrix, [log_ratio for *_, log_ratio in pairs])[0],
    ]
    pair_counts = Counter(month for pair in pairs for month in pair[:2])
    return [
        (month, 100 * math.exp(log_level), pair_counts[month])
        for month, log_level in zip(months, log_levels)
    ]

"""Forecast daily listing counts per city.

A single city's counts are too sparse to estimate weekly seasonality or trend, so the forecast is top-down. The total
is forecast first, using medians for robustness to missed or duplicate loads, then allocated by recent city share.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import CITY_KEY
from rooftree.operators.calendar import date_bounds
from rooftree.operators.lineage import materialize
from rooftree.plans.star import LOCATION, Star

DAYS_PER_WEEK = 7

# Half-life of the exponential decay weights used to estimate the seasonality and trend of the total.
TOTAL_HALF_LIFE_DAYS = 21

# Half-life of the exponential decay weights used to estimate each city's share of listings.
HALF_LIFE_DAYS = 28


def backtest_forecast(star: Star, horizon: int = 14) -> DataFrame:
    """Hold out the warehouse's last `horizon` days and return each city's forecast and actual counts for them."""
    location_counts = (
        star.facts().groupBy("sk_location", F.col("insert_date").alias("ds")).count()
    )
    daily_counts = (
        location_counts.join(star.members(LOCATION), "sk_location")
        .groupBy(*CITY_KEY, "ds")
        .agg(F.sum("count").alias("count"))
    )
    daily_counts = materialize(daily_counts, "city-days")
    _, last_day = date_bounds(daily_counts, "ds")
    cutoff = F.date_sub(last_day, horizon)
    history = daily_counts.withColumn("age", F.datediff(cutoff, "ds")).filter(
        F.col("age") >= 0
    )

    counts_by_age = dict(history.groupBy("age").sum("count").collect())
    totals = [
        counts_by_age.get(age, 0)
        for age in range(max(counts_by_age, default=-1), -1, -1)
    ]
    total_weight = sum(
        count * 0.5 ** (age / HALF_LIFE_DAYS) for age, count in counts_by_age.items()
    )
    city_weight = F.sum(F.col("count") * 0.5 ** (F.col("age") / HALF_LIFE_DAYS))
    forecasts = (
        history.groupBy(CITY_KEY)
        .agg(
            F.zeroifnull(F.try_divide(city_weight, F.lit(total_weight))).alias("share")
        )
        .select(
            *CITY_KEY,
            "share",
            F.posexplode(F.lit(forecast_totals(totals, horizon))).alias("step", "total")
        )
        .withColumn("ds", F.date_add(cutoff, F.col("step") + 1))
    )
    # Approximate the Poisson median, which gives a lower absolute error than the mean.
    poisson_median = F.floor(F.col("share") * F.col("total") + 1 / 3).cast("double")
    return forecasts.join(daily_counts, [*CITY_KEY, "ds"], "left").select(
        *CITY_KEY,
        "ds",
        F.zeroifnull("count").alias("listings"),
        poisson_median.alias("forecast")
    )


def forecast_totals(totals: Sequence[int], horizon: int) -> list[float]:
    """Forecast the next `horizon` daily totals as the median of the same weekday, adjusted by the median trend.

    Both medians use the full history, weighted by recency.
    """
    counts = np.array(totals, float)
    days = np.arange(len(totals))
    weights = 0.5 ** (days[::-1] / TOTAL_HALF_LIFE_DAYS)
    lags = range(2 * DAYS_PER_WEEK, len(counts), DAYS_PER_WEEK)
    slopes = np.concatenate(
        [[], *((counts[lag:] - counts[:-lag]) / lag for lag in lags)]
    )
    slope = _weighted_median(
        slopes,
        np.concatenate(
            [[], *(np.sqrt(weights[lag:] * weights[:-lag]) for lag in lags)]
        ),
    )

    def forecast_day(day: int) -> float:
        past_days = (
            days[day % DAYS_PER_WEEK :: DAYS_PER_WEEK]
            if day % DAYS_PER_WEEK < len(days)
            else days
        )
        return max(
            0.0,
            _weighted_median(
                counts[past_days] + slope * (day - past_days), weights[past_days]
            ),
        )

    return [forecast_day(len(days) + step) for step in range(horizon)]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return (
        float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
        if len(values)
        else 0.0
    )

"""Build the daily requests to the listing service."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import CITY_KEY, is_sale_or_rent
from rooftree.operators.top_rows import top_rows
from rooftree.plans.conform import with_date_and_time

ENDPOINTS = ("for-sale", "for-rent")

# Each request starts with the first page: the market's 200 newest listings.
PAGE_OFFSET = 0
PAGE_LIMIT = 200
SORT_ORDER = "newest"

# Join keys that match a response to its request.
MARKET_KEYS = ["state_code", "city"]
MARKET_REQUEST_KEYS = ["endpoint", *MARKET_KEYS]
REQUEST_KEYS = ["plan_id", *MARKET_REQUEST_KEYS]


def expand_plans(plans: DataFrame) -> DataFrame:
    """Expand each plan into one request per endpoint and market, pairing state codes and cities by position."""
    markets = plans.select(
        "plan_id",
        "endpoints",
        F.posexplode(F.arrays_zip("state_codes", "cities")).alias(
            "market_position", "market"
        ),
    )
    requests = markets.select(
        "*", F.posexplode("endpoints").alias("endpoint_position", "endpoint")
    ).select(
        "plan_id",
        "endpoint_position",
        "market_position",
        "endpoint",
        F.col("market.state_codes").alias("state_code"),
        F.col("market.cities").alias("city"),
        F.lit(PAGE_OFFSET).alias("page_offset"),
        F.lit(PAGE_LIMIT).alias("page_limit"),
        F.lit(SORT_ORDER).alias("sort_order"),
    )
    return requests.dropna(subset=["endpoint", "state_code", "city"])


def create_markets_df(
    spark: SparkSession, markets: Sequence[Sequence[str]]
) -> DataFrame:
    """Create a DataFrame from (state code, city) pairs."""
    pairs = spark.range(1).select(
        F.explode(F.from_json(F.lit(json.dumps(markets)), "array<array<string>>"))
    )
    return pairs.select(
        *(F.col("col")[index].alias(name) for index, name in enumerate(MARKET_KEYS))
    )


def build_missing_plans(
    plans: DataFrame, endpoints: Collection[str], markets: DataFrame
) -> DataFrame:
    """Build new plans for the combinations of `endpoints` and `markets` that `plans` does not cover.

    Markets missing the same endpoints share a plan, so there is at most one new plan per subset of endpoints.
    """
    endpoint_column = F.explode(F.lit(sorted(endpoints)).cast("array<string>")).alias(
        "endpoint"
    )
    planned = expand_plans(plans).select(MARKET_REQUEST_KEYS).distinct()
    missing = (
        markets.select(endpoint_column, *MARKET_KEYS)
        .dropna()
        .distinct()
        .join(planned.hint("merge"), MARKET_REQUEST_KEYS, "anti")
    )
    by_market = missing.groupBy(MARKET_KEYS).agg(
        F.sort_array(F.collect_list("endpoint")).alias("endpoints")
    )
    by_endpoints = by_market.groupBy("endpoints").agg(
        F.sort_array(F.collect_list(F.struct(*MARKET_KEYS))).alias("markets")
    )
    max_plan_id = F.lit(plans.agg(F.max("plan_id")).first()[0] or 0).cast("long")
    plan_id = max_plan_id + F.row_number().over(
        Window.orderBy(F.array_join("endpoints", ","), "endpoints")
    )
    return by_endpoints.select(
        plan_id, "endpoints", "markets.state_code", "markets.city"
    ).toDF(*plans.columns)


def get_newest_listings(staged: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Return the newest `limit` staged listings per market and status, mirroring a request's first page."""
    partition_keys = ["status", *CITY_KEY]
    listings = staged.filter(is_sale_or_rent()).dropna(subset=CITY_KEY)
    dated_listings = with_date_and_time(listings).select(
        *partition_keys, "property_id", "date", "list_time", "list_price"
    )
    newest_first = [
        F.desc_nulls_last("date"),
        F.desc_nulls_last("list_time"),
        F.asc_nulls_last("property_id"),
        F.asc_nulls_last("list_price"),
    ]
    newest_listings = top_rows(dated_listings, partition_keys, newest_first, limit)
    return newest_listings.select(
        *partition_keys, "position", "property_id", "date", "list_time", "list_price"
    )

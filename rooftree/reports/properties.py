"""Reports on each property's listing history.

Listings are always aggregated to one row per property and day before a window function is applied, so window
partition size is bounded by the number of days, however often a property is listed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.dates import month_start
from rooftree.functions.listings import (
    CITY_KEY,
    OFFER_KEY,
    gross_yield,
    positive_or_null,
    all_not_null,
    is_positive,
    is_rent,
    is_sale,
    is_sale_or_rent,
)
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.plans.star import LOCATION, Star


def cut_rates(star: Star) -> DataFrame:
    """Count price cuts and increases on relisted offers per market and month, with the rate and mean ratio of cuts."""
    offers = star.facts(
        LOCATION,
        where=all_not_null("property_id")
        & is_sale_or_rent()
        & is_positive("list_price"),
    )
    daily_prices = (
        offers.groupBy(*OFFER_KEY, "insert_date")
        .agg(
            F.max(F.struct("list_time", "list_price", "sk_location", *CITY_KEY)).alias(
                "last"
            )
        )
        .select(*OFFER_KEY, "insert_date", "last.*")
    )
    price = F.col("list_price")
    prev_price = F.col("before")
    return (
        daily_prices.withColumn(
            "before",
            F.lag(price).over(Window.partitionBy(OFFER_KEY).orderBy("insert_date")),
        )
        .filter(prev_price.isNotNull())
        .groupBy(*CITY_KEY, "status", month_start("insert_date").alias("month"))
        .agg(
            F.count("*").alias("relistings"),
            F.count_if(price < prev_price).alias("cuts"),
            F.count_if(price > prev_price).alias("raises"),
            (F.count_if(price < prev_price) / F.count("*")).alias("cut_share"),
            F.avg(F.when(price < prev_price, price / prev_price)).alias(
                "mean_cut_ratio"
            ),
        )
    )


def sessionize_listings(facts: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Group each offer's listings into episodes. A gap longer than `max_gap_days` starts a new episode."""
    offer_day_keys = [*OFFER_KEY, "insert_date"]
    price = positive_or_null("list_price")
    offers = facts.dropna(subset=OFFER_KEY)
    window = Window.partitionBy(OFFER_KEY).orderBy("insert_date")
    episode_days = (
        offers.select(offer_day_keys)
        .distinct()
        .withColumn(
            "pause", F.datediff("insert_date", F.lag("insert_date").over(window))
        )
        .withColumn(
            "episode",
            (F.count_if(F.col("pause") > max_gap_days).over(window) + 1).cast("int"),
        )
    )
    daily_broker_stats = offers.groupBy(*offer_day_keys, "sk_broker").agg(
        F.count("*").alias("listings"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return (
        daily_broker_stats.join(episode_days, offer_day_keys)
        .groupBy(*OFFER_KEY, "episode")
        .agg(
            F.min("insert_date").alias("first_day"),
            F.max("insert_date").alias("last_day"),
            (F.datediff(F.max("insert_date"), F.min("insert_date")) + 1).alias(
                "days_on_market"
            ),
            F.sum("listings").alias("listings"),
            F.count_distinct("sk_broker").alias("brokers"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def match_rent_before_sale(facts: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Match each daily sale offer to the property's latest rent offer from that day or the prior `lookback_days`."""
    offers = facts.dropna(subset="property_id").filter(
        is_sale_or_rent() & is_positive("list_price")
    )
    daily_prices = offers.groupBy("property_id", "insert_date").agg(
        F.min(F.when(is_sale(), F.col("list_price"))).alias("sale_price"),
        F.min(F.when(is_rent(), F.col("list_price"))).alias("rent"),
    )
    rent_offer = F.when(
        F.col("rent").isNotNull(),
        F.struct(F.col("insert_date").alias("rent_day"), "rent"),
    )
    latest_rent = F.last(rent_offer, ignorenulls=True).over(
        Window.partitionBy("property_id").orderBy("insert_date")
    )
    return (
        daily_prices.withColumn("latest", latest_rent)
        .filter(F.col("sale_price").isNotNull())
        .withColumn(
            "recent",
            F.when(
                F.datediff("insert_date", "latest.rent_day") <= lookback_days,
                F.col("latest"),
            ),
        )
        .select(
            "property_id",
            F.col("insert_date").alias("sale_day"),
            "sale_price",
            "recent.*",
        )
        .withColumn("gross_yield", gross_yield("rent", "sale_price"))
    )


def find_shared_photos(facts: DataFrame) -> DataFrame:
    """Find photos used by more than one property.

    Shared photos are rare, so pre-filter by comparing min and max property IDs and run distinct counts only on those.
    """
    with_photo = facts.filter(F.col("property_id").isNotNull() & (F.col("photo") != ""))
    photo_flags = with_photo.groupBy("photo").agg(
        (F.min("property_id") < F.max("property_id")).alias("is_shared")
    )
    first_use = F.min(F.struct("insert_date", "property_id"))
    return (
        lookup_join(
            with_photo,
            materialize(photo_flags.filter("is_shared"), "shared-photos"),
            ["photo"],
            "left_semi",
        )
        .groupBy("photo")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("property_id").alias("properties"),
            F.count_distinct("sk_location").alias("locations"),
            F.count_distinct("sk_broker").alias("brokers"),
            first_use["insert_date"].alias("first_day"),
            first_use["property_id"].alias("first_property_id"),
        )
    )

"""Price statistics and comparisons of listings with their market. All medians are exact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.dates import calendar_months_between
from rooftree.functions.listings import (
    CITY_KEY,
    PRICE_AND_AREA,
    gross_yield,
    has_price_and_area,
    positive_or_null,
    is_finite,
    all_not_null,
    is_positive,
    is_rent,
    is_sale,
    is_sale_or_rent,
    price_per_sqft,
)
from rooftree.operators.calendar import date_bounds
from rooftree.operators.joins import lookup_join, null_safe_join
from rooftree.operators.lineage import materialize
from rooftree.operators.medians import group_medians, trailing_medians
from rooftree.plans.star import DATE, LOCATION, TYPE, YEAR_BUILT, Star

MARKET_KEYS = [*CITY_KEY, "status"]


def price_summary(star: Star) -> DataFrame:
    """Return counts and mean and median prices per city, type and status. Null types and statuses form their own groups."""
    keys = [*CITY_KEY, "type", "status"]
    facts = star.facts(
        LOCATION, optional=(TYPE,), reread=[*keys, "property_id", *PRICE_AND_AREA]
    )
    price = positive_or_null("list_price")
    counts = facts.groupBy(keys).agg(
        F.count("*").alias("listings"),
        F.count_distinct("property_id").alias("properties"),
        F.avg(price).alias("mean_price"),
    )
    medians = group_medians(
        facts, keys, {"median_price": price, "median_price_per_sqft": price_per_sqft()}
    )
    return null_safe_join(counts, medians, keys)


def monthly_trend(star: Star) -> DataFrame:
    """Return each market's monthly median price per square foot and its ratios to the previous and first months."""
    keys = [*MARKET_KEYS, "month"]
    facts = star.facts(
        LOCATION,
        DATE,
        where=is_sale_or_rent() & has_price_and_area(),
        reread=[*keys, *PRICE_AND_AREA],
    )
    monthly_medians = group_medians(
        facts.dropna(subset="month"),
        keys,
        {"median_price_per_sqft": price_per_sqft()},
        F.count("*").alias("listings"),
    )
    window = Window.partitionBy(MARKET_KEYS).orderBy("month")
    median = F.col("median_price_per_sqft")
    prev_median = F.when(
        calendar_months_between(F.lag("month").over(window), "month") == 1,
        F.lag(median).over(window),
    )
    return monthly_medians.withColumns(
        {
            "month_ratio": F.try_divide(median, prev_median),
            "start_ratio": F.try_divide(median, F.first(median).over(window)),
        }
    )


def type_and_decade_cube(star: Star) -> DataFrame:
    """Aggregate sale prices by type and decade built, with subtotals for each and a grand total."""
    sales = star.facts(
        optional=(TYPE, YEAR_BUILT), where=is_sale() & is_positive("list_price")
    )
    cube_rows = (
        sales.withColumn("all_types", F.explode(F.lit([False, True])))
        .withColumn("all_decades", F.explode(F.lit([False, True])))
        .withColumn("type", F.when(~F.col("all_types"), F.col("type")))
        .withColumn(
            "decade",
            F.when(~F.col("all_decades"), F.floor(F.col("year_built") / 10) * 10),
        )
    )
    return group_medians(
        cube_rows,
        ["all_types", "all_decades", "type", "decade"],
        {"median_price": F.col("list_price")},
        F.count("*").alias("listings"),
        F.avg("list_price").alias("mean_price"),
    )


def rent_yields(star: Star) -> DataFrame:
    """Return the gross yield (annualized median rent / median asking price) per postal area and bedroom count."""
    offers = star.facts(
        where=all_not_null("sk_location", "beds")
        & is_sale_or_rent()
        & is_positive("list_price")
    )
    medians = group_medians(
        offers,
        ["sk_location", "beds"],
        {
            "median_price": F.when(is_sale(), F.col("list_price")),
            "median_rent": F.when(is_rent(), F.col("list_price")),
        },
        F.count_if(is_sale()).alias("sale_listings"),
        F.count_if(is_rent()).alias("rent_listings"),
    )
    with_sale_and_rent = medians.filter(F.least("sale_listings", "rent_listings") > 0)
    return with_sale_and_rent.join(star.members(LOCATION), "sk_location").select(
        "sk_location",
        "beds",
        *CITY_KEY,
        "postal_code",
        "sale_listings",
        "rent_listings",
        "median_price",
        "median_rent",
        gross_yield("median_rent", "median_price").alias("gross_yield"),
    )


def tag_premiums(star: Star) -> DataFrame:
    """Return the median ratio of a listing's price per square foot to its market median, per status and tag."""
    columns = [*MARKET_KEYS, *PRICE_AND_AREA, "feature"]
    offers = star.facts(
        LOCATION, where=is_sale_or_rent() & has_price_and_area(), reread=columns
    )
    market_medians = materialize(
        group_medians(offers, MARKET_KEYS, {"level": price_per_sqft()}), "market-levels"
    )
    tagged = (
        lookup_join(offers, market_medians, MARKET_KEYS)
        .withColumn("relative", F.try_divide(price_per_sqft(), "level"))
        .withColumn("tag", F.explode(F.array_distinct("feature")))
        .filter(all_not_null("tag"))
    )
    return group_medians(
        tagged,
        ["status", "tag"],
        {"median_relative_price": F.col("relative")},
        F.count("*").alias("listings"),
    )


def find_price_outliers(star: Star, factor: int = 5, min_peers: int = 10) -> DataFrame:
    """Find listings priced above `factor` times, or below 1 / `factor` of, the median for their market and type."""
    keys = [*MARKET_KEYS, "sk_type"]
    price = F.col("list_price")
    median = F.col("median_price")
    columns = ["insert_date", "property_id", *keys, "list_price"]
    offers = star.facts(
        LOCATION, where=is_sale_or_rent() & is_finite("list_price"), reread=columns
    )
    peer_medians = group_medians(
        offers, keys, {"median_price": price}, F.count("*").alias("peers")
    )
    peer_medians = materialize(
        peer_medians.filter((F.col("peers") >= min_peers) & (median > 0)), "peer-levels"
    )
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lookup_join(offers, peer_medians, keys, nulls_match=True)
        .select(*columns, "peers", median, direction.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def score_against_recent_prices(
    staged: DataFrame, star: Star, lookback_days: int = 90
) -> DataFrame:
    """Compare each staged offer's price per square foot with its postal area's median over the prior `lookback_days`.

    The median is computed once per area, status and staged day, which avoids joining each listing to all its peers.
    """
    location_keys = list(LOCATION.natural_key)
    series_keys = ["area", "status"]
    is_eligible = is_sale_or_rent() & has_price_and_area()
    # Use the minimum surrogate key as the canonical area ID. It replaces the four natural key strings and any other
    # surrogate keys stored for the same location.
    areas = star.members(LOCATION).withColumn(
        "area", F.min("sk_location").over(Window.partitionBy(location_keys))
    )
    areas = materialize(areas, "areas")
    canonical_areas = areas.filter(F.col("area") == F.col("sk_location")).select(
        *location_keys, "area"
    )
    incoming = lookup_join(
        staged.filter(is_eligible), canonical_areas, location_keys, "left"
    )
    target_days = (
        incoming.select(*series_keys, "ds")
        .dropna()
        .groupBy(series_keys)
        .agg(F.collect_set("ds").alias("days"))
    )

    first_day, last_day = date_bounds(staged, "ds")
    recent_facts = star.facts(
        where=is_eligible
        & F.col("insert_date").between(F.date_sub(first_day, lookback_days), last_day)
    )
    peers = lookup_join(
        recent_facts, areas.select("sk_location", "area"), ["sk_location"]
    ).select(
        *series_keys, F.col("insert_date").alias("day"), price_per_sqft().alias("value")
    )
    medians = trailing_medians(
        peers, materialize(target_days, "asked-days"), series_keys, lookback_days
    )
    medians = materialize(medians.withColumnRenamed("day", "ds"), "recent-levels")
    return lookup_join(incoming, medians, [*series_keys, "ds"], "left").select(
        "ds",
        "property_id",
        "status",
        price_per_sqft().alias("price_per_sqft"),
        F.zeroifnull("count").alias("peers"),
        F.col("median").alias("market_price_per_sqft"),
        F.try_divide(price_per_sqft(), "median").alias("price_ratio"),
    )

"""Reports on listing supply by location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import CITY_KEY, positive_or_null, is_sale_or_rent
from rooftree.operators.calendar import date_bounds
from rooftree.plans.star import LOCATION, TYPE, Star

WEEK = 7
FOUR_WEEKS = 28


def location_totals(star: Star) -> DataFrame:
    """Roll up totals per status at five levels: overall, state, county, city and postal code."""
    location_cols = list(LOCATION.natural_key)
    listings = star.facts(LOCATION, where=is_sale_or_rent())
    grouping_sets = [
        ["status", *location_cols[:depth]] for depth in range(len(location_cols) + 1)
    ]
    totals = listings.groupingSets(grouping_sets, "status", *location_cols).agg(
        (len(location_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("listings"),
        F.count_distinct("property_id").alias("properties"),
        F.avg(positive_or_null("list_price")).alias("mean_price"),
    )
    return totals.select(
        "status", "depth", *location_cols, "listings", "properties", "mean_price"
    )


def rolling_supply(star: Star) -> DataFrame:
    """Return each city's daily and rolling 7-day listing counts, and its exact rolling 28-day distinct property count.

    Each listing date emits +1 for the property, and -1 four weeks later or at its next listing, whichever comes
    first. The distinct count is the running sum of these deltas, so no set of properties is ever collected.
    """
    facts = star.facts(LOCATION)
    first_day, last_day = date_bounds(facts, "insert_date")
    next_listing_date = F.lead("insert_date").over(
        Window.partitionBy(*CITY_KEY, "property_id").orderBy("insert_date")
    )
    has_id = F.col("property_id").isNotNull().cast("bigint")

    def build_delta(day_column: str, listings: Column, properties: Column) -> Column:
        return F.struct(
            F.col(day_column).alias("day"),
            listings.alias("listings"),
            properties.alias("properties"),
        )

    delta_pair = F.array(
        build_delta("insert_date", F.col("count"), has_id),
        build_delta("exit", F.lit(0), -has_id),
    )
    daily_deltas = (
        facts.groupBy(*CITY_KEY, "property_id", "insert_date")
        .count()
        .withColumn(
            "exit", F.least(next_listing_date, F.date_add("insert_date", FOUR_WEEKS))
        )
        .select(*CITY_KEY, F.inline(delta_pair))
        .filter(F.col("day") <= last_day)
        .groupBy(*CITY_KEY, "day")
        .agg(
            F.sum("listings").alias("listings"), F.sum("properties").alias("properties")
        )
    )

    # Fill date gaps: each row covers the days until the next delta, and a city's first row extends back to first_day.
    day_window, ds_window = (
        Window.partitionBy(CITY_KEY).orderBy(column) for column in ("day", "ds")
    )
    range_start = F.when(F.lag("day").over(day_window).isNull(), first_day).otherwise(
        F.col("day")
    )
    range_end = F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), last_day)

    def zero_fill(column: str) -> Column:
        return F.when(F.col("ds") == F.col("day"), F.col(column)).otherwise(0)

    return (
        daily_deltas.withColumns({"since": range_start, "until": range_end})
        .withColumn("ds", F.explode(F.sequence("since", "until")))
        .select(
            *CITY_KEY,
            "ds",
            zero_fill("listings").alias("listings"),
            F.sum(zero_fill("listings"))
            .over(ds_window.rowsBetween(1 - WEEK, 0))
            .alias("listings_7d"),
            F.sum(zero_fill("properties")).over(ds_window).alias("properties_28d"),
        )
    )


def facet_counts(star: Star) -> DataFrame:
    """Count listings per city for each facet value: status, type, beds, baths and feature tag."""
    scalar_facets = ["status", "type", "beds", "baths"]
    tags = F.coalesce(F.array_distinct("feature"), F.array())
    facet_values = F.concat(
        F.array(*(F.col(facet).cast("string") for facet in scalar_facets)), tags
    )
    return (
        star.facts(LOCATION, optional=(TYPE,))
        .select(*CITY_KEY, F.posexplode(facet_values).alias("slot", "facet_value"))
        .filter(F.col("facet_value").isNotNull())
        .groupBy(
            *CITY_KEY,
            F.least("slot", F.lit(len(scalar_facets))).alias("facet"),
            "facet_value",
        )
        .agg(F.count("*").alias("listings"))
        .withColumn("facet", F.lit([*scalar_facets, "feature"])[F.col("facet")])
    )

"""Broker reports: market share, cohort retention and broker switches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.dates import month_start, calendar_months_between
from rooftree.functions.listings import CITY_KEY, OFFER_KEY, all_not_null
from rooftree.operators.calendar import date_bounds
from rooftree.operators.lineage import materialize
from rooftree.operators.top_rows import top_rows
from rooftree.plans.star import BROKER, LOCATION, Star


def market_shares(star: Star, top_n: int = 10) -> DataFrame:
    """Return each city's `top_n` brokers and its Herfindahl-Hirschman index (the sum of all brokers' squared shares)."""
    listings = F.col("listings")
    total = F.col("total")
    counts = (
        star.facts(LOCATION, BROKER)
        .groupBy(*CITY_KEY, "broker")
        .agg(F.count("*").alias("listings"))
    )
    counts = materialize(counts, "broker-counts")
    city_totals = counts.groupBy(CITY_KEY).agg(
        F.sum(listings).alias("total"), F.sum(listings**2).alias("squares")
    )
    top_brokers = top_rows(counts, CITY_KEY, [listings.desc(), "broker"], top_n)
    return top_brokers.join(city_totals, CITY_KEY).select(
        *CITY_KEY,
        "position",
        "broker",
        listings,
        (listings / total).alias("share"),
        (F.col("squares") / total**2).alias("concentration"),
    )


def cohort_activity(star: Star) -> DataFrame:
    """Group brokers into cohorts by first-seen month and count the active ones in that month and each later one."""
    cohort_keys = ["cohort_month", "active_month"]
    brokers = star.members(BROKER).select(
        "sk_broker", month_start("insert_date").alias("cohort_month")
    )
    _, last_day = date_bounds(star.facts(), "insert_date")
    cohort_grid = (
        brokers.filter(F.col("cohort_month") <= last_day)
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "age",
            F.explode(
                F.sequence(F.lit(0), calendar_months_between("cohort_month", last_day))
            ),
        )
        .select(
            "cohort_month",
            F.add_months("cohort_month", "age").alias("active_month"),
            "cohort_size",
        )
    )
    activity = (
        star.facts()
        .groupBy("sk_broker", month_start("insert_date").alias("active_month"))
        .count()
        .join(brokers, "sk_broker")
        .groupBy(cohort_keys)
        .agg(F.sum("count").alias("listings"), F.count("*").alias("active_brokers"))
    )
    retention = cohort_grid.join(activity, cohort_keys, "left").fillna(0)
    return retention.withColumn(
        "active_share", F.col("active_brokers") / F.col("cohort_size")
    )


def count_broker_switches(star: Star) -> DataFrame:
    """Count broker changes between an offer's successive listing days, per previous and new broker."""
    latest_broker = F.max(F.struct("list_time", "broker"))["broker"]
    offers = star.facts(BROKER, where=all_not_null(*OFFER_KEY))
    daily_brokers = offers.groupBy(*OFFER_KEY, "insert_date").agg(
        latest_broker.alias("to_broker")
    )
    return (
        daily_brokers.withColumn(
            "from_broker",
            F.lag("to_broker").over(
                Window.partitionBy(OFFER_KEY).orderBy("insert_date")
            ),
        )
        .filter(F.col("from_broker") != F.col("to_broker"))
        .groupBy("from_broker", "to_broker")
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("property_id").alias("properties"),
            F.max("insert_date").alias("last_day"),
        )
    )

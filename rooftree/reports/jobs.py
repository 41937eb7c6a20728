"""Job entry points that run the market reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.plans.star import Star
from rooftree.reports import amenities, brokers, prices, properties, sketches, supply
from rooftree.sources.day_folders import DayPartitions
from rooftree.sources.scratch import scratch_folder
from rooftree.sources.tables import read_facts, read_staged


def market_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and price statistics per city, property type and status."""
    return prices.price_summary(Star.in_folder(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in each city's median price per square foot."""
    return prices.monthly_trend(Star.in_folder(spark, data_dir))


def price_by_type_and_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale prices by property type and decade built, with all subtotals."""
    return prices.type_and_decade_cube(Star.in_folder(spark, data_dir))


def gross_rent_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross rental yield (annual rent / sale price) per postal area and bedroom count."""
    return prices.rent_yields(Star.in_folder(spark, data_dir))


def feature_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amenity's premium or discount in price per square foot relative to the market median."""
    return prices.tag_premiums(Star.in_folder(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each peer group, such as placeholder prices and data entry errors."""
    return prices.find_price_outliers(Star.in_folder(spark, data_dir))


def price_against_recent_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged offer with prices in its postal area over the preceding 90 days."""
    return prices.score_against_recent_prices(
        read_staged(spark, data_dir), Star.in_folder(spark, data_dir)
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals at each level of the location hierarchy, from all locations down to postal code."""
    return supply.location_totals(Star.in_folder(spark, data_dir))


def rolling_market_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily supply, with rolling 7-day listing and 28-day distinct property counts."""
    return supply.rolling_supply(Star.in_folder(spark, data_dir))


def search_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facet counts per city for the listing search filters."""
    return supply.facet_counts(Star.in_folder(spark, data_dir))


def broker_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten brokers, their market shares and the market concentration."""
    return brokers.market_shares(Star.in_folder(spark, data_dir))


def broker_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly broker retention, with cohorts defined by first-seen month."""
    return brokers.cohort_activity(Star.in_folder(spark, data_dir))


def broker_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broker changes on relisted properties, per previous and new broker."""
    return brokers.count_broker_switches(Star.in_folder(spark, data_dir))


def price_cut_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and size of price cuts on relisted properties, by city and month."""
    return properties.cut_rates(Star.in_folder(spark, data_dir))


def listing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's listing episodes, with their duration, broker count and price range."""
    return properties.sessionize_listings(read_facts(spark, data_dir))


def last_rent_before_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest asking rent of each property for sale and the implied gross yield."""
    return properties.match_rent_before_sale(read_facts(spark, data_dir))


def reused_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos shared by multiple properties, which suggests placeholders or copied listings."""
    return properties.find_shared_photos(read_facts(spark, data_dir))


def frequent_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amenity combinations that appear in at least 2% of tagged listings."""
    return amenities.frequent_tag_sets(read_facts(spark, data_dir))


def approx_distinct_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a property sketch per city and month, then estimate monthly and all-time distinct counts from them."""
    monthly_sketches = sketches.build_property_sketches(Star.in_folder(spark, data_dir))
    store = DayPartitions(
        spark,
        output_dir or scratch_folder(spark, "property-sketches"),
        monthly_sketches.schema,
        day_column="month",
    )
    store.replace(monthly_sketches)
    return sketches.estimate_distinct_properties(store.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles of the staged listings per city and status."""
    return sketches.price_bands(read_staged(spark, data_dir))


def approx_dominant_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brokers with at least 0.5% of the staged listings."""
    return sketches.find_dominant_brokers(read_staged(spark, data_dir))

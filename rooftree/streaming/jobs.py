"""Streaming jobs replayed from a data directory. Each returns its sink's contents once the input is consumed."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.plans.documents import field_names, parse_fact_documents
from rooftree.plans.star import LOCATION
from rooftree.schemas import FACT_KEYS
from rooftree.sources.scratch import scratch_database, scratch_folder
from rooftree.sources.tables import read_facts, read_responses, read_staged
from rooftree.streaming.intake import ExportJob, LandingJob, WarehouseLoadJob
from rooftree.streaming.monitors import (
    FailureRates,
    HourlyCounts,
    NewListingAlerts,
    PriceDropWatch,
    SaleRentMatches,
)


def stream_land_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses as they arrive, quarantining the unusable ones."""
    job = LandingJob(spark, scratch_folder(spark, "landing"))
    return job.replay(read_responses(spark, data_dir), arrive_together="response_id")


def stream_load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming daily files into an empty warehouse and return its facts joined to its dimensions."""
    job = WarehouseLoadJob(
        spark, scratch_folder(spark, "warehouse"), scratch_database("warehouse")
    )
    facts_df = job.replay(read_staged(spark, data_dir), arrive_together="ds")
    fact_cols = ["insert_date", "list_time", "property_id", "status", "list_price"]
    return facts_df.select(
        *fact_cols,
        "date",
        "broker",
        "type",
        "year_built",
        *LOCATION.natural_key,
        *FACT_KEYS
    )


def stream_export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incoming facts as search documents and return the parsed documents with their field names."""
    job = ExportJob(spark, scratch_folder(spark, "documents"))
    documents_df = job.replay(
        read_facts(spark, data_dir), arrive_together="insert_date"
    )
    return parse_fact_documents(documents_df, field_names().alias("field_names"))


def stream_new_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one alert for each listing in the incoming responses."""
    job = NewListingAlerts(spark, scratch_folder(spark, "alerts"))
    return job.replay(read_responses(spark, data_dir), arrive_together="response_id")


def stream_fetch_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetch failure rate per endpoint over sliding one-hour windows."""
    job = FailureRates(spark, scratch_folder(spark, "failure-rates"))
    return job.replay(read_responses(spark, data_dir), arrive_together="response_id")


def stream_hourly_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly listing counts and mean prices per city."""
    job = HourlyCounts(spark, scratch_folder(spark, "hourly-counts"))
    return job.replay(read_staged(spark, data_dir), arrive_together="list_date")


def stream_price_drop_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track offers whose latest price is at least five percent below their peak price."""
    job = PriceDropWatch(spark, scratch_folder(spark, "price-drops"))
    return job.replay(read_staged(spark, data_dir), arrive_together="list_date")


def stream_sale_rent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sale and rent streams to find properties listed in both within a week."""
    job = SaleRentMatches(spark, scratch_folder(spark, "sale-rent-matches"))
    return job.replay(read_staged(spark, data_dir), arrive_together="ds")

"""Jobs that run the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.calendar import distinct_days, date_filter
from rooftree.plans.documents import DocumentStore
from rooftree.plans.landing import (
    DROPPED_RECORDS,
    find_dropped_records,
    flatten_listings,
)
from rooftree.plans.late_listings import (
    find_late_listings,
    build_late_staged_rows,
    merge_late_rows,
)
from rooftree.plans.site import Site
from rooftree.plans.star import Star
from rooftree.quality import documents, responses, staging, warehouse
from rooftree.schemas import STAGED_LISTINGS
from rooftree.sources.day_folders import DayPartitions
from rooftree.sources.scratch import scratch_folder
from rooftree.sources.tables import (
    read_facts,
    read_pages,
    read_responses,
    read_staged,
    read_table,
    read_table_or_empty,
)


def audit_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw response as usable or not, and report fetches delayed past midnight."""
    return responses.classify_responses(read_responses(spark, data_dir))


def quarantine_dropped_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write records dropped during landing to daily quarantine partitions, along with the drop reason."""
    days = distinct_days(read_table(spark, data_dir, "listing_responses"), "ds")
    quarantine = DayPartitions(
        spark, target or scratch_folder(spark, "quarantine"), DROPPED_RECORDS
    )
    quarantine.replace(find_dropped_records(read_responses(spark, data_dir)), days)
    return quarantine.read(days)


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned requests that have no usable response for a day and should be retried."""
    return responses.find_coverage_gaps(
        read_table(spark, data_dir, "fetch_plans"), read_responses(spark, data_dir)
    )


def truncated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that hit the page limit, flagging those that may be missing listings for their day."""
    return responses.find_full_pages(read_responses(spark, data_dir))


def follow_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests needed to complete each day: retries of unanswered pages and the page after a truncated one."""
    return responses.build_follow_up_requests(
        read_table(spark, data_dir, "fetch_plans"), read_pages(spark, data_dir)
    )


def recover_late_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that the daily filter misses because they arrived after their listing date."""
    return find_late_listings(read_responses(spark, data_dir))


def land_late_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a full partition of on-time and late rows for each day with late listings, ready for staging."""
    partitions = DayPartitions(
        spark, target or scratch_folder(spark, "late-day-files"), STAGED_LISTINGS
    )
    raw_responses = read_responses(spark, data_dir)
    staged = read_table_or_empty(spark, data_dir, "staged_listings")
    unstaged = raw_responses.filter(~date_filter("ds", distinct_days(staged, "ds")))
    partitions.replace(
        merge_late_rows(
            build_late_staged_rows(raw_responses),
            [staged, flatten_listings(unstaged), partitions.read()],
        )
    )
    return partitions.read()


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and JSON types received each day, with first occurrences flagged."""
    return responses.detect_field_drift(read_responses(spark, data_dir))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each staging column per day."""
    return staging.profile_columns(read_staged(spark, data_dir))


def conform_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values nulled or truncated by type conversion, per day and column."""
    return staging.count_conversion_losses(read_staged(spark, data_dir))


def preview_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dimension loads for every staged day."""
    return staging.preview_dimension_load(
        read_staged(spark, data_dir), Star.in_folder(spark, data_dir)
    )


def reconcile_staging_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, staging-only and fact-only rows per day."""
    return staging.reconcile_staging(
        read_staged(spark, data_dir), read_facts(spark, data_dir)
    )


def audit_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the fact table and all five dimensions."""
    return warehouse.check_key_integrity(Star.in_folder(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose row counts suggest a missing, partial or duplicate load."""
    return warehouse.check_daily_volume(read_facts(spark, data_dir))


def verify_search_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile the exported documents in `target` (default: the site's document store) with the warehouse, per day."""
    store = DocumentStore(spark, target) if target else Site(spark, data_dir).documents
    return documents.reconcile_exports(Star.in_folder(spark, data_dir), store)

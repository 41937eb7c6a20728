"""Warehouse job entry points that run against a data directory.

The data directory is read-only. Jobs that write data work on a copy in the shared checkpoint directory, or in
`target` where supported, and return the result read back from there.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree import schemas
from rooftree.functions.dates import business_date, date_range
from rooftree.operators.calendar import date_bounds, distinct_days, date_filter
from rooftree.operators.lineage import materialize
from rooftree.operators.sizes import is_clustered_by_day
from rooftree.plans.conform import conform
from rooftree.plans.daily_run import run_daily, run_with_retry
from rooftree.plans.dimensions import summarize_members
from rooftree.plans.documents import DocumentStore, parse_fact_documents
from rooftree.plans.fetching import UnansweredDayError, compute_day_outcomes
from rooftree.plans.landing import flatten_listings
from rooftree.plans.paging import land_new_pages
from rooftree.plans.recovery import load_with_failures
from rooftree.plans.requests import (
    ENDPOINTS,
    expand_plans,
    create_markets_df,
    get_newest_listings,
)
from rooftree.plans.responses import count_documents
from rooftree.plans.site import Site
from rooftree.plans.star import (
    BROKER,
    DATE,
    LOCATION,
    TYPE,
    YEAR_BUILT,
    Dimension,
    Star,
)
from rooftree.plans.warehouse import FINISH, Warehouse
from rooftree.sources.catalog import Database
from rooftree.sources.day_folders import DayPartitions
from rooftree.sources.response_lines import append_response_lines, read_response_lines
from rooftree.sources.scratch import scratch_folder
from rooftree.sources.tables import (
    create_empty_df,
    read_responses,
    read_staged,
    read_table,
)

# An evening in the eastern United States when it is already the next day in UTC.
EVENING_RUN = datetime.fromisoformat("2024-03-10T19:30:00-05:00")

# Fictional markets used to exercise market registration.
NEW_MARKETS = (("ZE", "Ambrevale"), ("QV", "Port Ilvenmere"))


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a copy of the warehouse for every day with responses; return those days' fact documents."""
    days = distinct_days(read_table(spark, data_dir, "listing_responses"), "ds")
    if not days:
        return create_empty_df(spark, schemas.FACT)
    site = Site.scratch(spark)
    site.warehouse.copy_from(Star.in_folder(spark, data_dir))
    run_daily(site, read_responses(spark, data_dir), *days)
    return parse_fact_documents(site.documents.read(schemas.FACT_TABLE, days))


def request_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily requests: the cross product of each fetch plan's endpoints and markets."""
    return expand_plans(read_table(spark, data_dir, "fetch_plans"))


def register_markets(
    spark: SparkSession,
    data_dir: str,
    endpoints: Sequence[str] = ENDPOINTS,
    markets: Sequence[tuple[str, str]] = NEW_MARKETS,
) -> DataFrame:
    """Register `endpoints` for all existing markets and the additional `markets` in a copy of the fetch plans."""
    site = Site.scratch(spark)
    plans = read_table(spark, data_dir, "fetch_plans")
    plans.write.parquet(f"{site.root}/fetch_plans")
    existing_markets = plans.select(F.inline(F.arrays_zip("state_codes", "cities")))
    site.register_markets(
        endpoints, create_markets_df(spark, markets).union(existing_markets)
    )
    return site.fetch_plans()


def newest_listings_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 newest staged listings per city and status (for sale or for rent)."""
    return get_newest_listings(read_staged(spark, data_dir))


def read_landed_response_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the raw responses as JSON Lines, then count the archived documents per day and endpoint."""
    archive = target or scratch_folder(spark, "response-lines")
    append_response_lines(read_table(spark, data_dir, "listing_responses"), archive)
    return count_documents(read_response_lines(spark, archive))


def land_daily_listings(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Flatten the responses into one Parquet partition per business date; a day without listings gets an empty one."""
    days = distinct_days(read_table(spark, data_dir, "listing_responses"), "ds")
    partitions = DayPartitions(
        spark, target or scratch_folder(spark, "day-files"), schemas.STAGED_LISTINGS
    )
    partitions.replace(flatten_listings(read_responses(spark, data_dir), strict), days)
    return partitions.read(days)


def stitch_paged_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge overlapping and retried pages into daily partitions. Later calls merge new pages into the stored days."""
    pages = read_table(spark, data_dir, "paged_responses")
    target = target or scratch_folder(spark, "day-files")
    partitions = DayPartitions(spark, target, schemas.STAGED_LISTINGS)
    land_new_pages(
        pages,
        DayPartitions(spark, f"{target}/_pages", schemas.PAGED_RESPONSES),
        partitions,
    )
    return partitions.read(distinct_days(pages, "ds"))


def fail_unanswered_days(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Land all days except those on which every request failed, and return each day's outcome and listing count.

    A failed day keeps its existing partition, and its responses are quarantined in `<target>/_unanswered`. If a single
    `day` is requested and fails, its responses are re-read once before `UnansweredDayError` is raised.
    """
    target = target or scratch_folder(spark, "day-files")
    partitions = DayPartitions(spark, target, schemas.STAGED_LISTINGS)

    def land() -> DataFrame:
        responses = read_responses(spark, data_dir).filter(
            date_filter("ds", [day]) if day else F.lit(True)
        )
        outcomes = materialize(
            compute_day_outcomes(
                read_table(spark, data_dir, "fetch_plans"), responses, day
            ),
            "outcomes",
        )
        outcome_by_day = dict(outcomes.select("ds", "outcome").collect())
        failed_days = {
            ds for ds, outcome in outcome_by_day.items() if outcome == "failed"
        }
        DayPartitions(spark, f"{target}/_unanswered", responses.schema).replace(
            responses.filter(date_filter("ds", failed_days))
        )
        if day in failed_days:
            raise UnansweredDayError(day)
        usable_days = outcome_by_day.keys() - failed_days
        partitions.replace(
            flatten_listings(responses.filter(date_filter("ds", usable_days))),
            usable_days,
        )
        summary = outcomes.join(
            partitions.read(usable_days).groupBy("ds").count(), "ds", "left"
        )
        return summary.withColumn(
            "listings", F.when(F.col("outcome") != "failed", F.zeroifnull("count"))
        ).drop("count")

    return run_with_retry(land)


def load_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all days to a new staging table, then append the last day again. Appends do not deduplicate."""
    staged = read_staged(spark, data_dir)
    site = Site.scratch(spark)
    _, last_day = date_bounds(staged, "ds")
    for batch in (staged, staged.filter(F.col("ds") == last_day)):
        site.create_staging()
        site.staging.append(batch, clustered=is_clustered_by_day(batch, "ds"))
    return site.staging.read()


def read_business_day(
    spark: SparkSession, data_dir: str, run_time: datetime = EVENING_RUN
) -> DataFrame:
    """Write the staged rows partitioned by day, then read only the partition for the business date of `run_time`."""
    staged = read_staged(spark, data_dir)
    partitions = Site.scratch(spark).day_files
    partitions.replace(staged, clustered=is_clustered_by_day(staged, "ds"))
    return partitions.read([business_date(run_time)])


def conform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged rows to warehouse types and derive each listing's date and time of day."""
    return conform(read_staged(spark, data_dir))


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after loading new dates from staging."""
    return _load_dimension(spark, data_dir, DATE)


def load_dim_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker dimension after loading new brokers from staging."""
    return _load_dimension(spark, data_dir, BROKER)


def load_dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property type dimension after loading new types from staging."""
    return _load_dimension(spark, data_dir, TYPE)


def load_dim_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year built dimension after loading new years from staging."""
    return _load_dimension(spark, data_dir, YEAR_BUILT)


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after loading new (state, county, city, postal code) combinations from staging."""
    return _load_dimension(spark, data_dir, LOCATION)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged days to a copy of the warehouse; return the full fact table."""
    warehouse = Warehouse.scratch(spark).copy_from(Star.in_folder(spark, data_dir))
    warehouse.load(read_staged(spark, data_dir))
    return warehouse.fact_table.read()


def reload_warehouse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staged days' facts in a copy of the warehouse, then reload the last day; return all facts."""
    staged = read_staged(spark, data_dir)
    warehouse = Warehouse.scratch(spark).copy_from(Star.in_folder(spark, data_dir))
    _, last_day = date_bounds(staged, "ds")
    for batch in (staged, staged.filter(F.col("ds") == last_day)):
        warehouse.reload(batch)
    return warehouse.fact_table.read()


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from all staged days; return each member with its first-seen date and fact count."""
    warehouse = Warehouse.scratch(spark).create()
    warehouse.load(read_staged(spark, data_dir))
    return summarize_members(warehouse.star)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: fail a load with only dates and brokers written, again with facts written, then resume it."""
    failure_points = [TYPE.table, YEAR_BUILT.table, LOCATION.table], [FINISH]
    warehouse = load_with_failures(
        Database.scratch(spark, "warehouse"),
        read_staged(spark, data_dir),
        *failure_points,
    )
    facts = warehouse.fact_table.read()
    return facts.select(
        "insert_date",
        "list_time",
        "property_id",
        "status",
        "list_price",
        *schemas.FACT_KEYS,
    )


def export_search_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date | None = None,
    through: date | None = None,
) -> DataFrame:
    """Export the six tables as JSON documents for `day`, the range from `day` to `through`, or all days by default."""
    if through and not day:
        raise ValueError("a range of days needs its first day")
    days = date_range(day, through or day) if day else None
    store = DocumentStore(spark, target or scratch_folder(spark, "documents"))
    store.export(Star.in_folder(spark, data_dir), days)
    return store.inventory(days)


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark).copy_from(
        Star.in_folder(spark, data_dir), [dimension.table]
    )
    warehouse.extend_dimensions(conform(read_staged(spark, data_dir)), [dimension])
    return warehouse.star.members(dimension)

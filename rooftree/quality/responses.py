"""Data quality checks on raw API responses: outcomes, coverage, pagination and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.conversions import to_count
from rooftree.functions.json_values import JSON_OBJECT, json_kind, cast_variant
from rooftree.functions.unicode import unescape_unicode
from rooftree.operators.calendar import date_bounds
from rooftree.plans.paging import find_next_pages, summarize_usable_pages
from rooftree.plans.requests import PAGE_LIMIT, REQUEST_KEYS, expand_plans
from rooftree.plans.responses import OK, explode_listing_records, parse_responses


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, status, record count and fetch delay in days relative to the day after `ds`."""
    status_code = to_count(F.col("body_status"))
    return parse_responses(responses).select(
        "response_id",
        "ds",
        "outcome",
        F.when(status_code == F.col("body_status"), status_code).alias("body_status"),
        F.array_size("results").alias("records"),
        (F.datediff(F.col("fetched_at").cast("date"), "ds") - 1).alias("days_late"),
    )


def find_coverage_gaps(plans: DataFrame, responses: DataFrame) -> DataFrame:
    """Return planned requests with no usable response, for each day in the date range of `responses`."""
    attempts = (
        parse_responses(responses)
        .groupBy(*REQUEST_KEYS, "ds")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("outcome") == OK).alias("answered"),
        )
    )
    gaps = (
        _expected_requests(plans, responses)
        .join(attempts, [*REQUEST_KEYS, "ds"], "left")
        .filter(~F.col("answered").eqNullSafe(True))
    )
    return gaps.select(*REQUEST_KEYS, "ds", F.zeroifnull("attempts").alias("attempts"))


def find_full_pages(responses: DataFrame) -> DataFrame:
    """Return responses that reached the page limit, flagging those that may be truncated.

    Pages are sorted newest first, so a full page is only known to be complete if it includes an earlier day.
    """
    return (
        summarize_usable_pages(responses)
        .filter(F.col("records") >= PAGE_LIMIT)
        .select(
            "response_id",
            "ds",
            "endpoint",
            "state_code",
            "city",
            "records",
            F.array_size(F.filter("days", lambda day: day == F.col("ds"))).alias(
                "day_records"
            ),
            "oldest_day",
            (~F.col("reaches_back")).alias("may_miss"),
        )
    )


def build_follow_up_requests(plans: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the requests needed to backfill missing listings per planned request and day, in the fetch input schema.

    `responses` must have a `page_offset` column. `reason` is `unanswered` if the first page is still missing, and
    `truncated` if the pages received may not include all listings.
    """
    reason = (
        F.when(F.col("page_offset") == 0, "unanswered")
        .otherwise("truncated")
        .alias("reason")
    )
    requests = find_next_pages(
        _expected_requests(plans, responses), summarize_usable_pages(responses)
    )
    return requests.select(
        *REQUEST_KEYS, "ds", "page_offset", "page_limit", "sort_order", reason
    )


def detect_field_drift(responses: DataFrame, max_depth: int = 3) -> DataFrame:
    """Count daily occurrences of each field path and JSON type, up to `max_depth` levels, and flag new combinations."""
    value = F.col("value")
    children = F.col("children")
    child_index = F.col("slot")
    fields = explode_listing_records(responses, JSON_OBJECT).select(
        "ds", F.explode("record").alias("path", "value")
    )
    fields = fields.withColumn("is_open", F.lit(True))
    for _ in range(max_depth - 1):
        # Index -1 is the parent field, which is kept but not expanded again. The other indices are its children.
        fields = (
            fields.withColumn(
                "children", F.when(F.col("is_open"), cast_variant(value, JSON_OBJECT))
            )
            .withColumn(
                "slot",
                F.explode(
                    F.sequence(F.lit(-1), F.greatest(F.size(children), F.lit(0)) - 1)
                ),
            )
            .select(
                "ds",
                F.concat_ws(
                    ".", "path", F.get(F.map_keys(children), child_index)
                ).alias("path"),
                F.coalesce(F.get(F.map_values(children), child_index), value).alias(
                    "value"
                ),
                (child_index >= 0).alias("is_open"),
            )
        )
    fields = fields.withColumns(
        {"path": unescape_unicode(F.col("path")), "kind": json_kind(value)}
    )
    counts = fields.groupBy("ds", "path", "kind").agg(F.count("*").alias("occurrences"))
    return counts.withColumn(
        "is_new", F.col("ds") == F.min("ds").over(Window.partitionBy("path", "kind"))
    )


def _expected_requests(plans: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per distinct planned request and day `ds` in the date range of `responses`."""
    planned = (
        expand_plans(plans).drop("endpoint_position", "market_position").distinct()
    )
    return planned.withColumn(
        "ds", F.explode(F.sequence(*date_bounds(responses, "ds")))
    )

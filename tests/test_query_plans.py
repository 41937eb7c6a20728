"""Check physical plans for performance problems that small test tables would not reveal."""

import re

import pytest

from rooftree.operators.calendar import date_filter
from rooftree.plans import jobs as plans
from rooftree.plans.conform import conform
from rooftree.plans.dimensions import resolve_keys
from rooftree.plans.landing import flatten_listings
from rooftree.plans.site import Site
from rooftree.plans.star import Star
from rooftree.quality import jobs as quality
from rooftree.reports import jobs as reports
from rooftree.sources.tables import read_staged, read_table
from tests.comparison import get_physical_plan
from tests.odd_tables import DAY


def test_landing_parses_each_body_once_without_shuffle_or_python_udf(spark, odd_dir):
    plan = get_physical_plan(
        flatten_listings(read_table(spark, odd_dir, "listing_responses"))
    )
    assert plan.count("parseJson") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_resolve_keys_broadcasts_small_dimensions_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        resolve_keys(
            conform(read_staged(spark, odd_dir)), Star.in_folder(spark, odd_dir)
        )
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 5


def test_date_filter_prunes_staging_partitions(spark):
    site = Site.scratch(spark)
    site.create_staging()
    assert re.search(
        rf"PartitionFilters: \[[^]]*{DAY}",
        get_physical_plan(site.staging.read().filter(date_filter("ds", [DAY]))),
    )


def test_report_prunes_columns_and_pushes_down_filters(spark, odd_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_physical_plan(reports.last_rent_before_sale(spark, odd_dir))
    assert (
        "ReadSchema: struct<insert_date:date,property_id:bigint,list_price:double,status:string>"
        in plan
    )
    assert (
        "In(status, [for_rent,for_sale])" in plan
        and "GreaterThan(list_price,0.0)" in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    pre_shuffle_plan = get_physical_plan(
        plans.newest_listings_per_market(spark, odd_dir)
    ).rsplit("Exchange", 1)[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [
        plans.request_matrix,
        quality.fetch_coverage_gaps,
        quality.preview_new_members,
        quality.audit_warehouse_integrity,
        reports.rolling_market_supply,
        reports.broker_market_share,
        reports.broker_cohort_activity,
        reports.price_by_type_and_decade,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_stage(spark, odd_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_physical_plan(job(spark, odd_dir))
    )

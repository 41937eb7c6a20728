"""Tests for merging replayed, late-arriving and incremental batches into the derived tables."""

from datetime import date, timedelta

import pytest

from rooftree.maintenance.current_listings import CurrentListings
from rooftree.maintenance.jobs import remove_repeated_facts
from rooftree.maintenance.market_totals import MarketTotals
from rooftree.maintenance.price_history import PriceHistory
from rooftree.schemas import FACT, FACT_TABLE
from tests.comparison import assert_same_rows, get_file_mtimes, collect_rows
from tests.odd_tables import (
    DAY,
    NAN,
    NEXT_DAY,
    LOCATIONS,
    create_table_df,
    make_location,
    make_staged_row,
    create_star_schema,
)


def test_older_or_replayed_batch_does_not_overwrite_newer_listing(spark, tmp_path):
    newer = make_staged_row(NEXT_DAY, list_price=NAN)
    older = make_staged_row(DAY, list_price=5.0)
    for row in (newer, older, newer):
        CurrentListings(spark, str(tmp_path)).merge_staged(
            create_table_df(spark, "staged_listings", [row])
        )
    assert_same_rows(
        CurrentListings(spark, str(tmp_path)).read(),
        [(1, "for_sale", NEXT_DAY, "02:30:00", None, DAY)],
    )


def test_price_change_closes_current_version_and_replay_is_idempotent(spark, tmp_path):
    days = [DAY + timedelta(days=offset) for offset in (0, 1, 5, 6)]
    listing_key = {"property_id": 1, "status": "for_sale"}
    facts = [
        {**listing_key, "insert_date": day, "list_price": price}
        for day, price in zip(days, (9.0, 9.0, 8.0, 9.0))
    ]
    history = PriceHistory(spark, str(tmp_path))
    for fact in (*facts, facts[2]):
        history.merge(create_table_df(spark, FACT_TABLE, [fact]))
    expected = [
        (1, days[0], days[2], 9.0, None),
        (2, days[2], days[3], 8.0, 9.0),
        (3, days[3], None, 9.0, 8.0),
    ]
    assert_same_rows(history.read().drop(*listing_key), expected)


def test_market_totals_merge_is_idempotent_and_preserves_other_month_partitions(
    spark, tmp_path
):
    location = make_location(LOCATIONS[0])
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    facts = [
        {"insert_date": day, "sk_location": 1, "status": "for_sale", "list_price": 10.0}
        for day in (january, DAY)
    ]
    totals = MarketTotals(spark, str(tmp_path))
    totals.start(
        create_star_schema(
            spark, facts=facts, dim_location=[{"sk_location": 1, **location}]
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / f"month={january}")

    staged_rows = [
        make_staged_row(DAY, list_price=30.0, **location),
        make_staged_row(NEXT_DAY, **location),
    ]
    for batch in (staged_rows[:1], staged_rows, staged_rows):
        totals.merge(create_table_df(spark, "staged_listings", batch))
    expected = [(january, 1, 1, 10.0, 10.0, 10.0), (march, 3, 2, 10.0, 30.0, 20.0)]
    assert_same_rows(totals.read().drop("state", "city", "status"), expected)
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / f"month={january}") == mtimes_before
    )


def test_fact_deduplication_is_idempotent(spark, odd_dir, tmp_path):
    deduplicated_df = remove_repeated_facts(
        spark, odd_dir, target=str(tmp_path / FACT_TABLE)
    ).drop("copies")
    assert sorted(spark.read.parquet(str(tmp_path / FACT_TABLE)).columns) == sorted(
        FACT.names
    )
    assert_same_rows(
        remove_repeated_facts(spark, str(tmp_path)),
        [(*fact, 1) for fact in collect_rows(deduplicated_df)],
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_late_arriving_facts_rebuild_history_regardless_of_merge_order(
    spark, tmp_path, order
):
    def make_fact(day, price, list_time="08:00:00"):
        return dict(
            property_id=1,
            status="for_sale",
            insert_date=date(2024, 1, day),
            list_price=price,
            list_time=list_time,
        )

    batches = [
        [make_fact(1, 10.0), make_fact(4, 10.0), make_fact(5, 30.0)],
        [make_fact(3, 20.0), make_fact(5, 35.0, "09:00:00")],
    ]
    history = PriceHistory(spark, str(tmp_path))
    for batch_index in order:
        history.merge(create_table_df(spark, FACT_TABLE, batches[batch_index]))
    versions_df = history.read().selectExpr(
        "version", "day(valid_from)", "day(valid_to)", "list_price", "previous_price"
    )
    expected = [
        (1, 1, 3, 10.0, None),
        (2, 3, 4, 20.0, 10.0),
        (3, 4, 5, 10.0, 20.0),
        (4, 5, None, 35.0, 10.0),
    ]
    assert_same_rows(versions_df, expected)

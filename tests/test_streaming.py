"""Tests for streaming state across micro-batches and idempotent batch replay."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest

from rooftree.plans.documents import parse_fact_documents
from rooftree.plans.duckdb_sql import CONFORMED_LISTINGS, RECORDS, json_string
from rooftree.plans.star import DIMENSIONS, LOCATION
from rooftree.schemas import FACT_KEYS, FACT_TABLE
from rooftree.sources.scratch import scratch_database
from rooftree.sources.tables import read_staged
from rooftree.streaming.inbox import StreamJob
from rooftree.streaming.intake import ExportJob, LandingJob, WarehouseLoadJob
from rooftree.streaming.jobs import stream_load_star_schema, stream_new_listing_alerts
from rooftree.streaming.monitors import (
    HourlyCounts,
    NewListingAlerts,
    PriceDropWatch,
    SaleRentMatches,
)
from rooftree.streaming.sinks import UpsertSink
from tests.comparison import assert_same_rows, connect_duckdb
from tests.odd_tables import (
    DAY,
    NEXT_DAY,
    create_table_df,
    make_listing,
    make_page_json,
    make_response,
    make_staged_row,
)


@dataclass(frozen=True)
class StreamingJobHarness:
    """Writes test rows to a streaming job's input directory and runs the job."""

    job: StreamJob
    table: str

    def deliver(self, *rows):
        create_table_df(self.job.spark, self.table, list(rows)).write.mode(
            "append"
        ).parquet(f"{self.job.root}/inbox")
        return self.run()

    def run(self):
        self.job.run(f"{self.job.root}/inbox")
        return self.job.read()

    def replay_last_batch(self):
        """Rerun the last batch, simulating a failure between its final write and its checkpoint commit."""
        for commits_dir in Path(self.job.root).glob("**/checkpoint/commits"):
            last_batch_id = max(
                int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return self.run()


def test_landing_quarantines_invalid_responses_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(LandingJob(spark, str(tmp_path)), "listing_responses")
    # The invalid response bodies are synthetic.
    assert harness.deliver(make_response(1, "<html>")).isEmpty()
    harness.deliver(
        make_response(2, make_page_json(make_listing(), make_listing())),
        make_response(3, make_page_json(make_listing(), status=500)),
    )
    assert_same_rows(
        harness.replay_last_batch().select("property_id", "ds"), [("1", DAY)] * 2
    )
    assert_same_rows(
        harness.job.unusable.read().select("response_id", "outcome"),
        [(1, "unreadable"), (3, "bad_status")],
    )


def test_batch_replay_does_not_duplicate_dimension_members_or_facts(spark, tmp_path):
    harness = StreamingJobHarness(
        WarehouseLoadJob(spark, str(tmp_path), scratch_database("test")),
        "staged_listings",
    )
    assert_same_rows(
        harness.deliver(make_staged_row(broker="Oak")).select("sk_broker", "broker"),
        [(1, "Oak")],
    )
    harness.deliver(make_staged_row(broker="Ash"), make_staged_row(broker="Oak"))
    assert_same_rows(
        harness.replay_last_batch().select("sk_broker", "broker"),
        [(1, "Oak"), (1, "Oak"), (2, "Ash")],
    )


def test_batch_replay_does_not_duplicate_documents(spark, tmp_path):
    harness = StreamingJobHarness(ExportJob(spark, str(tmp_path)), FACT_TABLE)
    harness.deliver({"insert_date": DAY}, {"insert_date": DAY})
    assert_same_rows(
        harness.replay_last_batch(), [(f'{{"insert_date":"{DAY}"}}', DAY)] * 2
    )


def test_landing_load_and_export_run_end_to_end(spark, tmp_path):
    landing_job = LandingJob(spark, str(tmp_path / "landing"))
    export_job = ExportJob(spark, str(tmp_path / "export"))
    load_job = WarehouseLoadJob(
        spark, str(tmp_path / "warehouse"), scratch_database("test")
    )
    for index, day in enumerate((DAY, NEXT_DAY)):
        StreamingJobHarness(landing_job, "listing_responses").deliver(
            make_response(index, make_page_json(make_listing(str(index), day)), day)
        )
        load_job.run(landing_job.listings.root)
        export_job.run(f"{load_job.root}/{FACT_TABLE}")
    facts_df = parse_fact_documents(export_job.read()).select(
        "property_id", "insert_date", "sk_date"
    )
    assert_same_rows(facts_df, [(0, DAY, 1), (1, NEXT_DAY, 2)])


def test_small_replay_limits_state_partitions_and_restores_session_config(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 200)
    HourlyCounts(spark, str(tmp_path)).replay(
        read_staged(spark, odd_dir), "ds", deliveries=1
    )
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


def test_alert_is_emitted_by_first_batch_containing_listing(spark, tmp_path):
    harness = StreamingJobHarness(
        NewListingAlerts(spark, str(tmp_path)), "listing_responses"
    )
    assert (
        harness.deliver(
            make_response(9, make_page_json(make_listing("1"), make_listing("1")))
        ).count()
        == 1
    )
    harness.deliver(
        make_response(2, make_page_json(make_listing("1"), make_listing("2")), NEXT_DAY)
    )
    assert_same_rows(
        harness.replay_last_batch().select("property_id", "response_id"),
        [("1", 9), ("2", 2)],
    )


def test_counts_update_after_each_batch_and_include_late_data(spark, tmp_path):
    harness = StreamingJobHarness(HourlyCounts(spark, str(tmp_path)), "staged_listings")
    old_row, new_row = (
        make_staged_row(day, state="North", city="Ash")
        for day in (DAY, DAY + timedelta(days=400))
    )
    assert_same_rows(
        harness.deliver(old_row, new_row).select("date", "listings"),
        [(DAY, 1), (new_row["ds"], 1)],
    )
    harness.deliver(old_row)
    harness.replay_last_batch()
    assert_same_rows(
        harness.deliver(old_row).select("date", "listings"),
        [(DAY, 3), (new_row["ds"], 1)],
    )


def test_offer_is_removed_from_watchlist_when_price_recovers(spark, tmp_path):
    harness = StreamingJobHarness(
        PriceDropWatch(spark, str(tmp_path)), "staged_listings"
    )
    assert harness.deliver(make_staged_row(NEXT_DAY, list_price=95.0)).isEmpty()
    assert_same_rows(
        harness.deliver(make_staged_row(list_price=100.0)),
        [(1, "for_sale", 100.0, NEXT_DAY, 95.0, 0.95)],
    )
    assert harness.deliver(
        make_staged_row(DAY + timedelta(days=2), list_price=96.0)
    ).isEmpty()


def test_offers_match_across_batches_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(
        SaleRentMatches(spark, str(tmp_path)), "staged_listings"
    )
    rental_rows = [
        make_staged_row(DAY + timedelta(days=day_offset), status="for_rent")
        for day_offset in (-8, -7, 7, 8)
    ]
    assert harness.deliver(*rental_rows).isEmpty()
    harness.deliver(make_staged_row(), make_staged_row(), *rental_rows)
    assert_same_rows(harness.replay_last_batch().select("days_apart"), [(-7,), (7,)])


def test_upsert_sink_skips_batches_before_latest_snapshot(spark, tmp_path):
    def make_updates_df(batch_id):
        return spark.range(batch_id, 4).selectExpr("id", f"{batch_id} AS changed_in")

    sink = UpsertSink(
        spark, str(tmp_path), make_updates_df(0).schema, ["id"], whole_every=3
    )
    for batch_id in (0, 1, 2, 2, 3):
        sink.store_batch(make_updates_df(batch_id), batch_id)
    assert_same_rows(sink.read(), [(key, key) for key in range(4)])
    assert len({Path(file).parent for file in sink.read().inputFiles()}) == 2


def test_listing_in_multiple_files_has_one_state_entry(spark, tmp_path):
    responses_df = create_table_df(
        spark,
        "listing_responses",
        [
            make_response(response_id, make_page_json(make_listing()))
            for response_id in range(8)
        ],
    )
    responses_df.repartition(4).write.parquet(str(tmp_path / "inbox"))
    NewListingAlerts(spark, str(tmp_path)).run(str(tmp_path / "inbox"))
    assert len(list(tmp_path.glob("checkpoint/state/[0-9]*"))) == 1
    assert spark.read.load(str(tmp_path / "checkpoint"), "statestore").count() == 1
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


@pytest.mark.parametrize("large", [False, True])
def test_streamed_facts_reference_correct_dimension_members(
    spark, odd_dir, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    has_location_sql = " || ".join(LOCATION.natural_key) + " IS NOT NULL"
    location_columns_sql = ", ".join(
        f"if({has_location_sql}, {column}, NULL)" for column in LOCATION.natural_key
    )
    listing_columns_sql = (
        "ds, list_time, property_id, status, list_price, date, broker, type, year_built"
    )
    facts_df = stream_load_star_schema(spark, odd_dir)
    expected = (
        connect_duckdb(odd_dir)
        .execute(
            f"SELECT {listing_columns_sql}, {location_columns_sql} FROM ({CONFORMED_LISTINGS})"
        )
        .fetchall()
    )
    assert_same_rows(facts_df.drop(*FACT_KEYS), expected)

    rows = facts_df.collect()
    for dimension in DIMENSIONS:
        key_pairs = {
            (row[dimension.key], tuple(row[column] for column in dimension.natural_key))
            for row in rows
        }
        assert all(
            (surrogate_key is None) == (None in natural_key)
            for surrogate_key, natural_key in key_pairs
        )
        surrogate_keys, natural_keys = zip(*(pair for pair in key_pairs if pair[0]))
        assert (
            len(set(surrogate_keys))
            == len(set(natural_keys))
            == len(surrogate_keys)
            >= max(surrogate_keys) - dimension.keeps_null
        )


def test_each_listing_has_one_alert_referencing_a_source_response(spark, odd_dir):
    key_columns_sql = ", ".join(
        map(json_string, ("property_id", "status", "list_date"))
    )
    response_ids_by_key = defaultdict(set)
    for *key, response_id in (
        connect_duckdb(odd_dir)
        .execute(f"SELECT {key_columns_sql}, response_id FROM ({RECORDS})")
        .fetchall()
    ):
        if None not in key:
            response_ids_by_key[tuple(key)].add(response_id)
    alerts = stream_new_listing_alerts(spark, odd_dir).collect()
    assert sorted(alert[:3] for alert in alerts) == sorted(response_ids_by_key)
    assert all(alert.response_id in response_ids_by_key[alert[:3]] for alert in alerts)

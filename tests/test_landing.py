"""Tests for flattening raw responses into staged rows. The malformed bodies and records are synthetic."""

import json
from collections import Counter

import pytest

from rooftree.plans.jobs import land_daily_listings
from rooftree.plans.landing import find_dropped_records, flatten_listings
from rooftree.quality.jobs import audit_responses, quarantine_dropped_records
from rooftree.schemas import STAGED_LISTINGS
from rooftree.sources.response_lines import append_response_lines, read_response_lines
from tests.odd_tables import (
    DAY,
    NEXT_DAY,
    create_table_df,
    make_listing,
    make_page_json,
    make_response,
    write_tables,
)


def create_responses_df(spark, *bodies):
    return create_table_df(
        spark,
        "listing_responses",
        [make_response(response_id, body) for response_id, body in enumerate(bodies)],
    )


def test_flatten_maps_each_source_field_to_its_column(spark):
    address = {
        "line": "1 Elm St",
        "state": "North",
        "city": "Île",
        "postal_code": "00010",
    }
    description = {
        "year_built": 1950,
        "baths": 2.5,
        "stories": 2,
        "beds": 3,
        "garage": 1,
        "type": "condo",
        "name": "Mews",
    }
    record = make_listing(
        property_id=5,
        list_price="120.5",
        tags=["pool", None, "barn"],
        tax_record={"public_record_id": "t1"},
        primary_photo={"href": "p1"},
        branding=[{"name": "First"}, {"name": "Second"}],
        location={"address": address, "county": {"name": "Hill"}},
        description={**description, "lot_sqft": 900, "sqft": 80},
    )
    renamed = {
        "feature": ["pool", None, "barn"],
        "tax_id": "t1",
        "photo": "p1",
        "broker": "First",
        "county": "Hill",
    }
    converted = {
        "property_id": "5",
        "list_price": 120.5,
        "total_sqft": 900,
        "building_sqft": 80,
    }
    unchanged = {
        "status": "for_sale",
        "list_date": record["list_date"],
        "ds": DAY,
        **address,
        **description,
    }
    (row,) = flatten_listings(
        create_responses_df(spark, make_page_json(record))
    ).collect()
    assert row.asDict() == unchanged | renamed | converted


def test_required_key_may_be_null_but_not_missing(spark):
    def make_listing_without(key):
        return {name: value for name, value in make_listing().items() if name != key}

    expected_dropped = [
        ("not_object", None, None),
        ("not_object", None, "gone"),
        ("not_object", None, [make_listing()]),
        ("no_list_date", "1", make_listing(list_date=None)),
        ("other_day", None, make_listing(7, NEXT_DAY)),
        ("no_property_id", None, make_listing_without("property_id")),
        ("no_line", "1", make_listing(location={"address": None})),
        ("no_status", "1", make_listing_without("status")),
    ]
    listing_with_nulls = make_listing(
        None, status=None, location={"address": {"line": None}}
    )
    responses_df = create_responses_df(
        spark,
        make_page_json(
            *(record for _, _, record in expected_dropped), listing_with_nulls
        ),
    )
    assert flatten_listings(responses_df).select(
        "property_id", "status", "line"
    ).collect() == [(None, None, None)]
    dropped_rows = find_dropped_records(responses_df).orderBy("position").collect()
    assert [
        (row.reason, row.property_id, json.loads(row.record)) for row in dropped_rows
    ] == expected_dropped


def test_duplicate_json_key_keeps_last_value(spark):
    body = make_page_json(make_listing()).replace(
        '{"status": 200', '{"status": 500, "status": 200'
    )
    assert flatten_listings(create_responses_df(spark, body)).count() == 1


@pytest.mark.parametrize(
    ("body", "outcome"),
    [
        (None, "unreadable"),
        (make_page_json()[:-1], "unreadable"),
        ("{}", "no_status"),
        ('{"status": 200}', "no_results"),
    ],
)
def test_malformed_response_is_skipped_by_default_and_raises_in_strict_mode(
    spark, body, outcome
):
    responses_df = create_responses_df(spark, make_page_json(make_listing()), body)
    assert flatten_listings(responses_df).count() == 1
    with pytest.raises(
        Exception, match=rf'malformed response \({outcome}\): ."response_id":1,'
    ):
        flatten_listings(responses_df, strict=True).collect()


def test_page_with_trailing_non_whitespace_is_rejected(spark):
    suffixes = [
        '],"x":[1',
        '],"closed":true}',
        "]",
        ",1",
        ",{}]",
        ',{"_seal":""}]',
        ",[1",
        "}",
        " x",
    ]
    assert flatten_listings(
        create_responses_df(
            spark, *(make_page_json(make_listing()) + suffix for suffix in suffixes)
        )
    ).isEmpty()
    assert (
        flatten_listings(
            create_responses_df(spark, f" \n{make_page_json(make_listing())}\r\n")
        ).count()
        == 1
    )


def test_error_status_response_is_skipped_even_in_strict_mode(spark):
    assert flatten_listings(
        create_responses_df(spark, make_page_json(make_listing(), status=429)),
        strict=True,
    ).isEmpty()


def test_flattens_responses_read_from_json_lines(spark, tmp_path):
    responses_df = create_responses_df(
        spark,
        json.dumps(
            json.loads(make_page_json(make_listing("1"), make_listing("2"))), indent=2
        ),
    )
    append_response_lines(responses_df, str(tmp_path))
    listings_df = flatten_listings(
        read_response_lines(spark, str(tmp_path)), strict=True
    )
    assert sorted(listings_df.select("property_id", "ds").collect()) == [
        ("1", DAY),
        ("2", DAY),
    ]


def test_day_without_listings_writes_readable_empty_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"listing_responses": [make_response(1, make_page_json(status=500))]}
    )
    land_daily_listings(spark, data_dir, target=str(tmp_path / "landed"))
    partition_df = spark.read.parquet(str(tmp_path / "landed" / f"ds={DAY}"))
    assert partition_df.schema == STAGED_LISTINGS[:-1] and partition_df.isEmpty()


def test_every_record_is_either_landed_or_quarantined(spark, odd_dir):
    source_counts = Counter()
    for row in audit_responses(spark, odd_dir).dropna(subset="records").collect():
        source_counts[row.ds] += row.records
    landed, quarantined = (
        job(spark, odd_dir).collect()
        for job in (land_daily_listings, quarantine_dropped_records)
    )
    assert Counter(row.ds for row in landed + quarantined) == source_counts
    assert len({(row.response_id, row.position) for row in quarantined}) == len(
        quarantined
    )

"""Flatten nested listing records into the fixed staging schema, and report dropped records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rooftree.functions.conversions import to_number
from rooftree.functions.json_values import json_string, cast_variant
from rooftree.functions.unicode import unescape_unicode
from rooftree.operators.lineage import evaluate_once
from rooftree.plans.responses import OK, explode_listing_records, parse_responses
from rooftree.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STAGED_LISTINGS,
    TEXT,
    build_schema,
)

# The listing record fields read during landing. Required keys are VARIANT, which is SQL null only when the key is
# absent. Numbers are read as strings first, so that numeric strings convert while `true` does not.
LISTING_RECORD_SCHEMA = """struct<
    property_id: variant,
    status: variant,
    list_date: string,
    list_price: string,
    tags: array<string>,
    branding: array<struct<name: string>>,
    primary_photo: struct<href: string>,
    tax_record: struct<public_record_id: string>,
    location: struct<
        address: struct<line: variant, city: string, postal_code: string, state: string>,
        county: struct<name: string>>,
    description: struct<
        name: string, type: string, year_built: string, sqft: string, lot_sqft: string,
        beds: string, baths: string, stories: string, garage: string>>"""

DROPPED_RECORDS = build_schema(
    response_id=BIGINT,
    position=INT,
    ds=DATE,
    reason=TEXT,
    property_id=TEXT,
    record=TEXT,
)


def flatten_listings(
    responses: DataFrame, strict: bool = False, *more: Column
) -> DataFrame:
    """Return one staging row per valid record listed on its response's business date, plus `more` response columns.

    Duplicates are kept. Uses no shuffle or Python UDFs, so it works for both batch and streaming input.
    """
    record = F.col("record")
    valid_df = explode_listing_records(responses, LISTING_RECORD_SCHEMA, strict).filter(
        _drop_reason(record).isNull()
    )
    return valid_df.select(*staged_columns(record), "ds", *more)


def split_landed_and_unusable(responses: DataFrame) -> DataFrame:
    """Parse each body once, returning the `flatten_listings` rows as `landed` and failed responses as `unusable`.

    Exactly one of the two structs is set per row. `unusable` contains all response columns plus `outcome`.
    """
    record = F.col("record")
    unusable = F.when(
        F.col("outcome") != OK, F.struct(*responses.columns, "outcome")
    ).alias("unusable")
    parsed = parse_responses(responses, LISTING_RECORD_SCHEMA).select(
        "ds", unusable, "results"
    )
    records = parsed.select(
        "ds", "unusable", F.explode_outer("results").alias("record")
    )
    landed = F.when(
        F.col("unusable").isNull(), F.struct(*staged_columns(record), "ds")
    ).alias("landed")
    return records.filter(
        F.col("unusable").isNotNull() | _drop_reason(record).isNull()
    ).select(landed, "unusable")


def staged_columns(record: Column) -> list[Column]:
    """Extract the 22 staging columns from a record parsed with `LISTING_RECORD_SCHEMA`."""
    column_mapping = _staging_column_mapping(record)

    def convert_field(field: StructField) -> Column:
        value = column_mapping[field.name]
        return (
            to_number(value)
            if field.dataType == DOUBLE
            else unescape_unicode(value, field.dataType)
        ).alias(field.name)

    return [
        convert_field(field)
        for field in STAGED_LISTINGS
        if field.name in column_mapping
    ]


def find_dropped_records(responses: DataFrame) -> DataFrame:
    """Return the records that `flatten_listings` drops from usable responses, with their full JSON and drop reason."""
    listing = F.col("listing")
    records = explode_listing_records(responses, "variant")
    records = records.withColumn(
        "listing", evaluate_once(cast_variant(F.col("record"), LISTING_RECORD_SCHEMA))
    )
    return records.select(
        "response_id",
        "position",
        "ds",
        _drop_reason(listing).alias("reason"),
        json_string(listing["property_id"]).alias("property_id"),
        unescape_unicode(F.to_json("record")).alias("record"),
    ).filter(F.col("reason").isNotNull())


def _drop_reason(record: Column) -> Column:
    """Return the reason a record is dropped, or null if it is valid."""
    return (
        F.when(record.isNull(), "not_object")
        .when(record["list_date"].isNull(), "no_list_date")
        .when(~record["list_date"].contains(F.col("ds").cast("string")), "other_day")
        .when(record["property_id"].isNull(), "no_property_id")
        .when(record["location"]["address"]["line"].isNull(), "no_line")
        .when(record["status"].isNull(), "no_status")
    )


def _staging_column_mapping(record: Column) -> dict[str, Column]:
    """Map each staging column name to its source field in `record`."""
    address = record["location"]["address"]
    description = record["description"]
    return {
        "property_id": cast_variant(record["property_id"], "string"),
        "status": cast_variant(record["status"], "string"),
        "list_date": record["list_date"],
        "list_price": record["list_price"],
        "feature": record["tags"],
        "broker": F.get(record["branding"], 0)["name"],
        "photo": record["primary_photo"]["href"],
        "tax_id": record["tax_record"]["public_record_id"],
        "line": cast_variant(address["line"], "string"),
        **{key: address[key] for key in ("city", "postal_code", "state")},
        "county": record["location"]["county"]["name"],
        "building_sqft": description["sqft"],
        "total_sqft": description["lot_sqft"],
        **{
            key: description[key]
            for key in (
                "name",
                "type",
                "year_built",
                "beds",
                "baths",
                "stories",
                "garage",
            )
        },
    }

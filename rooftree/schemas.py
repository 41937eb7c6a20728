"""Explicit schemas for all tables. The library never infers a table's schema."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DATE_LIST = ArrayType(DATE)
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
UTC_TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


FETCH_PLANS = build_schema(
    plan_id=BIGINT, endpoints=TEXT_LIST, state_codes=TEXT_LIST, cities=TEXT_LIST
)

LISTING_RESPONSES = build_schema(
    response_id=BIGINT,
    plan_id=BIGINT,
    ds=DATE,
    fetched_at=UTC_TIMESTAMP,
    endpoint=TEXT,
    state_code=TEXT,
    city=TEXT,
    body=TEXT,
)

# Responses to paginated requests, where `page_offset` is the number of most recent listings skipped.
PAGED_RESPONSES = StructType(
    [
        *LISTING_RESPONSES[:-1],
        StructField("page_offset", INT),
        LISTING_RESPONSES["body"],
    ]
)

# The 22 columns of a daily file, plus its business date `ds`.
STAGED_LISTINGS = build_schema(
    property_id=TEXT,
    list_date=TEXT,
    list_price=DOUBLE,
    feature=TEXT_LIST,
    tax_id=TEXT,
    photo=TEXT,
    line=TEXT,
    status=TEXT,
    broker=TEXT,
    year_built=DOUBLE,
    total_sqft=DOUBLE,
    building_sqft=DOUBLE,
    baths=DOUBLE,
    state=TEXT,
    county=TEXT,
    city=TEXT,
    postal_code=TEXT,
    stories=DOUBLE,
    beds=DOUBLE,
    garage=DOUBLE,
    type=TEXT,
    name=TEXT,
    ds=DATE,
)

FACT = build_schema(
    insert_date=DATE,
    list_time=TEXT,
    property_id=BIGINT,
    name=TEXT,
    list_price=DOUBLE,
    feature=TEXT_LIST,
    photo=TEXT,
    line=TEXT,
    status=TEXT,
    total_sqft=DOUBLE,
    building_sqft=DOUBLE,
    baths=INT,
    stories=INT,
    beds=INT,
    garage=INT,
    tax_id=TEXT,
    sk_date=BIGINT,
    sk_location=BIGINT,
    sk_type=BIGINT,
    sk_year_built=BIGINT,
    sk_broker=BIGINT,
)

FACT_KEYS = [name for name in FACT.names if name.startswith("sk_")]
FACT_TABLE = "fact_property_listing"

TABLES = {
    "fetch_plans": FETCH_PLANS,
    "listing_responses": LISTING_RESPONSES,
    "paged_responses": PAGED_RESPONSES,
    "staged_listings": STAGED_LISTINGS,
    "dim_date": build_schema(sk_date=BIGINT, date=DATE, month=DATE, year=INT),
    "dim_broker": build_schema(sk_broker=BIGINT, broker=TEXT, insert_date=DATE),
    "dim_type": build_schema(sk_type=BIGINT, type=TEXT, insert_date=DATE),
    "dim_year_built": build_schema(
        sk_year_built=BIGINT, year_built=INT, insert_date=DATE
    ),
    "dim_location": build_schema(
        sk_location=BIGINT,
        state=TEXT,
        county=TEXT,
        city=TEXT,
        postal_code=TEXT,
        insert_date=DATE,
    ),
    FACT_TABLE: FACT,
}

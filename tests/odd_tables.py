"""Small synthetic tables for the tests, with many deliberately malformed values.

Values have low cardinality, so key collisions, ties and duplicates are far more common than in real data.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rooftree.plans.star import Star
from rooftree.schemas import FACT_TABLE, TABLES

NAN, INF = float("nan"), float("inf")
DAY = date(2024, 3, 10)
NEXT_DAY = date(2024, 3, 11)

LOCATIONS = [
    ("North", "Hill", "Ash", "00010"),
    ("North", "Hill", "Ash", "10"),
    ("North", "Vale", "Ash", "00011"),
    ("South", "Hill", "Ash", "00010"),
    ("South", "", "Île", ""),
]
NEW_LOCATIONS = [
    ("West", "Bay", "ash", "7"),
    ("East", "Bay", "Birch", "7"),
    ("North", None, "Ash", "10"),
    (None,) * 4,
]
BROKERS = [
    "Harbour Realty",
    "HARBOUR REALTY, LLC",
    "Harbor Realty",
    "Harbor Realto",
    "Habror Realty",
    "Café Estates",
    "Café Estates",
    "Oak Homes",
    "Oak Home",
    "oak-homes",
    "Ten Letter",
    "Ten Letters",
    "\U00020000 Garden Homes",
    "Garden Homes",
    "",
    "!?",
    "Long " * 30,
    "Long " * 30 + "x",
]
PROPERTY_TYPES = ["condo", "Condo", "land", ""]
YEARS = [0, -5, 1899, 1950, 1959, 9999]
TAGS = ["pool", "Pool", "barn", "lift", "porch", "sauna", "", "café", None]
PRICES = [
    100.0,
    95.0,
    120.0,
    150.0,
    180.5,
    200.0,
    90.0,
    110.0,
    19.0,
    1.0,
    9000.0,
    0.0,
    -3.0,
    NAN,
    INF,
    -INF,
    None,
]
AREAS = [10.0, 20.0, 30.0, 15.0, 25.0, 12.5, 20.0, 40.0, 0.0, NAN, INF, None]
STATUSES = ["for_sale"] * 6 + ["for_rent"] * 3 + ["FOR_SALE", "", None]
TIMES = ["02:30:00", "02:30:00", "23:59:59", "00:00:00", None]
NAMES = [None, None, "", 'The "Mews"\r\nBlock\\2 \U0001f3e0']
ID_STRINGS = [
    " 7 ",
    "007",
    "+8",
    "-9",
    "9223372036854775807",
    "9223372036854775808",
    "1\n",
    "\t2",
    "1.0",
    "٣",
    "",
    None,
]
COUNTS = [
    1.0,
    2.0,
    2.9,
    -2.9,
    -0.0,
    2147483647.5,
    2147483648.0,
    -2147483648.9,
    NAN,
    INF,
    None,
]
TIMESTAMP_TEMPLATES = [
    *["{}T02:30:00Z", "{}T23:59:59Z", "{}T14:00:00.123456Z", "{} 07:08:09"] * 3,
    *[
        "{}",
        "{}Z",
        "{}T",
        "{}T24:00:00Z",
        "{}T1:02:03",
        "{}T01:02:03.",
        "{}T01:02:03+01:00",
        "{}\n",
        "since {}",
    ],
    *["2024-02-30T01:00:00Z {}", "2024-3-1 {}", "2023-12-31T01:00:00 {}"],
]


def create_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLES[table])


def create_star_schema(spark: SparkSession, **tables: list[dict]) -> Star:
    """Create a star schema from rows keyed by table name. Use `facts` for the fact table."""
    return Star(
        lambda table: create_table_df(
            spark, table, tables.get("facts" if table == FACT_TABLE else table, [])
        )
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table in TABLES:
        pa.parquet.write_table(
            _to_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def make_page_json(*records: object, status: object = 200) -> str:
    return json.dumps({"status": status, "data": {"home_search": {"results": records}}})


def make_listing(
    property_id: object = "1", day: date = DAY, **overrides: object
) -> dict:
    """Build a listing record with all required keys."""
    required = {
        "status": "for_sale",
        "list_date": f"{day}T02:30:00Z",
        "location": {"address": {"line": "1 Elm St"}},
    }
    return {"property_id": property_id, **required, **overrides}


def make_response(
    response_id: int, body: str | None, day: date = DAY, **overrides: object
) -> dict:
    fetched_at = datetime.combine(day + timedelta(days=1), time(0, 30))
    request = {"plan_id": 1, "endpoint": "for-sale", "state_code": "NO", "city": "Ash"}
    return {
        "response_id": response_id,
        "ds": day,
        "fetched_at": fetched_at,
        "body": body,
        **request,
        **overrides,
    }


def make_staged_row(day: date = DAY, **overrides: object) -> dict:
    return {
        "ds": day,
        "list_date": f"{day}T02:30:00Z",
        "property_id": "1",
        "status": "for_sale",
        **overrides,
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_dimensions(rng),
        **_generate_response_tables(rng),
        FACT_TABLE: _generate_facts(rng),
        "staged_listings": _generate_staged_rows(rng),
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table]))


def _dates_from_offsets(*offsets: int) -> list[date]:
    return [DAY + timedelta(days=offset) for offset in offsets]


# The gaps between dates fall on both sides of the jobs' thresholds: 7, 28, 30 and 90 days.
FACT_DAYS = _dates_from_offsets(-160, -92, -91, -90, -61, -30, -29, -9, -8, -2, -1)
STAGED_DAYS = _dates_from_offsets(-1, 0, 1, 7, 8, 25)


def _generate_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    def make_dimension_rows(name: str, values: list[dict]) -> list[dict]:
        keys = [*range(1, len(values)), 2**40]
        days = [*FACT_DAYS, *_dates_from_offsets(60)]
        return [
            {f"sk_{name}": key, **value, "insert_date": rng.choice(days)}
            for key, value in zip(keys, values)
        ]

    dates = [
        {"date": day, "month": day.replace(day=1), "year": day.year}
        for day in FACT_DAYS
    ]
    return {
        "dim_date": make_dimension_rows("date", dates + rng.choice([[], [{}]])),
        "dim_broker": make_dimension_rows(
            "broker", [{"broker": broker} for broker in BROKERS]
        ),
        "dim_type": make_dimension_rows(
            "type", [{"type": property_type} for property_type in PROPERTY_TYPES]
        ),
        "dim_year_built": make_dimension_rows(
            "year_built", [{"year_built": year} for year in YEARS]
        ),
        "dim_location": make_dimension_rows(
            "location", [make_location(location) for location in LOCATIONS]
        ),
    }


def make_location(values: tuple) -> dict:
    return dict(zip(("state", "county", "city", "postal_code"), values))


def _generate_common_columns(rng: random.Random) -> dict:
    choice = rng.choice
    return {
        "name": choice(NAMES),
        "list_price": choice(PRICES),
        "feature": choice([None, [], [None], *[rng.choices(TAGS, k=3)] * 5]),
        "photo": choice([None, "", *[f"p{rng.randrange(150)}"] * 4]),
        "line": choice(
            [
                None,
                "",
                " ",
                choice(["%d élm st", " %d ÉLM ST ", "%d Élm St"]) % rng.randrange(250),
            ]
        ),
        "tax_id": choice([None, None, "", f"t{rng.randrange(1000)}"]),
        "status": choice(STATUSES),
        "total_sqft": choice(AREAS),
        "building_sqft": choice(AREAS),
    }


def _generate_facts(rng: random.Random) -> list[dict]:
    def sample_foreign_key(members: list) -> int | None:
        return rng.choice(
            [*[1] * len(members), *range(1, len(members)), 2**40, 999, None]
        )

    rows = [
        {
            **_generate_common_columns(rng),
            "insert_date": rng.choice(FACT_DAYS),
            "list_time": rng.choice(TIMES),
            "property_id": rng.choice(
                [*range(60), *[7] * 20, 2**63 - 1, -(2**63), None]
            ),
            **{
                column: rng.choice([1, 1, 1, 2, -1, None])
                for column in ("baths", "stories", "beds", "garage")
            },
            "sk_date": sample_foreign_key(FACT_DAYS),
            "sk_location": sample_foreign_key(LOCATIONS),
            "sk_type": sample_foreign_key(PROPERTY_TYPES),
            "sk_year_built": sample_foreign_key(YEARS),
            "sk_broker": sample_foreign_key(BROKERS),
        }
        for _ in range(900)
    ]
    return rows + rng.choices(rows, k=100)


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_generate_common_columns(rng),
            **make_location(rng.choice(LOCATIONS + NEW_LOCATIONS)),
            "ds": day,
            "list_date": rng.choice(TIMESTAMP_TEMPLATES).format(day),
            "property_id": rng.choice([*map(str, range(50, 80)), *ID_STRINGS]),
            "broker": rng.choice(
                [*BROKERS[:4], "Ａ", "\U00020000", "a", "B", " ", None]
            ),
            "type": rng.choice([*PROPERTY_TYPES, "cabin", None]),
            "year_built": rng.choice([1950.0, 1950.9, 200.0, 1000.0, *COUNTS]),
            **{
                column: rng.choice(COUNTS)
                for column in ("baths", "stories", "beds", "garage")
            },
        }
        for day in rng.choices(STAGED_DAYS, weights=[1, 2, 20, 20, 20, 20], k=400)
    ]
    return rows + rng.choices(rows, k=40)


def _generate_api_record(rng: random.Random, day: date) -> object:
    def fuzz_object(**fields: object) -> object:
        """Build an object with randomly missing or null fields, or occasionally return a non-object value."""
        sampled_fields = {
            key: value if rng.random() > 0.05 else None
            for key, value in fields.items()
            if rng.random() > 0.05
        }
        return (
            sampled_fields
            if rng.random() > 0.05
            else rng.choice([None, "see brochure", [sampled_fields], 3])
        )

    choice = rng.choice
    numbers = [
        1,
        2,
        2.5,
        "3",
        " 4.5 ",
        "2F",
        "on request",
        "",
        True,
        [1],
        {"amount": 1},
        1e25,
    ]
    state, county, city, postal_code = choice(LOCATIONS + NEW_LOCATIONS)
    return fuzz_object(
        property_id=choice([*map(str, range(12)), 5, {"id": 5}, ""]),
        status=choice([*STATUSES, False]),
        list_date=choice(
            [
                choice(TIMESTAMP_TEMPLATES).format(
                    day - timedelta(days=choice([0, 0, 0, 1, 2, -1]))
                )
            ]
            * 19
            + [[str(day)]]
        ),
        list_price=choice([100, 100.0, 90, *numbers]),
        tags=choice(
            [[], "none listed", [1, True, {"a": [None]}], rng.choices(TAGS, k=3)]
        ),
        branding=choice(
            [
                [],
                {"name": "x"},
                ["x"],
                [fuzz_object(name=choice([*BROKERS, "New"])), {"name": "second"}],
            ]
        ),
        primary_photo=fuzz_object(href="p1"),
        tax_record=fuzz_object(public_record_id=choice(["t1", 12])),
        location=fuzz_object(
            address=fuzz_object(
                line="1 Elm St",
                state=state,
                city=city,
                postal_code=postal_code,
                point={"lat": 1},
            ),
            county=fuzz_object(name=county),
        ),
        description=fuzz_object(
            name=choice(NAMES),
            type=choice([*PROPERTY_TYPES, "cabin"]),
            **{
                key: choice(numbers)
                for key in (
                    "year_built",
                    "sqft",
                    "lot_sqft",
                    "beds",
                    "baths",
                    "stories",
                    "garage",
                )
            },
        ),
        **choice([{}, {}, {"Status": "decoy", "location.address": {}, "": {"": 1}}]),
    )


def _generate_response_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_body(day: date) -> str | None:
        records = [
            _generate_api_record(rng, day) for _ in range(rng.choice([0, 1, 5, 10, 20]))
        ]
        valid_body = make_page_json(*records)
        return rng.choice(
            [
                *[valid_body] * 20,
                json.dumps(
                    json.loads(valid_body), indent=1, ensure_ascii=False
                ).replace("\n", "\r\n"),
                *(
                    make_page_json(*records, status=status)
                    for status in (200.0, "200", 200.5, 500, None, True, 2**31, [200])
                ),
                *(
                    None,
                    "",
                    " \n",
                    "\t",
                    "<html>",
                    "null",
                    "[]",
                    valid_body[:-1],
                    f"{valid_body}}}",
                    f"{valid_body},{valid_body}",
                ),
                valid_body.replace("status", "Status", 1),
                '{"status": 200, "data": null}',
                '{"status": 200, "data": {"home_search": {"results": {}}}}',
            ]
        )

    responses = [
        make_response(
            response_id,
            generate_body(day),
            day,
            plan_id=rng.choice([1, 1, 2, 9]),
            endpoint=rng.choice(["for-sale", "for-rent", "007", "a/b=c", ""]),
            city=rng.choice(["Ash", "Ash", "Île"]),
            fetched_at=datetime.combine(day, time())
            + timedelta(minutes=rng.choice([150, 1440, 1455, 1590.5, 2900])),
        )
        for response_id, day in enumerate(
            rng.choices(_dates_from_offsets(-1, 0, 1, 4), k=200)
        )
    ]
    responses += [
        make_response(1000, make_page_json(*[make_listing()] * 199)),
        make_response(1001, make_page_json(*[make_listing()] * 199, None)),
        make_response(
            1002,
            make_page_json(
                *[make_listing()] * 200, make_listing(day=DAY - timedelta(days=1))
            ),
        ),
        make_response(1003, make_page_json(*["gone"] * 200)),
        make_response(1004, make_page_json(status=429), DAY + timedelta(days=2)),
    ]
    plans = [
        {
            "plan_id": 1,
            "endpoints": ["for-sale", None, "for-rent"],
            "state_codes": ["NO"] * 3,
            "cities": ["Ash"] * 2,
        },
        {
            "plan_id": 2,
            "endpoints": ["007", "007"],
            "state_codes": [None, "NO"],
            "cities": ["Ash", "Île", "Birch"],
        },
        {"plan_id": 3, "endpoints": [], "state_codes": ["NO"], "cities": ["Ash"]},
        {"plan_id": 4, "endpoints": ["for-sale"], "state_codes": [], "cities": []},
    ]
    paged_responses = [
        {
            **rng.choice([*responses[:30], *responses[-5:] * 4]),
            "response_id": response_id,
            "page_offset": offset,
        }
        for response_id, offset in enumerate(
            rng.choices([0, 0, 150, 200, 400, 900], k=80), 2_000
        )
    ]
    return {
        "listing_responses": responses,
        "paged_responses": paged_responses,
        "fetch_plans": plans,
    }

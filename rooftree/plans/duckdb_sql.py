"""Independent DuckDB SQL implementations of the warehouse jobs, run on the same tables to verify results in tests."""

JSON_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def iso_date(expr: str) -> str:
    is_iso_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_format} THEN try_cast({expr} AS DATE) END"


def json_string(path: str) -> str:
    return f"CASE WHEN json_type(record, '$.{path}') = 'VARCHAR' THEN record ->> '$.{path}' END"


def json_number(path: str) -> str:
    return f"CASE WHEN json_type(record, '$.{path}') IN {JSON_NUMBERS} THEN (record ->> '$.{path}')::DOUBLE END"


CLASSIFIED_RESPONSES = f"""
SELECT * EXCLUDE (body, document),
       CASE WHEN json_type(document, '$.status') IN {JSON_NUMBERS} THEN (document ->> '$.status')::DOUBLE END AS code,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN NOT json_exists(document, '$.status') THEN 'no_status'
            WHEN code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_type(document, '$.data.home_search.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN json_extract(document, '$.data.home_search.results[*]') END AS results
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM listing_responses)
"""

RECORDS = f"""
SELECT * EXCLUDE (results), unnest(results) AS record, (generate_subscripts(results, 1) - 1)::INT AS position
FROM ({CLASSIFIED_RESPONSES})
"""

STAGED_COLUMNS = """
       record ->> '$.property_id' AS property_id,
       record ->> '$.list_date' AS list_date,
       try_cast(record ->> '$.list_price' AS DOUBLE) AS list_price,
       CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS feature,
       record ->> '$.tax_record.public_record_id' AS tax_id,
       record ->> '$.primary_photo.href' AS photo,
       record ->> '$.location.address.line' AS line,
       record ->> '$.status' AS status,
       record ->> '$.branding[0].name' AS broker,
       try_cast(record ->> '$.description.year_built' AS DOUBLE) AS year_built,
       try_cast(record ->> '$.description.lot_sqft' AS DOUBLE) AS total_sqft,
       try_cast(record ->> '$.description.sqft' AS DOUBLE) AS building_sqft,
       try_cast(record ->> '$.description.baths' AS DOUBLE) AS baths,
       record ->> '$.location.address.state' AS state,
       record ->> '$.location.county.name' AS county,
       record ->> '$.location.address.city' AS city,
       record ->> '$.location.address.postal_code' AS postal_code,
       try_cast(record ->> '$.description.stories' AS DOUBLE) AS stories,
       try_cast(record ->> '$.description.beds' AS DOUBLE) AS beds,
       try_cast(record ->> '$.description.garage' AS DOUBLE) AS garage,
       record ->> '$.description.type' AS type,
       record ->> '$.description.name' AS name
"""

LANDING_RECORDS = f"""
FROM ({RECORDS})
WHERE json_exists(record, '$.property_id') AND json_exists(record, '$.status')
  AND json_exists(record, '$.location.address.line') AND contains(record ->> '$.list_date', ds::VARCHAR)
"""

LANDED_LISTINGS = f"SELECT {STAGED_COLUMNS}, ds {LANDING_RECORDS}"

STITCHED_LISTINGS = f"""
WITH listing_responses AS (FROM paged_responses),
     shown AS (SELECT [endpoint, state_code, city] AS request, response_id, {STAGED_COLUMNS}, ds {LANDING_RECORDS}),
     counted AS (SELECT *, count(*) AS copies FROM shown GROUP BY ALL)
SELECT * EXCLUDE (request, copy)
FROM (SELECT DISTINCT * EXCLUDE (response_id, copies), unnest(range(copies)) AS copy FROM counted)
"""

ARCHIVED_DOCUMENT_COUNTS = f"""
WITH listing_responses AS (
    SELECT * REPLACE (translate(body, chr(13) || chr(10), '  ') AS body) FROM main.listing_responses
    WHERE trim(body, ' ' || chr(13) || chr(10)) <> '')
SELECT ds, endpoint, count(*) AS documents, count(*) FILTER (outcome = 'unreadable') AS unreadable,
       count(*) FILTER (outcome = 'ok') AS usable, coalesce(sum(len(results)), 0)::BIGINT AS records
FROM ({CLASSIFIED_RESPONSES}) GROUP BY ALL
"""

REQUESTS = """
SELECT plan_id, (e - 1)::INT AS endpoint_position, (m - 1)::INT AS market_position, endpoints[e] AS endpoint,
       state_codes[m] AS state_code, cities[m] AS city, 0 AS page_offset, 200 AS page_limit, 'newest' AS sort_order
FROM (SELECT *, generate_subscripts(cities, 1) AS m
      FROM (SELECT *, generate_subscripts(endpoints, 1) AS e FROM fetch_plans))
WHERE endpoint IS NOT NULL AND state_code IS NOT NULL AND city IS NOT NULL
"""


def build_conform_sql(source: str) -> str:
    int_columns = ("year_built", "baths", "stories", "beds", "garage")
    return f"""
SELECT *,
       {iso_date("split_part(list_date, ' ', 1)")} AS date,
       CASE WHEN date IS NULL THEN NULL
            WHEN NOT contains(list_date, ' ') THEN '00:00:00'
            WHEN regexp_full_match(list_date[12:], '([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}([.][0-9]+)?')
                THEN list_date[12:19] END AS list_time
FROM (SELECT * REPLACE (
          CASE WHEN regexp_full_match(property_id, ' *[+-]?[0-9]+ *') THEN try_cast(property_id AS BIGINT) END
              AS property_id,
          translate(list_date, 'TZ', ' ') AS list_date,
          {", ".join(f"try_cast(trunc({column}) AS INT) AS {column}" for column in int_columns)})
      FROM {source})
"""


CONFORMED_LISTINGS = build_conform_sql("staged_listings")

NEWEST_LISTINGS = f"""
SELECT status, state, city,
       row_number() OVER (PARTITION BY status, state, city
                          ORDER BY date DESC, list_time DESC, landed_id, list_price)::INT AS position,
       landed_id AS property_id, date, list_time, list_price
FROM ({build_conform_sql("(SELECT *, property_id AS landed_id FROM staged_listings)")})
WHERE status IN ('for_sale', 'for_rent') AND state IS NOT NULL AND city IS NOT NULL
QUALIFY position <= 200
"""

# Natural key columns per dimension, in the sort order used to assign surrogate keys.
NATURAL_KEYS = {
    "date": ["date"],
    "broker": ["broker"],
    "type": ["type"],
    "year_built": ["year_built"],
    "location": ["city", "state", "county", "postal_code"],
}


def build_load_ctes(source: str, into_empty: bool = False) -> str:
    """Build a WITH clause defining the conformed `listings`, each loaded dimension as `all_<name>`, and `new_facts`."""
    ctes = [f"listings AS ({build_conform_sql(source)})"]
    for name, keys in NATURAL_KEYS.items():
        existing = f"(SELECT * FROM dim_{name} WHERE {not into_empty})"
        is_member = (
            "true"
            if name == "date"
            else " AND ".join(f"{key} IS NOT NULL" for key in keys)
        )
        keys_match = " AND ".join(
            f"known.{key} IS NOT DISTINCT FROM seen.{key}" for key in keys
        )
        ctes.append(f"""all_{name} AS (
            {existing} UNION ALL BY NAME
            SELECT *, (SELECT coalesce(max(sk_{name}), 0) FROM {existing})
                      + row_number() OVER (ORDER BY insert_date, {", ".join(keys)} NULLS FIRST) AS sk_{name}
            FROM (SELECT {", ".join(keys)}, min(ds) AS insert_date FROM listings WHERE {is_member} GROUP BY ALL) seen
            WHERE NOT EXISTS (FROM {existing} known WHERE {keys_match}))""")
    joins = " ".join(
        f"LEFT JOIN all_{name} USING ({', '.join(keys)})"
        for name, keys in NATURAL_KEYS.items()
    )
    ctes.append(f"""new_facts AS (
        SELECT ds AS insert_date, list_time, property_id, name, list_price, feature, photo, line, status, total_sqft,
               building_sqft, baths, stories, beds, garage, tax_id,
               sk_date, sk_location, sk_type, sk_year_built, sk_broker
        FROM listings {joins})""")
    return "WITH " + ",\n".join(ctes)


_STAGED_LOAD_CTES = build_load_ctes("staged_listings")
_STAGED_INITIAL_LOAD_CTES = build_load_ctes("staged_listings", into_empty=True)

EXTENDED_DATES = f"""{_STAGED_LOAD_CTES}
FROM dim_date UNION ALL
SELECT sk_date, date, date_trunc('month', date)::DATE, year(date)::INT FROM all_date WHERE insert_date IS NOT NULL
"""
EXTENDED_BROKERS = f"{_STAGED_LOAD_CTES} FROM all_broker"
EXTENDED_TYPES = f"{_STAGED_LOAD_CTES} FROM all_type"
EXTENDED_YEARS = f"{_STAGED_LOAD_CTES} FROM all_year_built"
EXTENDED_LOCATIONS = f"{_STAGED_LOAD_CTES} FROM all_location"

FACTS_AFTER_APPEND = (
    f"{_STAGED_LOAD_CTES} FROM fact_property_listing UNION ALL FROM new_facts"
)

FACTS_AFTER_RELOAD = f"""{_STAGED_LOAD_CTES}
FROM fact_property_listing WHERE insert_date NOT IN (SELECT ds FROM staged_listings) UNION ALL FROM new_facts
"""

FACTS_OF_RESPONSES = f"{build_load_ctes(f'({LANDED_LISTINGS})')} FROM new_facts"

FACTS_AFTER_RESUME = f"""{_STAGED_INITIAL_LOAD_CTES}
SELECT insert_date, list_time, property_id, status, list_price, sk_date, sk_location, sk_type, sk_year_built, sk_broker
FROM new_facts
"""

_MEMBER_TEXTS = {name: name for name in NATURAL_KEYS} | {
    "location": "concat_ws('|', state, county, city, postal_code)"
}

REBUILT_MEMBERS = _STAGED_INITIAL_LOAD_CTES + " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, sk_{name} AS sk, {expr}::VARCHAR AS member, insert_date AS first_ds,
           (SELECT count(*) FROM new_facts WHERE new_facts.sk_{name} = all_{name}.sk_{name}) AS facts
    FROM all_{name}""" for name, expr in _MEMBER_TEXTS.items())

STAGING_AFTER_REPEATED_LOAD = """
FROM staged_listings UNION ALL FROM staged_listings WHERE ds = (SELECT max(ds) FROM staged_listings)
"""

LISTINGS_OF_EVENING_RUN = "FROM staged_listings WHERE ds = DATE '2024-03-10'"

DAY_OUTCOMES = f"""
WITH days AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM listing_responses),
     planned AS (SELECT DISTINCT plan_id, endpoint, state_code, city FROM ({REQUESTS})),
     answers AS (SELECT DISTINCT planned.*, ds FROM planned NATURAL JOIN ({CLASSIFIED_RESPONSES}) WHERE outcome = 'ok'),
     landed AS ({LANDED_LISTINGS}),
     counted AS (
        SELECT ds, (SELECT count(*) FROM planned) AS requests,
               (SELECT count(*) FROM answers WHERE answers.ds = days.ds) AS answered,
               (SELECT count(*) FROM listing_responses WHERE listing_responses.ds = days.ds) AS responses,
               (SELECT count(*) FROM landed WHERE landed.ds = days.ds) AS kept
        FROM days)
SELECT * EXCLUDE (kept),
       CASE WHEN requests > 0 AND answered = 0 THEN 'failed' WHEN answered < requests THEN 'partial' ELSE 'ok' END
           AS outcome,
       if(outcome = 'failed', NULL, kept) AS listings
FROM counted
"""

PLANS_AFTER_REGISTERING = f"""
WITH markets AS (
        SELECT unnest(state_codes) AS state_code, unnest(cities) AS city FROM fetch_plans
        UNION VALUES ('ZE', 'Ambrevale'), ('QV', 'Port Ilvenmere')),
     lacking AS (
        SELECT state_code, city, list(endpoint ORDER BY endpoint) AS endpoints
        FROM (FROM markets, unnest(['for-sale', 'for-rent']) named(endpoint))
        ANTI JOIN ({REQUESTS}) USING (endpoint, state_code, city)
        WHERE state_code IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
FROM fetch_plans
UNION ALL
SELECT (SELECT coalesce(max(plan_id), 0) FROM fetch_plans)
           + row_number() OVER (ORDER BY array_to_string(endpoints, ',')),
       endpoints, list(state_code ORDER BY state_code, city), list(city ORDER BY state_code, city)
FROM lacking GROUP BY endpoints
"""

"""What the quality checks return, stated independently in DuckDB SQL. The tests compare both."""

from rooftree.plans.duckdb_sql import (
    CONFORMED_LISTINGS,
    JSON_NUMBERS,
    CLASSIFIED_RESPONSES,
    LANDED_LISTINGS,
    NATURAL_KEYS,
    RECORDS,
    REQUESTS,
    STAGED_COLUMNS,
    build_conform_sql,
    iso_date,
    json_number,
    json_string,
)
from rooftree.schemas import DOUBLE, STAGED_LISTINGS

RESPONSE_OUTCOMES = f"""
SELECT response_id, ds, outcome, CASE WHEN code = trunc(code) THEN try_cast(code AS INT) END AS body_status,
       len(results)::INT AS records, (fetched_at::DATE - ds - 1)::INT AS days_late
FROM ({CLASSIFIED_RESPONSES})
"""

COVERAGE_GAPS = f"""
WITH days AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM listing_responses),
     due AS (SELECT DISTINCT plan_id, endpoint, state_code, city, ds FROM ({REQUESTS}), days)
SELECT plan_id, endpoint, state_code, city, ds, count(response_id) AS attempts
FROM due LEFT JOIN ({CLASSIFIED_RESPONSES}) USING (plan_id, endpoint, state_code, city, ds)
GROUP BY ALL HAVING count(*) FILTER (outcome = 'ok') = 0
"""

FULL_PAGES = f"""
SELECT response_id, ds, endpoint, state_code, city, count(*)::INT AS records,
       (count(*) FILTER (day = ds))::INT AS day_records, min(day) AS oldest_day,
       count(*) FILTER (day < ds) = 0 AS may_miss
FROM (SELECT *, {iso_date("left(record ->> '$.list_date', 10)")} AS day FROM ({RECORDS}))
GROUP BY ALL HAVING count(*) >= 200
"""

FOLLOW_UP_REQUESTS = f"""
WITH listing_responses AS (
        SELECT *, 0 AS page_offset FROM main.listing_responses UNION ALL BY NAME FROM paged_responses),
     days AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM listing_responses),
     due AS (SELECT DISTINCT plan_id, endpoint, state_code, city, ds FROM ({REQUESTS}), days),
     pages AS (
        SELECT plan_id, endpoint, state_code, city, ds, page_offset, page_offset + len(results) AS page_end,
               list_min([{iso_date("left(record ->> '$.list_date', 10)")} FOR record IN results]) < ds AS reaches_back
        FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'ok'),
     ends AS (SELECT *, 0 AS reach FROM due UNION SELECT * EXCLUDE (page_offset, reaches_back) FROM pages),
     uncovered AS (
        SELECT ends.* FROM ends LEFT JOIN pages USING (plan_id, endpoint, state_code, city, ds)
        GROUP BY ALL HAVING count(*) FILTER (page_offset <= reach AND reach < page_end) = 0),
     reached AS (SELECT due.*, min(reach) AS reach FROM due NATURAL JOIN uncovered GROUP BY ALL)
SELECT plan_id, endpoint, state_code, city, ds, reach::INT AS page_offset, 200 AS page_limit, 'newest' AS sort_order,
       if(reach = 0, 'unanswered', 'truncated') AS reason
FROM reached LEFT JOIN pages USING (plan_id, endpoint, state_code, city, ds)
GROUP BY plan_id, endpoint, state_code, city, ds, reach
HAVING count(*) FILTER (page_end <= reach AND reaches_back OR page_end = reach AND reach < pages.page_offset + 200) = 0
"""

LATE_LISTINGS = f"""
WITH sightings AS (
    SELECT {json_string("property_id")} AS property_id, {json_string("status")} AS status,
           {json_string("list_date")} AS list_date, {iso_date("left(list_date, 10)")} AS list_day,
           ds, response_id, position, {json_number("list_price")} AS list_price
    FROM ({RECORDS}) WHERE json_exists(record, '$.location.address.line'))
SELECT property_id, status, list_date, list_day, ds AS seen_ds, response_id, list_price,
       (ds - list_day)::INT AS days_late
FROM sightings ANTI JOIN (FROM sightings WHERE ds = list_day) USING (property_id, status, list_date)
WHERE property_id IS NOT NULL AND status IS NOT NULL AND ds > list_day
QUALIFY row_number() OVER (PARTITION BY property_id, status, list_date ORDER BY ds, response_id, position) = 1
"""

LATE_STAGED_ROWS = f"""
SELECT {STAGED_COLUMNS}, list_day AS ds
FROM ({LATE_LISTINGS}) late JOIN ({RECORDS}) USING (response_id)
WHERE {json_string("property_id")} = late.property_id AND {json_string("status")} = late.status
  AND {json_string("list_date")} = late.list_date AND json_exists(record, '$.location.address.line')
QUALIFY row_number() OVER (PARTITION BY late.property_id, late.status, late.list_date ORDER BY position) = 1
"""

DAYS_WITH_LATE_ROWS = f"""
WITH late AS ({LATE_STAGED_ROWS}),
     held AS (FROM staged_listings UNION ALL FROM ({LANDED_LISTINGS}) ANTI JOIN staged_listings USING (ds))
FROM held SEMI JOIN late USING (ds)
UNION ALL FROM late ANTI JOIN held USING (property_id, status, list_date, ds)
"""

FIELD_KINDS_BY_DAY = f"""
WITH RECURSIVE fields AS (
    SELECT ds, NULL::VARCHAR AS path, record AS value, json_type(record) AS type, 0 AS depth FROM ({RECORDS})
    UNION ALL
    SELECT ds, concat_ws('.', fields.path, child.key), child.value, child.type, depth + 1
    FROM fields, json_each(fields.value) child WHERE fields.type = 'OBJECT' AND depth < 3)
SELECT ds, path, kind, count(*) AS occurrences, ds = min(ds) OVER (PARTITION BY path, kind) AS is_new
FROM (SELECT *, CASE WHEN type IN {JSON_NUMBERS} THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
                     ELSE lower(type) END AS kind
      FROM fields WHERE depth > 0)
GROUP BY ds, path, kind
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT ds, '{column.name}' AS column_name, count(*) AS row_count, count(*) - count({column.name}) AS null_count,
           count(*) FILTER ({"false" if column.dataType == DOUBLE else f"length({column.name}) = 0"}) AS empty_count,
           count(DISTINCT {column.name}) AS distinct_count
    FROM staged_listings GROUP BY ds"""
    for column in STAGED_LISTINGS
    if column.name != "ds"
)

_CONVERSION_SOURCES = {
    "property_id": "property_id",
    "date": "list_date",
    "list_time": "list_date",
}

CONVERSION_LOSSES = (
    f"WITH listings AS ({build_conform_sql('(SELECT *, s AS source FROM staged_listings s)')})"
    + (
        " UNION ALL ".join(
            f"""
        SELECT ds, '{column}' AS column_name, count(before) AS source_values,
               count(before) FILTER ({column} IS NULL) AS nulled,
               count(*) FILTER ({"false" if column in _CONVERSION_SOURCES else f"{column} <> before"}) AS truncated
        FROM (SELECT *, source.{_CONVERSION_SOURCES.get(column, column)} AS before FROM listings) GROUP BY ds"""
            for column in (
                *_CONVERSION_SOURCES,
                "year_built",
                "baths",
                "stories",
                "beds",
                "garage",
            )
        )
    )
)

MEMBER_PREVIEW = f"WITH listings AS ({CONFORMED_LISTINGS})" + " UNION ALL ".join(f"""
    SELECT ds, '{name}' AS dimension, count(DISTINCT member) FILTER (is_member) AS day_members,
           count(DISTINCT member) FILTER (is_member AND is_new) AS new_members,
           ((SELECT count(*) FROM dim_{name}) + sum(new_members) OVER (ORDER BY ds))::BIGINT AS members_after,
           count(*) FILTER (keyless) AS keyless_rows
    FROM (SELECT ds, [{", ".join(parts)}] AS member, list_count(member) < {len(parts)} AS keyless,
                 NOT keyless OR '{name}' = 'date' AS is_member,
                 ds = min(ds) OVER (PARTITION BY {", ".join(parts)}) AND NOT EXISTS (
                     FROM dim_{name} known
                     WHERE {" AND ".join(f"known.{part} IS NOT DISTINCT FROM listings.{part}" for part in parts)}
                 ) AS is_new
          FROM listings)
    GROUP BY ds""" for name, parts in NATURAL_KEYS.items())

RECONCILIATION = f"""
WITH staged AS (SELECT ds, property_id, status, list_price FROM ({CONFORMED_LISTINGS})),
     facts AS (SELECT insert_date AS ds, property_id, status, list_price FROM fact_property_listing)
SELECT ds, count(*) FILTER (side = 'staged') AS staged_rows, count(*) FILTER (side = 'fact') AS fact_rows,
       count(*) FILTER (side = 'both') AS matched_rows,
       staged_rows - matched_rows AS only_staged, fact_rows - matched_rows AS only_fact
FROM (SELECT ds, 'staged' AS side FROM staged UNION ALL SELECT ds, 'fact' FROM facts
      UNION ALL SELECT ds, 'both' FROM (FROM staged INTERSECT ALL FROM facts))
GROUP BY ds
"""

KEY_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, (SELECT count(*) FROM dim_{name}) AS members,
           (SELECT count(*) FROM dim_{name} ANTI JOIN fact_property_listing USING (sk_{name})) AS unused_members,
           count(*) - count(f.sk_{name}) AS null_key_facts, count(f.sk_{name}) - count(d.sk_{name}) AS orphan_facts,
           count(d.sk_{name}) AS matched_facts,
           count(*) FILTER (f.insert_date < d.{"date" if name == "date" else "insert_date"}) AS early_facts
    FROM fact_property_listing f LEFT JOIN dim_{name} d ON f.sk_{name} = d.sk_{name}"""
    for name in NATURAL_KEYS
)

VOLUME_CHECKS = """
WITH days AS (
    SELECT unnest(generate_series(min(insert_date), max(insert_date), INTERVAL 1 DAY))::DATE AS insert_date
    FROM fact_property_listing),
counts AS (
    SELECT insert_date, (SELECT count(*) FROM fact_property_listing f WHERE f.insert_date = days.insert_date) AS facts
    FROM days)
SELECT *, median(facts) OVER (ORDER BY insert_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual,
       CASE WHEN facts = 0 THEN 'missing' WHEN usual IS NULL THEN 'normal' WHEN facts < usual / 2 THEN 'low'
            WHEN facts > usual * 1.5 THEN 'high' ELSE 'normal' END AS verdict
FROM counts
"""

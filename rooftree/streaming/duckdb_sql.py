"""Batch DuckDB SQL equivalents of the streaming sinks' final contents, used as reference results in the tests."""

from rooftree.plans.duckdb_sql import CONFORMED_LISTINGS, CLASSIFIED_RESPONSES
from rooftree.schemas import FACT

_NAMES_IF_PRESENT = ", ".join(
    f"if({name} IS NULL, NULL, '{name}')" for name in sorted(FACT.names)
)

FACTS_WITH_FIELD_NAMES = f"SELECT *, concat_ws(',', {_NAMES_IF_PRESENT}) AS field_names FROM fact_property_listing"

HOURLY_COUNTS = f"""
SELECT state, city, status, date, hour(list_time::TIME)::INT AS hour, count(*) AS listings,
       avg(list_price) FILTER (isfinite(list_price) AND list_price > 0) AS mean_price
FROM ({CONFORMED_LISTINGS}) WHERE list_time || state || city || status IS NOT NULL GROUP BY ALL
"""

FAILURE_RATES = f"""
SELECT endpoint, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start, count(*) AS responses,
       count(*) FILTER (outcome <> 'ok') AS failures, avg((outcome <> 'ok')::INT) AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({CLASSIFIED_RESPONSES})) GROUP BY ALL
"""

PRICE_DROPS = f"""
SELECT property_id, status, max(list_price) OVER (PARTITION BY property_id, status) AS peak_price, date AS latest_date,
       list_price AS latest_price, list_price / peak_price AS price_ratio
FROM ({CONFORMED_LISTINGS})
WHERE property_id IS NOT NULL AND status IS NOT NULL AND date IS NOT NULL AND isfinite(list_price) AND list_price > 0
QUALIFY row_number() OVER (PARTITION BY property_id, status ORDER BY date DESC, list_time DESC, list_price DESC) = 1
    AND 20 * list_price <= 19 * peak_price
"""

SALE_RENT_MATCHES = f"""
WITH listings AS (SELECT DISTINCT property_id, status, ds FROM ({CONFORMED_LISTINGS}))
SELECT property_id, s.ds AS sale_day, r.ds AS rent_day, (r.ds - s.ds)::INT AS days_apart
FROM listings s JOIN listings r USING (property_id)
WHERE s.status = 'for_sale' AND r.status = 'for_rent' AND abs(r.ds - s.ds) <= 7
"""

"""What the maintained tables hold, computed all at once in DuckDB SQL. The tests compare both."""

from rooftree.plans.duckdb_sql import (
    CONFORMED_LISTINGS,
    CLASSIFIED_RESPONSES,
    RECORDS,
    json_number,
    json_string,
)

DISTINCT_FACTS = "SELECT *, count(*) AS copies FROM fact_property_listing GROUP BY ALL"

WIDE_LISTINGS = """
SELECT f.* EXCLUDE (sk_date, sk_location, sk_type, sk_year_built, sk_broker),
       date, month, year, state, county, city, postal_code, type, year_built, broker
FROM fact_property_listing f LEFT JOIN dim_date USING (sk_date) LEFT JOIN dim_location USING (sk_location)
     LEFT JOIN dim_type USING (sk_type) LEFT JOIN dim_year_built USING (sk_year_built)
     LEFT JOIN dim_broker USING (sk_broker)
"""

LATEST_OFFERS = f"""
SELECT property_id, status, day AS last_day, list_time, price AS list_price,
       min(day) OVER (PARTITION BY property_id, status) AS first_day
FROM (SELECT *, CASE WHEN isfinite(list_price) THEN list_price END AS price
      FROM (SELECT property_id, status, insert_date AS day, list_time, list_price FROM fact_property_listing
            UNION ALL SELECT property_id, status, ds, list_time, list_price FROM ({CONFORMED_LISTINGS})))
WHERE property_id IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_id, status ORDER BY day DESC, list_time DESC, price DESC) = 1
"""

PRICE_VERSIONS = """
WITH daily AS (
    FROM fact_property_listing
    WHERE property_id IS NOT NULL AND status IS NOT NULL AND isfinite(list_price) AND list_price > 0
    QUALIFY row_number() OVER (PARTITION BY property_id, status, insert_date
                               ORDER BY list_time DESC, list_price DESC) = 1),
starts AS (
    SELECT *, lag(list_price) OVER (PARTITION BY property_id, status ORDER BY insert_date) AS previous_price
    FROM daily QUALIFY previous_price IS DISTINCT FROM list_price)
SELECT property_id, status, (row_number() OVER in_time)::INT AS version, insert_date AS valid_from,
       lead(insert_date) OVER in_time AS valid_to, list_price, previous_price
FROM starts WINDOW in_time AS (PARTITION BY property_id, status ORDER BY insert_date)
"""

MONTHLY_MARKET_TOTALS = """
SELECT state, city, date_trunc('month', day)::DATE AS month, status, count(*) AS listings, count(price) AS priced,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM (SELECT *, CASE WHEN isfinite(list_price) AND list_price > 0 THEN list_price END AS price
      FROM (SELECT state, city, f.insert_date AS day, status, list_price
            FROM fact_property_listing f JOIN dim_location USING (sk_location)
            UNION ALL
            SELECT state, city, ds, status, list_price FROM staged_listings
            WHERE state || county || city || postal_code IS NOT NULL))
WHERE status IS NOT NULL GROUP BY ALL
"""

PAGE_DIFFERENCES = f"""
WITH steps AS (
    SELECT *, lag(ds) OVER (PARTITION BY endpoint, state_code, city ORDER BY ds) AS previous_ds
    FROM (SELECT DISTINCT endpoint, state_code, city, ds FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'ok')
    QUALIFY previous_ds IS NOT NULL),
held AS (
    SELECT endpoint, state_code, city, ds AS day, {json_string("property_id")} AS property_id,
           min({json_number("list_price")}) AS price
    FROM ({RECORDS}) WHERE property_id IS NOT NULL GROUP BY ALL),
placed AS (FROM steps JOIN held USING (endpoint, state_code, city))
SELECT endpoint, state_code, city, ds, property_id, previous_ds,
       CASE WHEN earlier.day IS NULL THEN 'added' WHEN later.day IS NULL THEN 'removed'
            WHEN earlier.price IS DISTINCT FROM later.price THEN 'repriced' END AS change,
       earlier.price AS old_price, later.price AS new_price
FROM (FROM placed WHERE day = previous_ds) earlier
     FULL JOIN (FROM placed WHERE day = ds) later USING (endpoint, state_code, city, ds, property_id, previous_ds)
WHERE change IS NOT NULL
"""

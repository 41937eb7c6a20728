"""What the reports return, stated in plain DuckDB SQL with no care for scale. The tests compare both."""

HAS_VALID_PRICE = "isfinite(list_price) AND list_price > 0"
HAS_VALID_SQFT = "isfinite(building_sqft) AND building_sqft > 0"
IS_OFFER = "status IN ('for_sale', 'for_rent')"
FACTS_WITH_LOCATION = """(SELECT f.*, state, county, city, postal_code
              FROM fact_property_listing f JOIN dim_location USING (sk_location)) located"""

PRICE_SUMMARY = f"""
SELECT state, city, type, status, count(*) AS listings, count(DISTINCT property_id) AS properties,
       avg(list_price) FILTER ({HAS_VALID_PRICE}) AS mean_price, median(list_price) FILTER ({HAS_VALID_PRICE}) AS median_price,
       median(CASE WHEN {HAS_VALID_PRICE} AND {HAS_VALID_SQFT} THEN list_price / building_sqft END) AS median_price_per_sqft
FROM {FACTS_WITH_LOCATION} LEFT JOIN dim_type USING (sk_type) GROUP BY ALL
"""

MONTHLY_TREND = f"""
WITH monthly AS (
    SELECT state, city, status, month, count(*) AS listings, median(list_price / building_sqft) AS median_price_per_sqft
    FROM {FACTS_WITH_LOCATION} JOIN dim_date USING (sk_date) WHERE {IS_OFFER} AND {HAS_VALID_PRICE} AND {HAS_VALID_SQFT} AND month IS NOT NULL
    GROUP BY ALL)
SELECT m.*, m.median_price_per_sqft
                / max(e.median_price_per_sqft) FILTER (e.month + INTERVAL 1 MONTH = m.month) AS month_ratio,
       m.median_price_per_sqft / arg_min(e.median_price_per_sqft, e.month) AS start_ratio
FROM monthly m JOIN monthly e USING (state, city, status)
GROUP BY m.state, m.city, m.status, m.month, m.listings, m.median_price_per_sqft
"""

TYPE_AND_DECADE_CUBE = f"""
SELECT grouping(type) = 1 AS all_types, grouping(decade) = 1 AS all_decades, type, decade, count(*) AS listings,
       avg(list_price) AS mean_price, median(list_price) AS median_price
FROM (SELECT type, floor(year_built / 10)::BIGINT * 10 AS decade, list_price
      FROM fact_property_listing LEFT JOIN dim_type USING (sk_type) LEFT JOIN dim_year_built USING (sk_year_built)
      WHERE status = 'for_sale' AND {HAS_VALID_PRICE})
GROUP BY CUBE (type, decade) HAVING count(*) > 0
"""

RENT_YIELDS = f"""
SELECT sk_location, beds, state, city, postal_code,
       count(*) FILTER (status = 'for_sale') AS sale_listings, count(*) FILTER (status = 'for_rent') AS rent_listings,
       median(list_price) FILTER (status = 'for_sale') AS median_price,
       median(list_price) FILTER (status = 'for_rent') AS median_rent, 12 * median_rent / median_price AS gross_yield
FROM {FACTS_WITH_LOCATION} WHERE beds IS NOT NULL AND {HAS_VALID_PRICE}
GROUP BY sk_location, beds, state, city, postal_code HAVING sale_listings > 0 AND rent_listings > 0
"""

TAG_PREMIUMS = f"""
SELECT status, tag, count(*) AS listings, median(relative) AS median_relative_price
FROM (SELECT status, relative, unnest(list_distinct(feature)) AS tag
      FROM (SELECT *, list_price / building_sqft
                      / median(list_price / building_sqft) OVER (PARTITION BY state, city, status) AS relative
            FROM {FACTS_WITH_LOCATION} WHERE {IS_OFFER} AND {HAS_VALID_PRICE} AND {HAS_VALID_SQFT}))
GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
SELECT insert_date, property_id, state, city, status, sk_type, list_price, count(*) OVER market AS peers,
       median(list_price) OVER market AS median_price,
       CASE WHEN list_price > 5 * median_price THEN 'high' WHEN 5 * list_price < median_price THEN 'low' END AS side
FROM {FACTS_WITH_LOCATION} WHERE {IS_OFFER} AND isfinite(list_price)
WINDOW market AS (PARTITION BY state, city, status, sk_type)
QUALIFY peers >= 10 AND median_price > 0 AND side IS NOT NULL
"""

SCORES_AGAINST_RECENT_PRICES = f"""
WITH incoming AS (SELECT *, row_number() OVER () AS id FROM staged_listings WHERE {IS_OFFER} AND {HAS_VALID_PRICE} AND {HAS_VALID_SQFT})
SELECT s.ds, s.property_id, s.status, any_value(s.list_price / s.building_sqft) AS price_per_sqft,
       count(f.status) AS peers, median(f.list_price / f.building_sqft) AS market_price_per_sqft,
       price_per_sqft / market_price_per_sqft AS price_ratio
FROM incoming s LEFT JOIN (FROM {FACTS_WITH_LOCATION} WHERE {HAS_VALID_PRICE} AND {HAS_VALID_SQFT}) f
     ON s.status = f.status AND s.state = f.state AND s.county = f.county AND s.city = f.city
     AND s.postal_code = f.postal_code AND f.insert_date >= s.ds - 90 AND f.insert_date < s.ds
GROUP BY s.id, s.ds, s.property_id, s.status
"""

LOCATION_TOTALS = f"""
SELECT status, (4 - grouping(state) - grouping(county) - grouping(city) - grouping(postal_code))::INT AS depth,
       state, county, city, postal_code, count(*) AS listings, count(DISTINCT property_id) AS properties,
       avg(list_price) FILTER ({HAS_VALID_PRICE}) AS mean_price
FROM {FACTS_WITH_LOCATION} WHERE {IS_OFFER} GROUP BY status, ROLLUP (state, county, city, postal_code)
"""

ROLLING_SUPPLY = f"""
WITH days AS (
    SELECT unnest(generate_series(min(insert_date), max(insert_date), INTERVAL 1 DAY))::DATE AS ds FROM {FACTS_WITH_LOCATION})
SELECT state, city, ds, count(*) FILTER (insert_date = ds) AS listings,
       count(*) FILTER (ds - insert_date BETWEEN 0 AND 6) AS listings_7d,
       count(DISTINCT property_id) FILTER (ds - insert_date BETWEEN 0 AND 27) AS properties_28d
FROM {FACTS_WITH_LOCATION}, days GROUP BY ALL
"""

FACET_COUNTS = f"""
SELECT *, count(*) AS listings
FROM (SELECT state, city, 'status' AS facet, status AS facet_value FROM {FACTS_WITH_LOCATION}
      UNION ALL SELECT state, city, 'type', type FROM {FACTS_WITH_LOCATION} JOIN dim_type USING (sk_type)
      UNION ALL SELECT state, city, 'beds', beds::VARCHAR FROM {FACTS_WITH_LOCATION}
      UNION ALL SELECT state, city, 'baths', baths::VARCHAR FROM {FACTS_WITH_LOCATION}
      UNION ALL SELECT state, city, 'feature', unnest(list_distinct(feature)) FROM {FACTS_WITH_LOCATION})
WHERE facet_value IS NOT NULL GROUP BY ALL
"""

MARKET_SHARES = f"""
SELECT state, city, row_number() OVER (PARTITION BY state, city ORDER BY listings DESC, broker)::INT AS position,
       broker, listings, share, sum(share * share) OVER (PARTITION BY state, city) AS concentration
FROM (SELECT state, city, broker, count(*) AS listings,
             count(*) / sum(count(*)) OVER (PARTITION BY state, city) AS share
      FROM {FACTS_WITH_LOCATION} JOIN dim_broker USING (sk_broker) GROUP BY state, city, broker)
QUALIFY position <= 10
"""

COHORT_ACTIVITY = """
WITH cells AS (
    SELECT sk_broker, date_trunc('month', insert_date)::DATE AS cohort_month,
           unnest(generate_series(date_trunc('month', insert_date),
                                  (SELECT max(insert_date) FROM fact_property_listing),
                                  INTERVAL 1 MONTH))::DATE AS active_month
    FROM dim_broker)
SELECT cohort_month, active_month, count(DISTINCT cells.sk_broker) AS cohort_size, count(f.sk_broker) AS listings,
       count(DISTINCT f.sk_broker) AS active_brokers, active_brokers / cohort_size AS active_share
FROM cells LEFT JOIN fact_property_listing f
     ON f.sk_broker = cells.sk_broker AND date_trunc('month', f.insert_date) = active_month
GROUP BY cohort_month, active_month
"""

BROKER_SWITCHES = """
WITH daily AS (
    SELECT property_id, status, f.insert_date, broker
    FROM fact_property_listing f JOIN dim_broker USING (sk_broker) WHERE property_id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id, status, f.insert_date
                               ORDER BY list_time DESC, broker DESC) = 1)
SELECT from_broker, broker AS to_broker, count(*) AS switches, count(DISTINCT property_id) AS properties,
       max(insert_date) AS last_day
FROM (SELECT *, lag(broker) OVER (PARTITION BY property_id, status ORDER BY insert_date) AS from_broker FROM daily)
WHERE from_broker <> broker GROUP BY ALL
"""

PRICE_CUT_RATES = f"""
WITH daily AS (
    FROM {FACTS_WITH_LOCATION} WHERE property_id IS NOT NULL AND {IS_OFFER} AND {HAS_VALID_PRICE}
    QUALIFY row_number() OVER (PARTITION BY property_id, status, insert_date
                               ORDER BY list_time DESC, list_price DESC, sk_location DESC) = 1)
SELECT state, city, status, date_trunc('month', insert_date)::DATE AS month, count(*) AS relistings,
       count(*) FILTER (list_price < before) AS cuts, count(*) FILTER (list_price > before) AS raises,
       avg((list_price < before)::INT) AS cut_share,
       avg(list_price / before) FILTER (list_price < before) AS mean_cut_ratio
FROM (SELECT *, lag(list_price) OVER (PARTITION BY property_id, status ORDER BY insert_date) AS before FROM daily)
WHERE before IS NOT NULL GROUP BY ALL
"""

LISTING_EPISODES = f"""
WITH starts AS (
    SELECT DISTINCT property_id, status, insert_date FROM fact_property_listing f
    WHERE NOT EXISTS (FROM fact_property_listing e WHERE e.property_id = f.property_id AND e.status = f.status
                      AND f.insert_date - e.insert_date BETWEEN 1 AND 30))
SELECT property_id, status, episode, min(insert_date) AS first_day, max(insert_date) AS last_day,
       (max(insert_date) - min(insert_date) + 1)::INT AS days_on_market, count(*) AS listings,
       count(DISTINCT sk_broker) AS brokers,
       min(list_price) FILTER ({HAS_VALID_PRICE}) AS min_price, max(list_price) FILTER ({HAS_VALID_PRICE}) AS max_price
FROM (SELECT *, (SELECT count(*) FROM starts s WHERE s.property_id = f.property_id AND s.status = f.status
                 AND s.insert_date <= f.insert_date)::INT AS episode
      FROM fact_property_listing f WHERE property_id IS NOT NULL AND status IS NOT NULL)
GROUP BY ALL
"""

RENT_BEFORE_SALE = f"""
WITH daily AS (
    SELECT property_id, status, insert_date AS day, min(list_price) AS price
    FROM fact_property_listing WHERE property_id IS NOT NULL AND {HAS_VALID_PRICE} GROUP BY ALL)
SELECT s.property_id, s.day AS sale_day, s.price AS sale_price, max(r.day) AS rent_day, arg_max(r.price, r.day) AS rent,
       12 * rent / s.price AS gross_yield
FROM daily s LEFT JOIN daily r
     ON r.property_id = s.property_id AND r.status = 'for_rent' AND s.day - r.day BETWEEN 0 AND 90
WHERE s.status = 'for_sale' GROUP BY s.property_id, s.day, s.price
"""

SHARED_PHOTOS = """
SELECT photo, count(*) AS listings, count(DISTINCT property_id) AS properties, count(DISTINCT sk_location) AS locations,
       count(DISTINCT sk_broker) AS brokers, min(insert_date) AS first_day,
       first(property_id ORDER BY insert_date, property_id) AS first_property_id
FROM fact_property_listing WHERE property_id IS NOT NULL AND photo <> '' GROUP BY photo HAVING properties > 1
"""

DOMINANT_BROKERS = """
SELECT broker, count(*) AS listings, (sum(count(*)) OVER ())::BIGINT AS total_listings
FROM staged_listings WHERE broker IS NOT NULL GROUP BY broker QUALIFY 200 * listings >= total_listings
"""

FREQUENT_TAG_SETS = """
WITH RECURSIVE baskets AS (SELECT list_distinct(feature) AS basket FROM fact_property_listing WHERE len(basket) > 0),
held AS (
    SELECT basket, []::VARCHAR[] AS tags FROM baskets
    UNION ALL
    SELECT basket, list_append(tags, tag) FROM (SELECT *, unnest(basket) AS tag FROM held)
    WHERE tags = [] OR tag > tags[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY tags, tag) >= (SELECT count(*) FROM baskets))
SELECT tags, len(tags)::INT AS set_size, count(*) AS listings, count(*) / (SELECT count(*) FROM baskets) AS support
FROM held WHERE tags <> [] GROUP BY tags
"""

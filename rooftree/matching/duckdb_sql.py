"""Brute-force DuckDB reference queries, for small tables only. Tests compare them with the matching jobs' output."""

COMPARABLES = """
WITH homes AS (
    FROM fact_property_listing
    WHERE status = 'for_sale' AND property_id IS NOT NULL AND sk_location IS NOT NULL AND sk_type IS NOT NULL
      AND beds IS NOT NULL AND isfinite(list_price) AND list_price > 0 AND isfinite(building_sqft) AND building_sqft > 0
    QUALIFY row_number() OVER (PARTITION BY property_id
                               ORDER BY insert_date DESC, list_time DESC, list_price DESC, building_sqft DESC,
                                        sk_location DESC, sk_type DESC, beds DESC) = 1)
SELECT a.property_id,
       row_number() OVER (PARTITION BY a.property_id
                          ORDER BY abs(a.building_sqft - b.building_sqft), b.property_id)::INT AS position,
       a.list_price, b.property_id AS comparable_id, b.list_price AS comparable_price,
       abs(a.building_sqft - b.building_sqft) AS sqft_gap
FROM homes a JOIN homes b USING (sk_location, sk_type, beds) WHERE a.property_id <> b.property_id
QUALIFY position <= 5
"""

RESOLVED_PROPERTY_IDS = """
WITH RECURSIVE facts AS (
    SELECT DISTINCT property_id, nullif(tax_id, '') AS tax_id, sk_location,
           nullif(translate(trim(line, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM fact_property_listing WHERE property_id IS NOT NULL),
links AS (
    SELECT x.property_id AS a, y.property_id AS b FROM facts x JOIN facts y USING (tax_id)
    UNION SELECT x.property_id, y.property_id FROM facts x JOIN facts y USING (sk_location, address)),
reach AS (
    SELECT property_id, property_id AS other FROM facts
    UNION SELECT property_id, b FROM reach JOIN links ON a = other)
SELECT property_id, min(other) AS home_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

RESOLVED_BROKER_FIRMS = r"""
WITH RECURSIVE brokers AS (
    SELECT sk_broker, broker, (SELECT count(*) FROM fact_property_listing f WHERE f.sk_broker = d.sk_broker) AS facts,
           regexp_extract_all(regexp_replace(lower(nfc_normalize(broker)), ', llc$', ''), '[\p{L}\p{Nd}]') AS plain
    FROM dim_broker d),
shortened AS (
    SELECT sk_broker, cut, plain[:cut - 1] || plain[cut + 1:] AS rest
    FROM (SELECT *, generate_subscripts(plain, 1) AS cut FROM brokers WHERE len(plain) >= 10)),
pairs AS (
    SELECT x.sk_broker AS a, y.sk_broker AS b FROM brokers x JOIN brokers y USING (plain) WHERE len(plain) > 0
    UNION SELECT x.sk_broker, y.sk_broker FROM shortened x JOIN shortened y USING (cut, rest)
    UNION SELECT x.sk_broker, y.sk_broker FROM shortened x JOIN brokers y ON rest = plain WHERE len(plain) >= 10),
links AS (FROM pairs UNION SELECT b, a FROM pairs),
reach AS (
    SELECT sk_broker, broker, sk_broker AS other FROM brokers
    UNION SELECT sk_broker, broker, b FROM reach JOIN links ON a = other)
SELECT reach.sk_broker, reach.broker, first(other ORDER BY facts DESC, other) AS firm_key,
       first(brokers.broker ORDER BY facts DESC, other) AS firm_name, count(*) AS spellings,
       sum(facts)::BIGINT AS firm_listings
FROM reach JOIN brokers ON brokers.sk_broker = other GROUP BY ALL
"""

IMPUTED_LOCATIONS = """
WITH partial AS (
    SELECT state, county, city, postal_code, count(*) AS listings FROM staged_listings
    WHERE list_count([state, county, city, postal_code]) IN (2, 3) GROUP BY ALL),
judged AS (
    SELECT p.*, count(sk_location) AS candidates, if(count(sk_location) = 1, min(sk_location), NULL) AS matched_key
    FROM partial p LEFT JOIN dim_location d
         ON (p.state = d.state AND p.county = d.county AND p.city = d.city AND p.postal_code = d.postal_code)
            IS NOT FALSE
    GROUP BY ALL)
SELECT judged.*, d.state AS matched_state, d.county AS matched_county, d.city AS matched_city,
       d.postal_code AS matched_postal_code
FROM judged LEFT JOIN dim_location d ON sk_location = matched_key
"""

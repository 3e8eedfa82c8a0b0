"""DuckDB reference SQL for the restaurant queries, using the default settings."""

from civicpress.functions.sql import (
    RUN_TIME,
    address_key,
    day,
    is_blank,
    name_key,
    number,
    wall_time,
)
from civicpress.plans.waitlists.sql import STAGE_SCHOOLS

_REGISTRY = f"""
SELECT *, neighborhoods_analysis_boundaries AS neighborhood,
       {wall_time("dba_start_date")} AS started, started::DATE AS opened_date,
       {day("location_end_date")} AS ended,
       {number("location_point.coordinates[1]")} AS lng,
       {number("location_point.coordinates[2]")} AS lat,
       coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) AS located,
       {name_key("dba_name")} AS name_key, {address_key("full_business_address")} AS addr_key,
       coalesce(contains(lic_code_description, 'RESTAURANT')
                OR left(self_reported_naics_code, 3) = '722', false) AS is_food,
       coalesce(started BETWEEN '2023-06-24' AND '2024-06-30', false) AS is_new
FROM business_registry"""
_INSPECTIONS = f"""
SELECT *, {wall_time("inspection_date")} AS visited,
       {name_key("dba")} AS name_key, {address_key("street_address_clean")} AS addr_key
FROM food_inspections"""
_BUSINESSES = (
    f"FROM ({_REGISTRY}) WHERE location_end_date IS NULL AND is_new AND is_food"
)
_VISITS = f"""
FROM ({_INSPECTIONS}) WHERE dba IS NOT NULL AND visited BETWEEN '2023-06-24' AND '2024-06-30'"""


def _haversine_metres(a: str, b: str) -> str:
    return f"""2 * 6371000 * asin(least(1, sqrt(
        sin(radians({a}.lat - {b}.lat) / 2) ** 2 + sin(radians({a}.lng - {b}.lng) / 2) ** 2
        * cos(radians({a}.lat)) * cos(radians({b}.lat)))))"""


STAGE_BUSINESSES = f"""
SELECT uniqueid, dba_name, full_business_address, city, business_zip, neighborhood, opened_date,
       lng, lat
FROM ({_BUSINESSES})"""

STAGE_INSPECTIONS = f"""
SELECT dba AS business_name, street_address_clean AS business_address,
       visited::DATE AS inspection_date
FROM ({_VISITS})"""

ADDRESS_KEYS = f"""
SELECT address, {address_key("address")} AS addr_key
FROM (SELECT full_business_address AS address FROM business_registry
      UNION SELECT street_address_clean FROM food_inspections)
WHERE address IS NOT NULL"""

FIRST_INSPECTIONS = f"""
SELECT name_key, addr_key, min(visited)::DATE AS first_inspected FROM ({_VISITS}) GROUP BY ALL"""

OPEN_RESTAURANTS = f"""
SELECT uniqueid AS id, dba_name AS name, full_business_address AS address, neighborhood, lat, lng,
       opened_date, first_inspected, {RUN_TIME} AS data_as_of
FROM ({_BUSINESSES}) JOIN ({FIRST_INSPECTIONS}) USING (name_key, addr_key)
WHERE lat IS NOT NULL AND lng IS NOT NULL AND first_inspected >= '2024-05-31'"""

DATA_TEST_RESULTS = f"""
WITH feed AS ({OPEN_RESTAURANTS}),
results(model, column_name, test_name, failures) AS (
    SELECT 'stage_businesses', 'uniqueid', 'not_null', count(*) - count(uniqueid)
    FROM ({STAGE_BUSINESSES})
    UNION ALL
    SELECT 'stage_inspections', 'business_name', 'not_null', count(*) - count(business_name)
    FROM ({STAGE_INSPECTIONS})
    UNION ALL SELECT 'open_restaurants_feed', 'id', 'not_null', count(*) - count(id) FROM feed
    UNION ALL SELECT 'open_restaurants_feed', 'name', 'not_null', count(*) - count(name) FROM feed
    UNION ALL SELECT 'open_restaurants_feed', 'lat', 'not_null', count(*) - count(lat) FROM feed
    UNION ALL SELECT 'open_restaurants_feed', 'lng', 'not_null', count(*) - count(lng) FROM feed
    UNION ALL
    SELECT 'open_restaurants_feed', 'id', 'unique', count(id)
    FROM (SELECT id FROM feed GROUP BY id HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results"""

HISTORICAL_FEEDS = f"""
WITH runs AS (SELECT DATE '2024-01-01' + 7 * range::INTEGER AS run_date FROM range(26)),
firsts AS (
    SELECT run_date, name_key, addr_key, min(visited)::DATE AS first_inspected
    FROM ({_INSPECTIONS}) JOIN runs
      ON visited BETWEEN run_date - 372 AND run_date AND loaded_at <= run_date + TIME '11:30:00'
    GROUP BY ALL
)
SELECT run_date, uniqueid AS id, dba_name AS name, full_business_address AS address, lat, lng,
       first_inspected
FROM ({_REGISTRY}) JOIN firsts USING (name_key, addr_key)
WHERE location_end_date IS NULL AND is_food AND lat IS NOT NULL AND lng IS NOT NULL
  AND started BETWEEN run_date - 372 AND run_date AND run_date - first_inspected <= 30"""

MAP_PLACES = f"""
SELECT id, name, address, lat, lng, first_inspected,
       min(run_date) OVER (PARTITION BY id) AS inserted_on, run_date AS updated_on
FROM ({HISTORICAL_FEEDS}) WHERE run_date >= '2024-06-03' AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY run_date DESC, first_inspected, name, address, lat, lng) = 1"""

NEWEST_ACTIVE_BUSINESSES = f"""
SELECT uniqueid, dba_name, full_business_address, opened_date, count(*) OVER () AS qualifying_rows
FROM ({_REGISTRY}) WHERE location_end_date IS NULL
ORDER BY opened_date DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
LIMIT 50000"""

FEED_VIOLATIONS = f"""
SELECT rule, id, count(*) AS bad_rows
FROM (
    SELECT uniqueid AS id, unnest([
        if(uniqueid IS NULL, 'missing_id', NULL),
        if(copies > 1, 'repeated_id', NULL),
        if({is_blank("dba_name")}, 'missing_name', NULL),
        if(lat + lng IS NULL AND {is_blank("full_business_address")}, 'no_place', NULL),
        if(dba_start_date IS NOT NULL AND started IS NULL, 'bad_date', NULL)]) AS rule
    FROM (SELECT *, count(uniqueid) OVER (PARTITION BY uniqueid) AS copies FROM ({_REGISTRY}))
)
WHERE rule IS NOT NULL GROUP BY ALL"""

FILTER_FUNNEL = f"""
SELECT neighborhood,
       CASE WHEN location_end_date IS NOT NULL THEN 'closed'
            WHEN NOT is_new THEN 'outside_lookback'
            WHEN NOT is_food THEN 'not_food'
            WHEN lat IS NULL OR lng IS NULL THEN 'no_coordinates'
            WHEN first_inspected IS NULL THEN 'not_inspected'
            WHEN first_inspected < '2024-05-31' THEN 'inspected_earlier'
            ELSE 'published' END AS outcome,
       count(*) AS registry_rows
FROM ({_REGISTRY}) LEFT JOIN ({FIRST_INSPECTIONS}) USING (name_key, addr_key) GROUP BY ALL"""

UNMATCHED_SITES = f"""
WITH known AS ({_REGISTRY})
SELECT *, EXISTS (FROM known WHERE known.name_key = site.name_key) AS name_known,
       EXISTS (FROM known WHERE known.addr_key = site.addr_key) AS address_known
FROM ({FIRST_INSPECTIONS}) site ANTI JOIN known USING (name_key, addr_key)
WHERE addr_key IS NOT NULL"""

OPENING_LAGS = f"""
SELECT neighborhood, count(*) AS businesses, count(lag) AS inspected,
       list_sort(list(lag))[(count(lag) * 50 + 99) // 100] AS median_lag,
       list_sort(list(lag))[(count(lag) * 90 + 99) // 100] AS p90_lag, avg(lag) AS mean_lag
FROM (SELECT neighborhood, (first_inspected - opened_date)::INTEGER AS lag
      FROM ({_BUSINESSES}) LEFT JOIN ({FIRST_INSPECTIONS}) USING (name_key, addr_key))
GROUP BY neighborhood"""

CHAIN_BRANCHES = f"""
SELECT name_key, count(DISTINCT addr_key) AS branches,
       count(DISTINCT addr_key) FILTER (first_inspected IS NOT NULL) AS inspected_branches,
       count(DISTINCT addr_key) FILTER (first_inspected >= '2024-05-31') AS new_branches,
       count(DISTINCT neighborhood) AS neighborhoods
FROM ({_REGISTRY}) LEFT JOIN ({FIRST_INSPECTIONS}) USING (name_key, addr_key)
WHERE location_end_date IS NULL AND name_key <> '' AND addr_key <> ''
GROUP BY name_key HAVING branches >= 2"""

MONTHLY_CHURN = f"""
WITH lives AS (
    SELECT DISTINCT uniqueid, neighborhood, opened_date, ended FROM ({_REGISTRY})
    WHERE uniqueid IS NOT NULL AND opened_date IS NOT NULL
      AND (location_end_date IS NULL OR ended >= opened_date)
)
SELECT neighborhood, month_start,
       count(*) FILTER (opened_date BETWEEN month_start AND last_day(month_start)) AS opened,
       count(*) FILTER (ended BETWEEN month_start AND last_day(month_start)) AS closed,
       count(*) FILTER (opened_date <= last_day(month_start)
                        AND coalesce(ended > last_day(month_start), true)) AS active
FROM (SELECT *, unnest(range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE
                AS month_start FROM lives)
GROUP BY neighborhood, month_start"""

PREVIOUS_TENANTS = f"""
SELECT new.uniqueid, new.dba_name, new.opened_date, old.dba_name AS previous_name,
       old.ended AS previous_closed, (new.opened_date - old.ended)::INTEGER AS vacant_days
FROM (SELECT *, row_number() OVER () AS row_id FROM ({_BUSINESSES})) new
LEFT JOIN ({_REGISTRY}) old
  ON old.addr_key = new.addr_key AND old.addr_key <> '' AND old.name_key <> ''
 AND old.name_key IS DISTINCT FROM new.name_key AND old.ended <= new.opened_date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY old.ended DESC, old.dba_name) = 1"""

IMPUTED_COORDINATES = rf"""
WITH houses AS (
    SELECT {name_key("city")} AS city_key, addr_key, located, lat, lng,
           try_cast(split_part(addr_key, ' ', 1) AS INTEGER) AS house,
           substr(addr_key, strpos(addr_key, ' ') + 1) AS street
    FROM ({_REGISTRY}) WHERE city_key <> '' AND regexp_full_match(addr_key, '(?s)\d{{1,9}} .+')
)
SELECT city_key, lost.addr_key, donor.lat, donor.lng, abs(donor.house - lost.house) AS number_gap
FROM (SELECT DISTINCT city_key, addr_key, house, street FROM houses WHERE NOT located) lost
LEFT JOIN (FROM houses WHERE located) donor USING (city_key, street)
QUALIFY row_number() OVER (
    PARTITION BY city_key, lost.addr_key ORDER BY number_gap, donor.house, donor.lat, donor.lng) = 1
"""

TILE_COUNTS = f"""
SELECT zoom, floor(2 ** zoom * (lng + 180) / 360)::INTEGER AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INTEGER AS tile_y,
       count(*) AS businesses, avg(lat) AS center_lat, avg(lng) AS center_lng,
       max(opened_date) AS newest_opened
FROM (SELECT *, unnest([6, 10, 13, 16]) AS zoom FROM ({_BUSINESSES}))
WHERE abs(lat) <= 85 AND lng >= -180 AND lng < 180 GROUP BY ALL"""

BUSINESSES_NEAR_SCHOOLS = f"""
WITH campuses AS (
    SELECT DISTINCT school, lat, lng FROM ({STAGE_SCHOOLS})
    WHERE school IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
),
nearby AS (
    SELECT campus.*, uniqueid, {_haversine_metres("campus", "shop")} AS metres
    FROM campuses campus JOIN ({_BUSINESSES}) shop
      ON shop.lat BETWEEN campus.lat - 0.005 AND campus.lat + 0.005
    WHERE located AND uniqueid IS NOT NULL AND metres <= 500
)
SELECT school, lat, lng, count(DISTINCT uniqueid) AS nearby_businesses,
       first(uniqueid ORDER BY metres, uniqueid) AS nearest_id, min(metres) AS nearest_metres
FROM campuses LEFT JOIN nearby USING (school, lat, lng) GROUP BY ALL"""

EXACT_ROLLING_SITES = f"""
SELECT as_of, count(visited) AS inspection_rows,
       count(DISTINCT (name_key, addr_key)) FILTER (visited IS NOT NULL) AS sites
FROM (SELECT DATE '2023-07-24' + range::INTEGER AS as_of FROM range(343))
LEFT JOIN ({_VISITS} AND addr_key IS NOT NULL) ON visited::DATE BETWEEN as_of - 30 AND as_of
GROUP BY as_of"""

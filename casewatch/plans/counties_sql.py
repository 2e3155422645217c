"""Reference SQL (DuckDB dialect) for counties by name and by area, at the
default run time 2022-01-26 12:00."""

from casewatch.plans.us_sql import CENSUS_POPULATION_KEYED, US_COUNTY_INCIDENCE_DETAIL, US_FIPS_REPAIRED

US_COUNTY_CODES_BY_NAME = f"""
WITH census AS ({CENSUS_POPULATION_KEYED}),
lost AS (
    SELECT combined_key, CASE WHEN admin2 IS NULL THEN province_state ELSE admin2 || ', ' || province_state END AS name
    FROM ({US_FIPS_REPAIRED}) WHERE fips_filled IS NULL OR fips_filled NOT IN (SELECT fips FROM census)
),
wanted AS (SELECT DISTINCT combined_key, lower(nfc_normalize(trim(regexp_replace(name, '\\s+', ' ', 'g')))) AS comparable FROM lost),
named AS (
    SELECT *, lower(nfc_normalize(trim(regexp_replace(
        regexp_replace(name, '(^|\\s+)(County|Parish|Borough|city)(,[^,]*)$', '\\3'), '\\s+', ' ', 'g')))) AS comparable
    FROM census
),
found AS (
    SELECT combined_key, count(DISTINCT fips) AS matches, min(fips) AS fips, min(name) AS name, min(population) AS population
    FROM wanted LEFT JOIN named USING (comparable) GROUP BY combined_key
)
SELECT combined_key, matches, CASE WHEN matches = 1 THEN fips END AS fips, CASE WHEN matches = 1 THEN name END AS name,
    CASE WHEN matches = 1 THEN population END AS population
FROM found
"""

US_COUNTY_AREA_INCIDENCE = f"""
WITH detail AS MATERIALIZED ({US_COUNTY_INCIDENCE_DETAIL}),
latest AS (SELECT * FROM detail WHERE date = (SELECT max(date) FROM detail) AND incidence IS NOT NULL),
places AS (
    SELECT combined_key AS location, min((lat, long_)) AS place
    FROM county_reports
    WHERE country_region = 'US' AND source_file = (SELECT strftime(max(date), '%m-%d-%Y') || '.csv' FROM detail)
      AND NOT isnan(lat) AND NOT isnan(long_)
    GROUP BY combined_key
),
counties AS (SELECT l.*, radians(place[1]) AS lat, radians(place[2]) AS long FROM latest l JOIN places USING (location))
SELECT a.location, a.date, a.incidence, count(*) AS counties, sum(b.last14) / sum(b.population) * 1000 AS area_incidence
FROM counties a JOIN counties b
  ON 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.long - b.long) / 2) ** 2))) <= 100
GROUP BY a.location, a.date, a.incidence
"""

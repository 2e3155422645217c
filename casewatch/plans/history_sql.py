"""Reference SQL (DuckDB dialect) for the reports across feeds and over file
versions, at the default run time 2022-01-26 12:00."""

from casewatch.plans.canada_sql import CA_PROVINCE_INCIDENCE
from casewatch.plans.mexico_sql import MX_MUNICIPALITY_INCIDENCE, MX_STATE_INCIDENCE
from casewatch.plans.us_sql import US_COUNTY_INCIDENCE, US_COUNTY_LATEST_INCIDENCE, US_STATE_INCIDENCE
from casewatch.plans.world_sql import ANCHOR_CTE, COUNTRY_INCIDENCE

COMMON_INCIDENCE_PANEL = f"""
SELECT 'country' AS level, location, date, incidence FROM ({COUNTRY_INCIDENCE})
UNION ALL SELECT 'us_state', location, date, incidence FROM ({US_STATE_INCIDENCE})
UNION ALL SELECT 'us_county', location, date, incidence FROM ({US_COUNTY_INCIDENCE})
UNION ALL SELECT 'mx_municipality', location, date, incidence FROM ({MX_MUNICIPALITY_INCIDENCE})
UNION ALL SELECT 'mx_state', location, date, incidence FROM ({MX_STATE_INCIDENCE})
UNION ALL SELECT 'ca_province', location, date, incidence FROM ({CA_PROVINCE_INCIDENCE})
"""

COMMON_PANEL_LATEST = f"""
SELECT level, location, date, incidence FROM (
    SELECT *, row_number() OVER (PARTITION BY level, location ORDER BY date DESC) AS rn
    FROM ({COMMON_INCIDENCE_PANEL})
) WHERE rn = 1
"""

US_COUNTY_TOP_INCIDENCE = f"""
WITH states AS (
    SELECT combined_key AS location, min(province_state) AS state
    FROM county_reports
    WHERE country_region = 'US'
      AND CAST(strptime(substr(source_file, 1, 10), '%m-%d-%Y') AS DATE) BETWEEN DATE '2022-01-26' - 384 AND DATE '2022-01-26' - 2
    GROUP BY combined_key
),
ranked AS (
    SELECT state, row_number() OVER (PARTITION BY state ORDER BY incidence DESC, location) AS place, location, date, incidence
    FROM ({US_COUNTY_LATEST_INCIDENCE}) JOIN states USING (location)
    WHERE incidence IS NOT NULL AND state IS NOT NULL
)
SELECT state, CAST(place AS INTEGER) AS position, location, date, incidence FROM ranked WHERE place <= 10
"""

MX_MUNICIPALITY_LOOKBACK = f"""
WITH report AS ({MX_MUNICIPALITY_INCIDENCE}),
{ANCHOR_CTE}
SELECT l.location, CAST(a.slot AS INTEGER) AS slot, a.anchor_date, r.incidence
FROM (SELECT DISTINCT location FROM report) l
CROSS JOIN anchors a
LEFT JOIN report r ON r.location = l.location AND r.date = a.anchor_date
"""

US_REPUBLISHED_FILES_MERGE = """
WITH versions AS (
    SELECT source_file, CAST(NULL AS TIMESTAMP) AS published, country_region, fips, admin2, province_state, combined_key,
        confirmed, last_update
    FROM county_reports
    UNION ALL
    SELECT source_file, published, country_region, fips, admin2, province_state, combined_key, confirmed, last_update
    FROM republished_reports WHERE published <= TIMESTAMP '2022-01-26 12:00:00'
),
ranked AS (SELECT *, rank() OVER (PARTITION BY source_file ORDER BY published DESC NULLS LAST) AS place FROM versions)
SELECT CAST(strptime(substr(source_file, 1, 10), '%m-%d-%Y') AS DATE) AS report_date, published, fips, admin2,
    province_state, combined_key, confirmed, last_update
FROM ranked WHERE place = 1 AND country_region = 'US'
"""

INCIDENCE_ALARM_JOB = f"""
WITH panel AS MATERIALIZED ({COMMON_INCIDENCE_PANEL}),
known AS (SELECT * FROM panel WHERE incidence IS NOT NULL AND NOT isnan(incidence)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY level, location ORDER BY date) AS rn,
        max(date) OVER (PARTITION BY level, location) AS last_date
    FROM known
),
high AS (
    SELECT *, rn - row_number() OVER (PARTITION BY level, location ORDER BY date) AS spell
    FROM numbered WHERE incidence >= 2
)
SELECT level, location, min(date) AS start_date, max(date) AS end_date, count(*) AS dates, max(incidence) AS peak,
    arg_max(date, (incidence, -epoch(date))) AS peak_date, max(date) = any_value(last_date) AS ongoing
FROM high GROUP BY level, location, spell
"""

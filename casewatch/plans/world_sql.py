"""Reference SQL (DuckDB dialect) for the national reports at the default
run time 2022-01-26 12:00, over the feed registered as view
``country_rates``.  Tests compare the Spark reports with these queries."""

# The country report: rescaled, pseudo-locations dropped, copies collapsed,
# dates from the run time minus 368 days (inclusive), rounded half to even.
_COUNTRY = """
country_report AS (
    SELECT location, date, round_even(incidence * 10000, 0) / 10000 AS incidence
    FROM (
        SELECT DISTINCT
            location,
            CAST(date AS DATE) AS date,
            (CASE WHEN isnan(rate) THEN NULL ELSE rate END) * 1000 / 1000000 AS incidence
        FROM country_rates
        WHERE location NOT IN ('International', '2020 Summer Olympics athletes & staff')
          AND CAST(CAST(date AS DATE) AS TIMESTAMP) >= TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 368 DAY
    )
)"""

COUNTRY_INCIDENCE = f"""
WITH {_COUNTRY}
SELECT location, date, incidence FROM country_report
"""

WORLD_RATES_LONG = """
SELECT DISTINCT
    location,
    CAST(date AS DATE) AS date,
    (CASE WHEN isnan(rate) THEN NULL ELSE rate END) * 1000 / 1000000 AS incidence
FROM country_rates
"""

WORLD_LATEST = f"""
WITH {_COUNTRY},
last_day AS (SELECT max(date) AS date FROM country_report)
SELECT 'World' AS location, l.date,
       (SELECT incidence FROM country_report r WHERE r.location = 'World' AND r.date = l.date) AS incidence
FROM last_day l
"""

WORLD_HISTORY = f"""
WITH {_COUNTRY}
SELECT date, incidence FROM country_report WHERE location = 'World'
"""

WORLD_LATEST_ALL_LOCATIONS = f"""
WITH {_COUNTRY}
SELECT location, date, incidence FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn FROM country_report
) WHERE rn = 1
"""

WORLD_PINNED_ORDER = f"""
WITH {_COUNTRY}
SELECT row_number() OVER (
           ORDER BY CASE WHEN location = 'World' THEN 0 ELSE 1 END, location, date
       ) AS position,
       location, date, incidence
FROM country_report
"""

WORLD_FEED_CELL_ISSUES = """
WITH cells AS (
    SELECT location, date,
           count(*) FILTER (WHERE rate IS NULL) AS blank,
           count(*) FILTER (WHERE isnan(rate)) AS nan,
           count(DISTINCT CASE WHEN isnan(rate) THEN NULL ELSE rate END) AS present_values
    FROM country_rates GROUP BY location, date
)
SELECT location,
       CAST(sum(blank) AS BIGINT) AS blank_cells,
       CAST(sum(nan) AS BIGINT) AS nan_cells,
       count(*) FILTER (WHERE present_values > 1) AS conflicts
FROM cells GROUP BY location
"""

# Look-back anchors over a report held in CTE ``report``.
_ANCHORS = """
days AS (SELECT DISTINCT date FROM report WHERE date IS NOT NULL),
ranked AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS pos FROM days),
stats AS (SELECT max(date) AS last_day, min(date) AS first_day FROM days),
calendar AS (
    SELECT slot, CAST(last_day - to_months(m) AS DATE) AS anchor_date
    FROM stats, (VALUES (1, 12), (2, 9), (3, 6), (4, 3), (5, 2), (6, 1)) AS t(slot, m)
),
calendar_ok AS (
    SELECT count(*) = 6 AS ok FROM calendar WHERE anchor_date IN (SELECT date FROM days)
),
fallback AS (
    SELECT 1 AS slot, first_day AS anchor_date FROM stats
    UNION ALL
    SELECT t.slot, r.date FROM (VALUES (2, 271), (3, 181), (4, 91), (5, 61), (6, 31)) AS t(slot, pos)
    JOIN ranked r ON r.pos = t.pos
),
recent AS (
    SELECT t.slot, r.date AS anchor_date
    FROM (VALUES (7, 15), (8, 8), (9, 1)) AS t(slot, pos) JOIN ranked r ON r.pos = t.pos
),
anchors AS (
    SELECT slot, anchor_date, 'calendar' AS branch FROM calendar WHERE (SELECT ok FROM calendar_ok)
    UNION ALL
    SELECT slot, anchor_date, 'fallback' AS branch FROM fallback WHERE NOT (SELECT ok FROM calendar_ok)
    UNION ALL
    SELECT slot, anchor_date, CASE WHEN (SELECT ok FROM calendar_ok) THEN 'calendar' ELSE 'fallback' END
    FROM recent
)"""

LOOKBACK_ANCHOR_DATES = f"""
WITH {_COUNTRY},
report AS (SELECT * FROM country_report),
{_ANCHORS}
SELECT CAST(slot AS INTEGER) AS slot, anchor_date, branch FROM anchors
"""

COUNTRY_LOOKBACK = f"""
WITH {_COUNTRY},
report AS (SELECT * FROM country_report),
{_ANCHORS}
SELECT l.location, CAST(a.slot AS INTEGER) AS slot, a.anchor_date, r.incidence
FROM (SELECT DISTINCT location FROM report) l
CROSS JOIN anchors a
LEFT JOIN report r ON r.location = l.location AND r.date = a.anchor_date
"""

ANCHOR_CTE = _ANCHORS

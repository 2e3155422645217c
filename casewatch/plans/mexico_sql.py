"""Reference SQL (DuckDB dialect) for the municipal reports at the default
run time 2022-01-26 12:00, over the views ``municipal_daily`` and
``state_codes``.  The 14-row change is written as a self-join on row
numbers, a different route from the window the reports use."""

from casewatch.plans.world_sql import ANCHOR_CTE


_LONG = """
snap AS (
    SELECT * FROM municipal_daily
    WHERE snapshot = strftime(TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 21 HOUR, '%Y%m%d')
),
unpivoted AS (
    FROM snap UNPIVOT INCLUDE NULLS (daily FOR day IN (COLUMNS('^d[0-9]{8}$')))
),
daily_long AS (
    SELECT CAST(u.cve_ent AS BIGINT) AS cve_ent,
           CAST(strptime(substr(u.day, 2), '%Y%m%d') AS DATE) AS date,
           CAST(u.daily AS BIGINT) AS daily,
           CAST(u.poblacion AS BIGINT) AS poblacion,
           s.state,
           u.nombre || ', ' || s.state || ', Mexico' AS location
    FROM unpivoted u JOIN state_codes s ON s.code = u.cve_ent // 1000
    WHERE CAST(strptime(substr(u.day, 2), '%Y%m%d') AS DATE) < CAST(strptime(u.snapshot, '%Y%m%d') AS DATE)
),
cumulative AS (
    SELECT *,
           CASE WHEN daily IS NOT NULL THEN
               sum(daily) OVER (PARTITION BY cve_ent ORDER BY date ROWS UNBOUNDED PRECEDING)
           END AS confirmed,
           row_number() OVER (PARTITION BY cve_ent ORDER BY date) AS rn,
           count(daily) OVER (PARTITION BY cve_ent ORDER BY date ROWS 13 PRECEDING) AS present
    FROM daily_long
)"""

MX_DAILY_LONG = f"""
WITH {_LONG}
SELECT cve_ent, date, daily, poblacion, state, location FROM daily_long
"""

MX_CUMULATIVE_PANEL = f"""
WITH {_LONG}
SELECT cve_ent, date, CAST(confirmed AS BIGINT) AS confirmed FROM cumulative
"""

_MUNICIPAL = f"""
WITH {_LONG},
changed AS (
    SELECT c.cve_ent, c.location, c.date, c.poblacion,
           CASE WHEN c.present = 14 THEN c.confirmed - p.confirmed END AS last14
    FROM cumulative c LEFT JOIN cumulative p ON p.cve_ent = c.cve_ent AND p.rn = c.rn - 13
)
SELECT cve_ent, location, date,
       CASE WHEN poblacion IS NULL OR poblacion = 0 THEN NULL ELSE last14 * 1000 / poblacion END AS incidence
FROM changed
"""

MX_MUNICIPALITY_INCIDENCE_ALL_DATES = _MUNICIPAL

MX_MUNICIPALITY_INCIDENCE = f"""
SELECT location, date, incidence FROM ({_MUNICIPAL})
WHERE CAST(date AS TIMESTAMP) > TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 367 DAY
"""

_STATES = f"""
WITH {_LONG},
totals AS (
    SELECT state, date,
           CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed,
           CAST(coalesce(sum(poblacion), 0) AS BIGINT) AS population
    FROM cumulative GROUP BY state, date
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY date) AS rn FROM totals
),
changed AS (
    SELECT c.state AS location, c.date, c.confirmed AS cases, c.population,
           c.confirmed - p.confirmed AS last14
    FROM numbered c LEFT JOIN numbered p ON p.state = c.state AND p.rn = c.rn - 13
)"""

MX_STATE_DAILY_TOTALS = f"""
{_STATES}
SELECT state, date, confirmed, population FROM totals
"""

MX_STATE_INCIDENCE_DETAIL = f"""
{_STATES}
SELECT location, date, cases, population, last14,
       CASE WHEN population = 0 THEN NULL ELSE last14 * 1000 / population END AS incidence
FROM changed
WHERE CAST(date AS TIMESTAMP) > TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 367 DAY
"""

MX_STATE_INCIDENCE = f"""
SELECT location, date, incidence FROM ({MX_STATE_INCIDENCE_DETAIL})
"""

MX_SNAPSHOT_ROWS = """
SELECT snapshot, cve_ent, poblacion, nombre FROM municipal_daily
WHERE snapshot = strftime(TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 21 HOUR, '%Y%m%d')
"""

MX_UNKNOWN_STATE_CODES = """
SELECT DISTINCT CAST(cve_ent AS BIGINT) AS cve_ent, CAST(cve_ent // 1000 AS BIGINT) AS state_code
FROM municipal_daily WHERE cve_ent // 1000 NOT IN (SELECT code FROM state_codes)
"""

MX_LABEL_CONFLICTS = f"""
WITH {_LONG}
SELECT location, list_sort(list(DISTINCT cve_ent)) AS codes
FROM daily_long GROUP BY location HAVING count(DISTINCT cve_ent) > 1
"""

_ALL_SNAPSHOTS = """
all_long AS (
    SELECT snapshot, CAST(cve_ent AS BIGINT) AS cve_ent,
           CAST(strptime(substr(day, 2), '%Y%m%d') AS DATE) AS date,
           CAST(daily AS BIGINT) AS daily, CAST(poblacion AS BIGINT) AS poblacion, nombre
    FROM municipal_daily UNPIVOT INCLUDE NULLS (daily FOR day IN (COLUMNS('^d[0-9]{8}$')))
    WHERE CAST(strptime(substr(day, 2), '%Y%m%d') AS DATE) < CAST(strptime(snapshot, '%Y%m%d') AS DATE)
)"""

MX_SNAPSHOT_REVISIONS = f"""
WITH {_ALL_SNAPSHOTS},
snaps AS (SELECT DISTINCT snapshot FROM municipal_daily),
pairs AS (SELECT snapshot AS old, lead(snapshot) OVER (ORDER BY snapshot) AS new FROM snaps)
SELECT p.new AS snapshot, o.cve_ent, o.date, o.daily AS old, n.daily AS new
FROM pairs p
JOIN all_long o ON o.snapshot = p.old
JOIN all_long n ON n.snapshot = p.new AND n.cve_ent = o.cve_ent AND n.date = o.date
WHERE o.daily IS DISTINCT FROM n.daily
"""

MX_SNAPSHOT_PANEL_MERGE = f"""
WITH {_ALL_SNAPSHOTS}
SELECT cve_ent, date, daily, poblacion, nombre, snapshot FROM (
    SELECT *, row_number() OVER (PARTITION BY cve_ent, date ORDER BY snapshot DESC) AS rn FROM all_long
) WHERE rn = 1
"""

# Each Mexican state at the nine look-back anchors of its own report.
MX_STATE_LOOKBACK = f"""
WITH report AS ({MX_STATE_INCIDENCE}),
{ANCHOR_CTE}
SELECT l.location, CAST(a.slot AS INTEGER) AS slot, a.anchor_date, r.incidence
FROM (SELECT DISTINCT location FROM report) l
CROSS JOIN anchors a
LEFT JOIN report r ON r.location = l.location AND r.date = a.anchor_date
"""

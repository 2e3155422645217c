"""Reference SQL (DuckDB dialect) for the US reports at the default run time
2022-01-26 12:00, over the views ``county_reports`` and
``county_population``.  The key repair is a window here, the 14-row change
a self-join on row numbers."""

def _lines(window: bool) -> str:
    """US lines (of the run's D-384 to D-2 files when ``window``), the
    keyed census, repaired codes and the census join."""
    bound = (
        "WHERE report_date BETWEEN DATE '2022-01-26' - 384 AND DATE '2022-01-26' - 2" if window else ""
    )
    return f"""
us_lines AS (
    SELECT CAST(strptime(substr(source_file, 1, 10), '%m-%d-%Y') AS DATE) AS report_date, *
    FROM county_reports
    WHERE country_region = 'US' AND regexp_matches(source_file, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}[.]csv$')
),
window_lines AS (SELECT * FROM us_lines {bound}),
census AS (
    SELECT CAST(state || county AS BIGINT) AS fips, name, CAST(pop AS BIGINT) AS population
    FROM county_population
),
repaired AS (
    SELECT *, CAST(coalesce(fips, min(fips) OVER (PARTITION BY combined_key)) AS BIGINT) AS fips_filled
    FROM window_lines WHERE combined_key IS NOT NULL
),
joined AS (
    SELECT r.*, c.population FROM repaired r JOIN census c ON c.fips = r.fips_filled
)"""


_LINES = _lines(window=True)
_ALL_LINES = _lines(window=False)

_CHANGE = """
numbered AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY date) AS rn FROM totals),
changed AS (
    SELECT c.location, c.date, c.cases, c.population, c.cases - p.cases AS last14
    FROM numbered c LEFT JOIN numbered p ON p.location = c.location AND p.rn = c.rn - 13
),
rated AS (
    SELECT *, CASE WHEN population = 0 THEN NULL ELSE last14 / population * 1000 END AS incidence
    FROM changed
)"""

_KEEP = "CAST(date AS TIMESTAMP) > TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 369 DAY"

US_REPORTS_WINDOW_ROWS = f"""
WITH {_LINES}
SELECT report_date, fips, admin2, province_state, combined_key, lat, long_, confirmed FROM window_lines
"""

US_FIPS_REPAIRED = f"""
WITH {_LINES}
SELECT report_date, combined_key, province_state, admin2, fips_filled, confirmed FROM repaired
"""

CENSUS_POPULATION_KEYED = f"""
WITH {_LINES}
SELECT fips, name, population FROM census
"""

US_DAILY_FILES_CHECK = f"""
WITH {_LINES},
calendar AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM range(DATE '2022-01-26' - 384, DATE '2022-01-26' - 1, INTERVAL 1 DAY) t(d)
),
counts AS (
    SELECT CAST(strptime(substr(source_file, 1, 10), '%m-%d-%Y') AS DATE) AS report_date,
           count(*) AS rows, count(*) FILTER (WHERE country_region = 'US') AS us_rows
    FROM county_reports
    WHERE regexp_matches(source_file, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}[.]csv$')
    GROUP BY 1
)
SELECT c.report_date, coalesce(n.rows, 0) AS rows, coalesce(n.us_rows, 0) AS us_rows,
       coalesce(n.rows, 0) > 0 AS present
FROM calendar c LEFT JOIN counts n ON n.report_date = c.report_date
"""

_STATE_TOTALS = """
state_totals AS (
    SELECT province_state AS state, report_date AS date,
           CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed,
           CAST(sum(population) AS BIGINT) AS population
    FROM joined WHERE province_state IS NOT NULL GROUP BY 1, 2
)"""

_COUNTY_PANEL = """
county_panel AS (
    SELECT combined_key, report_date AS date,
           CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed,
           CAST(sum(population) AS BIGINT) AS population
    FROM joined WHERE admin2 IS DISTINCT FROM 'Unassigned' GROUP BY 1, 2
)"""

US_STATE_DAILY_TOTALS = f"""
WITH {_LINES}, {_STATE_TOTALS}
SELECT state, date, confirmed, population FROM state_totals
"""

US_COUNTY_DAILY_PANEL = f"""
WITH {_LINES}, {_COUNTY_PANEL}
SELECT combined_key, date, confirmed, population FROM county_panel
"""

US_STATE_INCIDENCE_DETAIL = f"""
WITH {_LINES}, {_STATE_TOTALS},
totals AS (SELECT state AS location, date, confirmed AS cases, population FROM state_totals),
{_CHANGE}
SELECT location, date, cases, population, last14, incidence FROM rated WHERE {_KEEP}
"""

US_STATE_INCIDENCE = f"""
SELECT location, date, incidence FROM ({US_STATE_INCIDENCE_DETAIL})
"""

US_COUNTY_INCIDENCE_DETAIL = f"""
WITH {_LINES}, {_COUNTY_PANEL},
totals AS (SELECT combined_key AS location, date, confirmed AS cases, population FROM county_panel),
{_CHANGE}
SELECT location, date, cases, population, last14, incidence FROM rated WHERE {_KEEP}
"""

US_COUNTY_INCIDENCE = f"""
SELECT location, date, incidence FROM ({US_COUNTY_INCIDENCE_DETAIL})
"""

US_COUNTY_LATEST_INCIDENCE = f"""
SELECT location, date, incidence FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS rn
    FROM ({US_COUNTY_INCIDENCE})
) WHERE rn = 1
"""

US_COUNTY_DAILY_NEW_CASES = f"""
WITH {_LINES}, {_COUNTY_PANEL}
SELECT combined_key, date,
       confirmed - lag(confirmed) OVER (PARTITION BY combined_key ORDER BY date) AS new_cases
FROM county_panel
"""

US_CUMULATIVE_DECREASES = f"""
WITH {_LINES}, {_COUNTY_PANEL},
stepped AS (
    SELECT combined_key, date, confirmed,
           lag(confirmed) OVER (PARTITION BY combined_key ORDER BY date) AS previous
    FROM county_panel
)
SELECT combined_key, date, previous, confirmed, previous - confirmed AS "drop"
FROM stepped WHERE confirmed < previous
"""

US_COUNTY_CHANGE_14_INCREMENTS = f"""
WITH {_LINES}, {_COUNTY_PANEL},
numbered AS (SELECT *, row_number() OVER (PARTITION BY combined_key ORDER BY date) AS rn FROM county_panel)
SELECT c.combined_key AS location, c.date, c.confirmed - p.confirmed AS last15,
       CASE WHEN c.population = 0 THEN NULL
            ELSE (c.confirmed - p.confirmed) / c.population * 1000 END AS incidence
FROM numbered c LEFT JOIN numbered p ON p.combined_key = c.combined_key AND p.rn = c.rn - 14
WHERE CAST(c.date AS TIMESTAMP) > TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 369 DAY
"""

US_COUNTY_PANEL_ORDERED = f"""
WITH {_LINES}, {_COUNTY_PANEL}
SELECT row_number() OVER (ORDER BY combined_key, date) AS position,
       combined_key, date, confirmed, population
FROM county_panel
"""

US_UNMATCHED_REPORT_KEYS = f"""
WITH {_LINES}
SELECT combined_key, min(fips_filled) AS fips_filled, count(*) AS lost_rows
FROM repaired r
WHERE fips_filled IS NULL OR fips_filled NOT IN (SELECT fips FROM census)
GROUP BY combined_key
"""

US_STATE_INCIDENCE_ALL_DATES = f"""
WITH {_ALL_LINES},
{_STATE_TOTALS},
totals AS (SELECT state AS location, date, confirmed AS cases, population FROM state_totals),
{_CHANGE}
SELECT location, date, incidence FROM rated
"""

US_COUNTY_INCIDENCE_ALL_DATES = f"""
WITH {_ALL_LINES},
{_COUNTY_PANEL},
totals AS (SELECT combined_key AS location, date, confirmed AS cases, population FROM county_panel),
{_CHANGE}
SELECT location, date, incidence FROM rated
"""

US_REPORTING_COUNTIES_EXACT = f"""
WITH {_LINES}
SELECT report_date, count(DISTINCT combined_key) AS keys, count(*) AS rows
FROM us_lines GROUP BY report_date
"""

US_COUNTY_STRETCHED_WINDOWS = f"""
WITH numbered AS (
    SELECT combined_key, date, row_number() OVER (PARTITION BY combined_key ORDER BY date) AS rn FROM ({US_COUNTY_DAILY_PANEL})
)
SELECT r.location, r.date, p.date AS first_date, CAST(r.date - p.date + 1 AS INTEGER) AS days, r.incidence
FROM ({US_COUNTY_INCIDENCE}) r
JOIN numbered n ON n.combined_key = r.location AND n.date = r.date
JOIN numbered p ON p.combined_key = n.combined_key AND p.rn = n.rn - 13
WHERE r.incidence IS NOT NULL AND r.date - p.date + 1 > 14
"""

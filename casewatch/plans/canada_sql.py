"""Reference SQL (DuckDB dialect) for the provincial reports at the default
run time 2022-01-26 12:00, over the view ``province_rates``."""

from casewatch.plans.world_sql import ANCHOR_CTE


CA_PROVINCE_RATES_LONG = """
SELECT prname || ', Canada' AS location,
       CAST(date AS DATE) AS date,
       ratetotal_last14 / 100000 * 1000 AS incidence
FROM province_rates
WHERE prname IS NULL OR prname NOT IN ('Canada', 'Repatriated travellers')
"""

CA_PROVINCE_INCIDENCE = f"""
SELECT * FROM ({CA_PROVINCE_RATES_LONG})
WHERE CAST(date AS TIMESTAMP) > TIMESTAMP '2022-01-26 12:00:00' - INTERVAL 368 DAY
"""

PROVINCE_RATES_REPEATED_CELLS = """
SELECT prname, date, count(*) AS rows, count(DISTINCT ratetotal_last14) AS "values"
FROM province_rates GROUP BY prname, date HAVING count(*) >= 2
"""

# Each province at the nine look-back anchors of its own report.
CA_PROVINCE_LOOKBACK = f"""
WITH report AS ({CA_PROVINCE_INCIDENCE}),
{ANCHOR_CTE}
SELECT l.location, CAST(a.slot AS INTEGER) AS slot, a.anchor_date, r.incidence
FROM (SELECT DISTINCT location FROM report) l
CROSS JOIN anchors a
LEFT JOIN report r ON r.location = l.location AND r.date = a.anchor_date
"""

"""The same queries stated independently in SQL (DuckDB dialect) for the case-quality analytics."""

from epiboard.operators.decode_sql import CASE_REPORTS_SQL

_WITH_REPORTS = f"WITH reports AS ({CASE_REPORTS_SQL})\n"

_STRICT_DAY = ("CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') "
               "THEN TRY_STRPTIME({c}, '%Y%m%d')::DATE END")

FORMATTED_TIME_SQL = """
SELECT partition, "offset", strftime(timezone('Asia/Shanghai', msg_time), '%Y%m%d') AS local_day
FROM case_log"""

PARSED_DATES_SQL = _WITH_REPORTS + f"""
SELECT date_id, {_STRICT_DAY.format(c='date_id')} AS date
FROM (SELECT DISTINCT date_id FROM reports WHERE date_id IS NOT NULL)"""

LATE_CASE_REPORTS_SQL = _WITH_REPORTS + f"""
SELECT partition, "offset", date_id, newest_seen,
       CAST(date_diff('day', {_STRICT_DAY.format(c='date_id')},
                      {_STRICT_DAY.format(c='newest_seen')}) AS INTEGER) AS days_behind
FROM (SELECT partition, "offset", date_id,
             MAX(date_id) OVER (PARTITION BY partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
      FROM reports)
WHERE date_id IS NOT NULL AND date_id < newest_seen"""

DUPLICATE_CASE_MESSAGES_SQL = """
SELECT value, COUNT(*) AS copies,
       arg_min(partition, (msg_time, partition, "offset")) AS first_partition,
       arg_min("offset", (msg_time, partition, "offset")) AS first_offset
FROM case_log WHERE value IS NOT NULL AND length(value) > 0
GROUP BY value HAVING COUNT(*) > 1"""

CITY_NAME_VARIANTS_SQL = _WITH_REPORTS + """
SELECT province, canonical, COUNT(DISTINCT city) AS variants, COUNT(*) AS reports
FROM (SELECT province, city,
             regexp_replace(city, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g') AS canonical
      FROM reports WHERE province IS NOT NULL AND city IS NOT NULL)
GROUP BY province, canonical HAVING COUNT(DISTINCT city) > 1"""

_KEPT = """, kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date_id, province, city
                                 ORDER BY msg_time DESC, partition DESC, "offset" DESC) AS _rn
    FROM reports {where}) WHERE _rn = 1)
"""

PROVINCE_CITY_RECONCILIATION_SQL = _WITH_REPORTS + _KEPT.format(where="") + """
SELECT date_id, province, province_confirmed, cities_confirmed,
       province_confirmed - cities_confirmed AS diff
FROM (SELECT date_id, province,
             MAX(CASE WHEN city IS NULL AND history_url IS NOT NULL THEN confirmed END) AS province_confirmed,
             CAST(SUM(CASE WHEN city IS NOT NULL THEN confirmed END) AS BIGINT) AS cities_confirmed
      FROM kept WHERE city IS NOT NULL OR history_url IS NOT NULL
      GROUP BY date_id, province)"""

HISTORY_SNAPSHOT_OVERLAP_SQL = _WITH_REPORTS + """
SELECT date_id, province,
       COUNT(*) FILTER (WHERE history_url IS NOT NULL) AS snapshots,
       COUNT(*) FILTER (WHERE history_url IS NULL) AS histories,
       CAST(SUM(confirmed) AS BIGINT) AS confirmed_total
FROM reports WHERE city IS NULL AND date_id IS NOT NULL AND province IS NOT NULL
GROUP BY date_id, province
HAVING COUNT(*) FILTER (WHERE history_url IS NOT NULL) > 0
   AND COUNT(*) FILTER (WHERE history_url IS NULL) > 0"""

PROVINCE_DAILY_INCREASE_SQL = _WITH_REPORTS + _KEPT.format(
    where="WHERE city IS NULL AND province IS NOT NULL AND "
          + _STRICT_DAY.format(c="date_id") + " IS NOT NULL") + """
SELECT date_id, province,
       LAG(date_id) OVER w AS prev_date_id,
       confirmed - LAG(confirmed) OVER w AS new_confirmed,
       cured - LAG(cured) OVER w AS new_cured,
       dead - LAG(dead) OVER w AS new_dead
FROM kept WINDOW w AS (PARTITION BY province ORDER BY date_id)"""

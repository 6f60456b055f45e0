"""The same queries stated independently in SQL (DuckDB dialect) for the case views, aggregates and the
dashboard queries over the result tables. Tests compare these with the
Spark operators."""

from epiboard.operators.decode_sql import CASE_REPORTS_SQL

_M5 = "current_confirmed, confirmed, suspected, cured, dead"
_SUM5 = ", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in _M5.split(", "))

_WITH_REPORTS = f"WITH reports AS ({CASE_REPORTS_SQL})\n"

PROVINCE_ROWS_SQL = _WITH_REPORTS + f"""
SELECT partition, "offset", date_id, province, location_id, history_url, {_M5}
FROM reports WHERE city IS NULL"""

CITY_ROWS_SQL = _WITH_REPORTS + f"""
SELECT partition, "offset", date_id, province, city, parent_id, {_M5}
FROM reports WHERE city IS NOT NULL"""

CITY_DAILY_SQL = _WITH_REPORTS + f"""
SELECT partition, "offset", date_id, province, city, {_M5}
FROM reports WHERE city IS NOT NULL"""

PROVINCE_DAILY_SQL = _WITH_REPORTS + f"""
SELECT partition, "offset", date_id, province, {_M5}
FROM reports WHERE city IS NULL AND history_url IS NOT NULL"""

IMPORTED_ROWS_SQL = _WITH_REPORTS + f"""
SELECT partition, "offset", date_id, province, city, parent_id, {_M5}
FROM reports WHERE city IS NOT NULL AND contains(city, '境外输入')"""

FOCUS_CITY_DAILY_SQL = _WITH_REPORTS + f"""
SELECT partition, "offset", date_id, province, city, {_M5}
FROM reports WHERE city IS NOT NULL AND province = '浙江' AND NOT contains(city, '待明确')"""

NATIONAL_DAILY_SQL = _WITH_REPORTS + f"""
SELECT date_id, {_SUM5} FROM reports WHERE city IS NULL GROUP BY date_id"""

IMPORTED_DAILY_SQL = _WITH_REPORTS + """
SELECT date_id, parent_id, province, CAST(SUM(confirmed) AS BIGINT) AS confirmed
FROM reports WHERE city IS NOT NULL AND contains(city, '境外输入')
GROUP BY date_id, parent_id, province"""

IMPORTED_RANKING_SQL = f"WITH imported AS ({IMPORTED_DAILY_SQL})\n" + """
SELECT CAST(row_number() OVER (ORDER BY confirmed DESC, date_id ASC NULLS FIRST,
       province ASC NULLS FIRST, parent_id ASC NULLS FIRST) AS INTEGER) AS rank,
       date_id, parent_id, province, confirmed
FROM imported"""

NATIONAL_HISTORY_SQL = f"WITH national AS ({NATIONAL_DAILY_SQL})\n" + f"""
SELECT CAST(row_number() OVER (ORDER BY date_id) AS INTEGER) AS seq, date_id, {_M5}
FROM national WHERE date_id IS NOT NULL"""

_LATEST = _WITH_REPORTS + """, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date_id, province, city
                                 ORDER BY msg_time DESC, partition DESC, "offset" DESC) AS _rn
    FROM reports) WHERE _rn = 1)
"""

LATEST_CASE_REPORTS_SQL = _LATEST + f"""
SELECT date_id, province, city, partition, "offset", history_url, {_M5}, confirmed_incr
FROM latest"""

REPLAY_SAFE_NATIONAL_DAILY_SQL = _LATEST + f"""
SELECT date_id, {_SUM5} FROM latest WHERE city IS NULL GROUP BY date_id"""

REPLAY_SAFE_IMPORTED_DAILY_SQL = _LATEST + """
SELECT date_id, parent_id, province, CAST(SUM(confirmed) AS BIGINT) AS confirmed
FROM latest WHERE contains(city, '境外输入') GROUP BY date_id, parent_id, province"""

# The result tables as the refresh job leaves them.
_TABLES = _LATEST + f""", national_t AS (
  SELECT date_id, {_SUM5} FROM reports WHERE city IS NULL GROUP BY date_id
), city_t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date_id, province, city
      ORDER BY msg_time DESC, partition DESC, "offset" DESC) AS _r
    FROM reports WHERE city IS NOT NULL) WHERE _r = 1
), province_t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date_id, province
      ORDER BY msg_time DESC, partition DESC, "offset" DESC) AS _r
    FROM reports WHERE city IS NULL AND history_url IS NOT NULL) WHERE _r = 1
), focus_t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date_id, province, city
      ORDER BY msg_time DESC, partition DESC, "offset" DESC) AS _r
    FROM reports WHERE city IS NOT NULL AND province = '浙江'
      AND NOT contains(city, '待明确')) WHERE _r = 1
), imported_g AS (
  SELECT date_id, parent_id, province, CAST(SUM(confirmed) AS BIGINT) AS confirmed
  FROM reports WHERE city IS NOT NULL AND contains(city, '境外输入')
  GROUP BY date_id, parent_id, province
), imported_t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date_id, province
      ORDER BY parent_id DESC NULLS LAST) AS _r FROM imported_g) WHERE _r = 1
), latest_day AS (
  SELECT max(date_id) AS date_id FROM national_t HAVING max(date_id) IS NOT NULL
)
"""

LATEST_DAY_SQL = _TABLES + "SELECT date_id FROM latest_day"

LATEST_CITIES_SQL = _TABLES + f"""
SELECT date_id, province, city, {_M5} FROM city_t WHERE date_id IN (SELECT date_id FROM latest_day)"""

PROVINCE_MAP_SQL = _TABLES + """
SELECT province AS name, current_confirmed AS value, date_id
FROM province_t WHERE date_id IN (SELECT date_id FROM latest_day)"""

PROVINCE_COMPARISON_SQL = _TABLES + f"""
SELECT province, {_M5}, date_id
FROM province_t WHERE date_id IN (SELECT date_id FROM latest_day)
  AND province IS DISTINCT FROM '香港'"""

RECENT_DAYS_SQL = _TABLES + f"""
SELECT date_id, date, {_M5} FROM (
  SELECT *, CASE WHEN regexp_full_match(date_id, '[0-9]{{8}}')
                 THEN TRY_STRPTIME(date_id, '%Y%m%d')::DATE END AS date
  FROM national_t)
WHERE date IS NOT NULL
  AND CAST(date AS TIMESTAMP) BETWEEN TIMESTAMP '2022-12-01 12:00:00' AND TIMESTAMP '2022-12-31 12:00:00'"""

IMPORTED_TOP10_SQL = _TABLES + """
SELECT CAST(row_number() OVER (ORDER BY confirmed DESC, province ASC NULLS FIRST) AS INTEGER) AS rank,
       province AS name, confirmed AS value, date_id
FROM imported_t WHERE date_id IN (SELECT date_id FROM latest_day)
ORDER BY confirmed DESC, province ASC NULLS FIRST LIMIT 10"""

_ALL_TABLES = _TABLES + f"""
SELECT 'city_daily' AS "table", date_id, province, city, {_M5} FROM city_t
UNION ALL SELECT 'province_daily', date_id, province, NULL, {_M5} FROM province_t
UNION ALL SELECT 'national_daily', date_id, NULL, NULL, {_M5} FROM national_t
UNION ALL SELECT 'imported_daily', date_id, province, NULL, NULL, confirmed, NULL, NULL, NULL FROM imported_t
UNION ALL SELECT 'focus_city_daily', date_id, province, city, {_M5} FROM focus_t"""

_REMAINING = """FROM (SELECT * FROM case_log WHERE msg_time < TIMESTAMPTZ '2022-12-01 00:00:00+00'
                      OR msg_time >= TIMESTAMPTZ '2023-01-01 00:00:00+00')"""

CASE_TABLES_WITHDRAWAL_SQL = f"""
WITH b AS ({_ALL_TABLES}), a AS ({_ALL_TABLES.replace("FROM case_log", _REMAINING)}), compared AS (
  SELECT b."table", a."table" IS NULL AS gone, a.confirmed,
         (a.current_confirmed, a.confirmed, a.suspected, a.cured, a.dead) IS DISTINCT FROM
         (b.current_confirmed, b.confirmed, b.suspected, b.cured, b.dead) AS differs
  FROM b LEFT JOIN a ON a."table" = b."table" AND a.date_id IS NOT DISTINCT FROM b.date_id
    AND a.province IS NOT DISTINCT FROM b.province AND a.city IS NOT DISTINCT FROM b.city)
SELECT names."table", COUNT(*) FILTER (NOT gone AND differs) AS changed, COUNT(*) FILTER (gone) AS deleted,
       COUNT(*) FILTER (NOT gone) AS rows, CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS confirmed
FROM (SELECT unnest(['city_daily', 'province_daily', 'national_daily', 'imported_daily', 'focus_city_daily']) AS "table") names
LEFT JOIN compared USING ("table") GROUP BY ALL"""

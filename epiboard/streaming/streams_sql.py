"""The same queries stated independently in SQL (DuckDB dialect) for what the streams leave behind once they
have read the whole log; tests compare the drained streams with these."""

from epiboard.operators.cases_sql import _TABLES
from epiboard.operators.decode_sql import (CASE_REASON_SQL, CASE_REPORTS_SQL, SUPPLY_MOVEMENTS_SQL,
                                           SUPPLY_REASON_SQL)
from epiboard.operators.offsets_sql import RESUME_MESSAGES_SQL
from epiboard.operators.supply_sql import _LEDGER, _SIGNED

CASE_TABLES_REFRESH_SQL = _TABLES + """
SELECT 'city_daily' AS "table", COUNT(*) AS rows, CAST(SUM(confirmed) AS BIGINT) AS confirmed FROM city_t
UNION ALL SELECT 'province_daily', COUNT(*), CAST(SUM(confirmed) AS BIGINT) FROM province_t
UNION ALL SELECT 'national_daily', COUNT(*), CAST(SUM(confirmed) AS BIGINT) FROM national_t
UNION ALL SELECT 'imported_daily', COUNT(*), CAST(SUM(confirmed) AS BIGINT) FROM imported_t
UNION ALL SELECT 'focus_city_daily', COUNT(*), CAST(SUM(confirmed) AS BIGINT) FROM focus_t"""

OFFSET_LEDGER_SQL = """
SELECT topic, partition, 'ledger-sync-00' AS group_id, MAX("offset") + 1 AS "offset"
FROM supply_log GROUP BY topic, partition"""

_RESUMED_MOVEMENTS = SUPPLY_MOVEMENTS_SQL.replace(
    "FROM supply_log", f"FROM ({RESUME_MESSAGES_SQL})")

SUPPLY_LEDGER_REFRESH_SQL = (f"WITH movements AS ({_RESUMED_MOVEMENTS})\n"
                             + _LEDGER.format(signed=_SIGNED, where=""))

SUPPLY_HOURLY_FLOW_SQL = f"WITH movements AS ({SUPPLY_MOVEMENTS_SQL})\n" + f"""
SELECT item, timezone('UTC', date_trunc('hour', timezone('UTC', msg_time))) AS window_start,
       COUNT(*) AS movements,
       CAST(SUM(purchased + allocated + donated) AS BIGINT) AS inflow,
       CAST(SUM(consumed + demanded) AS BIGINT) AS outflow,
       CAST(SUM(purchased + allocated + donated) + SUM(consumed + demanded) AS BIGINT) AS net
FROM ({_SIGNED}) GROUP BY 1, 2"""

NATIONAL_REVISIONS_SQL = f"""
WITH reports AS (
  SELECT *, strftime(timezone('Asia/Shanghai', msg_time), '%Y%m%d') AS published
  FROM ({CASE_REPORTS_SQL}) WHERE city IS NULL
), days AS (SELECT DISTINCT date_id, published FROM reports), seen AS (
  SELECT d.date_id, d.published, r.current_confirmed, r.confirmed, r.suspected, r.cured, r.dead, ROW_NUMBER() OVER (
    PARTITION BY d.date_id, d.published, r.province ORDER BY r.msg_time DESC, r.partition DESC, r."offset" DESC) AS age
  FROM days d JOIN reports r ON r.date_id IS NOT DISTINCT FROM d.date_id AND r.published <= d.published)
SELECT date_id, published, COUNT(*) AS provinces, CAST(SUM(current_confirmed) AS BIGINT) AS current_confirmed,
       CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(suspected) AS BIGINT) AS suspected,
       CAST(SUM(cured) AS BIGINT) AS cured, CAST(SUM(dead) AS BIGINT) AS dead
FROM seen WHERE age = 1 GROUP BY date_id, published"""

TOPIC_ARCHIVE_SQL = f"""
SELECT topic, strftime(timezone('Asia/Shanghai', msg_time), '%Y%m%d') AS day, COUNT(*) AS messages,
       COUNT(reason) AS rejected, CAST(SUM(COALESCE(strlen(value), 0)) AS BIGINT) AS bytes
FROM (SELECT topic, msg_time, value, reason FROM ({CASE_REASON_SQL})
      UNION ALL SELECT topic, msg_time, value, reason FROM ({SUPPLY_REASON_SQL})) GROUP BY 1, 2"""

DASHBOARD_HISTORY_SQL = f"""
WITH reports AS (
  SELECT *, strftime(timezone('Asia/Shanghai', msg_time), '%Y%m%d') AS arrived FROM ({CASE_REPORTS_SQL})
), shown AS (
  SELECT d.shown_on, MAX(r.date_id) AS date_id FROM (SELECT DISTINCT arrived AS shown_on FROM reports) d
  LEFT JOIN reports r ON r.arrived <= d.shown_on AND r.city IS NULL GROUP BY d.shown_on
), known AS (
  SELECT s.shown_on, r.* FROM shown s JOIN reports r ON r.date_id = s.date_id AND r.arrived <= s.shown_on
), totals AS (
  SELECT shown_on, CAST(SUM(current_confirmed) AS BIGINT) AS current_confirmed, CAST(SUM(confirmed) AS BIGINT) AS confirmed,
         CAST(SUM(suspected) AS BIGINT) AS suspected, CAST(SUM(cured) AS BIGINT) AS cured, CAST(SUM(dead) AS BIGINT) AS dead
  FROM known WHERE city IS NULL GROUP BY shown_on
), imported AS (
  SELECT shown_on, province, CAST(SUM(confirmed) AS BIGINT) AS n,
         ROW_NUMBER() OVER (PARTITION BY shown_on, province ORDER BY parent_id DESC NULLS LAST) AS place
  FROM known WHERE contains(city, '境外输入') GROUP BY shown_on, province, parent_id
), tops AS (
  SELECT shown_on, LIST(province ORDER BY n DESC, province NULLS FIRST)[1:10] AS provinces,
         LIST(n ORDER BY n DESC, province NULLS FIRST)[1:10] AS counts
  FROM imported WHERE place = 1 GROUP BY shown_on)
SELECT shown_on, date_id, current_confirmed, confirmed, suspected, cured, dead,
       COALESCE(provinces, []) AS top_provinces, COALESCE(counts, []) AS top_confirmed
FROM shown LEFT JOIN totals USING (shown_on) LEFT JOIN tops USING (shown_on)"""

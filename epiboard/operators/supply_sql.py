"""The same queries stated independently in SQL (DuckDB dialect) for the supply-ledger queries."""

from epiboard.operators.decode_sql import CASE_REPORTS_SQL, SUPPLY_MOVEMENTS_SQL

_WITH_MOVEMENTS = f"WITH movements AS ({SUPPLY_MOVEMENTS_SQL})\n"

_SIGNED = """
SELECT partition, "offset", msg_time, item,
  CASE WHEN kind = '采购' THEN quantity ELSE 0 END AS purchased,
  CASE WHEN kind = '下拨' THEN quantity ELSE 0 END AS allocated,
  CASE WHEN kind = '捐赠' THEN quantity ELSE 0 END AS donated,
  CASE WHEN kind = '消耗' THEN -quantity ELSE 0 END AS consumed,
  CASE WHEN kind = '需求' THEN -quantity ELSE 0 END AS demanded,
  CASE WHEN kind IN ('消耗', '需求') THEN -quantity ELSE quantity END AS stock
FROM movements"""

SIGNED_MOVEMENTS_SQL = _WITH_MOVEMENTS + f"""
SELECT partition, "offset", item, purchased, allocated, donated, consumed, demanded, stock
FROM ({_SIGNED})"""

_LEDGER = """
SELECT item, CAST(SUM(purchased) AS BIGINT) AS purchased, CAST(SUM(allocated) AS BIGINT) AS allocated,
  CAST(SUM(donated) AS BIGINT) AS donated, CAST(SUM(consumed) AS BIGINT) AS consumed,
  CAST(SUM(demanded) AS BIGINT) AS demanded, CAST(SUM(stock) AS BIGINT) AS stock
FROM ({signed}) {where} GROUP BY item"""

SUPPLY_LEDGER_SQL = _WITH_MOVEMENTS + _LEDGER.format(signed=_SIGNED, where="")

SUPPLY_LEDGER_AS_OF_SQL = _WITH_MOVEMENTS + _LEDGER.format(
    signed=_SIGNED, where="WHERE msg_time <= TIMESTAMPTZ '2022-07-01 00:00:00+00'")

SUPPLY_KIND_MIX_DAILY_SQL = _WITH_MOVEMENTS + """
SELECT CAST(timezone('UTC', msg_time) AS DATE) AS day, kind,
       COUNT(*) AS movements, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM movements GROUP BY 1, 2"""

SUPPLY_HEAVY_ITEMS_SQL = _WITH_MOVEMENTS + """
SELECT item, CAST(COUNT(*) AS DOUBLE) AS movements_estimate
FROM movements GROUP BY item
HAVING COUNT(*) > 0.05 * (SELECT COUNT(*) FROM movements)"""

SUPPLY_DAILY_STOCK_SQL = _WITH_MOVEMENTS + f"""
SELECT item, day, movements, stock_change,
       CAST(SUM(stock_change) OVER (PARTITION BY item ORDER BY day
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stock
FROM (SELECT item, CAST(timezone('UTC', msg_time) AS DATE) AS day, COUNT(*) AS movements,
             CAST(SUM(stock) AS BIGINT) AS stock_change
      FROM ({_SIGNED}) GROUP BY 1, 2)"""

SUPPLY_RUNWAY_SQL = _WITH_MOVEMENTS + f"""
SELECT item, stock, outflow,
       CASE WHEN stock <= 0 THEN CAST(0 AS DOUBLE)
            WHEN outflow > 0 THEN CAST(stock AS DOUBLE) * 30 / outflow END AS days_left
FROM (SELECT item, CAST(SUM(stock) AS BIGINT) AS stock,
             CAST(-SUM(CASE WHEN msg_time > TIMESTAMPTZ '2022-12-01 12:00:00+00'
                            THEN consumed + demanded ELSE 0 END) AS BIGINT) AS outflow
      FROM ({_SIGNED}) WHERE msg_time <= TIMESTAMPTZ '2022-12-31 12:00:00+00' GROUP BY item)"""

SUPPLY_STOCKOUTS_SQL = _WITH_MOVEMENTS + f"""
, running AS (
  SELECT *, SUM(stock) OVER w AS level, LEAD(msg_time) OVER w AS following
  FROM ({_SIGNED}) WINDOW w AS (PARTITION BY item ORDER BY msg_time, partition, "offset")
), runs AS (
  SELECT *, SUM(CASE WHEN level > 0 THEN 1 ELSE 0 END) OVER (
    PARTITION BY item ORDER BY msg_time, partition, "offset") AS run FROM running)
SELECT item, ARG_MIN(partition, (msg_time, partition, "offset")) AS partition,
       ARG_MIN("offset", (msg_time, partition, "offset")) AS "offset", MIN(msg_time) AS started_at,
       ARG_MAX(CASE WHEN following IS NULL THEN [] ELSE [following] END, (msg_time, partition, "offset"))[1] AS ended_at,
       COUNT(*) AS movements, CAST(MIN(level) AS BIGINT) AS lowest
FROM runs WHERE level <= 0 GROUP BY item, run"""

SUPPLY_USE_PER_CASE_SQL = _WITH_MOVEMENTS + f"""
, use AS (
  SELECT item, strftime(timezone('Asia/Shanghai', msg_time), '%Y%m%d') AS day, CAST(SUM(quantity) AS BIGINT) AS used
  FROM movements WHERE kind IN ('消耗', '需求') GROUP BY 1, 2
), reports AS (
  SELECT * FROM ({CASE_REPORTS_SQL}) WHERE city IS NULL AND province IS NOT NULL
    AND regexp_full_match(date_id, '[0-9]{{8}}') AND try_strptime(date_id, '%Y%m%d') IS NOT NULL
), newest AS (
  SELECT d.day, r.current_confirmed, ROW_NUMBER() OVER (PARTITION BY d.day, r.province
    ORDER BY r.date_id DESC, r.msg_time DESC, r.partition DESC, r."offset" DESC) AS age
  FROM (SELECT DISTINCT day FROM use) d JOIN reports r ON r.date_id <= d.day
), active AS (SELECT day, CAST(SUM(current_confirmed) AS BIGINT) AS active FROM newest WHERE age = 1 GROUP BY day)
SELECT item, day, used, COALESCE(active, 0) AS active,
       CASE WHEN active > 0 THEN CAST(used AS DOUBLE) / active END AS per_case
FROM use LEFT JOIN active USING (day)"""

"""The same queries stated independently in SQL (DuckDB dialect) for consumer positions and log gaps."""

RESUME_MESSAGES_SQL = """
WITH pos AS (
  SELECT partition, MAX("offset") AS position FROM consumer_offsets
  WHERE topic = 'item_data' AND group_id = 'ledger-sync-00' GROUP BY partition)
SELECT l.topic, l.partition, l."offset", l.msg_time, l.value
FROM supply_log l LEFT JOIN pos p ON l.partition = p.partition
WHERE l.topic = 'item_data' AND (p.position IS NULL OR l."offset" >= p.position)"""

CONSUMER_LAG_SQL = """
WITH logs AS (
  SELECT topic, partition, "offset" FROM case_log
  UNION ALL SELECT topic, partition, "offset" FROM supply_log
), ext AS (
  SELECT topic, partition, MIN("offset") AS first_offset, MAX("offset") + 1 AS log_end
  FROM logs GROUP BY topic, partition
), pos AS (
  SELECT topic, partition, group_id, MAX("offset") AS "offset"
  FROM consumer_offsets GROUP BY topic, partition, group_id)
SELECT p.topic, p.partition, p.group_id, p."offset", e.log_end,
       GREATEST(e.log_end - p."offset", 0) AS lag,
       p."offset" > e.log_end AS stale, p."offset" < e.first_offset AS expired
FROM pos p JOIN ext e ON p.topic = e.topic AND p.partition = e.partition"""

LOG_OFFSET_GAPS_SQL = """
WITH logs AS (
  SELECT topic, partition, "offset" FROM case_log
  UNION ALL SELECT topic, partition, "offset" FROM supply_log
), seq AS (
  SELECT topic, partition, "offset",
         LAG("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM logs)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM seq WHERE "offset" - prev > 1"""

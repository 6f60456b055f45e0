"""The delivery audit and the batches' folded ledgers stated independently in SQL (DuckDB dialect)."""

from epiboard.operators.supply_sql import _LEDGER, _SIGNED, _WITH_MOVEMENTS

LEDGER_DELIVERY_AUDIT_SQL = """
WITH committed AS (
  SELECT * FROM ledger_batches
  WHERE batch_id NOT IN (SELECT batch_id FROM ledger_batches WHERE committed_at IS NULL)
), ends AS (
  SELECT topic, partition, MAX(until_offset) AS log_end FROM committed GROUP BY topic, partition
), messages AS (
  SELECT ROW_NUMBER() OVER () AS id, topic, partition, "offset" FROM supply_log
), counted AS (
  SELECT m.id, m.topic, m.partition, m."offset", COUNT(DISTINCT c.batch_id) AS reads
  FROM messages m LEFT JOIN committed c ON m.topic = c.topic AND m.partition = c.partition
    AND c.from_offset <= m."offset" AND c.until_offset > m."offset"
  GROUP BY ALL)
SELECT c.topic, c.partition, COUNT(*) AS messages,
       COUNT(*) FILTER (reads = 0 AND (log_end IS NULL OR "offset" >= log_end)) AS pending,
       COUNT(*) FILTER (reads = 0 AND "offset" < log_end) AS lost,
       COUNT(*) FILTER (reads > 1) AS repeated,
       CAST(COALESCE(SUM(reads - 1) FILTER (reads > 1), 0) AS BIGINT) AS extra_reads
FROM counted c LEFT JOIN ends e ON c.topic = e.topic AND c.partition = e.partition
GROUP BY c.topic, c.partition"""


_BATCH_LEDGER = _LEDGER.format(signed=_SIGNED.replace("SELECT", "SELECT batch_id,", 1).replace(
    "FROM movements", "FROM read"), where="").replace("SELECT item", "SELECT batch_id, item", 1).replace(
    "GROUP BY item", "GROUP BY batch_id, item")

SUPPLY_LEDGER_COMPACTION_SQL = _WITH_MOVEMENTS + f""", committed AS (
  SELECT batch_id FROM ledger_batches GROUP BY batch_id HAVING COUNT(*) = COUNT(committed_at)
), read AS (
  SELECT c.batch_id, m.* FROM movements m, committed c WHERE EXISTS (
    SELECT 1 FROM ledger_batches b WHERE b.batch_id = c.batch_id AND b.topic = 'item_data'
    AND b.partition = m.partition AND b.from_offset <= m."offset" AND m."offset" < b.until_offset)
), deltas AS ({_BATCH_LEDGER})
SELECT (SELECT COUNT(*) FROM committed) AS batches, COUNT(*) AS rows_before,
       COUNT(DISTINCT item) + COALESCE(MAX(CAST(item IS NULL AS INTEGER)), 0) AS rows_after,
       """ + ", ".join(f"CAST(COALESCE(SUM({name}), 0) AS BIGINT) AS {name}" for name in (
    "purchased", "allocated", "donated", "consumed", "demanded", "stock")) + " FROM deltas"

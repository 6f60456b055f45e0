"""The same queries stated independently in SQL (DuckDB dialect) for message decoding.

Each constant is a self-contained SELECT over the raw log views ``case_log``
and ``supply_log``; tests run it on DuckDB and compare with the Spark result.
Other reference queries embed these as common table expressions.
"""

# A count is acceptable when absent, JSON null, a JSON integer that fits 64
# bits, or quoted optional-minus ASCII digits that fit 64 bits.
_CASE_COUNTS = ["currentConfirmedCount", "confirmedCount", "confirmedIncr",
                "suspectedCount", "curedCount", "deadCount"]


def _count_ok(field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    s = f"json_extract_string(j, '$.{field}')"
    return (f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST({s} AS BIGINT) IS NOT NULL) OR ({t} = 'VARCHAR' AND "
            f"regexp_full_match({s}, '-?[0-9]+') AND TRY_CAST({s} AS BIGINT) IS NOT NULL))")


def _count_value(field: str) -> str:
    return f"COALESCE(TRY_CAST(json_extract_string(j, '$.{field}') AS BIGINT), 0)"


_ROOT_REASON = """CASE WHEN value IS NULL THEN 'null'
         WHEN regexp_full_match(value, '\\s*') THEN 'empty'
         WHEN NOT json_valid(value) THEN 'malformed'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'"""

# Only valid JSON reaches the JSON functions, which reject anything else.
_VALID = "SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM {}"

CASE_REASON_SQL = (
    "SELECT *, " + _ROOT_REASON + "\n         WHEN NOT (" +
    " AND ".join(_count_ok(f) for f in _CASE_COUNTS) +
    ") THEN 'bad_count' END AS reason FROM (" + _VALID.format("case_log") + ")")

CASE_REPORTS_SQL = f"""
SELECT partition, "offset", msg_time,
       json_extract_string(j, '$.dateId') AS date_id,
       json_extract_string(j, '$.provinceShortName') AS province,
       json_extract_string(j, '$.cityName') AS city,
       json_extract_string(j, '$.locationId') AS location_id,
       json_extract_string(j, '$.pid') AS parent_id,
       json_extract_string(j, '$.statisticsData') AS history_url,
       {_count_value('currentConfirmedCount')} AS current_confirmed,
       {_count_value('confirmedCount')} AS confirmed,
       {_count_value('confirmedIncr')} AS confirmed_incr,
       {_count_value('suspectedCount')} AS suspected,
       {_count_value('curedCount')} AS cured,
       {_count_value('deadCount')} AS dead
FROM ({CASE_REASON_SQL}) WHERE reason IS NULL
"""

CASE_REJECTS_SQL = f"""
SELECT partition, "offset", msg_time, value, reason
FROM ({CASE_REASON_SQL}) WHERE reason IS NOT NULL
"""

# The five movement kinds: purchased, allocated, donated, consumed, demanded.
_KINDS = "('采购', '下拨', '捐赠', '消耗', '需求')"

_SUPPLY_COUNT_TYPE = "json_type(j, '$.count')"
_SUPPLY_COUNT_TEXT = "json_extract_string(j, '$.count')"
_SUPPLY_COUNT_OK = f"""({_SUPPLY_COUNT_TYPE} IS NULL OR {_SUPPLY_COUNT_TYPE} = 'NULL'
      OR ({_SUPPLY_COUNT_TYPE} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({_SUPPLY_COUNT_TEXT} AS BIGINT) IS NOT NULL)
      OR ({_SUPPLY_COUNT_TYPE} = 'DOUBLE' AND regexp_full_match({_SUPPLY_COUNT_TEXT}, '-?[0-9]+(\\.0+)?')
          AND TRY_CAST(TRY_CAST({_SUPPLY_COUNT_TEXT} AS DOUBLE) AS BIGINT) IS NOT NULL)
      OR ({_SUPPLY_COUNT_TYPE} = 'VARCHAR' AND regexp_full_match({_SUPPLY_COUNT_TEXT}, '-?[0-9]+')
          AND TRY_CAST({_SUPPLY_COUNT_TEXT} AS BIGINT) IS NOT NULL))"""

SUPPLY_REASON_SQL = (
    "SELECT *, " + _ROOT_REASON + f"""
         WHEN NOT {_SUPPLY_COUNT_OK} THEN 'bad_count'
         WHEN json_extract_string(j, '$.from') IS NULL
              OR json_extract_string(j, '$.from') NOT IN {_KINDS} THEN 'bad_kind'
    END AS reason FROM (""" + _VALID.format("supply_log") + ")")

SUPPLY_MOVEMENTS_SQL = f"""
SELECT partition, "offset", msg_time,
       json_extract_string(j, '$.name') AS item,
       json_extract_string(j, '$.from') AS kind,
       COALESCE(TRY_CAST(TRY_CAST({_SUPPLY_COUNT_TEXT} AS DECIMAL(38, 6)) AS BIGINT), 0) AS quantity
FROM ({SUPPLY_REASON_SQL}) WHERE reason IS NULL
"""

SUPPLY_REJECTS_SQL = f"""
SELECT partition, "offset", msg_time, value, reason
FROM ({SUPPLY_REASON_SQL}) WHERE reason IS NOT NULL
"""

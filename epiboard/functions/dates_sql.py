"""The calendar over the crawl days stated independently in SQL (DuckDB dialect)."""

CRAWL_CALENDAR_SQL = """
WITH days AS (
  SELECT CASE WHEN regexp_full_match(date_id, '[0-9]{8}')
              THEN TRY_STRPTIME(date_id, '%Y%m%d')::DATE END AS d
  FROM area_pages
), span AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM days WHERE d IS NOT NULL)
SELECT CAST(g AS DATE) AS date, CAST(year(g) AS INTEGER) AS year, CAST(month(g) AS INTEGER) AS month,
       CAST(day(g) AS INTEGER) AS day, CAST(isodow(g) AS INTEGER) AS weekday,
       CAST(dayofyear(g) AS INTEGER) AS day_of_year,
       CAST((dayofyear(CAST(g AS DATE) + CAST(6 - dayofweek(g) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CAST(quarter(g) AS INTEGER) AS quarter,
       CAST(isodow(g) <= 5 AS INTEGER) AS is_workday, 0 AS reserved
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(g)
WHERE span.lo IS NOT NULL"""

"""Oracle SQL (DuckDB dialect) for the server log jobs over ``server_log_lines``."""

# Wrapped and typed records, one per line (before deduplication).
LOG_RECORDS_CTE = r"""
wrapped AS (
  SELECT file_path, line_no, line,
         substr(split_part(line, ' ', 1), 2) AS date_text,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS content
  FROM server_log_lines
),
records AS (
  SELECT file_path, line_no,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(date_text AS DATE) END AS "date",
    CASE WHEN regexp_full_match(regexp_extract(content, 'response_time=([0-9.]+)s', 1),
                                '[0-9]+(\.[0-9]*)?|\.[0-9]+')
         THEN TRY_CAST(regexp_extract(content, 'response_time=([0-9.]+)s', 1) AS DOUBLE) END
         AS response_time,
    CASE WHEN regexp_full_match(regexp_extract(content, 'user_id=([0-9.]+)', 1), '[0-9]+(\.0*)?')
         THEN TRY_CAST(split_part(regexp_extract(content, 'user_id=([0-9.]+)', 1), '.', 1) AS BIGINT) END
         AS user_id
  FROM wrapped
)"""

CLEANSED_LOGS_CTE = LOG_RECORDS_CTE + """,
logs AS (SELECT DISTINCT "date", response_time, user_id FROM records)"""

CLEANSE_SERVER_LOGS_SQL = "WITH " + CLEANSED_LOGS_CTE + "\nSELECT * FROM logs"

LOGS_SUMMARY_SQL = "WITH " + CLEANSED_LOGS_CTE + """
SELECT user_id, avg(response_time) AS avg_response_time FROM logs GROUP BY user_id
ORDER BY avg_response_time DESC NULLS LAST, user_id ASC NULLS LAST LIMIT 10"""

SLOWEST_USERS_PER_DAY_SQL = "WITH " + CLEANSED_LOGS_CTE + """,
m AS (SELECT "date", user_id, avg(response_time) AS avg_response_time FROM logs
      WHERE "date" IS NOT NULL AND user_id IS NOT NULL AND response_time IS NOT NULL
      GROUP BY "date", user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY "date"
                  ORDER BY avg_response_time DESC, user_id ASC) AS "rank" FROM m)
SELECT "date", "rank"::INTEGER AS "rank", user_id, avg_response_time FROM r WHERE "rank" <= 3"""

STAMPED_REQUESTS_CTE = r"""
s AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS content FROM server_log_lines
),
p AS (
  SELECT regexp_extract(content, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\]', 1) AS stamp,
         nullif(split_part(content, ' ', 3), '') AS event,
         CASE WHEN regexp_full_match(regexp_extract(content, 'response_time=([0-9.]+)s', 1),
                                     '[0-9]+(\.[0-9]*)?|\.[0-9]+')
              THEN TRY_CAST(regexp_extract(content, 'response_time=([0-9.]+)s', 1) AS DOUBLE) END
              AS response_time
  FROM s
),
req AS (
  SELECT TRY_CAST(stamp AS TIMESTAMP)::DATE AS day, event, response_time FROM p
  WHERE stamp <> '' AND TRY_CAST(stamp AS TIMESTAMP) IS NOT NULL
)"""

RESPONSE_TIME_BY_EVENT_SQL = "WITH " + STAMPED_REQUESTS_CTE + """
SELECT day, event, count(*) AS requests, count(response_time) AS timed,
       avg(response_time) AS avg_response_time
FROM req GROUP BY day, event"""

ERROR_RATE_BY_DAY_SQL = "WITH " + STAMPED_REQUESTS_CTE + """
SELECT day, count(*) AS requests, count(*) FILTER (WHERE event = 'error') AS errors,
       (count(*) FILTER (WHERE event = 'error'))::DOUBLE / count(*) AS error_rate
FROM req GROUP BY day"""

UNPARSED_LOG_LINES_SQL = "WITH " + LOG_RECORDS_CTE + """
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE "date" IS NULL) AS no_date,
       count(*) FILTER (WHERE user_id IS NULL) AS no_user,
       count(*) FILTER (WHERE response_time IS NULL) AS no_latency
FROM records GROUP BY file_path
HAVING count(*) FILTER (WHERE "date" IS NULL OR user_id IS NULL OR response_time IS NULL) > 0"""

LATE_LOG_LINES_SQL = "WITH " + LOG_RECORDS_CTE + r""",
f AS (SELECT file_path, line_no, "date" AS line_day,
             TRY_CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS file_day
      FROM records)
SELECT file_path, line_no, line_day, (file_day - line_day)::INTEGER AS lag_days
FROM f WHERE line_day < file_day"""

RESPONSE_TIME_ANOMALIES_SQL = "WITH " + CLEANSED_LOGS_CTE + """,
m AS (SELECT user_id, "date", avg(response_time) AS avg_response_time FROM logs
      WHERE "date" IS NOT NULL AND user_id IS NOT NULL AND response_time IS NOT NULL
      GROUP BY user_id, "date"),
s AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
             avg(avg_response_time) OVER (PARTITION BY user_id) AS mu,
             stddev_pop(avg_response_time) OVER (PARTITION BY user_id) AS sd FROM m)
SELECT user_id, "date", avg_response_time, (avg_response_time - mu) / sd AS z
FROM s WHERE n >= 5 AND sd > 0 AND (avg_response_time - mu) / sd > 3"""

LAND_LOGS_AS_JSON_LINES_SQL = r"""
WITH w AS (
  SELECT substr(split_part(line, ' ', 1), 2) AS "date",
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS content
  FROM server_log_lines)
SELECT "date", content, TRY_CAST("date" AS DATE) AS day FROM w
WHERE regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST("date" AS DATE) IS NOT NULL"""

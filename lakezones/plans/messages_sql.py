"""Oracle SQL (DuckDB dialect) for the topic-message jobs over ``topic_messages``."""

from lakezones.plans.server_logs_sql import LOG_RECORDS_CTE
from lakezones.plans.transactions_sql import CLEANSED_TRANSACTIONS_CTE

# Messages of the landed topics, classified: reason is NULL for a landed
# message, else malformed, no_day or bad_day.
CLASSIFIED_MESSAGES_CTE = r"""
m AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS text
  FROM topic_messages WHERE topic IN ('transactions', 'ads', 'logs', 'social_posts')
),
j AS (
  SELECT *, try(json(regexp_replace(text, '([:,\[]\s*)NaN(\s*[,}\]])', '\1null\2', 'g'))) AS obj FROM m
),
v AS (
  SELECT *, CASE WHEN obj IS NOT NULL AND json_type(obj) = 'OBJECT' THEN obj END AS record FROM j
),
f AS (
  SELECT *, CASE topic WHEN 'transactions' THEN record->>'date' WHEN 'ads' THEN record->>'start_date'
                       WHEN 'logs' THEN record->>'date' ELSE record->>'timestamp' END AS field
  FROM v
),
d AS (
  SELECT *, CASE
      WHEN topic = 'social_posts'
           AND regexp_full_match(trim(field), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(field AS DOUBLE) = floor(TRY_CAST(field AS DOUBLE))
        THEN CAST(epoch_ms(TRY_CAST(TRY_CAST(field AS DOUBLE) AS BIGINT)) AS DATE)
      WHEN regexp_full_match(split_part(field, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(split_part(field, ' ', 1) AS DATE)
    END AS day
  FROM f
),
c AS (
  SELECT *, CASE WHEN record IS NULL THEN 'malformed' WHEN field IS NULL THEN 'no_day'
                 WHEN day IS NULL THEN 'bad_day' END AS reason
  FROM d
),
landed AS (SELECT * FROM c WHERE reason IS NULL)"""

LAND_RAW_ZONE_SQL = "WITH " + CLASSIFIED_MESSAGES_CTE + """
SELECT topic AS dataset, day, count(*) AS records FROM landed GROUP BY topic, day"""

QUARANTINE_BAD_MESSAGES_SQL = "WITH " + CLASSIFIED_MESSAGES_CTE + """
SELECT topic, "partition", "offset", reason FROM c WHERE reason IS NOT NULL"""

LATE_MESSAGE_REPORT_SQL = "WITH " + CLASSIFIED_MESSAGES_CTE + """,
lags AS (SELECT topic AS dataset,
                (CAST(timezone('UTC', "timestamp") AS DATE) - day)::INTEGER AS lag_days FROM landed)
SELECT dataset, lag_days, count(*) AS messages FROM lags WHERE lag_days > 0 GROUP BY 1, 2"""

# The landed transaction messages as raw text rows, for the cleanse SQL.
_LANDED_TRANSACTIONS = """landed_transactions AS (
  SELECT record->>'transaction_id' AS transaction_id, record->>'user_id' AS user_id,
         record->>'product_id' AS product_id, record->>'date' AS "date",
         record->>'quantity' AS quantity, record->>'total_amount' AS total_amount,
         record->>'payment_method' AS payment_method
  FROM landed WHERE topic = 'transactions')"""

_STREAM_TX_CTE = (CLASSIFIED_MESSAGES_CTE + ",\n" + _LANDED_TRANSACTIONS + ",\n"
                  + CLEANSED_TRANSACTIONS_CTE.replace("FROM raw_transactions", "FROM landed_transactions"))

STREAM_DEDUP_TRANSACTIONS_SQL = "WITH " + _STREAM_TX_CTE + "\nSELECT * FROM tx"

STREAM_TOP_PRODUCTS_SQL = "WITH " + _STREAM_TX_CTE + """
SELECT product_id, count(*) AS "count" FROM tx GROUP BY product_id
ORDER BY "count" DESC, product_id ASC NULLS LAST LIMIT 10"""

_LANDED_LOGS = """landed_logs AS (
  SELECT split_part(record->>'date', ' ', 1) AS date_text, record->>'content' AS content
  FROM landed WHERE topic = 'logs')"""

_LOG_ROWS = (LOG_RECORDS_CTE.split("records AS (", 1)[1]
             .replace("FROM wrapped", "FROM landed_logs")
             .replace("SELECT file_path, line_no,", "SELECT"))

STREAM_LOGS_SUMMARY_SQL = ("WITH " + CLASSIFIED_MESSAGES_CTE + ",\n" + _LANDED_LOGS
                           + ",\nlog_records AS (" + _LOG_ROWS + """,
rows AS (SELECT DISTINCT "date", response_time, user_id FROM log_records)
SELECT user_id, avg(response_time) AS avg_response_time, count(*) AS "rows"
FROM rows GROUP BY user_id""")

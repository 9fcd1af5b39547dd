"""Oracle SQL (DuckDB dialect) for the whole-zone jobs."""

from lakezones.plans.ads_sql import ADS_PERFORMANCE_SQL, CLEANSED_ADS_CTE
from lakezones.plans.server_logs_sql import CLEANSED_LOGS_CTE, LOGS_SUMMARY_SQL
from lakezones.plans.transactions_sql import CLEANSED_TRANSACTIONS_CTE, TOP_PRODUCTS_SQL

CLEANSE_RECONCILIATION_SQL = (
    "WITH " + CLEANSED_TRANSACTIONS_CTE + ",\n" + CLEANSED_ADS_CTE + ",\n" + CLEANSED_LOGS_CTE + """,
counts AS (
  SELECT 'transactions' AS dataset, (SELECT count(*) FROM raw_transactions) AS raw_rows,
         (SELECT count(*) FROM typed WHERE "date" IS NULL) AS dropped,
         (SELECT count(*) FROM tx) AS kept
  UNION ALL
  SELECT 'ads', (SELECT count(*) FROM raw_ads), 0, (SELECT count(*) FROM ads)
  UNION ALL
  SELECT 'logs', (SELECT count(*) FROM server_log_lines), 0, (SELECT count(*) FROM logs)
)
SELECT dataset, raw_rows, dropped, raw_rows - dropped - kept AS merged, kept FROM counts""")

RAW_ZONE_DAY_INVENTORY_SQL = r"""
WITH d AS (SELECT 'transactions' AS dataset, day FROM raw_transactions
           UNION ALL SELECT 'ads', day FROM raw_ads)
SELECT dataset, day, count(*) AS "rows",
       coalesce(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL,
                false) AS valid_day
FROM d GROUP BY dataset, day"""

CLEANSE_ZONE_RUN_SQL = (
    "WITH " + CLEANSED_TRANSACTIONS_CTE + ",\n" + CLEANSED_ADS_CTE + ",\n" + CLEANSED_LOGS_CTE + """
SELECT 'transactions' AS dataset, 'ok' AS status, (SELECT count(*) FROM tx) AS "rows"
UNION ALL SELECT 'ads', 'ok', (SELECT count(*) FROM ads)
UNION ALL SELECT 'logs', 'ok', (SELECT count(*) FROM logs)""")

# The three served reports as JSON arrays of their rows in rank order.
REPORTS_AS_JSON_SQL = (
    "SELECT 'top-products' AS report, "
    "to_json(list({'product_id': product_id, 'count': \"count\"} "
    "ORDER BY \"count\" DESC, product_id ASC NULLS LAST))::VARCHAR AS body FROM (" + TOP_PRODUCTS_SQL + ")\n"
    "UNION ALL SELECT 'ads-performance', "
    "to_json(list({'ad_name': ad_name, 'avg_ctr': avg_ctr} "
    "ORDER BY avg_ctr DESC NULLS LAST, ad_name ASC))::VARCHAR FROM (" + ADS_PERFORMANCE_SQL + ")\n"
    "UNION ALL SELECT 'logs-summary', "
    "to_json(list({'user_id': user_id, 'avg_response_time': avg_response_time} "
    "ORDER BY avg_response_time DESC NULLS LAST, user_id ASC NULLS LAST))::VARCHAR FROM ("
    + LOGS_SUMMARY_SQL + ")")

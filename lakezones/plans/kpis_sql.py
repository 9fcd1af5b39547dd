"""Oracle SQL (DuckDB dialect) for the daily KPI job."""

from lakezones.plans.actions_sql import NORMALIZED_ACTIONS_CTE
from lakezones.plans.server_logs_sql import STAMPED_REQUESTS_CTE
from lakezones.plans.transactions_sql import CLEANSED_TRANSACTIONS_CTE

DAILY_KPIS_SQL = ("WITH " + CLEANSED_TRANSACTIONS_CTE + ",\n" + STAMPED_REQUESTS_CTE + ",\n"
                  + NORMALIZED_ACTIONS_CTE + """,
sales AS (SELECT "date" AS day, count(*) AS transactions, sum(total_amount) AS revenue,
                 count(DISTINCT CASE WHEN user_id <> -1 THEN user_id END) AS buyers
          FROM tx GROUP BY 1),
traffic AS (SELECT day, count(*) AS requests, count(*) FILTER (WHERE event = 'error') AS errors
            FROM req GROUP BY 1),
activity AS (SELECT "at"::DATE AS day, count(*) AS actions, count(DISTINCT user_id) AS active_users
             FROM normalized WHERE "at" IS NOT NULL GROUP BY 1),
days AS (SELECT day FROM sales UNION SELECT day FROM traffic UNION SELECT day FROM activity)
SELECT days.day,
       coalesce(transactions, 0)::BIGINT AS transactions,
       coalesce(revenue, 0)::DECIMAL(28,2) AS revenue,
       coalesce(buyers, 0)::BIGINT AS buyers,
       coalesce(requests, 0)::BIGINT AS requests,
       CASE WHEN coalesce(requests, 0) = 0 THEN NULL ELSE errors::DOUBLE / requests END AS error_rate,
       coalesce(actions, 0)::BIGINT AS actions,
       coalesce(active_users, 0)::BIGINT AS active_users
FROM days LEFT JOIN sales USING (day) LEFT JOIN traffic USING (day) LEFT JOIN activity USING (day)""")

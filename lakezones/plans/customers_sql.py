"""DuckDB SQL stating what the customer jobs return."""

from lakezones.plans.actions_sql import NORMALIZED_ACTIONS_CTE
from lakezones.plans.catalog_sql import CLEANED_USERS_CTE
from lakezones.plans.server_logs_sql import CLEANSED_LOGS_CTE
from lakezones.plans.transactions_sql import CLEANSED_TRANSACTIONS_CTE

PURCHASE_RETENTION_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + """,
buyers AS (SELECT user_id, date_trunc('month', min("date")) AS cohort FROM tx WHERE user_id <> -1 GROUP BY user_id),
bought AS (SELECT cohort, date_diff('month', cohort, "date") AS months_since, count(DISTINCT user_id) AS users
           FROM tx JOIN buyers USING (user_id) GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS all_users FROM buyers GROUP BY cohort)
SELECT cohort::DATE AS cohort, months_since::INT AS months_since, users, users / all_users AS share
FROM bought JOIN sizes USING (cohort)"""

CUSTOMER_OVERVIEW_SQL = ("WITH " + CLEANSED_TRANSACTIONS_CTE + ",\n" + CLEANED_USERS_CTE + ",\n" + CLEANSED_LOGS_CTE
                         + ",\n" + NORMALIZED_ACTIONS_CTE + """,
ids AS (SELECT id AS user_id FROM users UNION SELECT user_id FROM tx WHERE user_id <> -1
        UNION SELECT user_id FROM normalized WHERE action IS NOT NULL UNION SELECT user_id FROM social_posts UNION SELECT user_id FROM logs)
SELECT user_id, (SELECT count(*) > 0 FROM users u WHERE u.id = ids.user_id) AS in_export,
       (SELECT max(city) FROM users u WHERE u.id = ids.user_id) AS city,
       (SELECT count(*) FROM tx WHERE tx.user_id = ids.user_id) AS transactions,
       (SELECT coalesce(sum(total_amount), 0)::DECIMAL(28,2) FROM tx WHERE tx.user_id = ids.user_id) AS spend,
       (SELECT max("date") FROM tx WHERE tx.user_id = ids.user_id) AS last_purchase,
       (SELECT count(*) FROM normalized a WHERE a.user_id = ids.user_id AND a.action IS NOT NULL) AS actions,
       (SELECT count(DISTINCT post_id) FROM social_posts p WHERE p.user_id = ids.user_id) AS posts,
       (SELECT avg(response_time) FROM logs l WHERE l.user_id = ids.user_id) AS avg_response_time
FROM ids WHERE user_id IS NOT NULL""")

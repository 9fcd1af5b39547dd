"""Oracle SQL (DuckDB dialect) for the user-action jobs over ``user_actions``."""

NORMALIZED_ACTIONS_CTE = r"""
normalized AS (
  SELECT log_id,
    CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+(\.0*)?')
         THEN TRY_CAST(split_part(trim(user_id), '.', 1) AS BIGINT) END AS user_id,
    lower(trim(action)) AS action,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "at"
  FROM (SELECT DISTINCT * FROM user_actions)
),
timed AS (SELECT * FROM normalized WHERE user_id IS NOT NULL AND "at" IS NOT NULL)"""

USER_ACTION_COUNTS_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """
SELECT user_id, action, count(*) AS actions, max("at") AS last_at
FROM normalized WHERE action IS NOT NULL GROUP BY user_id, action"""

PURCHASE_FUNNEL_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """,
u AS (SELECT "at"::DATE AS day, user_id,
             bool_or(action = 'view_product') AS viewed,
             bool_or(action = 'add_to_cart') AS carted,
             bool_or(action = 'purchase') AS bought
      FROM timed GROUP BY 1, 2)
SELECT day,
       count(*) FILTER (WHERE viewed) AS viewers,
       count(*) FILTER (WHERE carted) AS carters,
       count(*) FILTER (WHERE bought) AS buyers,
       CASE WHEN count(*) FILTER (WHERE viewed) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE viewed AND bought))::DOUBLE
                 / count(*) FILTER (WHERE viewed) END AS view_to_buy
FROM u GROUP BY day"""

LATEST_ACTION_PER_USER_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY user_id
                 ORDER BY "at" DESC, action ASC NULLS LAST, log_id ASC) AS rn FROM timed)
SELECT user_id, action, "at", log_id FROM r WHERE rn = 1"""

# Sessions computed directly over each user's whole ordered history.
USER_ACTION_SESSIONS_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """,
g AS (SELECT *, lag("at") OVER (PARTITION BY user_id ORDER BY "at", log_id) AS prev FROM timed),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "at" - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY "at", log_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT user_id, min("at") AS session_start, max("at") AS session_end, count(*) AS actions,
       coalesce(bool_or(action = 'purchase'), false) AS purchased
FROM s GROUP BY user_id, session_no"""

HOURLY_ACTIONS_STREAM_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """
SELECT date_trunc('hour', "at") AS window_start, action, count(*) AS actions,
       count(DISTINCT user_id) AS users
FROM normalized WHERE action IS NOT NULL AND "at" IS NOT NULL GROUP BY 1, 2"""

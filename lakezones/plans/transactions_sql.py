"""Oracle SQL (DuckDB dialect) for the transaction jobs.

Each constant states, independently of the Spark code, what one job returns
over the raw ``raw_transactions`` table.  Tests run them in DuckDB and
compare with the Spark results.
"""

# Typed, filled and dated raw rows, before deduplication.
DATED_TRANSACTIONS_CTE = r"""
typed AS (
  SELECT
    transaction_id,
    CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+(\.0*)?')
         THEN TRY_CAST(split_part(trim(user_id), '.', 1) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+(\.0*)?')
         THEN TRY_CAST(split_part(trim(product_id), '.', 1) AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(split_part("date", ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(split_part("date", ' ', 1) AS DATE) END AS "date",
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.0*)?')
         THEN TRY_CAST(split_part(trim(quantity), '.', 1) AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(total_amount) AS DECIMAL(18,2)) END AS total_amount,
    payment_method
  FROM raw_transactions
),
dated AS (
  SELECT transaction_id,
         coalesce(user_id, -1) AS user_id,
         product_id, "date", quantity,
         coalesce(total_amount, 0)::DECIMAL(18,2) AS total_amount,
         coalesce(payment_method, 'Unknown') AS payment_method,
         (product_id IS NULL OR quantity IS NULL) AS is_incomplete
  FROM typed WHERE "date" IS NOT NULL
)"""

CLEANSED_TRANSACTIONS_CTE = DATED_TRANSACTIONS_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY is_incomplete ASC NULLS LAST, "date" ASC NULLS LAST,
               user_id ASC NULLS LAST, product_id ASC NULLS LAST,
               quantity ASC NULLS LAST, total_amount ASC NULLS LAST,
               payment_method ASC NULLS LAST) AS rn
  FROM dated
),
tx AS (
  SELECT transaction_id, user_id, product_id, "date", quantity, total_amount,
         payment_method, is_incomplete
  FROM ranked WHERE rn = 1
)"""

CLEANSE_TRANSACTIONS_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + "\nSELECT * FROM tx"

TOP_PRODUCTS_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT product_id, count(*) AS "count" FROM tx GROUP BY product_id
ORDER BY "count" DESC, product_id ASC NULLS LAST LIMIT 10"""

DAILY_TRANSACTION_COUNTS_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT "date", count(*) AS transactions,
       count(*) FILTER (WHERE is_incomplete) AS incomplete,
       sum(quantity)::BIGINT AS units
FROM tx GROUP BY "date" """

REVENUE_BY_DAY_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT "date", payment_method, sum(total_amount)::DECIMAL(28,2) AS revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_amount
FROM tx GROUP BY "date", payment_method"""

TOP_PRODUCTS_PER_DAY_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r""",
c AS (SELECT "date", product_id, count(*) AS "count" FROM tx
      WHERE product_id IS NOT NULL GROUP BY "date", product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY "date"
                                    ORDER BY "count" DESC, product_id ASC) AS "rank" FROM c)
SELECT "date", "rank"::INTEGER AS "rank", product_id, "count" FROM r WHERE "rank" <= 3"""

PAYMENT_METHOD_MIX_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT payment_method, count(*) AS transactions,
       count(*)::DOUBLE / (SELECT count(*) FROM tx) AS share
FROM tx GROUP BY payment_method"""

INCOMPLETE_RATE_BY_PRODUCT_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT product_id, count(*) AS transactions,
       count(*) FILTER (WHERE is_incomplete) AS incomplete,
       (count(*) FILTER (WHERE is_incomplete))::DOUBLE / count(*) AS rate
FROM tx WHERE product_id IS NOT NULL GROUP BY product_id"""

USER_SPEND_SUMMARY_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT user_id, count(*) AS transactions, sum(total_amount)::DECIMAL(28,2) AS spend,
       min("date") AS first_date, max("date") AS last_date
FROM tx GROUP BY user_id"""

REPEAT_BUYERS_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT user_id, count(DISTINCT "date") AS buying_days, count(*) AS transactions
FROM tx WHERE user_id <> -1 GROUP BY user_id HAVING count(DISTINCT "date") >= 2"""

CONFLICTING_TRANSACTION_IDS_SQL = "WITH " + DATED_TRANSACTIONS_CTE + r"""
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (user_id, product_id, "date", quantity, total_amount, payment_method)) AS variants
FROM dated WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) >= 2
   AND count(DISTINCT (user_id, product_id, "date", quantity, total_amount, payment_method)) > 1"""

TRANSACTIONS_IN_MARCH_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r"""
SELECT * FROM tx WHERE "date" BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""

PRODUCT_COPURCHASE_PAIRS_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r""",
b AS (SELECT DISTINCT user_id, "date", product_id FROM tx
      WHERE product_id IS NOT NULL AND user_id <> -1),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x."date" = y."date"
                       AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, baskets, baskets::DOUBLE / s.n AS confidence
FROM p JOIN s ON s.product_id = p.product_a"""

HEAVY_HITTER_PRODUCTS_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + r""",
c AS (SELECT product_id, count(*) AS estimate FROM tx WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, estimate FROM c WHERE estimate >= 0.01 * (SELECT sum(estimate) FROM c)"""

"""DuckDB SQL stating what the merge of customer records returns."""

_NEWEST = """first({c} ORDER BY updated_at DESC NULLS LAST, record_id) FILTER ({c} IS NOT NULL) AS {c},
       first(export ORDER BY updated_at DESC NULLS LAST, record_id) FILTER ({c} IS NOT NULL) AS {c}_source"""

CUSTOMER_MERGE_SQL = r"""WITH RECURSIVE texts AS (
  SELECT DISTINCT record_id, export, updated_at,
         CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(split_part(trim(customer_id), '.', 1) AS BIGINT) END AS user_id,
         lower(nullif(nullif(trim(email), ''), 'nan_bad')) AS email, nullif(nullif(trim(phone), ''), 'nan_bad') AS phone,
         nullif(nullif(trim(name), ''), 'nan_bad') AS name, nullif(nullif(trim(city), ''), 'nan_bad') AS city
  FROM customer_exports
),
keys AS (SELECT record_id, user_id::VARCHAR AS key FROM texts WHERE user_id IS NOT NULL
         UNION SELECT record_id, email FROM texts WHERE email IS NOT NULL),
reached AS (
  SELECT record_id AS start, record_id FROM texts
  UNION
  SELECT start, b.record_id FROM reached JOIN keys a ON a.record_id = reached.record_id JOIN keys b ON a.key = b.key
),
labels AS (SELECT start AS record_id, min(record_id) AS customer FROM reached GROUP BY start)
SELECT customer, min(user_id) AS user_id, count(*) AS records, count(DISTINCT export) AS exports,
       """ + ",\n       ".join(_NEWEST.format(c=c) for c in ("email", "phone", "name", "city")) + """
FROM texts JOIN labels USING (record_id) GROUP BY customer"""

"""Oracle SQL (DuckDB dialect) for the catalogue jobs."""

from lakezones.plans.transactions_sql import CLEANSED_TRANSACTIONS_CTE

CLEANED_PRODUCTS_CTE = r"""
typed_products AS (
  SELECT
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
    title,
    CASE WHEN regexp_full_match(trim(regexp_replace(price, '_bad$', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(regexp_replace(price, '_bad$', '')) AS DECIMAL(18,2)) END AS price,
    category,
    TRY_CAST(nullif(regexp_extract(rating, '''rate''\s*:\s*(?:np\.float64\()?\s*([-+0-9.eE]+)', 1), '') AS DOUBLE) AS rate,
    TRY_CAST(nullif(regexp_extract(rating, '''count''\s*:\s*(?:np\.int64\()?\s*([-+0-9.eE]+)', 1), '') AS BIGINT) AS rating_count
  FROM raw_products
),
ranked_products AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY price IS NULL, title NULLS LAST,
      category NULLS LAST, price NULLS LAST, rate NULLS LAST, rating_count NULLS LAST) AS rn
  FROM typed_products WHERE id IS NOT NULL
),
products AS (SELECT id, title, price, category, rate, rating_count FROM ranked_products WHERE rn = 1)"""

CLEAN_PRODUCTS_SQL = "WITH " + CLEANED_PRODUCTS_CTE + "\nSELECT * FROM products"

TOP_PRODUCTS_WITH_TITLES_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + ",\n" + CLEANED_PRODUCTS_CTE + """,
top AS (SELECT product_id, count(*) AS "count" FROM tx GROUP BY product_id
        ORDER BY "count" DESC, product_id ASC NULLS LAST LIMIT 10)
SELECT top.product_id, top."count", products.title, products.category
FROM top LEFT JOIN products ON products.id = top.product_id
ORDER BY top."count" DESC, top.product_id ASC NULLS LAST"""

SALES_BY_CATEGORY_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + ",\n" + CLEANED_PRODUCTS_CTE + """
SELECT date_trunc('month', tx."date")::DATE AS "month", products.category,
       count(*) AS transactions, sum(tx.quantity)::BIGINT AS units,
       sum(tx.total_amount)::DECIMAL(28,2) AS revenue
FROM tx LEFT JOIN products ON products.id = tx.product_id
GROUP BY 1, 2"""


def _literal_text(column: str, key: str) -> str:
    """Text value of ``key`` in Python-literal dict text: single- or
    double-quoted, or a bare number; None and other values give NULL."""
    pattern = f"'{key}':\\s*(?:'([^']*)'|\"([^\"]*)\"|([-+0-9.eE]+))"
    return ("coalesce(" + ", ".join(
        f"nullif(regexp_extract({column}, '{pattern.replace(chr(39), chr(39) * 2)}', {g}), '')"
        for g in (1, 2, 3)) + ")")


_INT_TEXT = r"""CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+(\.0*)?')
                THEN TRY_CAST(split_part(trim({v}), '.', 1) AS BIGINT) END"""
_DOUBLE_TEXT = r"""CASE WHEN regexp_full_match(trim({v}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(trim({v}) AS DOUBLE) END"""

CLEANED_USERS_CTE = f"""
typed_users AS (
  SELECT {_INT_TEXT.format(v='id')} AS id,
         CASE WHEN email <> 'nan_bad' THEN lower(email) END AS email,
         username,
         {_literal_text('name', 'firstname')} AS firstname,
         {_literal_text('name', 'lastname')} AS lastname,
         CASE WHEN phone <> 'nan_bad' THEN phone END AS phone,
         {_literal_text('address', 'city')} AS city,
         {_literal_text('address', 'street')} AS street,
         {_INT_TEXT.format(v=_literal_text('address', 'number'))} AS number,
         {_literal_text('address', 'zipcode')} AS zipcode,
         {_DOUBLE_TEXT.format(v=_literal_text('address', 'lat'))} AS lat,
         {_DOUBLE_TEXT.format(v=_literal_text('address', 'long'))} AS lon,
         customer_zip_code_prefix AS zip_prefix
  FROM raw_users
),
ranked_users AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      (email IS NULL)::INT + (username IS NULL)::INT + (firstname IS NULL)::INT
      + (lastname IS NULL)::INT + (phone IS NULL)::INT + (city IS NULL)::INT
      + (street IS NULL)::INT + (number IS NULL)::INT + (zipcode IS NULL)::INT
      + (lat IS NULL)::INT + (lon IS NULL)::INT + (zip_prefix IS NULL)::INT,
      email NULLS LAST, username NULLS LAST, firstname NULLS LAST, lastname NULLS LAST,
      phone NULLS LAST, city NULLS LAST, street NULLS LAST, number NULLS LAST,
      zipcode NULLS LAST, lat NULLS LAST, lon NULLS LAST, zip_prefix NULLS LAST) AS rn
  FROM typed_users WHERE id IS NOT NULL
),
users AS (SELECT * EXCLUDE (rn) FROM ranked_users WHERE rn = 1)"""

CLEAN_USERS_SQL = "WITH " + CLEANED_USERS_CTE + "\nSELECT * FROM users"

SPEND_BY_CITY_SQL = "WITH " + CLEANSED_TRANSACTIONS_CTE + ",\n" + CLEANED_USERS_CTE + """
SELECT users.city, count(DISTINCT tx.user_id) AS buyers, count(*) AS transactions,
       sum(tx.total_amount)::DECIMAL(28,2) AS spend
FROM tx LEFT JOIN users ON users.id = tx.user_id
GROUP BY users.city"""

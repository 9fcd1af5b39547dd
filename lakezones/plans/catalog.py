"""Catalogue exports: products and users, and the reports that join them.

Joins against the catalogue come *after* the transactions are aggregated to
one row per product or user, so the join input is bounded by the number of
distinct keys and a hot product or user is already a single row.  Spark's
adaptive planner then broadcasts whichever side is measured small at run
time and falls back to a shuffle join otherwise; no side is broadcast on
trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.literals import python_literal_struct
from lakezones.functions.times import month_start
from lakezones.functions.values import double_text, integer_text, money_text
from lakezones.operators.aggregate import exact_sum
from lakezones.operators.dedup import keep_first
from lakezones.plans import transactions
from lakezones.session import run_folder
from lakezones.sources.tables import raw_products, raw_transactions, raw_users

# Rating text such as {'rate': 3.9, 'count': 120}; the number may be wrapped
# as np.float64(3.9) or np.int64(120) by the exporting tool.
RATE_PATTERN = r"'rate'\s*:\s*(?:np\.float64\()?\s*([-+0-9.eE]+)"
COUNT_PATTERN = r"'count'\s*:\s*(?:np\.int64\()?\s*([-+0-9.eE]+)"
# Suffix that marks a damaged price, dropped when repairing it.
BAD_SUFFIX = r"_bad$"
# Marker the user export writes for a missing email or phone.
MISSING_MARKER = "nan_bad"

ADDRESS_SCHEMA = ("geolocation struct<lat: string, long: string>, city string, "
                  "street string, number string, zipcode string")
NAME_SCHEMA = "firstname string, lastname string"

USER_FIELDS = ("id", "email", "username", "firstname", "lastname", "phone", "city",
               "street", "number", "zipcode", "lat", "lon", "zip_prefix")


def _strict_integer(c: str) -> F.Column:
    col = F.col(c)
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(col).try_cast("bigint"))


def _extracted(c: str, pattern: str) -> F.Column:
    return F.nullif(F.regexp_extract(F.col(c), pattern, 1), F.lit(""))


def clean_products(raw: DataFrame) -> DataFrame:
    """Typed products, one row per id: a row with a price wins, then the
    smallest title."""
    typed = raw.select(
        _strict_integer("id").alias("id"),
        "title",
        money_text(F.regexp_replace("price", BAD_SUFFIX, "")).alias("price"),
        "category",
        double_text(_extracted("rating", RATE_PATTERN)).alias("rate"),
        integer_text(_extracted("rating", COUNT_PATTERN)).alias("rating_count"),
    ).filter(F.col("id").isNotNull())
    order = [F.col("price").isNull().asc(), F.col("title").asc_nulls_last(),
             F.col("category").asc_nulls_last(), F.col("price").asc_nulls_last(),
             F.col("rate").asc_nulls_last(), F.col("rating_count").asc_nulls_last()]
    return keep_first(typed, ["id"], order)


def _marker_free(c: str, lower: bool = False) -> F.Column:
    col = F.lower(F.col(c)) if lower else F.col(c)
    return F.when(F.col(c) != MISSING_MARKER, col)


def clean_users(raw: DataFrame) -> DataFrame:
    """Typed users without secrets, one row per id: the row with the fewest
    NULL fields wins, then the smallest email.  The password never leaves
    this function."""
    address = python_literal_struct("address", ADDRESS_SCHEMA)
    name = python_literal_struct("name", NAME_SCHEMA)
    typed = raw.select(
        integer_text("id").alias("id"),
        _marker_free("email", lower=True).alias("email"),
        F.col("username"),
        name["firstname"].alias("firstname"),
        name["lastname"].alias("lastname"),
        _marker_free("phone").alias("phone"),
        address["city"].alias("city"),
        address["street"].alias("street"),
        integer_text(address["number"]).alias("number"),
        address["zipcode"].alias("zipcode"),
        double_text(address["geolocation"]["lat"]).alias("lat"),
        double_text(address["geolocation"]["long"]).alias("lon"),
        F.col("customer_zip_code_prefix").alias("zip_prefix"),
    ).filter(F.col("id").isNotNull())
    nulls = sum((F.col(c).isNull().cast("int") for c in USER_FIELDS), F.lit(0))
    order = [nulls.asc()] + [F.col(c).asc_nulls_last() for c in USER_FIELDS if c != "id"]
    return keep_first(typed, ["id"], order).select(*USER_FIELDS)


def top_products_with_titles(tx: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The top-products report with title and category, in report order.
    The report's k products, a size fixed by the caller, are sent to the
    catalogue, of which only their rows are shuffled."""
    top = transactions.top_products(tx, k)
    titles = (products.select(F.col("id").alias("product_id"), "title", "category")
              .join(F.broadcast(top.select("product_id")), "product_id", "left_semi"))
    titled = top.join(titles, "product_id", "left")
    return titled.orderBy(F.desc("count"), F.col("product_id").asc_nulls_last()) \
                 .select("product_id", "count", "title", "category")


def sales_by_category(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions, units and revenue per (month, category).  Transactions
    are first reduced to one row per (month, product)."""
    per_product = tx.groupBy(month_start("date").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"))
    joined = per_product.join(products.select(F.col("id").alias("product_id"), "category"),
                              "product_id", "left")
    return joined.groupBy("month", "category").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"))


def category_demand_forecast(tx: DataFrame, products: DataFrame, days: int = 7, weeks: int = 8) -> DataFrame:
    """Units that each category will sell on each of the next ``days``.

    A day's forecast is the mean of the last ``weeks`` same weekdays, a day
    without sales counting 0: shops live by the week, and a mean of weeks is
    hard to beat by anything that one category's few sales can support."""
    last = tx.agg(F.max("date")).scalar()
    recent = tx.filter(F.datediff(last, "date") < 7 * weeks)
    per_product = recent.groupBy("product_id", "date").agg(F.sum("quantity").alias("units"))
    named = per_product.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
    # Weekdays by how far they follow the last day: 1 is the day after it.
    weekday = F.pmod(F.datediff("date", last) - 1, F.lit(7)) + 1
    sums = named.withColumn("weekday", weekday).groupBy("category").agg(*[F.coalesce(F.sum(F.when(F.col("weekday") == n, F.col("units"))), F.lit(0)).alias(f"d{n}")
                                           for n in range(1, 8)])
    ahead = sums.select("category", F.posexplode(F.array(*[F.col(f"d{(n - 1) % 7 + 1}") for n in range(1, days + 1)])).alias("n", "units"))
    return ahead.select("category", F.date_add(last, F.col("n") + 1).alias("day"), (F.col("units") / weeks).alias("forecast_units"))


def spend_by_city(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, transactions and spend per buyer city (NULL for unknown
    users).  Transactions are first reduced to one row per user."""
    per_user = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").alias("spend"))
    joined = per_user.join(users.select(F.col("id").alias("user_id"), "city"), "user_id", "left")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("transactions").alias("transactions"),
        exact_sum("spend").alias("spend"))


# --- jobs over a tables folder ---------------------------------------------------

def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_products(raw_products(spark, tables_dir))


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_users(raw_users(spark, tables_dir))


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.clean_transactions(raw_transactions(spark, tables_dir))


def clean_products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed products table in a fresh folder of this run and
    return it as stored."""
    path = run_folder(spark, "cleansed") + "/products"
    _products(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_users_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed users table (no password column) in a fresh folder
    of this run and return it as stored."""
    path = run_folder(spark, "cleansed") + "/users"
    _users(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def top_products_with_titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_with_titles(_tx(spark, tables_dir), _products(spark, tables_dir))


def sales_by_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_category(_tx(spark, tables_dir), _products(spark, tables_dir))


def category_demand_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_demand_forecast(transactions.clean_transactions(raw_transactions(spark, tables_dir)),
                                    clean_products(raw_products(spark, tables_dir)))


def spend_by_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_by_city(_tx(spark, tables_dir), _users(spark, tables_dir))

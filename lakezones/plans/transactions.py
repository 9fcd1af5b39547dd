"""Transactions: cleanse and reports.

``clean_transactions`` types raw text, fills defaults, drops undated rows,
flags incomplete ones and keeps one survivor per ``transaction_id`` over all
days.  The reports read its rows.  Every report aggregates with partial
(map-side) aggregation first, so a hot product or user only moves one
partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.datasets import TRANSACTION_COLUMNS
from lakezones.functions.values import day_text, integer_text, money_text
from lakezones.operators.aggregate import count_by, count_if, exact_sum, ratio
from lakezones.operators.dedup import keep_first
from lakezones.operators.ranking import top_k, top_k_per_group
from lakezones.sinks.zones import append_raw_csv, write_cleansed
from lakezones.sources.tables import raw_transactions
from lakezones.sources.zones import read_cleansed, read_raw_csv
from lakezones.session import cut_lineage, run_folder

CLEANSED_COLUMNS = TRANSACTION_COLUMNS + ("is_incomplete",)

# Survivor order among rows sharing a transaction_id: complete rows first,
# then the earliest date and the smallest values, NULL last.
SURVIVOR_ORDER = ("is_incomplete", "date", "user_id", "product_id", "quantity",
                  "total_amount", "payment_method")


_READERS = {"user_id": integer_text, "product_id": integer_text, "date": day_text, "quantity": integer_text, "total_amount": money_text}


def typed_transaction_field(c: str) -> Column:
    """A raw text column as the cleanse reads it; an unparsable value is NULL."""
    return _READERS.get(c, F.col)(c)


def type_transactions(raw: DataFrame) -> DataFrame:
    """Raw text columns to typed values; unparsable values become NULL."""
    return raw.select(*[typed_transaction_field(c).alias(c) for c in TRANSACTION_COLUMNS])


def fill_transaction_defaults(typed: DataFrame) -> DataFrame:
    """Unknown user -1, amount 0, payment ``Unknown``; adds ``is_incomplete``."""
    return typed.select(
        "transaction_id",
        F.coalesce("user_id", F.lit(-1).cast("bigint")).alias("user_id"),
        "product_id",
        "date",
        "quantity",
        F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)")).alias("total_amount"),
        F.coalesce("payment_method", F.lit("Unknown")).alias("payment_method"),
        (F.col("product_id").isNull() | F.col("quantity").isNull()).alias("is_incomplete"),
    )


def dated_transactions(raw: DataFrame) -> DataFrame:
    """Typed, filled, dated rows before deduplication."""
    typed = type_transactions(raw).filter(F.col("date").isNotNull())
    return fill_transaction_defaults(typed)


def dedup_transactions(rows: DataFrame) -> DataFrame:
    """One survivor per transaction_id (all NULL ids form one group)."""
    order = [F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER]
    return keep_first(rows, ["transaction_id"], order)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The cleansed transactions table from raw rows of all days."""
    return dedup_transactions(dated_transactions(raw)).select(*CLEANSED_COLUMNS)


# --- reports over cleansed rows -------------------------------------------------

def top_products(tx: DataFrame, k: int = 10) -> DataFrame:
    """Products with the most transactions (NULL product is a group)."""
    counts = count_by(tx, "product_id")
    return top_k(counts, [F.desc("count"), F.col("product_id").asc_nulls_last()], k)


def daily_transaction_counts(tx: DataFrame) -> DataFrame:
    return tx.groupBy("date").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_if(F.col("is_incomplete")).alias("incomplete"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def revenue_by_day(tx: DataFrame) -> DataFrame:
    return tx.groupBy("date", "payment_method").agg(
        exact_sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("_n"),
    ).select("date", "payment_method", "revenue",
             (F.col("revenue").cast("double") / F.col("_n")).alias("avg_amount"))


def top_products_per_day(tx: DataFrame, k: int = 3) -> DataFrame:
    counts = tx.filter(F.col("product_id").isNotNull()).groupBy("date", "product_id").count()
    ranked = top_k_per_group(counts, ["date"], [F.desc("count"), F.asc("product_id")], k)
    return ranked.select("date", F.col("rank").cast("int"), "product_id", "count")


def payment_method_mix(tx: DataFrame) -> DataFrame:
    """Share of each stored payment method text.  The total is a scalar
    subquery, so no task gets all methods."""
    grouped = tx.groupBy("payment_method").agg(F.count(F.lit(1)).alias("transactions"))
    total = grouped.agg(F.sum("transactions")).scalar()
    return grouped.select("payment_method", "transactions",
                          (F.col("transactions") / total).alias("share"))


def incomplete_rate_by_product(tx: DataFrame) -> DataFrame:
    grouped = tx.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_if(F.col("is_incomplete")).alias("incomplete"))
    return grouped.withColumn("rate", ratio(F.col("incomplete"), F.col("transactions")))


def user_spend_summary(tx: DataFrame) -> DataFrame:
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("total_amount").alias("spend"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def repeat_buyers(tx: DataFrame) -> DataFrame:
    per_day = (tx.filter(F.col("user_id") != -1)
                 .groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("n")))
    per_user = per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("buying_days"),
        F.sum("n").alias("transactions"))
    return per_user.filter(F.col("buying_days") >= 2)


def conflicting_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids whose dated raw rows disagree after typing and filling."""
    rows = dated_transactions(raw).filter(F.col("transaction_id").isNotNull())
    fields = ["user_id", "product_id", "date", "quantity", "total_amount", "payment_method"]
    variants = rows.groupBy("transaction_id", *fields).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("transaction_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.filter((F.col("copies") >= 2) & (F.col("variants") > 1))


def transactions_between(tx: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows dated in [first_day, last_day]; on a table partitioned by date the
    filter prunes partitions at the scan."""
    return tx.filter(F.col("date").between(F.lit(first_day).cast("date"),
                                           F.lit(last_day).cast("date")))


def possible_pairs(items: DataFrame, last: DataFrame) -> DataFrame:
    """Product pairs that share a basket which is among the ``last`` ones of
    neither, with the number of such baskets (``early``)."""
    early = items.join(last, ["user_id", "date", "product_id"], "left_anti")
    a = early.select("user_id", "date", F.col("product_id").alias("product_a"))
    b = early.select("user_id", "date", F.col("product_id").alias("product_b"))
    return (a.join(b, ["user_id", "date"]).filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("early")))


def last_baskets(items: DataFrame, min_baskets: int) -> DataFrame:
    """The ``min_baskets - 1`` largest baskets of each product."""
    largest = Window.partitionBy("product_id").orderBy(F.desc("basket_size"), F.desc("user_id"), F.desc("date"))
    return items.withColumn("place", F.row_number().over(largest)).filter(F.col("place") < min_baskets).drop("place")


def product_copurchase_pairs(tx: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Unordered product pairs bought by one user on one day in at least
    ``min_baskets`` baskets, with confidence baskets / baskets of product_a.

    Baskets are distinct (user, day, product) rows.  Pairing all products of a
    basket would cost the square of its size, so baskets are put in order,
    small ones first.  Two products with ``min_baskets`` baskets in common have
    the first of them before the last ``min_baskets - 1`` baskets of either, so
    only such baskets are paired, and few products of a large basket are left
    in it.  What a pair shares beyond those lies in the last baskets of the
    product whose last baskets begin earlier; these are looked up one by one.
    """
    baskets = (tx.filter(F.col("product_id").isNotNull() & (F.col("user_id") != -1))
                 .select("user_id", "date", "product_id").distinct())
    baskets = cut_lineage(baskets.withColumn(
        "basket_size", F.count(F.lit(1)).over(Window.partitionBy("user_id", "date"))))
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_baskets"))
    items = baskets.filter(F.col("date").isNotNull())
    last = last_baskets(items, min_baskets)
    ends = last.groupBy("product_id").agg(F.collect_list(F.struct("basket_size", "user_id", "date")).alias("last"))
    pairs = possible_pairs(items, last)
    for side in ("a", "b"):
        pairs = pairs.join(ends.select(F.col("product_id").alias(f"product_{side}"), F.col("last").alias(f"last_{side}")),
                           f"product_{side}", "left")
    a_first = F.array_min("last_a") <= F.array_min("last_b")
    pairs = pairs.select(
        "product_a", "product_b", "early",
        F.when(a_first, F.col("product_b")).otherwise(F.col("product_a")).alias("product_id"),
        F.when(a_first, F.col("last_a")).otherwise(F.col("last_b")).alias("last"),
        F.when(a_first, F.col("last_b")).otherwise(F.col("last_a")).alias("other"))
    shared = F.filter("last", lambda basket: (basket < F.array_min("other")) | F.array_contains("other", basket))
    pairs = (pairs.withColumn("last", shared)
                  .filter(F.col("early") + F.coalesce(F.array_size("last"), F.lit(0)) >= min_baskets)
                  .select("product_a", "product_b", "early", "product_id", F.explode_outer("last").alias("basket"))
                  .select("product_a", "product_b", "early", "product_id", "basket.user_id", "basket.date")
                  .join(items.select("user_id", "date", "product_id", F.lit(1).alias("found")),
                        ["user_id", "date", "product_id"], "left")
                  .groupBy("product_a", "product_b").agg((F.max("early") + F.count("found")).alias("baskets"))
                  .filter(F.col("baskets") >= min_baskets))
    return (pairs.join(support.withColumnRenamed("product_id", "product_a"), "product_a")
                 .select("product_a", "product_b", "baskets",
                         (F.col("baskets") / F.col("product_baskets")).alias("confidence")))


# --- jobs over a tables folder ---------------------------------------------------

def cleanse_transactions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse all raw transactions, replace the cleansed table (partitioned by
    date) in a fresh folder of this run, and return the table as stored."""
    raw = raw_transactions(spark, tables_dir).select(*TRANSACTION_COLUMNS)
    path = run_folder(spark, "cleansed") + "/transactions"
    write_cleansed(clean_transactions(raw), path)
    return read_cleansed(spark, path, "transactions")


def cleanse_transactions_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed transactions written as header CSV partitioned by date
    (a text format other tools can read) and read back typed."""
    raw = raw_transactions(spark, tables_dir).select(*TRANSACTION_COLUMNS)
    path = run_folder(spark, "cleansed") + "/transactions_csv"
    write_cleansed(clean_transactions(raw), path, fmt="csv")
    return read_cleansed(spark, path, "transactions", fmt="csv")


def cleanse_from_raw_csv_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw transactions as a CSV raw zone (one folder per day), then
    cleanse what the raw zone holds, read back by declared column names."""
    zone = run_folder(spark, "raw") + "/transactions"
    append_raw_csv(raw_transactions(spark, tables_dir).select(*TRANSACTION_COLUMNS, "day"), zone)
    landed = read_raw_csv(spark, zone, TRANSACTION_COLUMNS)
    return clean_transactions(landed.select(*TRANSACTION_COLUMNS))


def _cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_transactions(raw_transactions(spark, tables_dir).select(*TRANSACTION_COLUMNS))


def top_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(_cleansed(spark, tables_dir))


def daily_transaction_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_transaction_counts(_cleansed(spark, tables_dir))


def revenue_by_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_day(_cleansed(spark, tables_dir))


def top_products_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_day(_cleansed(spark, tables_dir))


def payment_method_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_method_mix(_cleansed(spark, tables_dir))


def incomplete_rate_by_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_rate_by_product(_cleansed(spark, tables_dir))


def user_spend_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_spend_summary(_cleansed(spark, tables_dir))


def repeat_buyers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_buyers(_cleansed(spark, tables_dir))


def conflicting_transaction_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_transaction_ids(raw_transactions(spark, tables_dir))


def product_copurchase_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_copurchase_pairs(_cleansed(spark, tables_dir))


def transactions_in_date_range(spark: SparkSession, tables_dir: str,
                               first_day: str = "2024-03-01",
                               last_day: str = "2024-03-31") -> DataFrame:
    """Cleanse into a date-partitioned table, then read the days from
    ``first_day`` to ``last_day`` only (March 2024 by default); the scan lists
    just the partitions of those days."""
    stored = cleanse_transactions_table(spark, tables_dir)
    return transactions_between(stored, first_day, last_day)

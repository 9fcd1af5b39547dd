"""Audience reports: active users per day and heavy-hitter products.

``approx_distinct_users_per_day`` uses HyperLogLog++ sketches
(``approx_count_distinct``): each task keeps one fixed-size sketch per day
and sketches merge in the shuffle, so memory does not grow with the number
of users.  ``heavy_hitter_products`` counts with partial aggregation, which
already keeps one row per product per task; its counts are exact, which is
stricter than the approximation the report allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.times import utc_day
from lakezones.operators.aggregate import ratio
from lakezones.plans import actions, server_logs, transactions
from lakezones.session import run_folder
from lakezones.sinks.versions import read_version, replace_table
from lakezones.sources.tables import raw_transactions, server_log_lines, user_actions

# Relative standard error of the distinct-user sketches.
DISTINCT_USERS_RSD = 0.005
# Log2 of the registers of a stored sketch: a standard error of 0.8 %.
SKETCH_BITS = 14
# Where the bands of response times begin, in seconds.
LATENCY_BANDS = (0.0, 0.25, 0.5, 1.0, 2.0, 4.0)


def active_user_days(logs: DataFrame, acts: DataFrame, tx: DataFrame) -> DataFrame:
    """(day, user_id) of every user seen in logs, actions or transactions."""
    from_logs = logs.select(F.col("date").alias("day"), "user_id")
    from_actions = acts.select(utc_day("at").alias("day"), "user_id")
    from_tx = tx.filter(F.col("user_id") != -1).select(F.col("date").alias("day"), "user_id")
    days = from_logs.unionByName(from_actions).unionByName(from_tx)
    return days.filter(F.col("day").isNotNull() & F.col("user_id").isNotNull())


def approx_distinct_users_per_day(user_days: DataFrame, rsd: float = DISTINCT_USERS_RSD) -> DataFrame:
    return user_days.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def daily_user_sketches(user_days: DataFrame) -> DataFrame:
    """One row per day: a sketch of its users, of at most 16 KB, which merges with those of other days."""
    return user_days.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def rolling_users(sketches: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Distinct users of the days up to each day, for every period, from daily sketches alone."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("later")
    reached = sketches.select(F.col("day").alias("active"), "users", later).withColumn("day", F.date_add("active", F.col("later")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < p, F.col("users")))).alias(f"users_{p}") for p in periods]
    return reached.join(sketches.select("day"), "day", "left_semi").groupBy("day").agg(*counts)


def purchases_by_latency(logs: DataFrame, tx: DataFrame) -> DataFrame:
    """Days on which a user was served, by the slowest response that day, and how many of them saw a purchase."""
    days = (logs.filter("user_id IS NOT NULL AND date IS NOT NULL AND response_time IS NOT NULL")
            .groupBy("user_id", "date").agg(F.max("response_time").alias("slowest")))
    bought = tx.select("user_id", "date", F.lit(1).alias("bought")).distinct()
    band = F.coalesce(*[F.when(F.col("slowest") >= start, F.lit(start)) for start in reversed(LATENCY_BANDS)])
    bands = days.join(bought, ["user_id", "date"], "left").groupBy(band.alias("from_seconds")).agg(
        F.count(F.lit(1)).alias("user_days"), F.count("bought").alias("buying_days"))
    return bands.withColumn("share", ratio(F.col("buying_days"), F.col("user_days")))


def heavy_hitter_products(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the rows with a product.  The
    total is a scalar subquery, so no task gets all products."""
    counts = tx.filter(F.col("product_id").isNotNull()).groupBy("product_id") \
               .agg(F.count(F.lit(1)).alias("estimate"))
    total = counts.agg(F.sum("estimate")).scalar()
    return counts.filter(F.col("estimate") >= F.lit(share) * total)


# --- jobs over a tables folder ---------------------------------------------------

def _user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = server_logs.clean_logs(server_logs.wrap_log_lines(server_log_lines(spark, tables_dir)))
    acts = actions.normalize_actions(user_actions(spark, tables_dir))
    tx = transactions.clean_transactions(raw_transactions(spark, tables_dir))
    return active_user_days(logs, acts, tx)


def approx_distinct_users_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_users_per_day(_user_days(spark, tables_dir))


def rolling_active_users_report(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Write the daily sketches as a table, and count the users of the last 7 and 30 days from it."""
    table = (zone or run_folder(spark, "sketches")) + "/daily_users"
    replace_table(daily_user_sketches(_user_days(spark, tables_dir)), table)
    return rolling_users(read_version(spark, table))


def purchases_by_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_by_latency(server_logs.clean_logs(server_logs.wrap_log_lines(server_log_lines(spark, tables_dir))),
                                transactions.clean_transactions(raw_transactions(spark, tables_dir)))


def heavy_hitter_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_products(transactions.clean_transactions(raw_transactions(spark, tables_dir)))

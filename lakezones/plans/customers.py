"""Customers across the lake: retention, a record per customer, and erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions import logs as L
from lakezones.functions.times import month_start
from lakezones.functions.values import integer_text
from lakezones.operators.aggregate import count_if, exact_means, exact_sum
from lakezones.plans import actions, catalog, server_logs, social, transactions
from lakezones.session import run_folder
from lakezones.sources.tables import (raw_transactions, raw_users, server_log_lines, social_posts,
                                      user_actions)


def purchase_retention(tx: DataFrame) -> DataFrame:
    """Of the buyers whose first purchase fell into a month (their cohort), how
    many bought again each month after, and their share of the cohort.

    Purchases are first reduced to one row per user and month, so a busy user
    costs as little as any other."""
    months = (tx.filter(F.col("user_id") != -1).select("user_id", month_start("date").alias("month")).distinct())
    first = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int")
    bought = months.join(first, "user_id").groupBy("cohort", later.alias("months_since")).agg(F.count("user_id").alias("users"))
    # All users of a cohort bought in its own month.
    size = bought.filter("months_since = 0").select("cohort", F.col("users").alias("all_users"))
    return bought.join(size, "cohort").select("cohort", "months_since", "users", (F.col("users") / F.col("all_users")).alias("share"))


def customer_overview(tx: DataFrame, users: DataFrame, acts: DataFrame, posts: DataFrame, logs: DataFrame) -> DataFrame:
    """One record per user id found in any source.

    Each source is reduced to one row per user first, then the rows are put
    side by side by one grouped aggregate; no join can multiply rows, and a
    frequent user is a handful of rows."""
    parts = [
        users.select(F.col("id").alias("user_id"), F.lit(True).alias("in_export"), "city"),
        tx.filter(F.col("user_id") != -1).groupBy("user_id").agg(
            F.count("user_id").alias("transactions"), exact_sum("total_amount").alias("spend"), F.max("date").alias("last_purchase")),
        acts.groupBy("user_id").agg(F.sum("actions").alias("actions")),
        social.distinct_posts(posts).groupBy("user_id").agg(F.count("user_id").alias("posts")),
        exact_means(logs, ["user_id"], "response_time", "avg_response_time"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
    return rows.filter("user_id IS NOT NULL").groupBy("user_id").agg(
        F.coalesce(F.max("in_export"), F.lit(False)).alias("in_export"), F.max("city").alias("city"), count("transactions"),
        F.coalesce(F.max("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"), F.max("last_purchase").alias("last_purchase"),
        count("actions"), count("posts"), F.max("avg_response_time").alias("avg_response_time"))


def erase_users(tables: dict[str, DataFrame], users: Sequence[int], folder: str) -> DataFrame:
    """Write each table below ``folder`` without the rows of the given ``users``.

    Whose a row is, its user id tells (for log lines, the one in the line);
    rows without a readable one stay.  The users are also taken out of the
    mentions of the posts that remain.  Returns for each table how many rows
    were removed, edited and kept."""
    owner = {
        "raw_transactions": integer_text("user_id"), "user_actions": integer_text("user_id"), "raw_users": integer_text("id"),
        "social_posts": F.col("user_id"), "server_log_lines": L.user_id(L.line_content("line")),
    }
    report = None
    for name, rows in tables.items():
        theirs = F.coalesce(owner[name].isin(*users), F.lit(False))
        edited = F.lit(False)
        kept = rows.filter(~theirs)
        if "mentions" in rows.columns:
            erased = F.array(*[F.lit(u).cast("bigint") for u in users])
            edited = F.coalesce(F.arrays_overlap("mentions", erased), F.lit(False))
            # array_except would also drop repeated mentions of others
            others = F.filter("mentions", lambda m: m.isNull() | ~m.isin(*users))
            kept = kept.withColumn("mentions", F.when(edited, others).otherwise(F.col("mentions")))
        kept.write.parquet(f"{folder}/{name}")
        counts = rows.agg(count_if(theirs).alias("removed"), count_if(~theirs & edited).alias("edited"),
                          count_if(~theirs).alias("kept")).select(F.lit(name).alias("dataset"), "*")
        report = counts if report is None else report.unionByName(counts)
    return report


# --- jobs over a tables folder ---------------------------------------------------

def purchase_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_retention(transactions.clean_transactions(raw_transactions(spark, tables_dir)))


def customer_overview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_overview(
        transactions.clean_transactions(raw_transactions(spark, tables_dir)), catalog.clean_users(raw_users(spark, tables_dir)),
        actions.user_action_counts(user_actions(spark, tables_dir)), social_posts(spark, tables_dir),
        server_logs.clean_logs(server_logs.wrap_log_lines(server_log_lines(spark, tables_dir))))


def erase_users_from_tables(spark: SparkSession, tables_dir: str, users: Sequence[int] = (3, 7)) -> DataFrame:
    """Write the tables without ``users`` to a fresh folder of this run and
    report what was removed; the given tables are not changed."""
    tables = {read.__name__: read(spark, tables_dir)
              for read in (raw_transactions, raw_users, user_actions, social_posts, server_log_lines)}
    return erase_users(tables, users, run_folder(spark, "erased"))

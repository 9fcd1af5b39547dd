"""Daily KPIs across the lake: one row per day with sales, traffic and
activity figures side by side.

Each dataset is first aggregated to one row per day (a set bounded by the
calendar), so the full outer joins that line the days up never see a hot
key and move only a few hundred rows per year of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.times import utc_day
from lakezones.operators.aggregate import count_if, exact_sum, ratio
from lakezones.plans import actions, server_logs, transactions
from lakezones.sources.tables import raw_transactions, server_log_lines, user_actions


def daily_kpis(tx: DataFrame, lines: DataFrame, acts: DataFrame) -> DataFrame:
    """Per day: transactions, revenue, buyers (known users), requests, error
    rate, actions and active users (from the action log)."""
    sales = tx.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("total_amount").alias("revenue"),
        F.countDistinct(F.when(F.col("user_id") != -1, F.col("user_id"))).alias("buyers"))
    traffic = server_logs.stamped_requests(lines).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("event") == "error").alias("errors"))
    activity = (acts.filter(F.col("at").isNotNull())
                    .groupBy(utc_day("at").alias("day"))
                    .agg(F.count(F.lit(1)).alias("actions"),
                         F.countDistinct("user_id").alias("active_users")))
    joined = sales.join(traffic, "day", "full").join(activity, "day", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "day",
        F.coalesce("transactions", zero).alias("transactions"),
        F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        F.coalesce("buyers", zero).alias("buyers"),
        F.coalesce("requests", zero).alias("requests"),
        ratio(F.col("errors"), F.col("requests")).alias("error_rate"),
        F.coalesce("actions", zero).alias("actions"),
        F.coalesce("active_users", zero).alias("active_users"))


def daily_kpis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = transactions.clean_transactions(raw_transactions(spark, tables_dir))
    acts = actions.normalize_actions(user_actions(spark, tables_dir))
    return daily_kpis(tx, server_log_lines(spark, tables_dir), acts)

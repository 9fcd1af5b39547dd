"""Server logs: wrap lines, cleanse, and latency reports.

Landing wraps each line as ``{date, content}``.  ``clean_logs`` extracts the
user and the latency from the content, drops the content and keeps distinct
``(date, response_time, user_id)`` rows, so separate requests with equal
values count once in the means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.functions import logs as L
from lakezones.functions.values import valid_day
from lakezones.operators.aggregate import avg_by, count_if, exact_means, ratio
from lakezones.operators.dedup import distinct_rows
from lakezones.operators.ranking import top_k, top_k_per_group
from lakezones.session import run_folder
from lakezones.sinks.zones import append_json_lines, append_table, write_cleansed
from lakezones.sources.tables import server_log_lines
from lakezones.sources.zones import read_cleansed

# First yyyy-MM-dd folder of a path.
FILE_DAY_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def wrap_log_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Each line as ``date`` text and stripped ``content``; other columns kept."""
    return lines.withColumns({
        "date": L.line_date_text(line),
        "content": L.line_content(line),
    })


def reduce_log_records(wrapped: DataFrame) -> DataFrame:
    """Typed date, latency and user of each wrapped record (no dedup)."""
    return wrapped.withColumns({
        "date": L.log_date("date"),
        "response_time": L.response_time("content"),
        "user_id": L.user_id("content"),
    })


def clean_logs(wrapped: DataFrame) -> DataFrame:
    """The cleansed logs table: distinct (date, response_time, user_id)."""
    return distinct_rows(reduce_log_records(wrapped).select("date", "response_time", "user_id"))


def stamped_requests(lines: DataFrame) -> DataFrame:
    """Lines whose stripped text starts with a valid ``[yyyy-MM-dd HH:mm:ss]``,
    with their day, event word and latency; repeated lines stay."""
    content = L.line_content("line")
    return (lines.select(L.stamped_day(content).alias("day"),
                         L.stamped_event(content).alias("event"),
                         L.response_time(content).alias("response_time"))
                 .filter(F.col("day").isNotNull()))


# --- reports -------------------------------------------------------------------

def logs_summary(logs: DataFrame, k: int = 10) -> DataFrame:
    """Users with the slowest mean latency; a user without any is NULL, last."""
    means = avg_by(logs, "user_id", "response_time", "avg_response_time")
    order = [F.col("avg_response_time").desc_nulls_last(), F.col("user_id").asc_nulls_last()]
    return top_k(means, order, k)


def _timed_user_days(logs: DataFrame) -> DataFrame:
    timed = logs.filter(F.col("date").isNotNull() & F.col("user_id").isNotNull() & F.col("response_time").isNotNull())
    return exact_means(timed, ["date", "user_id"], "response_time", "avg_response_time")


def slowest_users_per_day(logs: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(_timed_user_days(logs), ["date"],
                             [F.desc("avg_response_time"), F.asc("user_id")], k)
    return ranked.select("date", F.col("rank").cast("int"), "user_id", "avg_response_time")


def response_time_by_event(lines: DataFrame) -> DataFrame:
    return exact_means(stamped_requests(lines), ["day", "event"], "response_time", "avg_response_time",
                       requests=F.count(F.lit(1)), timed=F.count("response_time")).select(
        "day", "event", "requests", "timed", "avg_response_time")


def error_rate_by_day(lines: DataFrame) -> DataFrame:
    grouped = stamped_requests(lines).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("event") == "error").alias("errors"))
    return grouped.withColumn("error_rate", ratio(F.col("errors"), F.col("requests")))


def unparsed_log_lines(lines: DataFrame) -> DataFrame:
    """Per file, lines that lose their day, user or latency in cleansing."""
    records = reduce_log_records(wrap_log_lines(lines))
    grouped = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("date").isNull()).alias("no_date"),
        count_if(F.col("user_id").isNull()).alias("no_user"),
        count_if(F.col("response_time").isNull()).alias("no_latency"))
    return grouped.filter((F.col("no_date") + F.col("no_user") + F.col("no_latency")) > 0)


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Lines dated before the first yyyy-MM-dd folder of their file's path."""
    file_day_text = F.regexp_extract("file_path", FILE_DAY_PATTERN, 1)
    records = reduce_log_records(wrap_log_lines(lines)).select(
        "file_path", "line_no", F.col("date").alias("line_day"),
        F.when(valid_day(file_day_text), file_day_text.cast("date")).alias("file_day"))
    late = records.filter(F.col("line_day") < F.col("file_day"))
    return late.select("file_path", "line_no", "line_day",
                       F.datediff("file_day", "line_day").cast("int").alias("lag_days"))


def response_time_anomalies(logs: DataFrame, min_days: int = 5,
                            threshold: float = 3.0) -> DataFrame:
    """User-days whose mean latency is more than ``threshold`` population
    standard deviations above that user's mean over days.

    The window runs over one row per user and day, so a user's group is
    bounded by the number of days, not by the number of requests."""
    days = _timed_user_days(logs)
    per_user = Window.partitionBy("user_id")
    stats = days.select(
        "*",
        F.count(F.lit(1)).over(per_user).alias("_days"),
        F.avg("avg_response_time").over(per_user).alias("_mu"),
        F.stddev_pop("avg_response_time").over(per_user).alias("_sd"))
    flagged = stats.withColumn("z", (F.col("avg_response_time") - F.col("_mu")) / F.col("_sd"))
    return (flagged.filter((F.col("_days") >= min_days) & (F.col("_sd") > 0)
                           & (F.col("z") > threshold))
                   .select("user_id", "date", "avg_response_time", "z"))


def response_time_quantiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per day (Greenwald-Khanna
    summaries merged across tasks; rank error about 1/accuracy)."""
    timed = logs.filter(F.col("date").isNotNull() & F.col("response_time").isNotNull())
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], accuracy)
    return (timed.groupBy("date").agg(q.alias("_q"))
                 .select("date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                         F.col("_q")[2].alias("p99")))


def wrapped_for_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split wrapped lines into (landable, quarantined): a line lands under
    the day of its date text, which must be a valid yyyy-MM-dd."""
    wrapped = wrap_log_lines(lines).select("file_path", "line_no", "date", "content")
    ok = valid_day(F.col("date"))
    good = wrapped.filter(ok).select("date", "content", F.col("date").cast("date").alias("day"))
    bad = wrapped.filter(~ok).withColumn("reason", F.lit("bad_day"))
    return good, bad


# --- jobs over a tables folder ---------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return server_log_lines(spark, tables_dir)


def _cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_logs(wrap_log_lines(_lines(spark, tables_dir).select("line")))


def cleanse_server_logs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse server log lines, replace the cleansed table (partitioned by
    date) in a fresh folder of this run, and return the table as stored."""
    path = run_folder(spark, "cleansed") + "/logs"
    write_cleansed(_cleansed(spark, tables_dir), path)
    return read_cleansed(spark, path, "logs")


def logs_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs_summary(_cleansed(spark, tables_dir))


def slowest_users_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slowest_users_per_day(_cleansed(spark, tables_dir))


def response_time_by_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time_by_event(_lines(spark, tables_dir))


def error_rate_by_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_rate_by_day(_lines(spark, tables_dir))


def unparsed_log_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unparsed_log_lines(_lines(spark, tables_dir))


def late_log_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_log_lines(_lines(spark, tables_dir))


def response_time_anomalies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time_anomalies(_cleansed(spark, tables_dir))


def response_time_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_time_quantiles(_cleansed(spark, tables_dir))


def land_logs_as_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write log lines as JSON lines partitioned by day (and quarantine lines
    without a valid day) in a fresh folder of this run; return what landed."""
    root = run_folder(spark, "raw")
    good, bad = wrapped_for_landing(_lines(spark, tables_dir))
    append_json_lines(good, root + "/logs")
    append_table(bad, root + "/quarantine/logs")
    landed = spark.read.schema("date string, content string, day date").json(root + "/logs")
    return landed.select("date", "content", "day")

"""The user action log read as a stream, counted per hour and action.

Rows are deduplicated by ``log_id`` in checkpointed state (no watermark, so
a row counts however late it arrives), normalised and tagged with their UTC
hour, and appended exactly once to a file sink.  The hourly counts are an
aggregate over that sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakezones.datasets import USER_ACTION_COLUMNS, text_schema
from lakezones.functions.times import utc_timestamp_text
from lakezones.functions.values import integer_text
from lakezones.session import run_folder
from lakezones.sources.tables import streamed, table_path


def subscribe_action_files(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(text_schema(USER_ACTION_COLUMNS)).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(streamed(path))


def stream_hourly_rows(actions: DataFrame) -> DataFrame:
    deduped = actions.dropDuplicates(["log_id"])
    at = utc_timestamp_text("timestamp")
    rows = deduped.select(
        "log_id",
        integer_text("user_id").alias("user_id"),
        F.lower(F.trim("action")).alias("action"),
        F.window(at, "1 hour").start.alias("window_start"))
    return rows.filter(F.col("action").isNotNull() & F.col("window_start").isNotNull())


def start_hourly_rows(actions: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    writer = (stream_hourly_rows(actions).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)


def hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "action").agg(
        F.count(F.lit(1)).alias("actions"),
        F.countDistinct("user_id").alias("users"))


def hourly_actions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the user action log of a tables folder and return the hourly
    counts per action."""
    root = run_folder(spark, "stream")
    actions = subscribe_action_files(spark, table_path(tables_dir, "user_actions"))
    start_hourly_rows(actions, root + "/hourly", root + "/checkpoint").awaitTermination()
    rows = spark.read.schema("log_id string, user_id bigint, action string, window_start timestamp") \
                .parquet(root + "/hourly")
    return hourly_counts(rows)

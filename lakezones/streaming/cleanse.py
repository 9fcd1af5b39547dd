"""Streaming cleanses of topic messages and the reports they keep current.

Transactions: the survivor of each ``transaction_id`` lives in Spark's
checkpointed state store, as the minimum of a struct that spells out the
survivor order (NULLs last, via leading null flags), so a later duplicate
can replace it.  Each micro-batch's changed survivors are upserted into a
changelog table; the cleansed table and the top-products report are read
from it.  The state aggregation combines partial rows per task before its
shuffle, so even the NULL id group costs one row per task.

Logs: each record is reduced to (date, response_time, user_id) and
deduplicated over the whole stream in state, then appended exactly once to
a file sink; the per-user means are computed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakezones.functions import logs as L
from lakezones.operators.aggregate import exact_means
from lakezones.plans import transactions as tx
from lakezones.plans.messages import dataset_rows, landed_messages
from lakezones.session import run_folder
from lakezones.sinks.changelog import append_changes, current_rows
from lakezones.sources.tables import table_path
from lakezones.streaming.topics import subscribe_file_topics

_DATA_COLUMNS = ("user_id", "product_id", "date", "quantity", "total_amount", "payment_method",
                 "is_incomplete")


def _survivor_key() -> F.Column:
    """Struct whose minimum is the survivor: each order column is preceded by
    its null flag so that NULL sorts last."""
    parts = []
    for c in tx.SURVIVOR_ORDER:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def stream_transaction_survivors(messages: DataFrame) -> DataFrame:
    """Streaming survivors per transaction_id from landed transaction messages."""
    rows = dataset_rows(landed_messages(messages), "transactions")
    dated = tx.dated_transactions(rows)
    return (dated.groupBy("transaction_id").agg(F.min(_survivor_key()).alias("s"))
                 .select("transaction_id", *[F.col(f"s.{c}").alias(c) for c in _DATA_COLUMNS]))


def start_transaction_upserts(messages: DataFrame, table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    survivors = stream_transaction_survivors(messages)
    writer = (survivors.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: append_changes(batch, batch_id, table, ["transaction_id"])))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cleansed_from_changelog(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, ["transaction_id"]).select(*tx.CLEANSED_COLUMNS)


def stream_log_rows(messages: DataFrame) -> DataFrame:
    """Distinct (date, response_time, user_id) of landed log messages."""
    rows = dataset_rows(landed_messages(messages), "logs")
    reduced = rows.select(L.log_date("date").alias("date"),
                          L.response_time("content").alias("response_time"),
                          L.user_id("content").alias("user_id"))
    return reduced.dropDuplicates(["date", "response_time", "user_id"])


def start_log_rows(messages: DataFrame, path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    writer = (stream_log_rows(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)


def user_latency(rows: DataFrame) -> DataFrame:
    return exact_means(rows, ["user_id"], "response_time", "avg_response_time", rows=F.count(F.lit(1)))


# --- jobs over a tables folder ---------------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscribe_file_topics(spark, table_path(tables_dir, "topic_messages"))


def _run_transaction_upserts(spark: SparkSession, tables_dir: str) -> str:
    root = run_folder(spark, "stream")
    start_transaction_upserts(_messages(spark, tables_dir), root + "/cleansed",
                              root + "/checkpoint").awaitTermination()
    return root + "/cleansed"


def stream_dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming transaction cleanse over the topic and return the
    upserted cleansed table."""
    return cleansed_from_changelog(spark, _run_transaction_upserts(spark, tables_dir))


def stream_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top products over the streaming cleansed transactions."""
    table = _run_transaction_upserts(spark, tables_dir)
    return tx.top_products(cleansed_from_changelog(spark, table))


def stream_logs_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency per user over the distinct log rows of the logs topic."""
    root = run_folder(spark, "stream")
    start_log_rows(_messages(spark, tables_dir), root + "/logs",
                   root + "/checkpoint").awaitTermination()
    rows = spark.read.schema("date date, response_time double, user_id bigint").parquet(root + "/logs")
    return user_latency(rows)

"""Running reports over topics: advertising cost per campaign and errors per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakezones.functions import logs as L
from lakezones.operators.aggregate import count_if, ratio
from lakezones.plans import ads
from lakezones.plans.messages import dataset_rows, landed_messages
from lakezones.session import run_folder
from lakezones.sources.tables import table_path
from lakezones.streaming.topics import subscribe_file_topics


def start_distinct_ads(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every typed ad to ``path`` once, however often and wherever its
    message arrives; which ads were seen is checkpointed state."""
    rows = ads.filled_ads(dataset_rows(landed_messages(messages), "ads")).select(*ads.CLEANSED_COLUMNS)
    writer = (rows.dropDuplicates().writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start(path)


def campaign_spend(distinct_ads: DataFrame) -> DataFrame:
    """Ads, clicks and cost (clicks * cpc) of every campaign."""
    return distinct_ads.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("ads"), F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(F.col("clicks").cast("decimal(20,0)") * F.col("cpc")).cast("decimal(38,2)").alias("cost"))


def start_hourly_counts(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count the requests and errors of each hour, micro-batch by micro-batch.

    A batch writes one row per hour that its messages are from, to a folder of
    its own; run again after a crash, it replaces that folder.  An hour is the
    sum of its rows, so late messages are simply added, nothing older than the
    running batch is kept in memory, and a wrong future time harms no other hour."""
    content = L.line_content(F.col("content"))
    requests = dataset_rows(landed_messages(messages), "logs").select(
        L.stamped_at(content).alias("at"), L.stamped_event(content).alias("event")).filter("at IS NOT NULL")

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
        counts = batch.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("requests"),
                                                       count_if(F.col("event") == "error").alias("errors"))
        counts.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_error_rate(counts: DataFrame) -> DataFrame:
    """Requests, errors and their ratio for every hour."""
    hours = counts.groupBy("hour").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    return hours.withColumn("error_rate", ratio(F.col("errors"), F.col("requests")))


# --- jobs over a tables folder ---------------------------------------------------

def stream_campaign_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's cost over the whole stream of ads messages."""
    root = run_folder(spark, "stream")
    messages = subscribe_file_topics(spark, table_path(tables_dir, "partitioned_messages"))
    query = start_distinct_ads(messages, root + "/ads", root + "/checkpoint")
    query.awaitTermination()
    return campaign_spend(spark.read.parquet(root + "/ads"))


def stream_hourly_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of failed requests over the whole stream of log messages."""
    root = run_folder(spark, "stream")
    messages = subscribe_file_topics(spark, table_path(tables_dir, "partitioned_messages"))
    start_hourly_counts(messages, root + "/hours", root + "/checkpoint").awaitTermination()
    return hourly_error_rate(spark.read.schema("hour timestamp, requests bigint, errors bigint").parquet(root + "/hours"))

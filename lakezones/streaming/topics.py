"""Streaming sources and the raw-zone landing stream.

Topics are read either from Kafka (Spark's ``kafka`` source, from the
earliest offset) or from
a file transport: a folder of Parquet files holding message rows, read as
files arrive.  Both give the same ``(topic, partition, offset, timestamp,
key, value)`` rows, so everything downstream is transport-agnostic.

Landing uses Spark's file sink, which is exactly-once for readers of the
sink's root (the ``_spark_metadata`` log lists committed files), and the
checkpoint records source progress, so a stopped stream restarts where it
left off without losing or repeating a message.  No watermark is set: a
late record lands in its own, older day and is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from lakezones.plans.messages import classify_messages, landed_counts
from lakezones.session import run_folder
from lakezones.sources.tables import streamed, table_path

MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

LANDED_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("payload", StringType()),
    StructField("dataset", StringType()),
    StructField("day", StringType()),
])


def subscribe_file_topics(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message rows from Parquet files at ``path``: a folder in which they arrive, or one file."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(streamed(path))


def subscribe_kafka_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                           max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream messages from Kafka, from the earliest offset on first start
    and from the checkpoint afterwards.  A micro-batch takes all that has
    arrived unless a maximum is given.  Needs the Kafka connector."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return (reader.load()
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def start_landing(messages: DataFrame, raw_root: str, checkpoint_root: str,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the landing streams: landed messages go to ``<raw_root>/zone``
    partitioned by dataset and day, quarantined ones to
    ``<raw_root>/quarantine``.  Returns both running queries."""
    classified = classify_messages(messages)
    landed = (classified.filter("reason IS NULL").drop("reason")
              .selectExpr("topic", "partition", "offset", "timestamp", "payload", "dataset",
                          "cast(day AS string) AS day"))
    quarantined = classified.filter("reason IS NOT NULL").select(
        "topic", "partition", "offset", "timestamp", "payload", "reason")

    def start(df: DataFrame, path: str, name: str, partitions: list[str]) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_root}/{name}"))
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(path)

    return (start(landed, f"{raw_root}/zone", "landed", ["dataset", "day"]),
            start(quarantined, f"{raw_root}/quarantine", "quarantine", []))


def read_landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """The committed landed messages, read through the sink's metadata log."""
    df = spark.read.schema(LANDED_SCHEMA).parquet(f"{raw_root}/zone")
    return df.withColumn("day", df["day"].cast("date"))


# --- jobs over a tables folder ---------------------------------------------------

def land_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic messages of a tables folder with the checkpointed
    landing streams into a fresh raw root of this run; return the records
    landed per dataset and day."""
    root = run_folder(spark, "stream")
    messages = subscribe_file_topics(spark, table_path(tables_dir, "topic_messages"))
    for query in start_landing(messages, root + "/raw", root + "/checkpoint"):
        query.awaitTermination()
    return landed_counts(read_landed(spark, root + "/raw"))

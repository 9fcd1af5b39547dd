"""Message transport: publishing messages to topics.

Messages are ``(topic, value)`` rows.  Two transports share that shape:

* a file transport, a Parquet table partitioned by ``topic`` (append-only;
  every published batch adds part files), used wherever no broker exists;
* Kafka, through Spark's ``kafka`` data source, when its connector is on the
  classpath (gzip compression and leader acknowledgement, as a producer of
  small JSON messages would use).  The connector is not bundled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_topic_messages(messages: DataFrame) -> DataFrame:
    """Give ``(topic, value)`` messages the shape a topic delivers:
    ``(topic, partition, offset, timestamp, key, value)``.  The partition is
    the writing task and the offset a per-task increasing id, so (partition,
    offset) is unique without any single-task numbering; the key is NULL."""
    return messages.select(
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))


def publish_messages(messages: DataFrame, path: str) -> None:
    """Append messages to a file transport, one folder per topic."""
    messages.write.mode("append").partitionBy("topic").parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send each message to its topic on a Kafka cluster (no message key)."""
    (messages.select("topic", F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.compression.type", "gzip")
        .option("kafka.acks", "1")
        .save())

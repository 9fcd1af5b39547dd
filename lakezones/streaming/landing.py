"""Streaming landing ingest: existing files first, then arrivals.

The landing folder is read with Spark's ``binaryFile`` source as a stream
(recursively, ingested extensions only), so the checkpoint remembers every
file already sent and a restart sends each file once.  Records go through
the same routing and parsing as the batch ingest and are appended, exactly
once, to a file transport partitioned by topic.  Spark's file source does
not re-read a file that changes in place; such files are found by
comparing the listing with the ledger of sent files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField,
                               StructType, TimestampType)

from lakezones.plans.landing import LANDING_ROOT, MESSAGE_COLUMNS, ingest_landing
from lakezones.session import run_folder
from lakezones.sources.tables import streamed, table_path

BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

LISTING_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modification_time", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])


def stream_landing_folder(spark: SparkSession, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of a landing folder (any depth, .csv/.json/.txt) as a stream of
    listing rows."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.{csv,json,txt}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def stream_listing_table(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows stored as Parquet files at ``path``: a folder in which they arrive, or one file."""
    reader = spark.readStream.schema(LISTING_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(streamed(path))


def start_ingest(files: DataFrame, transport: str, checkpoint: str,
                 landing_root: str = LANDING_ROOT, available_now: bool = True) -> StreamingQuery:
    messages = ingest_landing(files, landing_root)
    writer = (messages.writeStream.format("parquet").outputMode("append")
              .partitionBy("topic").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(transport)


def read_transport(spark: SparkSession, transport: str) -> DataFrame:
    schema = "path string, record_no bigint, value string, topic string"
    return spark.read.schema(schema).parquet(transport).select(*MESSAGE_COLUMNS)


def stream_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing listing of a tables folder into a transport folder
    of this run and return every published message."""
    root = run_folder(spark, "stream")
    files = stream_listing_table(spark, table_path(tables_dir, "landing_files"))
    start_ingest(files, root + "/topics", root + "/checkpoint").awaitTermination()
    return read_transport(spark, root + "/topics")

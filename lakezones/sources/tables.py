"""Reading the lake's input tables by name.

A *tables folder* holds one Parquet table per input, ``<folder>/<name>.parquet``.
Readers select columns by name, so Catalyst prunes the scan to what a job
uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def streamed(path: str) -> str:
    """``path`` for a stream to read, be it a folder or one file.  Spark takes a
    plain path for a folder, and a pattern for whatever it matches."""
    return path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_transactions")


def raw_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_ads")


def server_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "server_log_lines")


def social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "social_posts")


def user_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_actions")


def raw_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_users")


def raw_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_products")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_ledger")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")

"""Tables that are replaced as a whole: readers see one version or the next, never a mixture.

Every version lies in a folder of its own below ``versions``.  A log beside
them names the one that readers get: publishing appends one row, in one file,
which Spark commits in a single step.  A job that fails before that leaves
readers where they were, and an earlier version is restored by naming it again.
One job at a time may publish to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.sources.zones import has_table

_LOG = "turn bigint, version string, published_at timestamp"


def current_version(spark: SparkSession, table: str) -> str | None:
    """The version that readers of ``table`` get; None before the first."""
    if not has_table(spark, f"{table}/log"):
        return None
    return spark.read.schema(_LOG).parquet(f"{table}/log").agg(F.max_by("version", "turn")).first()[0]


def read_version(spark: SparkSession, table: str, version: str | None = None) -> DataFrame:
    """The current version of ``table``, or an earlier one."""
    return spark.read.parquet(f"{table}/versions/{version or current_version(spark, table)}")


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Make ``version``, which is written already, the one that readers get."""
    turns = spark.read.schema(_LOG).parquet(f"{table}/log") if current_version(spark, table) else spark.createDataFrame([], _LOG)
    turn = (turns.agg(F.max("turn")).first()[0] or 0) + 1
    row = spark.range(1).select(F.lit(turn).cast("bigint").alias("turn"), F.lit(version).alias("version"),
                                F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{table}/log")


def replace_table(rows: DataFrame, table: str, partition: str | None = None,
                  check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``rows`` as a new version of ``table`` and publish it; returns its name.

    ``check`` gets the rows as they were written, and keeps them from being
    published by raising an error."""
    spark, version = rows.sparkSession, uuid.uuid4().hex
    writer = rows.hint("rebalance", partition).write.partitionBy(partition) if partition else rows.write
    writer.parquet(f"{table}/versions/{version}")
    if check:
        check(read_version(spark, table, version))
    publish(spark, table, version)
    return version

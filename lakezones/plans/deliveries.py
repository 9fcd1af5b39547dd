"""Product counts kept current while deliveries add and correct transactions.

The zone keeps the surviving row of every transaction and the number of
survivors per product.  A delivery only looks at the transactions it names:
where the survivor changes, the product of the old one loses a count and that
of the new one gains it, so the counts never need a recount.

Deliveries are numbered from 0.  Each is worked out from the zone as it stood
before it and writes to folders of its own, so one that runs again after a
crash replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.datasets import TRANSACTION_COLUMNS
from lakezones.operators.ranking import top_k_per_group
from lakezones.plans.transactions import CLEANSED_COLUMNS, dated_transactions, dedup_transactions
from lakezones.sinks.changelog import append_changes, current_rows

_KEY = ["transaction_id"]


def _with_former(delivered: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The survivors that a delivery changes, each with ``former``, the row it replaces (NULL if none)."""
    row = F.struct(*CLEANSED_COLUMNS)
    if stored is None:
        return delivered.select(*CLEANSED_COLUMNS, F.when(F.lit(False), row).alias("former"))
    old = stored.select(F.col("transaction_id").alias("known_id"), row.alias("former"))
    # Both sides have one row per id, also for the group of rows without an id.
    both = delivered.select(row.alias("new")).join(old, F.col("new.transaction_id").eqNullSafe(F.col("known_id")), "left")
    rivals = both.select(F.explode(F.when(F.col("former").isNull(), F.array("new")).otherwise(F.array("new", "former"))).alias("row"), "former")
    return (dedup_transactions(rivals.select("row.*", "former"))
            .filter(~F.struct(*CLEANSED_COLUMNS).eqNullSafe(F.col("former"))))


def deliver(raw: DataFrame, zone: str, number: int) -> None:
    """Take delivery ``number`` of raw transactions into the zone."""
    spark = raw.sparkSession
    delivered = dedup_transactions(dated_transactions(raw.select(*TRANSACTION_COLUMNS)))
    stored = None
    if number:
        # Spark moves this semi-join below the choice of the latest rows, so only named transactions are shuffled.
        named = raw.select(F.col("transaction_id").alias("named_id")).distinct()
        stored = current_rows(spark, zone, _KEY, before=number).join(named, F.col("transaction_id").eqNullSafe(F.col("named_id")), "left_semi")
    append_changes(_with_former(delivered, stored), number, zone, _KEY)
    changes = spark.read.parquet(f"{zone}/changes/batch={number}")
    steps = changes.select("product_id", F.lit(1).alias("step")).unionByName(
        changes.filter("former IS NOT NULL").select("former.product_id", F.lit(-1).alias("step")))
    if number:
        steps = steps.unionByName(product_counts(spark, zone, number - 1).withColumnRenamed("count", "step"))
    counts = steps.groupBy("product_id").agg(F.sum("step").alias("count")).filter("count > 0")
    counts.write.mode("overwrite").parquet(f"{zone}/counts/batch={number}")


def product_counts(spark: SparkSession, zone: str, number: int) -> DataFrame:
    """Transactions per product after delivery ``number``."""
    return spark.read.parquet(f"{zone}/counts/batch={number}")


def top_products_after(spark: SparkSession, zone: str, labels: list[str], k: int = 10) -> DataFrame:
    """The top products after each delivery; ``labels`` names the deliveries from 0 on."""
    names = spark.createDataFrame(list(enumerate(labels)), "number int, label string")
    counts = spark.read.parquet(f"{zone}/counts").join(F.broadcast(names), F.col("batch") == F.col("number"))
    ranked = top_k_per_group(counts, ["label"], [F.desc("count"), F.col("product_id").asc_nulls_last()], k)
    return ranked.select(F.col("label").alias("batch"), F.col("rank").cast("int").alias("rank"), "product_id", "count")

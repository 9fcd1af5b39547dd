"""Merging a new raw batch into the cleansed transactions.

The cleansed table is partitioned by ``date``.  The ids of the batch select the
existing rows they touch (a semi-join, which scans the table once, since an id
may stand on any date), the survivor rule is re-applied to those rows plus the
batch, and only the dates holding a touched row or a new survivor are
rewritten, with dynamic partition overwrite.  All other partitions stay as
they are, so what is written follows the batch, not the table.  The result
is row for row the table a full rebuild would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.datasets import TRANSACTION_COLUMNS
from lakezones.plans.transactions import CLEANSED_COLUMNS, dated_transactions, dedup_transactions
from lakezones.session import run_folder
from lakezones.sources.zones import read_cleansed


def _same_id(left: DataFrame, right: DataFrame):
    return left["transaction_id"].eqNullSafe(right["transaction_id"])


def _stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a staging folder of this run and read it back."""
    path = run_folder(df.sparkSession, "staging") + "/" + name
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_cleansed_transactions(spark: SparkSession, table: str, batch_raw: DataFrame) -> DataFrame:
    """Upsert ``batch_raw`` into the cleansed table at ``table`` in place.

    1. The batch is typed, filled and dated; its ids (NULL ids form one
       group, so ids match null-safely) select the stored rows they touch.
    2. The survivor rule runs over the touched rows plus the batch.
    3. The affected dates (those of touched rows and of survivors, a set
       bounded by the calendar) are collected, so the stored rows to keep are
       read from those date partitions only, by partition pruning.
    4. The affected partitions are rewritten with dynamic partition
       overwrite; a date left without any row is overwritten with zero rows,
       so it contributes nothing, as in a rebuild.

    Touched rows and survivors are the size of the batch and are staged once,
    so no step scans the table twice.  Returns the affected dates."""
    existing = read_cleansed(spark, table, "transactions")
    new_rows = dated_transactions(batch_raw.select(*TRANSACTION_COLUMNS)).select(*CLEANSED_COLUMNS)
    ids = _stage(new_rows.select("transaction_id").distinct(), "ids")
    touched = _stage(existing.join(ids, _same_id(existing, ids), "left_semi"), "touched")
    survivors = _stage(dedup_transactions(touched.unionByName(new_rows)).select(*CLEANSED_COLUMNS),
                       "survivors")
    affected = sorted({r["date"] for r in touched.select("date").unionByName(survivors.select("date"))
                       .distinct().collect()})
    kept = (existing.filter(F.col("date").isin(affected))
                    .join(ids, _same_id(existing, ids), "left_anti"))
    # Stage the merged partitions first: the write below replaces files they
    # are read from.
    merged = _stage(kept.unionByName(survivors).select(*CLEANSED_COLUMNS), "merged")
    kept_dates = {r["date"] for r in merged.select("date").distinct().collect()}
    (merged.hint("rebalance", "date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table))
    _empty_partitions(merged, table, [d for d in affected if d not in kept_dates])
    return spark.createDataFrame([(d,) for d in affected], "date date")


def _empty_partitions(rows: DataFrame, table: str, dates: list) -> None:
    """Overwrite each given date partition with zero rows (dynamic partition
    overwrite cannot, since it only replaces partitions that receive rows).
    The number of such dates is bounded by the batch's dates."""
    empty = rows.drop("date").limit(0)
    for day in dates:
        empty.write.mode("overwrite").parquet(f"{table}/date={day.isoformat()}")

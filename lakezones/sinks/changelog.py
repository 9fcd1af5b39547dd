"""An upsert table kept as a log of changes with snapshots.

A streaming aggregation in update mode emits, per micro-batch, the rows whose
value changed.  ``append_changes`` writes them to a folder of their batch, so a
batch that runs again after a crash replaces what it wrote before.  The current
table is the latest row of each key.  Every ``SNAPSHOT_EVERY`` batches the
current table is written as a snapshot, and readers take the latest snapshot
and the changes after it: what a read costs does not grow with the stream's
age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.operators.dedup import keep_first
from lakezones.sources.zones import has_table

#: Batches between two snapshots.
SNAPSHOT_EVERY = 50


def append_changes(changes: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """Write one micro-batch of changed rows, and a snapshot when it is due."""
    changes.write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
    if batch_id and batch_id % SNAPSHOT_EVERY == 0:
        current_rows(changes.sparkSession, path, keys).write.mode("overwrite").parquet(f"{path}/snapshots/batch={batch_id}")


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The latest row of every key; with ``before``, as it was before that batch."""
    earlier = F.lit(True) if before is None else F.col("batch") < before
    data = spark.read.parquet(f"{path}/changes").filter(earlier)
    if has_table(spark, f"{path}/snapshots"):
        snapshots = spark.read.parquet(f"{path}/snapshots").filter(earlier)
        latest = snapshots.agg(F.max("batch")).first()[0]
        if latest is not None:
            # Both filters are on the partition column, so older files are not read.
            data = data.filter(F.col("batch") > latest).unionByName(snapshots.filter(F.col("batch") == latest))
    return keep_first(data, list(keys), [F.desc("batch")]).drop("batch")

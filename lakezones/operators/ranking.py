"""Top-k operators.

``top_k`` is an ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so memory stays O(k) per task at any scale.
``top_k_per_group`` ranks within groups with ``row_number`` and filters,
which Spark turns into a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order breaks ties)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                    k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank``."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(window))
              .filter(F.col(rank) <= k))

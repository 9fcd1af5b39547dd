"""Deduplication operators.

``keep_first`` keeps one survivor per key, chosen by a total order, so a
rerun or a different partitioning always picks the same row.  It is written
as ``row_number() == 1`` over a window: Spark plans that as a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most one
row per key.  A hot key (even one holding a third of all rows, such as the
NULL id) therefore shuffles a handful of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__lakezones_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the first by ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .filter(F.col(_RANK) == 1)
              .drop(_RANK))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; partial aggregation collapses repeats map-side."""
    return df.distinct()

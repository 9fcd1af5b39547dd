"""Aggregates shared by the reports.

Means are exact up to one last rounding.  A double sum depends on the order in
which partial sums meet, so the last bits of a mean (and thus a tie at a
report's cut-off) could change between runs, and a small value vanishes next to
a large one.  Here values of similar size are added up as whole numbers: a
double times the right power of two is an integer, and sums of integers do not
depend on any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Values of one range are within a factor of 2^8, so all are integers below 2^62 in its unit.
_RANGE_BITS = 8
_UNIT_BITS = 53
_SMALLEST_RANGE = -127


def exact_means(df: DataFrame, keys: Sequence[str], value: str, name: str, **totals: Column) -> DataFrame:
    """Mean of the non-NULL values of each group of ``keys``, as column ``name``,
    NULL for a group without any; ``totals`` are counts or sums to go with it.

    Rows are first summed per group and range of size, in the unit of that
    range, and then per group from the smallest range to the largest.  Values
    from 1e-300 to 1e300 keep all their digits; infinite ones count as missing.
    """
    x = F.when(F.abs(value) < float("inf"), F.col(value))
    size = F.greatest(F.floor(F.log2(F.abs(x)) / _RANGE_BITS), F.lit(_SMALLEST_RANGE))
    units = (x * F.pow(F.lit(2.0), -size * _RANGE_BITS) * 2.0 ** _UNIT_BITS).cast("bigint")
    ranges = df.groupBy(*keys, size.alias("_size")).agg(
        F.sum(units.cast("decimal(20,0)")).alias("_units"), F.count(x).alias("_n"), *[c.alias(n) for n, c in totals.items()])
    sums = F.array_sort(F.collect_list(F.when(F.col("_units").isNotNull(), F.struct("_size", "_units"))))
    total = F.aggregate(sums, F.lit(0.0), lambda done, part: done + part["_units"].cast("double") * F.pow(
        F.lit(2.0), part["_size"] * _RANGE_BITS - _UNIT_BITS))
    return ranges.groupBy(*keys).agg((total / F.nullif(F.sum("_n"), F.lit(0))).alias(name),
                                     *[F.sum(n).cast("bigint").alias(n) for n in totals])


def exact_sum(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Exact decimal sum, widened to ``decimal(precision, scale)``."""
    return F.sum(_col(c)).cast(f"decimal({precision},{scale})")


def count_if(condition: Column) -> Column:
    """Rows where ``condition`` is true, as a bigint (0 for none)."""
    return F.count(F.when(condition, F.lit(1)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0."""
    return numerator.cast("double") / F.nullif(denominator, F.lit(0)).cast("double")


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key (NULL is a group), partially aggregated before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def avg_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact mean of ``value`` per key; a key whose values are all NULL is NULL."""
    return exact_means(df, [key], value, name)

"""What the raw zone holds before the cleanse fills in defaults."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.datasets import AD_COLUMNS, TRANSACTION_COLUMNS
from lakezones.operators.aggregate import count_if
from lakezones.plans.ads import typed_ad_field
from lakezones.plans.transactions import typed_transaction_field
from lakezones.sources.tables import raw_ads, raw_transactions


def field_quality(raw: DataFrame, fields: tuple[str, ...], typed: Callable[[str], Column]) -> DataFrame:
    """For each day and field the ``rows``, those where the value is ``missing``
    (NULL, blank or ``nan``) and those where it is ``unreadable``: there, but
    NULL as the cleanse types it.

    All fields are counted in one aggregate per day and then turned into rows,
    so a raw row is never copied."""
    def counts(field: str) -> Column:
        missing = F.coalesce(F.col(field).rlike(r"^\s*\z") | (F.col(field) == "nan"), F.lit(True))
        return F.struct(F.lit(field).alias("field"), count_if(missing).alias("missing"),
                        count_if(~missing & typed(field).isNull()).alias("unreadable"))

    days = raw.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.array(*[counts(f) for f in fields]).alias("fields"))
    return days.select("day", "rows", F.inline("fields")).select("day", "field", "rows", "missing", "unreadable")


def raw_zone_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unreadable values of raw transactions and ads, per day and field."""
    tx = field_quality(raw_transactions(spark, tables_dir), TRANSACTION_COLUMNS, typed_transaction_field)
    ads = field_quality(raw_ads(spark, tables_dir), AD_COLUMNS, typed_ad_field)
    return tx.select(F.lit("transactions").alias("dataset"), "*").unionByName(ads.select(F.lit("ads").alias("dataset"), "*"))

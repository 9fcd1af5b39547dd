"""Readers for the lake's zones.

Reads always supply the declared schema, so no file is sampled for schema
inference and a partition column keeps its declared type.  Columns are then
selected by name in declared order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType,
                               LongType, StringType, StructField, StructType)

from lakezones.datasets import AD_COLUMNS, TRANSACTION_COLUMNS, text_schema

_MONEY = DecimalType(18, 2)

CLEANSED_SCHEMAS = {
    "transactions": StructType([
        StructField("transaction_id", StringType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", LongType()),
        StructField("total_amount", _MONEY),
        StructField("payment_method", StringType()),
        StructField("is_incomplete", BooleanType()),
        StructField("date", DateType()),
    ]),
    "ads": StructType([
        StructField("campaign_id", StringType()),
        StructField("campaign_name", StringType()),
        StructField("ad_set_name", StringType()),
        StructField("ad_id", StringType()),
        StructField("ad_name", StringType()),
        StructField("platform", StringType()),
        StructField("objective", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("budget", _MONEY),
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("ctr", DoubleType()),
        StructField("cpc", _MONEY),
        StructField("conversions", LongType()),
        StructField("conversion_rate", DoubleType()),
        StructField("cost_per_conversion", _MONEY),
        StructField("date", DateType()),
    ]),
    "logs": StructType([
        StructField("response_time", DoubleType()),
        StructField("user_id", LongType()),
        StructField("date", DateType()),
    ]),
}

CLEANSED_ORDER = {
    "transactions": TRANSACTION_COLUMNS + ("is_incomplete",),
    "ads": AD_COLUMNS + ("date",),
    "logs": ("date", "response_time", "user_id"),
}


def has_table(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table has been written at ``path``."""
    try:
        spark.read.schema("date date").format(fmt).load(path)
        return True
    except AnalysisException:
        return False


def restore_line_breaks(df: DataFrame) -> DataFrame:
    """Undo the escapes that the CSV writers put into text columns."""
    return df.select(*[
        F.replace(F.replace(F.replace(F.col(f"`{f.name}`"), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
                  F.lit("\\s"), F.lit("\\")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
        for f in df.schema])


def read_cleansed(spark: SparkSession, path: str, dataset: str,
                  fmt: str = "parquet") -> DataFrame:
    """A cleansed table with partition discovery on ``date``."""
    reader = spark.read.schema(CLEANSED_SCHEMAS[dataset])
    if fmt == "csv":
        df = restore_line_breaks(reader.option("header", True).option("escape", '"').csv(path))
    else:
        df = reader.format(fmt).load(path)
    return df.select(*CLEANSED_ORDER[dataset])


def read_raw_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Every day of a raw-zone CSV dataset as one all-text table.

    ``enforceSchema=False`` checks each file's header against the declared
    names, so a file with reordered columns fails instead of silently
    shifting values into the wrong columns."""
    schema = text_schema(columns + ("day",))
    return restore_line_breaks(spark.read.schema(schema).option("header", True).option("escape", '"')
                               .option("enforceSchema", False).csv(path))

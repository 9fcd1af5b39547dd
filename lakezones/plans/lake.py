"""The lake from end to end: messages or landing files to cleansed tables and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.datasets import AD_COLUMNS, TRANSACTION_COLUMNS
from lakezones.plans import ads, server_logs, transactions
from lakezones.plans.landing import ingest_landing, pending_files, record_sent
from lakezones.plans.messages import classify_messages, dataset_rows
from lakezones.plans.zone import cleanse_zone
from lakezones.session import run_folder
from lakezones.sinks.transport import as_topic_messages, publish_messages
from lakezones.sinks.zones import append_table
from lakezones.sources.tables import landing_files, table_path
from lakezones.sources.zones import CLEANSED_SCHEMAS, has_table, read_cleansed
from lakezones.streaming.topics import read_landed, start_landing, subscribe_file_topics

# Cleanser of each dataset for rows as they were landed: a log has its date and content apart.
LANDED_CLEANSERS = {
    "transactions": lambda rows: transactions.clean_transactions(rows.select(*TRANSACTION_COLUMNS)),
    "ads": lambda rows: ads.clean_ads(rows.select(*AD_COLUMNS)),
    "logs": lambda rows: server_logs.clean_logs(rows.select("date", "content")),
}


def cleanse_landed(landed: DataFrame, cleansed_root: str) -> dict[str, DataFrame]:
    """Rebuild the cleansed tables from all landed records, and return them."""
    spark = landed.sparkSession
    inputs = {name: (lambda name=name: dataset_rows(landed, name)) for name in LANDED_CLEANSERS}
    for dataset, _, _, error in cleanse_zone(inputs, cleansed_root, LANDED_CLEANSERS):
        if error:
            raise RuntimeError(f"cleansing {dataset} failed: {error}")
    return {name: read_cleansed(spark, f"{cleansed_root}/{name}", name) if has_table(spark, f"{cleansed_root}/{name}")
            else spark.createDataFrame([], CLEANSED_SCHEMAS[name]) for name in LANDED_CLEANSERS}


def day_accounts(landed: DataFrame, cleansed: dict[str, DataFrame]) -> DataFrame:
    """For each dataset and day with landed records: how many, and how many rows of that date its table has."""
    counts = [landed.filter(F.col("dataset").isin(*cleansed)).groupBy("dataset", "day").agg(F.count("day").alias("landed"))]
    counts += [table.groupBy(F.lit(name).alias("dataset"), F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("cleansed"))
               for name, table in cleansed.items()]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return both.groupBy("dataset", "day").agg(total("landed"), total("cleansed")).filter("landed > 0")


def ranked_reports(cleansed: dict[str, DataFrame]) -> DataFrame:
    """The three reports as rows of ``report``, ``rank``, ``item`` and ``value``."""
    reports = [
        ("top-products", transactions.top_products(cleansed["transactions"]), "product_id", "count", F.col("product_id").asc_nulls_last()),
        ("ads-performance", ads.ads_performance(cleansed["ads"]), "ad_name", "avg_ctr", F.col("ad_name").asc()),
        ("logs-summary", server_logs.logs_summary(cleansed["logs"]), "user_id", "avg_response_time", F.col("user_id").asc_nulls_last()),
    ]
    # A report has ten rows, so one task can number them.
    rows = [report.select(F.lit(name).alias("report"),
                          F.row_number().over(Window.orderBy(F.col(value).desc_nulls_last(), ties)).alias("rank"),
                          F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))
            for name, report, item, value, ties in reports]
    return reduce(DataFrame.unionByName, rows)


# --- jobs over a tables folder ---------------------------------------------------

def cleanse_landed_messages(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Land the topic messages that are new to the zone, rebuild its cleansed
    tables from everything landed, and account for every day."""
    root = zone or run_folder(spark, "lake")
    messages = subscribe_file_topics(spark, table_path(tables_dir, "partitioned_messages"))
    for query in start_landing(messages, root + "/raw", root + "/checkpoint"):
        query.awaitTermination()
    landed = read_landed(spark, root + "/raw")
    return day_accounts(landed, cleanse_landed(landed, root + "/cleansed"))


def landing_to_reports(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Publish the landing files' records, land them by day, rebuild the
    cleansed tables from everything landed, and return the reports.

    A later run on the same zone only lands files that are new or changed.
    They are recorded after they have landed: a crash in between lands them
    again, and deduplication leaves the cleansed tables as they were."""
    root = zone or run_folder(spark, "lake")
    batch, files = run_folder(spark, "transport"), landing_files(spark, tables_dir)
    pending = pending_files(files, root + "/ledger")
    publish_messages(ingest_landing(files.join(pending.select("path"), "path", "left_semi")), batch)
    sent = spark.read.schema("topic string, path string, record_no bigint, value string").parquet(batch)
    classified = classify_messages(as_topic_messages(sent))
    append_table(classified.filter("reason IS NULL").drop("reason"), root + "/raw", "day")
    append_table(classified.filter("reason IS NOT NULL").drop("day"), root + "/quarantine")
    record_sent(pending, root + "/ledger")
    return ranked_reports(cleanse_landed(spark.read.parquet(root + "/raw"), root + "/cleansed"))

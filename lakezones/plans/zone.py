"""Whole-zone jobs: the cleanse run, its reconciliation, served reports and
the raw-zone inventory."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakezones.datasets import AD_COLUMNS, TRANSACTION_COLUMNS
from lakezones.functions.values import valid_day
from lakezones.operators.aggregate import count_if
from lakezones.plans import ads, server_logs, transactions
from lakezones.session import run_folder
from lakezones.sinks.zones import write_cleansed
from lakezones.sources.tables import raw_ads, raw_transactions, server_log_lines
from lakezones.sources.zones import CLEANSED_SCHEMAS, has_table, read_cleansed

STATUS_SCHEMA = StructType([
    StructField("dataset", StringType(), False),
    StructField("status", StringType(), False),
    StructField("rows", LongType(), True),
    StructField("error", StringType(), True),
])
Status = tuple[str, str, int | None, str | None]

# Cleanser of each dataset, applied to its raw input.
CLEANSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "transactions": lambda raw: transactions.clean_transactions(raw.select(*TRANSACTION_COLUMNS)),
    "ads": lambda raw: ads.clean_ads(raw.select(*AD_COLUMNS)),
    "logs": lambda raw: server_logs.clean_logs(server_logs.wrap_log_lines(raw.select("line"))),
}


def cleanse_dataset(dataset: str, load: Callable[[], DataFrame], cleansed_root: str,
                    cleanser: Callable[[DataFrame], DataFrame] | None,
                    fmt: str = "parquet") -> Status:
    """Cleanse one dataset into ``<cleansed_root>/<dataset>``: ``skipped``
    when its input is empty (the old table stays), ``failed`` with the cause
    when reading or cleansing raises (the old table stays as well), else ``ok``
    with the number of rows written.

    Overwriting a table drops its files before the new ones are worked out, so
    an existing table is only replaced by rows that are already written."""
    try:
        if cleanser is None:
            raise KeyError(f"no cleanser for {dataset}")
        raw = load()
        if raw.isEmpty():
            return dataset, "skipped", None, None
        observation = Observation(f"cleanse_{dataset}")
        cleansed = cleanser(raw).observe(observation, F.count(F.lit(1)).alias("rows"))
        path = f"{cleansed_root}/{dataset}"
        if has_table(raw.sparkSession, path, fmt):
            staged = run_folder(raw.sparkSession, "staging") + f"/{dataset}"
            cleansed.write.parquet(staged)
            cleansed = raw.sparkSession.read.schema(cleansed.schema).parquet(staged)
        write_cleansed(cleansed, path, fmt)
        return dataset, "ok", int(observation.get["rows"]), None
    except Exception as error:  # one dataset must not stop the others
        return dataset, "failed", None, f"{type(error).__name__}: {error}"


def cleanse_zone(inputs: dict[str, Callable[[], DataFrame]], cleansed_root: str,
                 cleansers: dict[str, Callable[[DataFrame], DataFrame]] = CLEANSERS,
                 fmt: str = "parquet") -> list[Status]:
    """Cleanse every dataset; one failure does not stop the others.

    The datasets are independent, so their Spark jobs are submitted from
    separate driver threads and share the cluster at the same time instead
    of running one after another."""
    with ThreadPoolExecutor(max_workers=max(1, len(inputs))) as pool:
        futures = [pool.submit(cleanse_dataset, dataset, load, cleansed_root,
                               cleansers.get(dataset), fmt)
                   for dataset, load in inputs.items()]
        return [f.result() for f in futures]


def refresh_zone(spark: SparkSession, inputs: dict[str, Callable[[], DataFrame]], cleansed_root: str) -> DataFrame:
    """Cleanse every dataset into a zone that stays from run to run.  Returns
    for each its ``status``, the ``rows`` that its table has now (NULL if it
    has none yet), and the ``error`` of a failure."""
    def rows(dataset: str) -> int | None:
        path = f"{cleansed_root}/{dataset}"
        return read_cleansed(spark, path, dataset).count() if has_table(spark, path) else None
    return spark.createDataFrame([(dataset, status, rows(dataset), error)
                                  for dataset, status, _, error in cleanse_zone(inputs, cleansed_root)], STATUS_SCHEMA)


def _table_inputs(spark: SparkSession, tables_dir: str) -> dict[str, Callable[[], DataFrame]]:
    return {
        "transactions": lambda: raw_transactions(spark, tables_dir),
        "ads": lambda: raw_ads(spark, tables_dir),
        "logs": lambda: server_log_lines(spark, tables_dir),
    }


def cleanse_zone_run(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Run the three cleanses as one job into the cleansed zone at ``zone``, or
    into a fresh one of this run; one status row per dataset.  The causes of
    failures go to the log."""
    results = cleanse_zone(_table_inputs(spark, tables_dir), zone or run_folder(spark, "cleansed"))
    for dataset, _, _, error in results:
        if error:
            logging.getLogger(__name__).error("cleansing %s failed: %s", dataset, error)
    return spark.createDataFrame(results, STATUS_SCHEMA).drop("error")


def _reconcile(dataset: str, rows: DataFrame, keys: tuple[str, ...], dropped: F.Column) -> DataFrame:
    """Counts of one dataset from one row per deduplication key."""
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), count_if(dropped).alias("undated"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return groups.agg(total("n").alias("raw_rows"), total("undated").alias("dropped"),
                      count_if(F.col("n") > F.col("undated")).alias("kept")).select(
        F.lit(dataset).alias("dataset"), "raw_rows", "dropped",
        (F.col("raw_rows") - F.col("dropped") - F.col("kept")).alias("merged"), "kept")


def cleanse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row of each dataset is dropped (no date), merged as a
    duplicate, or kept: raw_rows = dropped + merged + kept.  Each dataset is
    read once."""
    tx = transactions.type_transactions(raw_transactions(spark, tables_dir).select(*TRANSACTION_COLUMNS))
    ad = ads.filled_ads(raw_ads(spark, tables_dir).select(*AD_COLUMNS))
    logs = server_logs.reduce_log_records(server_logs.wrap_log_lines(server_log_lines(spark, tables_dir).select("line")))
    return (_reconcile("transactions", tx, ("transaction_id",), F.col("date").isNull())
            .unionByName(_reconcile("ads", ad, ads.AD_KEY, F.lit(False)))
            .unionByName(_reconcile("logs", logs, ("date", "response_time", "user_id"), F.lit(False))))


def report_to_json(report: DataFrame, order: list[F.Column]) -> DataFrame:
    """A small ranked report as one JSON array of objects, in rank order.

    The report is already limited (top-k), so numbering it with a global
    window and collecting it into one row moves at most k rows."""
    columns = report.columns
    ranked = report.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    items = F.sort_array(F.collect_list(F.struct("_rank", F.struct(*columns).alias("row"))))
    return ranked.agg(
        F.to_json(F.transform(items, lambda x: x["row"]),
                  {"ignoreNullFields": "false"}).alias("body"))


def report_bodies(top: DataFrame, perf: DataFrame, slow: DataFrame) -> DataFrame:
    """One row per served report: its name and its rows as a JSON array."""
    bodies = [
        ("top-products", report_to_json(top, [F.desc("count"), F.col("product_id").asc_nulls_last()])),
        ("ads-performance", report_to_json(perf, [F.col("avg_ctr").desc_nulls_last(), F.asc("ad_name")])),
        ("logs-summary", report_to_json(slow, [F.col("avg_response_time").desc_nulls_last(),
                                              F.col("user_id").asc_nulls_last()])),
    ]
    out = None
    for name, body in bodies:
        row = body.select(F.lit(name).alias("report"), "body")
        out = row if out is None else out.unionByName(row)
    return out


def reports_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three served reports as ordered JSON arrays."""
    return report_bodies(transactions.top_products_report(spark, tables_dir),
                         ads.ads_performance_report(spark, tables_dir),
                         server_logs.logs_summary_report(spark, tables_dir))


def serve_reports(spark: SparkSession, cleansed_root: str, fmt: str = "parquet") -> DataFrame:
    """The three reports computed from the stored cleansed zone, as a report
    server answers them: each is a scan of one cleansed table, a partial
    aggregate and a top-k.  A dataset without a table has no rows."""
    def table(dataset: str) -> DataFrame:
        path = f"{cleansed_root}/{dataset}"
        if has_table(spark, path, fmt):
            return read_cleansed(spark, path, dataset, fmt)
        return spark.createDataFrame([], CLEANSED_SCHEMAS[dataset])
    return report_bodies(transactions.top_products(table("transactions")), ads.ads_performance(table("ads")),
                         server_logs.logs_summary(table("logs")))


def serve_reports_from_zone(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Cleanse the three datasets into the zone at ``zone``, or into a fresh one
    of this run, then serve the reports from the stored tables."""
    root = zone or run_folder(spark, "cleansed")
    cleanse_zone(_table_inputs(spark, tables_dir), root)
    return serve_reports(spark, root)


def raw_zone_day_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw-zone day folder of transactions and ads, and whether the
    folder name is a valid day."""
    days = (raw_transactions(spark, tables_dir).select(F.lit("transactions").alias("dataset"), "day")
            .unionByName(raw_ads(spark, tables_dir).select(F.lit("ads").alias("dataset"), "day")))
    counted = days.groupBy("dataset", "day").agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("valid_day", valid_day(F.col("day")))

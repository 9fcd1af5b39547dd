"""Zones that stay from run to run."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from lakezones.datasets import AD_COLUMNS, TRANSACTION_COLUMNS
from lakezones.plans import lake, zone
from lakezones.plans.ads_sql import ADS_PERFORMANCE_SQL
from lakezones.plans.transactions_sql import TOP_PRODUCTS_SQL
from lakezones.sinks import changelog
from lakezones.sources.tables import landing_files, raw_ads, raw_transactions, server_log_lines
from lakezones.sources.zones import read_cleansed
from lakezones.streaming import actions as stream_actions
from lakezones.streaming import cleanse as stream_cleanse
from lakezones.streaming import landing as stream_landing
from lakezones.streaming import running, topics


def test_good_input_replaces_and_bad_input_leaves(spark, tables_small, tmp_path):
    root = str(tmp_path / "zone")
    tx, ads, logs = (read(spark, tables_small) for read in (raw_transactions, raw_ads, server_log_lines))

    def run(tx, ads, logs):
        rows = zone.refresh_zone(spark, {"transactions": lambda: tx, "ads": lambda: ads, "logs": lambda: logs}, root).collect()
        return {r["dataset"]: r for r in rows}

    first = run(tx.filter("day < '2024-03-01'"), ads.filter("false"), logs)
    assert [first[d]["status"] for d in ("transactions", "ads", "logs")] == ["ok", "skipped", "ok"] and first["ads"]["rows"] is None
    # The second log input fails only while it is being read, after the job has begun.
    broken = logs.withColumn("line", F.when(F.col("line_no") > 3, F.raise_error(F.lit("unreadable"))).otherwise(F.col("line")))
    second = run(tx, ads, broken)
    assert second["transactions"]["rows"] > first["transactions"]["rows"] and second["ads"]["status"] == "ok"
    assert second["logs"]["status"] == "failed" and "unreadable" in second["logs"]["error"]
    assert second["logs"]["rows"] == first["logs"]["rows"] == read_cleansed(spark, f"{root}/logs", "logs").count()
    assert zone.serve_reports(spark, str(tmp_path / "nothing")).filter("body = '[]'").count() == 3


def test_running_the_lake_again_changes_nothing(spark, tables_small, tmp_path):
    rows = lambda df: sorted(map(str, df.collect()))
    for job, raw in ((lake.cleanse_landed_messages, "raw/zone"), (lake.landing_to_reports, "raw")):
        place = str(tmp_path / job.__name__)
        first = rows(job(spark, tables_small, zone=place))
        landed = spark.read.parquet(f"{place}/{raw}").count()
        assert first and rows(job(spark, tables_small, zone=place)) == first
        assert landed == spark.read.parquet(f"{place}/{raw}").count() > 0
        assert rows(job(spark, tables_small)) == first


def test_changelog_reads_latest_snapshot_and_later_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 3)
    path = str(tmp_path / "log")
    for batch in range(8):
        changes = spark.createDataFrame([(f"k{batch % 4}", batch), ("all", batch)], "key string, value int")
        for _ in range(2):  # a batch may run twice
            changelog.append_changes(changes, batch, path, ["key"])
    current = changelog.current_rows(spark, path, ["key"])
    assert {r["key"]: r["value"] for r in current.collect()} == {"k0": 4, "k1": 5, "k2": 6, "k3": 7, "all": 7}
    assert spark.read.parquet(f"{path}/snapshots").select("batch").distinct().count() == 2


def test_streams_read_tables_that_are_folders(spark, tables_small, tmp_path):
    for name in ("topic_messages", "partitioned_messages", "user_actions", "landing_files"):
        spark.read.parquet(f"{tables_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = (topics.land_raw_zone, stream_landing.stream_landing_files, stream_cleanse.stream_top_products,
            stream_cleanse.stream_dedup_transactions, stream_cleanse.stream_logs_summary, stream_actions.hourly_actions_stream,
            running.stream_campaign_spend, running.stream_hourly_error_rate, lake.cleanse_landed_messages)
    for job in jobs:
        file, folder = (sorted(map(str, job(spark, place).collect())) for place in (tables_small, str(tmp_path)))
        assert file == folder and file, job.__name__

"""Hand-built messages and cleanse runs."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from lakezones.plans import messages, zone
from lakezones.session import run_folder


def _messages(spark, rows):
    # Made-up topic messages for the test, including broken payloads.
    data = [(t, 0, i, datetime.datetime(2024, 3, 1, 12), None, bytearray(v))
            for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(
        data, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")


def test_quarantine_reasons_and_days(spark):
    msgs = _messages(spark, [
        ("transactions", b'{"transaction_id": "a", "date": "2024-02-10 10:00:00", "quantity": NaN}'),
        ("transactions", b'{"transaction_id": "b", "date": "2024-02-30"}'),
        ("transactions", b'{"transaction_id": "c"}'),
        ("transactions", b'{"transaction_id": "d", "date": null}'),
        ("logs", b'{"date": "2024-02-11", "content": "x"'),
        ("logs", b'[{"date": "2024-02-11"}]'),
        ("ads", b'{"start_date": "\xff\xfe"}'),
        ("social_posts", b'{"post_id": "p", "timestamp": 1706885449000}'),
        ("social_posts", b'{"post_id": "q", "timestamp": 1.7040672E12}'),
        ("social_posts", b'{"post_id": "r", "timestamp": "yesterday"}'),
        ("user_actions", b'{"log_id": "x"}'),
    ])
    bad = {r["offset"]: r["reason"] for r in messages.quarantined_messages(msgs).collect()}
    assert bad == {1: "bad_day", 2: "no_day", 3: "no_day", 4: "malformed", 5: "malformed",
                   6: "malformed", 9: "bad_day"}
    landed = {r["offset"]: (r["dataset"], r["day"].isoformat())
              for r in messages.landed_messages(msgs).collect()}
    assert landed == {0: ("transactions", "2024-02-10"), 7: ("social_posts", "2024-02-02"),
                      8: ("social_posts", "2024-01-01")}
    late = {(r["dataset"], r["lag_days"]): r["messages"]
            for r in messages.late_messages(messages.landed_messages(msgs)).collect()}
    assert late == {("transactions", 20): 1, ("social_posts", 28): 1, ("social_posts", 60): 1}
    row = messages.dataset_rows(messages.landed_messages(msgs), "transactions").collect()[0]
    assert row["quantity"] is None and row["transaction_id"] == "a"


def test_encode_and_demux(spark):
    df = spark.createDataFrame([("a", None), ("b", 2)], "id string, n bigint")
    encoded = messages.encode_messages(df, "transactions")
    values = [json.loads(r["value"]) for r in encoded.collect()]
    assert values == [{"id": "a", "n": None}, {"id": "b", "n": 2}]
    routed = messages.demux_by_topic(encoded.unionByName(
        encoded.withColumn("topic", F.lit("user_actions"))))
    assert routed["transactions"].count() == 2 and routed["ads"].count() == 0
    assert "user_actions" not in routed


def test_cleanse_zone_statuses(spark, tables_small):
    from lakezones.sources.tables import raw_transactions, server_log_lines

    def broken():
        raise RuntimeError("made-up failure for the test")

    inputs = {
        "transactions": lambda: raw_transactions(spark, tables_small).limit(0),
        "ads": broken,
        "logs": lambda: server_log_lines(spark, tables_small),
    }
    root = run_folder(spark, "test-cleanse")
    got = {d: (s, n) for d, s, n, _ in zone.cleanse_zone(inputs, root)}
    assert got["transactions"] == ("skipped", None)
    assert got["ads"] == ("failed", None)
    status, rows = got["logs"]
    assert status == "ok" and rows == spark.read.parquet(root + "/logs").count()


def test_cleanse_zone_run_counts_match_the_cleanses(spark, tables_small):
    from lakezones.plans import ads, server_logs, transactions
    got = {r["dataset"]: (r["status"], r["rows"]) for r in zone.cleanse_zone_run(spark, tables_small).collect()}
    assert got == {
        "transactions": ("ok", transactions._cleansed(spark, tables_small).count()),
        "ads": ("ok", ads._cleansed(spark, tables_small).count()),
        "logs": ("ok", server_logs._cleansed(spark, tables_small).count()),
    }


def test_served_reports_equal_reports_from_raw(spark, tables_odd):
    served = {r["report"]: json.loads(r["body"]) for r in zone.serve_reports_from_zone(spark, tables_odd).collect()}
    direct = {r["report"]: json.loads(r["body"]) for r in zone.reports_as_json(spark, tables_odd).collect()}
    assert served == direct
    assert [len(v) for v in direct.values()] == [10, 10, 10]
    assert direct["top-products"][0].keys() == {"product_id", "count"}


def _message_cases():
    from lakezones.plans import messages_sql as msql
    from lakezones.streaming import cleanse as stream_cleanse
    from lakezones.streaming import topics as stream_topics
    return [
        ("land", stream_topics.land_raw_zone, msql.LAND_RAW_ZONE_SQL, False),
        ("quarantine", messages.quarantine_bad_messages, msql.QUARANTINE_BAD_MESSAGES_SQL, False),
        ("late", messages.late_message_report, msql.LATE_MESSAGE_REPORT_SQL, False),
        ("stream_dedup", stream_cleanse.stream_dedup_transactions, msql.STREAM_DEDUP_TRANSACTIONS_SQL, False),
        ("stream_top", stream_cleanse.stream_top_products, msql.STREAM_TOP_PRODUCTS_SQL, True),
        ("stream_logs", stream_cleanse.stream_logs_summary, msql.STREAM_LOGS_SUMMARY_SQL, False),
    ]





@pytest.mark.parametrize("case", range(6))
def test_message_jobs_match_sql(spark, tables_odd, case):
    from oracle import assert_same
    name, job, query, ordered = _message_cases()[case]
    assert_same(job(spark, tables_odd), tables_odd, query, ordered=ordered)

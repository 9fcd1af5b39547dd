"""Odd records are read, quarantined or counted as missing; none stops a job.  All records are made up."""

import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lakezones.datasets import TRANSACTION_COLUMNS
from lakezones.functions.logs import stamped_event
from lakezones.operators.aggregate import exact_means
from lakezones.plans import messages, server_logs, social
from lakezones.sinks.zones import append_raw_csv
from lakezones.sources.zones import read_raw_csv


def _classified(spark, values, topic="transactions"):
    rows = [(topic, 0, n, None, None, v if isinstance(v, bytes) else v.encode()) for n, v in enumerate(values)]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    return sorted(messages.classify_messages(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r["offset"])


def test_only_one_json_object_per_message_lands(spark):
    good = '{"transaction_id": "a \\" NaN, }", "date": "2024-01-02", "quantity": NaN, "total_amount": 7.0}'
    bad = ['{"date": "2024-01-02"}][{"date": "2024-01-02"}', good + " garbage", good + good, good + "," + good, good.replace('"', "'"), f"[{good}]", "NaN", "", b"\xff{}",
           '{"date": "2024-01-02", "quantity": Infinity}', '{"date": "2024-01-02"', '{"date": "2024-01-02", "quantity": -INF}']
    rows = _classified(spark, [good, f"  {good}\n", '{"date": "2024-01-02", "payment_method": "Infinity"}', *bad])
    assert [r["reason"] for r in rows] == [None] * 3 + ["malformed"] * len(bad)
    assert json.loads(rows[0]["payload"]) == {"transaction_id": 'a " NaN, }', "date": "2024-01-02", "quantity": None, "total_amount": 7.0}


@pytest.mark.parametrize("timestamp", ["1704067200000000000", "99999999999999999999", "9223372036854775807"])
def test_impossible_post_times_are_quarantined(spark, timestamp):
    rows = _classified(spark, [json.dumps({"post_id": "p", "timestamp": timestamp}), '{"timestamp": "1704067200000.0"}'], "social_posts")
    assert [r["reason"] for r in rows] == ["bad_day", None]
    posts = spark.createDataFrame([("p", timestamp), ("q", "1704067200000")], "post_id string, timestamp string")
    assert [r["timestamp"] for r in social.normalize_post_timestamps(posts).orderBy("post_id").collect()] == [None, "2024-01-01 00:00:00"]


def test_post_times_in_the_hour_that_repeats(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        posts = spark.createDataFrame([("a", "1730615400000"), ("b", "2024-11-03 05:30:00"), ("c", "2024-03-10 02:30:00"), ("d", "1730611800000")],
                                      "post_id string, timestamp string")
        found = [r["timestamp"] for r in social.normalize_post_timestamps(posts).orderBy("post_id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2024-11-03 06:30:00", "2024-11-03 05:30:00", "2024-03-10 02:30:00", "2024-11-03 05:30:00"]


def test_a_huge_latency_spoils_no_report(spark):
    lines = [f"[2024-01-02 10:00:00] view user_id={u} response_time={t}s" for u, t in ((1, "0.5"), (1, "9" * 32), (2, "1.5"))]
    logs = server_logs.clean_logs(server_logs.wrap_log_lines(spark.createDataFrame([(x,) for x in lines], "line string")))
    assert {r["user_id"]: r["avg_response_time"] for r in server_logs.logs_summary(logs).collect()} == {
        1: (0.5 + float("9" * 32)) / 2, 2: 1.5}


def test_means_keep_every_digit_whatever_the_partitions(spark):
    generator = random.Random(1)
    values = [generator.choice([-1, 1]) * 10.0 ** generator.uniform(-300, 300) for _ in range(400)]
    groups = {"wide": values, "tiny": [1e-12, 3e-12], "mixed": [0.5, 4e30, -4e30], "zero": [0.0, None, 1.0],
              "none": [None], "odd": [float("nan"), float("inf"), 2.0], "many": [0.1] * 1000}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
        found = {r["g"]: (r["m"], r["n"]) for r in exact_means(df, ["g"], "v", "m", n=F.count(F.lit(1))).collect()}
        for g, vs in groups.items():
            finite = [Fraction(v) for v in vs if v is not None and math.isfinite(v)]
            want = float(sum(finite) / len(finite)) if finite else None
            assert found[g][1] == len(vs) and found[g][0] == (want and pytest.approx(want, rel=1e-15)), g


def test_events_after_two_spaces(spark):
    line = spark.createDataFrame([("[2024-01-02 10:00:00]  error x",), ("[2024-01-02 10:00:00] view",), ("[2024-01-02 10:00:00]",)], "line string")
    assert [r[0] for r in line.select(stamped_event("line")).collect()] == ["error", "view", None]


def test_line_breaks_survive_the_csv_zone(spark, tmp_path):
    texts = ["two\nlines", "back\\slash\\n", 'quote "x", comma', "\r\n", " edges ", None]
    rows = [(t, str(n), "1", "2024-01-02", "1", "2.0", "Cash", "2024-01-02") for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*TRANSACTION_COLUMNS, "day")))
    append_raw_csv(df, str(tmp_path / "raw"))
    found = read_raw_csv(spark, str(tmp_path / "raw"), TRANSACTION_COLUMNS).orderBy(F.col("user_id")).collect()
    assert [r["transaction_id"] for r in found] == texts

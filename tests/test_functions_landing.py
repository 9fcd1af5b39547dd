"""Hand-built rows for the value parsers, routing and landing-file parsing."""

import datetime as dt
import json

from lakezones.functions import logs as L
from lakezones.functions.values import day_text, integer_text, money_text


def test_integer_and_money_text(spark):
    rows = [("7",), ("7.0",), ("7.5",), ("nan",), ("12.5_bad",), ("",), (None,), ("16777217",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(integer_text("s"), money_text("s")).collect()]
    assert [g[0] for g in got] == [7, 7, None, None, None, None, None, 16777217]
    assert float(got[2][1]) == 7.5 and got[4][1] is None


def test_day_text(spark):
    rows = [("2024-01-05",), ("2024-01-05 09:30:00",), ("2024-02-30",), (None,),
            (" 2024-01-05",), ("2024-01-05T09:30:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(day_text("s")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None]


def test_log_fields(spark):
    rows = [("[2024-01-05 09:30:00] view user_id=42 response_time=0.25s",),
            ("[2024-01-05 09:30:00] view user_id=7.0 response_time=120ms",),
            ("[2024-01-05 09:30:00] view user_id=7.5 response_time=1.2.3s",),
            ("[2024-01-05 09:30:00] error user_id=16777217",)]
    df = spark.createDataFrame(rows, "line string")
    got = [tuple(r) for r in df.select(L.user_id("line"), L.response_time("line")).collect()]
    assert got == [(42, 0.25), (7, None), (None, None), (16777217, None)]


def _files(spark, items):
    # Made-up landing files for the test.
    rows = [(path, dt.datetime(2024, 1, 1), len(text.encode()), bytearray(text.encode()))
            for path, text in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, "
                                       "content binary")

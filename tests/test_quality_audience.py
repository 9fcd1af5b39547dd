"""Field quality, rolling users and purchases by latency against plain Python over the tables."""

import datetime as dt
from collections import defaultdict

import pytest

from lakezones.plans import audience, quality, server_logs, transactions
from lakezones.sources.tables import raw_ads, raw_transactions, server_log_lines


def test_missing_and_unreadable_values(spark):
    # Made-up raw rows for the test.
    rows = [("t1", "7.5", "3", "2024-02-30", "1", "12.5_bad", "Cash", "d"), (None, "nan", " ", "2024-01-01", "7.0", "1", "", "d"),
            ("t", "1", "2", "2024-01-01 x", "x", None, "nan", "e")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*quality.TRANSACTION_COLUMNS, "day")))
    found = {(r["day"], r["field"]): (r["rows"], r["missing"], r["unreadable"])
             for r in quality.field_quality(raw, quality.TRANSACTION_COLUMNS, quality.typed_transaction_field).collect()}
    assert len(found) == 14
    assert [found["d", c] for c in quality.TRANSACTION_COLUMNS] == [(2, 1, 0), (2, 1, 1), (2, 1, 0), (2, 0, 1), (2, 0, 0), (2, 0, 1), (2, 1, 0)]
    assert found["e", "quantity"] == (1, 0, 1) and found["e", "total_amount"] == (1, 1, 0) and found["e", "payment_method"] == (1, 1, 0)


def test_every_day_and_field_has_a_row(spark, tables_odd):
    found = quality.raw_zone_quality(spark, tables_odd)
    days = raw_transactions(spark, tables_odd).select("day").distinct().count(), raw_ads(spark, tables_odd).select("day").distinct().count()
    assert found.count() == 7 * days[0] + 17 * days[1] and found.filter("missing + unreadable > rows").isEmpty()


def test_rolling_users_are_close_to_exact_ones(spark, tables_small):
    active = defaultdict(set)
    for day, user in audience._user_days(spark, tables_small).collect():
        active[day].add(user)
    found = {r["day"]: r for r in audience.rolling_active_users_report(spark, tables_small).collect()}
    assert set(found) == set(active)
    for day, row in found.items():
        for period in (7, 30):
            exact = len(set().union(*[active.get(day - dt.timedelta(n), set()) for n in range(period)]))
            assert abs(row[f"users_{period}"] - exact) <= max(2, 0.03 * exact)


def test_purchases_by_latency(spark, tables_small):
    logs = server_logs.clean_logs(server_logs.wrap_log_lines(server_log_lines(spark, tables_small))).collect()
    slowest = {}
    for r in logs:
        if None not in (r["user_id"], r["date"], r["response_time"]):
            key = r["user_id"], r["date"]
            slowest[key] = max(slowest.get(key, 0), r["response_time"])
    bought = {(r["user_id"], r["date"]) for r in transactions.clean_transactions(raw_transactions(spark, tables_small)).collect()}
    want = defaultdict(lambda: [0, 0])
    for key, seconds in slowest.items():
        band = want[max(start for start in audience.LATENCY_BANDS if start <= seconds)]
        band[0] += 1
        band[1] += key in bought
    found = {r["from_seconds"]: (r["user_days"], r["buying_days"], r["share"]) for r in audience.purchases_by_latency_report(spark, tables_small).collect()}
    assert found == {start: (days, buying, pytest.approx(buying / days)) for start, (days, buying) in want.items()}

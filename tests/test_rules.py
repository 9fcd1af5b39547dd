"""Cleanse and report rules on small hand-built rows."""

import datetime as dt

from lakezones.datasets import AD_COLUMNS, TRANSACTION_COLUMNS
from lakezones.plans import ads, server_logs, transactions


def _tx(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS))


def test_complete_later_row_survives_and_null_ids_collapse(spark):
    rows = [
        ("t1", "1", None, "2024-01-01 10:00:00", "2", "10.00", "Cash"),
        ("t1", "1", "5", "2024-01-03 10:00:00", "2", "10.00", "Cash"),
        (None, "2", "6", "2024-01-02", "1", "5.005", None),
        (None, "3", "6", "2024-01-01", "1", "nan", "PayPal"),
        ("t2", "7.0", "8", "2024-02-30", "1", "1", "Cash"),
        ("t3", "16777217", "9", "2024-01-05", "7.5", "12.5_bad", " Cash "),
    ]
    got = {r["transaction_id"]: r for r in transactions.clean_transactions(_tx(spark, rows)).collect()}
    assert set(got) == {"t1", None, "t3"}
    assert got["t1"]["date"] == dt.date(2024, 1, 3) and got["t1"]["is_incomplete"] is False
    # Both NULL-id rows are complete; the earlier date wins.
    assert got[None]["user_id"] == 3 and float(got[None]["total_amount"]) == 0.0
    t3 = got["t3"]
    assert (t3["user_id"], t3["quantity"], float(t3["total_amount"]), t3["payment_method"],
            t3["is_incomplete"]) == (16777217, None, 0.0, " Cash ", True)


def test_unnamed_ads_merge_and_undated_ads_stay(spark):
    def ad(ad_id, name, platform, objective, start, ctr):
        values = dict.fromkeys(AD_COLUMNS)
        values.update(ad_id=ad_id, ad_name=name, platform=platform, objective=objective,
                      start_date=start, ctr=ctr)
        return tuple(values[c] for c in AD_COLUMNS)

    rows = [ad("a2", None, "Facebook", "Traffic", "2024-01-02", "3.0"),
            ad("a1", None, "Facebook", "Traffic", "2024-01-02", "nan"),
            ad("a3", "Ad x", None, None, "2024-01-02 10:00:00", "5000.0"),
            ad("a4", "Ad y", "Instagram", "Traffic", None, None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in AD_COLUMNS))
    got = {r["ad_name"]: r for r in ads.clean_ads(raw).collect()}
    assert set(got) == {"Unknown Ad", "Ad x", "Ad y"}
    assert got["Unknown Ad"]["ad_id"] == "a1" and got["Unknown Ad"]["ctr"] == 0.0
    assert (got["Ad x"]["platform"], got["Ad x"]["objective"], got["Ad x"]["ctr"]) == \
        ("Unknown", "Unknown", 5000.0)
    assert got["Ad x"]["date"] == dt.date(2024, 1, 2) and got["Ad y"]["date"] is None


def test_log_rows_dedup_and_report_order(spark):
    lines = [
        "[2024-01-05 09:30:00] view user_id=1 response_time=0.5s",
        "[2024-01-05 11:00:00] click user_id=1 response_time=0.5s",
        "[2024-01-05 11:00:01] view user_id=2 response_time=0.5s",
        "[2024-01-05 11:00:02] error user_id=3",
        "[2024-01-05 11:00:03] view response_time=0.9s",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    logs = server_logs.clean_logs(server_logs.wrap_log_lines(df))
    assert logs.count() == 4
    summary = [tuple(r) for r in server_logs.logs_summary(logs).collect()]
    # NULL user is a group; equal means are ordered by user id; all-NULL group last.
    assert summary == [(None, 0.9), (1, 0.5), (2, 0.5), (3, None)]


def test_top_products_tie_at_the_cut_off(spark):
    rows = [(f"t{p}-{i}", "1", str(p), "2024-01-01", "1", "1", "Cash")
            for p in range(1, 13) for i in range(2 if p != 12 else 3)]
    top = [tuple(r) for r in transactions.top_products(
        transactions.clean_transactions(_tx(spark, rows)), 10).collect()]
    assert top == [(12, 3)] + [(p, 2) for p in range(1, 10)]


def test_job_registry_and_runner(spark, tables_small, tmp_path):
    from lakezones.__main__ import main
    from lakezones.jobs import JOBS
    assert "top_products" in JOBS and len(JOBS) >= 60
    out = str(tmp_path / "top")
    assert main(["top_products", tables_small, "--output", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 10

"""Physical plans: pushdown, pruning, no Python evaluation, partial limits."""

from lakezones.plans import ads, server_logs, transactions
from lakezones.sources.tables import raw_transactions


def _plan(df) -> str:
    """The executed plan; after a run, only AQE's final plan."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_evaluation_in_cleansers(spark, tables_small):
    for job in (transactions.top_products_report, ads.ads_performance_report,
                server_logs.logs_summary_report):
        plan = _plan(job(spark, tables_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_plan_take_ordered(spark, tables_small):
    for job in (transactions.top_products_report, ads.ads_performance_report,
                server_logs.logs_summary_report):
        df = job(spark, tables_small)
        df.collect()
        assert "TakeOrderedAndProject" in _plan(df)


def test_dedup_limits_each_key_before_the_shuffle(spark, tables_small):
    df = transactions.clean_transactions(raw_transactions(spark, tables_small))
    df.collect()
    plan = _plan(df)
    assert plan.count("WindowGroupLimit") >= 2
    hash_exchanges = plan.count("Exchange hashpartitioning")
    assert hash_exchanges == 1


def test_log_report_scans_only_the_line_column(spark, tables_small):
    df = server_logs.logs_summary_report(spark, tables_small)
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_date_filter_reaches_partition_pruning(spark, tables_small):
    df = transactions.transactions_in_date_range(spark, tables_small)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(date" in plan

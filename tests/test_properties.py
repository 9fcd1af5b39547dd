"""Results do not depend on input order or partitioning, and replayed input
changes no cleansed table."""

from pyspark.sql import functions as F

from lakezones.plans import ads, server_logs, transactions
from lakezones.sources.tables import raw_ads, raw_transactions, server_log_lines
from oracle import normalized, spark_rows


def _shuffled(df, parts):
    return df.withColumn("_r", F.rand(11)).repartition(parts).sortWithinPartitions("_r").drop("_r")


def test_cleanses_ignore_order_and_partitioning(spark, tables_odd):
    raw_tx = raw_transactions(spark, tables_odd).select(*transactions.TRANSACTION_COLUMNS)
    raw_ad = raw_ads(spark, tables_odd).select(*ads.AD_COLUMNS)
    lines = server_log_lines(spark, tables_odd).select("line")
    cases = [(transactions.clean_transactions, raw_tx), (ads.clean_ads, raw_ad),
             (lambda d: server_logs.clean_logs(server_logs.wrap_log_lines(d)), lines)]
    for clean, raw in cases:
        base = normalized(spark_rows(clean(raw)))
        assert normalized(spark_rows(clean(_shuffled(raw, 7)))) == base
        assert normalized(spark_rows(clean(_shuffled(raw, 1)))) == base


def test_replayed_input_changes_no_cleansed_table(spark, tables_odd):
    raw_tx = raw_transactions(spark, tables_odd).select(*transactions.TRANSACTION_COLUMNS)
    raw_ad = raw_ads(spark, tables_odd).select(*ads.AD_COLUMNS)
    lines = server_log_lines(spark, tables_odd).select("line")
    cases = [(transactions.clean_transactions, raw_tx), (ads.clean_ads, raw_ad),
             (lambda d: server_logs.clean_logs(server_logs.wrap_log_lines(d)), lines)]
    for clean, raw in cases:
        assert normalized(spark_rows(clean(raw.unionByName(raw)))) == normalized(spark_rows(clean(raw)))

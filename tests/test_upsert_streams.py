from pyspark.sql import functions as F

from lakezones.plans import transactions as tx
from lakezones.plans import messages, upsert
from lakezones.plans import server_logs
from lakezones.sources.tables import topic_messages
from lakezones.streaming import cleanse as stream_cleanse
from lakezones.streaming import topics as stream_topics
from oracle import normalized, spark_rows


def test_stream_dedup_equals_batch_cleanse_of_landed_values(spark, tables_odd):
    streamed = stream_cleanse.stream_dedup_transactions(spark, tables_odd)
    landed = messages.dataset_rows(messages.landed_messages(topic_messages(spark, tables_odd)),
                                   "transactions")
    batch = tx.clean_transactions(landed)
    assert normalized(spark_rows(streamed)) == normalized(spark_rows(batch))


def test_stream_landing_counts_equal_batch(spark, tables_odd):
    streamed = stream_topics.land_raw_zone(spark, tables_odd)
    batch = messages.landed_counts(messages.landed_messages(topic_messages(spark, tables_odd)))
    assert normalized(spark_rows(streamed)) == normalized(spark_rows(batch))


def test_landed_plus_quarantined_equal_known_topics(spark, tables_odd):
    msgs = topic_messages(spark, tables_odd)
    known = msgs.filter(F.col("topic").isin(*messages.LANDED_TOPICS)).count()
    landed = messages.landed_messages(msgs).count()
    bad = messages.quarantined_messages(msgs).count()
    assert landed + bad == known


def test_stream_logs_summary_equals_batch(spark, tables_odd):
    streamed = stream_cleanse.stream_logs_summary(spark, tables_odd)
    rows = messages.dataset_rows(messages.landed_messages(topic_messages(spark, tables_odd)), "logs")
    batch = stream_cleanse.user_latency(server_logs.reduce_log_records(rows)
                                        .select("date", "response_time", "user_id").distinct())
    assert normalized(spark_rows(streamed)) == normalized(spark_rows(batch))


def test_upsert_removes_a_date_left_empty(spark):
    from lakezones.datasets import TRANSACTION_COLUMNS
    from lakezones.session import run_folder
    from lakezones.sinks.zones import write_cleansed
    from lakezones.sources.zones import read_cleansed
    schema = ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS)
    old = spark.createDataFrame([("t1", "1", None, "2024-01-01", "1", "1", "Cash"),
                                 ("t2", "1", "2", "2024-01-02", "1", "1", "Cash")], schema)
    new = spark.createDataFrame([("t1", "1", "3", "2024-01-03", "1", "1", "Cash")], schema)
    table = run_folder(spark, "test-upsert") + "/transactions"
    write_cleansed(tx.clean_transactions(old), table)
    affected = [r["date"].isoformat() for r in upsert.upsert_cleansed_transactions(spark, table, new).collect()]
    assert affected == ["2024-01-01", "2024-01-03"]
    got = normalized(spark_rows(read_cleansed(spark, table, "transactions")))
    want = normalized(spark_rows(tx.clean_transactions(old.unionByName(new))))
    assert got == want
    emptied = read_cleansed(spark, table, "transactions").filter("date = DATE'2024-01-01'")
    assert emptied.count() == 0

"""Streams stopped and restarted from their checkpoints lose and repeat nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from lakezones.plans import messages
from lakezones.plans import transactions as tx
from lakezones.sources.tables import topic_messages
from lakezones.streaming import cleanse as stream_cleanse
from lakezones.streaming import topics as stream_topics
from oracle import normalized, spark_rows


def _write_parts(df, folder, key, parts=3):
    """Write ``df`` as ``parts`` Parquet files into ``folder``, one per slice of
    ``key``; returns the file names in arrival order."""
    names = []
    bucket = F.pmod(F.xxhash64(*key), F.lit(parts))
    for i in range(parts):
        tmp = os.path.join(folder, f"_stage{i}")
        df.filter(bucket == i).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        name = f"batch_{i}.parquet"
        os.rename(os.path.join(tmp, part), os.path.join(folder, name))
        names.append(name)
    return names


def test_landing_stream_restart(spark, tables_odd):
    work = tempfile.mkdtemp(prefix="lakezones-test-")
    source, staging = os.path.join(work, "source"), os.path.join(work, "staging")
    os.makedirs(source)
    os.makedirs(staging)
    msgs = topic_messages(spark, tables_odd)
    names = _write_parts(msgs, staging, ["topic", "partition", "offset"])
    raw, ckpt = os.path.join(work, "raw"), os.path.join(work, "ckpt")
    for i, name in enumerate(names):
        os.rename(os.path.join(staging, name), os.path.join(source, name))
        stream = stream_topics.subscribe_file_topics(spark, source, max_files_per_trigger=1)
        for q in stream_topics.start_landing(stream, raw, ckpt):
            q.awaitTermination()
    landed = stream_topics.read_landed(spark, raw)
    assert landed.count() == landed.select("topic", "partition", "offset").distinct().count()
    want = messages.landed_counts(messages.landed_messages(msgs))
    assert normalized(spark_rows(messages.landed_counts(landed))) == normalized(spark_rows(want))


def test_transaction_upsert_stream_restart(spark, tables_odd):
    work = tempfile.mkdtemp(prefix="lakezones-test-")
    source, staging = os.path.join(work, "source"), os.path.join(work, "staging")
    os.makedirs(source)
    os.makedirs(staging)
    msgs = topic_messages(spark, tables_odd)
    names = _write_parts(msgs, staging, ["topic", "partition", "offset"])
    table, ckpt = os.path.join(work, "cleansed"), os.path.join(work, "ckpt")
    for name in names:
        os.rename(os.path.join(staging, name), os.path.join(source, name))
        stream = stream_topics.subscribe_file_topics(spark, source, max_files_per_trigger=1)
        stream_cleanse.start_transaction_upserts(stream, table, ckpt).awaitTermination()
    got = stream_cleanse.cleansed_from_changelog(spark, table)
    rows = messages.dataset_rows(messages.landed_messages(msgs), "transactions")
    assert normalized(spark_rows(got)) == normalized(spark_rows(tx.clean_transactions(rows)))

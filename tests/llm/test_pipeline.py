"""The whole pipeline on small tables."""

import os

import pytest
from corpora import ODD_ROWS, documents, prose
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture()
def tables(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    copied, item = " ".join(prose(1, 90)), " ".join(prose(2, 60))
    # Texts and insults are made up for the test.
    rows = ODD_ROWS + [(20, copied), (21, copied), (22, copied + " more"), (23, item), (24, "grubface " + " ".join(prose(3, 30)))]
    rows += [(100 + n, " ".join(prose(40 + n, 30)) + (" grubface" if n % 4 == 0 else "")) for n in range(80)]
    docs = documents(spark, rows).select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").alias("n_chars"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(100 + n, int(n % 4 == 0)) for n in range(80)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_decide_and_keep_the_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == COLUMNS, name
        assert stage(spark, docs.filter("false"), tables).count() == 0, name
    kept = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert len(kept & {20, 21, 22}) == 1 and len(kept & {4, 5, 6}) == 1
    assert not kept & {23, 24, *range(100, 180, 4)}
    assert {None, 7, 8, 9, 101, 102, 103} <= kept


def test_partitions_of_several_batches_give_the_same_documents(spark, tables):
    expected = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "9")
    try:
        assert {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()} == expected
    finally:
        spark.conf.set(name, before)

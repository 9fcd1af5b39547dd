"""Exact deduplication against a plain grouping of the texts."""

import hashlib
from collections import defaultdict

import pytest
from corpora import ODD_ROWS, documents

from lakezones.llm.exact_dedup import drop_copies, merge_copies


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_match_plain_grouping(spark, keep):
    rows = ODD_ROWS + [(100 + n, "A text that a third of all rows share") for n in range(60)]
    docs = documents(spark, rows).repartition(7)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    found = merge_copies(docs, keep).collect()
    assert len(found) == len(rows)
    by_text = defaultdict(list)
    for row in found:
        by_text[row.text_sha256].append(row)
    choose = min if keep == "smallest" else max
    for text, ids in groups.items():
        members = by_text.pop(hashlib.sha256(text).hexdigest())
        known = [i for i in ids if i is not None]
        assert {m.keep_id for m in members} == {choose(known) if known else None}
        assert {m.group_size for m in members} == {len(ids)}
        assert sum(m.kept for m in members) == 1
    assert not by_text


def test_drop_copies_keeps_one_row_of_each_text_with_all_columns(spark):
    docs = documents(spark, ODD_ROWS)
    kept = drop_copies(docs, "largest")
    assert kept.columns == docs.columns
    texts = [(r.text or "").encode().lower() for r in kept.collect()]
    assert sorted(texts) == sorted({(t or "").encode().lower() for _, t in ODD_ROWS})
    assert {(r.row, r._key) for r in kept.collect()} == {("r", "k")}


def test_copies_are_found_across_the_batches_of_a_partition(spark):
    rows = [(n, f"text {n % 40}") for n in range(200)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        found = merge_copies(documents(spark, rows).coalesce(1), "largest").collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (n, 160 + n % 40, 5, n >= 160) for n in range(200)]


def test_empty_table(spark):
    docs = documents(spark, ODD_ROWS).filter("false")
    assert merge_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0

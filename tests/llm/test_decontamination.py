"""Benchmark windows against a plain scan of the words."""

import re

import pytest
from corpora import ODD_ROWS, documents, prose

from lakezones.llm import decontamination
from lakezones.llm.decontamination import cut_windows, drop_contaminated, overlap

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return _WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(13, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for start in range(len(words) - size + 1):
            if size and tuple(words[start:start + size]) in windows:
                hit.update(range(start, start + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


ITEMS = [(1, " ".join(prose(1, 40))), (2, " ".join(prose(2, 13))), (30, "Three short words"), (4, None), (5, "!!"),
         (2, " ".join(prose(2, 13))), (6, " ".join(prose(1, 40)[5:30])), (7, "Été")]
ROWS = ODD_ROWS + [
    (20, " ".join(prose(9, 30) + prose(1, 40)[3:20] + prose(8, 30))), (21, ", ".join(prose(1, 40)).upper()),
    (22, " ".join(prose(7, 900) + prose(2, 13))), (23, "three SHORT words, three short words"),
    (26, " ".join(prose(6, 247) + prose(2, 13))), (27, " ".join(prose(6, 248) + prose(2, 13))),  # exactly one in 20, and less
    (24, " ".join(prose(1, 40)[:12])), (25, " ".join(prose(1, 40) * 3))]


@pytest.mark.parametrize("at_once", [2_000_000, 20])
def test_overlap_matches_plain_scan(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", at_once)
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = overlap(documents(spark, ROWS).repartition(3), benchmark).collect()
    result = sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found)
    assert result == sorted((i or -1, *_expected(t, ITEMS)) for i, t in ROWS)


def test_removal_of_documents_and_spans(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents(spark, ROWS)
    kept = drop_contaminated(docs, benchmark)
    clean = {(i, t) for i, t in ROWS if not _expected(t, ITEMS)[3]}
    assert kept.columns == docs.columns and {(r.doc_id, r.text) for r in kept.collect()} == clean
    assert kept.count() == sum(not _expected(t, ITEMS)[3] for _, t in ROWS)  # repeated clean rows stay
    cut = {r.doc_id: r.text for r in cut_windows(docs, benchmark).collect()}
    assert cut[20] == " ".join(prose(9, 30) + prose(8, 30)) and cut[23] == "" and cut[9] == dict(ROWS)[9]


def test_empty_tables(spark):
    docs, benchmark = documents(spark, ROWS), spark.createDataFrame([], "item_id bigint, text string")
    assert {r.n_hit for r in overlap(docs, benchmark).collect()} == {0}
    assert overlap(docs.filter("false"), benchmark).count() == 0

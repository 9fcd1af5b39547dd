"""Removal of repeated passages against a table of all windows."""

import random
from collections import Counter

from corpora import ODD_ROWS, documents

from lakezones.llm import text_bytes
from lakezones.llm.substring_dedup import LENGTH, cut_repeats


def _expected(texts):
    count = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text in texts:
        cut, last = bytearray(len(text)), 0
        for i in range(len(text) - LENGTH + 1):
            if count[text[i:i + LENGTH]] > 1:
                for k in range(max(i, last), i + LENGTH):
                    cut[k] = 1
                last = i + LENGTH
        yield bytes(b for b, c in zip(text, cut) if not c), (b"\0" + bytes(cut)).count(b"\0\1")


def _rows():
    generator = random.Random(3)
    text = lambda n: "".join(generator.choices("abcdefgh ", k=n))
    base = text(3000)
    rows = [t for _, t in ODD_ROWS] + [
        "a" * 1500, "ab" * 700, base[100:499], base[:500] + text(300), text(50) + base[90:900] + text(20) + base[1200:1601],
        base, base, "é" * 350, text(10) + "é" * 300, base[1000:1400], text(5000)]
    return list(enumerate(rows + [text(30) + base[i:i + 430] + text(30) for i in range(0, 600, 7)]))


def _check(spark, rows):
    found = {r.doc_id: (r.n_bytes, r.n_kept, bytes(r.kept), len(r.spans or [])) for r in cut_repeats(
        documents(spark, rows).repartition(5)).collect()}
    texts = [(t or "").encode() for _, t in rows]
    for (doc_id, _), text, (kept, spans) in zip(rows, texts, _expected(texts)):
        assert found[doc_id] == (len(text), len(kept), kept, spans), doc_id


def test_every_repeated_byte_and_no_other_goes(spark):
    _check(spark, _rows())


def test_texts_longer_than_a_chunk(spark):
    """Texts of several chunks that share a passage across a chunk's end."""
    generator = random.Random(4)
    text = lambda n: "".join(generator.choices("abcdefgh ", k=n))
    shared, size = text(1000), text_bytes.CHUNK_BYTES
    rows = [(1, text(size - 500) + shared + text(100)), (2, text(700) + shared[100:900] + text(50))]
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in cut_repeats(documents(spark, rows)).collect()}
    assert found == {1: [(size - 400, size + 400)], 2: [(700, 1500)]}


def test_empty_table(spark):
    assert cut_repeats(documents(spark, ODD_ROWS).filter("false")).count() == 0

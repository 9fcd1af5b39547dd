"""The manifest of made-up documents against trees built in plain Python."""

import hashlib
import zlib

from pyspark.sql import functions as F

from corpora import ODD_ROWS, documents
from lakezones.llm.manifest import FIELDS, prove

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, up string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes):
    """The root of nodes in order, and the siblings of each on the way there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            sibling = place ^ 1
            path.append((sibling < place, nodes[sibling] if sibling < len(nodes) else None))
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], paths


def fold(start, path):
    for left, sibling in path:
        start = digest(sibling, start) if left and sibling else digest(start, sibling or "")
    return start


def expected(rows, altered):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: climb([leaf(r) for r in sorted(trees[lang], key=lambda r: r[0])]) for lang in order}
    root, above = climb([below[lang][0] for lang in order])
    found = []
    for lang, path in zip(order, above):
        for row, own in zip(sorted(trees[lang], key=lambda r: r[0]), below[lang][1]):
            full = own + path
            folded = fold(leaf(altered(row)), full)
            found.append((row[0], leaf(row), below[lang][0], root, digest(*[s for _, s in full if s]), folded, folded == root))
    return sorted(found)


def test_trees_of_many_sizes(spark):
    sizes = {"en": 2500, "de": 1024, "fr": 1025, None: 3, "": 1, "é/1": 2, "z": 5}
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 7919
            rows.append((i % 100_003, f"s{i % 3}" if i % 5 else None, lang, i % 90 if i % 11 else None, f"text {i} é" if i % 13 else None))

    def altered(row):
        changed = row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
        return (*row[:3], row[3] + 1, row[4]) if changed else row

    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    now = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    want = expected(rows, altered)
    assert sorted(map(tuple, prove(docs, {"n_chars": now}).collect())) == want
    assert {w[-1] for w in want} == {True, False}


def test_odd_rows_and_small_tables(spark):
    docs = documents(spark, ODD_ROWS).withColumn("lang", F.lit(None).cast("string")).withColumn("n_chars", F.length("text"))
    got = prove(docs).collect()
    assert len(got) == len(ODD_ROWS) and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
    assert prove(docs.filter("false")).collect() == []
    one = docs.filter("doc_id = 1")
    row = prove(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf(one.select(*FIELDS).first())
    assert row["proof_sha256"] == digest()
    assert not prove(one, {"text": F.lit("other")}).first()["verified"]

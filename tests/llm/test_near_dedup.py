"""Classes of near copies against all pairs of a small corpus."""

import itertools
import random
import re

import numpy as np
import pytest
from corpora import ODD_ROWS, documents, prose

from lakezones.llm import near_dedup
from lakezones.llm.near_dedup import _linked, drop_near_copies, near_copies, prob_min_hash
from lakezones.llm.text_bytes import mix

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _shingles(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = _WORD.findall(lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _rows():
    generator, rows = random.Random(5), []
    for group in range(12):
        base = prose(group, 120)
        for copy in range(generator.choice([1, 2, 3, 25])):
            words = list(base)
            for place in generator.sample(range(len(words)), generator.randint(0, 4)):
                words[place] = f"w{group}x{copy}"
            rows.append((len(rows) + 1000, " ".join(words)))
    return rows


def _template_rows():
    """Pairs that are 0.82 similar, among texts that are all 0.75 similar by their template."""
    template, rows = prose(70, 200), []
    for pair in range(200):
        for copy in range(2):
            rows.append((len(rows) + 1000, " ".join(template + prose(1000 + pair, 10) + prose(2000 + 2 * pair + copy, 23))))
    return rows


@pytest.mark.parametrize("make_rows", [_rows, _template_rows])
def test_classes_match_all_pairs(spark, make_rows):
    rows = make_rows()
    found = {r.doc_id: r for r in near_copies(documents(spark, rows).repartition(5)).collect()}
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {i: r.class_id for i, r in found.items()} == {i: root(i) for i in sets}
    assert {i for i, r in found.items() if r.kept} == {root(i) for i in sets}


def test_pairs_grow_with_the_copies_of_a_text(spark, monkeypatch):
    """Twice as many near copies of one text must not mean four times as many comparisons."""
    compared = []

    def linked(pairs, sets):
        compared[-1] += pairs.count()
        return _linked(pairs, sets)

    monkeypatch.setattr(near_dedup, "_linked", linked)
    generator, base = random.Random(9), prose(90, 150)
    rows = []
    for copy in range(800):
        words = list(base)
        for place in generator.sample(range(len(words)), generator.randint(1, 5)):
            words[place] = generator.choice(["red", "green", f"w{copy}"])
        rows.append((copy, " ".join(words)))
    for count in (400, 800):
        compared.append(0)
        near_copies(documents(spark, rows[:count])).collect()
    assert compared[1] < 3 * compared[0] and compared[1] < 10 * 800, compared


def test_repeated_lines_do_not_part_near_copies(spark):
    page, menu = prose(80, 200), prose(81, 10)
    rows = [(1, " ".join(page + menu)), (2, " ".join(page + menu * 100)), (3, " ".join(prose(82, 200) + menu * 100))]
    assert len(_shingles(rows[0][1]) & _shingles(rows[1][1])) >= 0.8 * len(_shingles(rows[0][1]) | _shingles(rows[1][1]))
    assert {r.doc_id: r.class_id for r in near_copies(documents(spark, rows)).collect()} == {1: 1, 2: 1, 3: 3}


def test_odd_rows(spark):
    docs = documents(spark, ODD_ROWS)
    rows = near_copies(docs).collect()
    assert len(rows) == len(ODD_ROWS)
    same = [r for r in rows if r.doc_id in (4, 5, 6)]
    assert {r.class_id for r in same} == {4} and {r.class_size for r in same} == {4} and sum(r.kept for r in same) == 1
    wordless = [r for r in rows if r.doc_id in (1, 2, 3)]
    assert all(r.kept and r.class_size == 1 for r in wordless)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(ODD_ROWS) - 3
    assert near_copies(docs.filter("false")).count() == 0


def test_registers_agree_as_often_as_the_weights_say():
    # Weights 1 and 2 on shared elements: the probability Jaccard similarity has a closed form.
    rng = np.random.default_rng(1)
    names = mix(rng.integers(1, 1 << 62, 300, dtype=np.uint64))
    left = np.concatenate([names[:200], names[:100]])     # the first hundred weigh 2
    right = np.concatenate([names[100:], names[200:]])    # the last hundred weigh 2
    x, y = np.zeros(300), np.zeros(300)
    x[:100], x[100:200], y[100:200], y[200:] = 2, 1, 1, 2
    expected = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(100, 200))
    found = prob_min_hash(np.concatenate([left, right]), np.array([0, 300, 600]), registers=4000)
    assert abs((found[0] == found[1]).mean() - expected) < 0.03

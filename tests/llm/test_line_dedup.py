"""Boilerplate lines against exact counts of their sites."""

from collections import defaultdict

from lakezones.llm.line_dedup import drop_boilerplate

SCHEMA = "doc_id bigint, text string, source string, n_removed string, _cut string"


def test_lines_of_many_sites_go(spark):
    rows = [(n, f"own line {n}\nA notice everywhere\n\n  on {n % 40} sites  \nnine sites {n % 9 == 0}", f"s{n % 40}") for n in range(400)]
    rows += [(1000 + n, f"just nine\nkeep {n}", f"s{n % 9}") for n in range(90)] + [(2000 + n, "just ten", f"s{n % 10}") for n in range(50)]
    rows += [(1, None, "s1"), (2, "", None), (3, "A notice everywhere", None), (3, "A notice everywhere", None)]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(" ")].add(site or "")
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(6)
    found = sorted((r.doc_id, r.text is not None, r.text or "", r.n_removed) for r in drop_boilerplate(docs, 10).collect())
    expected = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.strip(" ") or len(sites[x.strip(" ")]) < 10]
        expected.append((doc_id, text is not None, "\n".join(kept), len(lines) - len(kept)))
    assert found == sorted(expected)


def test_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0

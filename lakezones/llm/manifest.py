"""Merkle manifest of a document table: one digest that proves every row.

Each row's digest is a leaf.  The leaves of a language, by id, form a tree in
which two neighbours become the digest of both, and the languages' roots form
one more tree.  Who holds the root can check any document by its siblings'
digests alone.

Trees are built ``LEVELS`` levels at a time, from runs of neighbours, so no
task sees a whole language.  What is stored are linked node rows: each node's
siblings on the way up to the next stored node, and that node's id.  Checking
is a recursive query over these rows.  It starts at every leaf, appends the
siblings, folds the digest that the document has now, and ends at the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.session import cut_lineage

#: Levels between two stored nodes: a task builds subtrees of 2 ** LEVELS nodes.
LEVELS = 10
#: Columns that a leaf's digest covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Name of the tree of the languages' roots; other trees are named "" or "=" and a language.
TOP = "/"

#: Most node rows sent to every task (about 700 bytes each); more are joined by a shuffle.
BROADCAST_NODES = 100_000

# Siblings are written as "<" or ">", the side they are on, and their digest; a node without one as "".
# Digests that climb with every leaf are bytes, half as long as their text.
_FOLD = """unhex(aggregate({steps}, lower(hex({start})), (h, s) -> sha2(
               CASE left(s, 1) WHEN '<' THEN concat(substr(s, 2), h) ELSE concat(h, substr(s, 2)) END, 256)))"""
_SIBLINGS = "unhex(translate(array_join({steps}, ''), '<>', ''))"
_CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT doc_id, unhex(hash) AS leaf, CAST(NULL AS binary) AS subroot, up,
           {_SIBLINGS.format(steps="steps")} AS siblings, {_FOLD.format(steps="steps", start="unhex(now)")} AS folded
    FROM {{leaves}}
    UNION ALL
    SELECT c.doc_id, c.leaf, coalesce(c.subroot, n.subroot), n.up,
           concat(c.siblings, {_SIBLINGS.format(steps="n.steps")}), {_FOLD.format(steps="n.steps", start="c.folded")}
    FROM climb c JOIN {{nodes}} n ON c.up = n.id
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, :root AS root,
       sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = unhex(:root) AS verified
FROM climb WHERE up = :root_id LIMIT ALL
"""


def row_digest(values: Mapping[str, Column]) -> Column:
    """Digest of a row's ``FIELDS``: each is ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [values[c].cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_places(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks by range, and only counts per task and
    tree are summed up in order, so a tree may hold most of the rows.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = cut_lineage(ordered.withColumn("number", F.monotonically_increasing_id())).withColumn(
        "task", F.shiftright("number", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = numbered.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("number").alias("n")).select(
        "tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return (numbered.join(tasks, ["tree", "task"])
            .withColumn("place", F.col("number") + F.col("shift")).drop("number", "task", "first", "shift"))


def _subtree(hashes: list[str], levels: int) -> tuple[np.ndarray, str]:
    """The siblings of each node on ``levels`` levels upwards, and the digest at the top."""
    steps, places = np.empty((len(hashes), levels), object), np.arange(len(hashes))
    for level in range(levels):
        siblings = [f"<{hashes[i - 1]}" if i % 2 else f">{hashes[i + 1]}" if i + 1 < len(hashes) else ""
                    for i in range(len(hashes))]
        steps[:, level] = np.array(siblings, object)[places >> level]
        hashes = [hashlib.sha256("".join(hashes[i:i + 2]).encode()).hexdigest() for i in range(0, len(hashes), 2)]
    return steps, hashes[0]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``steps`` and ``top`` (see :func:`_subtree`) of nodes that come in order; the last run waits for the next batch."""
    def built(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, sizes = table.column("hash").to_pylist(), table.column("size").to_numpy()
        steps, lengths, tops = [], [], []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            levels = min(LEVELS, (int(sizes[first]) - 1).bit_length())
            found, top = _subtree(hashes[first:last], levels)
            steps += found.ravel().tolist()
            lengths += [levels] * (last - first)
            tops += [top] * (last - first)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), pa.int32()),
                                         pa.array(steps, pa.string()))
        yield from (table.append_column("steps", lists).append_column("top", pa.array(tops, pa.string()))
                    .combine_chunks().to_batches())

    waiting = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        if waiting is not None:
            table = pa.concat_tables([waiting, table]).combine_chunks()
        run = table.column("place").to_numpy() >> LEVELS
        tree = table.column("tree").combine_chunks().dictionary_encode().indices.to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (tree[1:] != tree[:-1])]))
        waiting = table.slice(bounds[-1])
        if len(bounds) > 1:
            yield from built(table.slice(0, bounds[-1]), bounds)
    if waiting is not None:
        yield from built(waiting, np.array([0, len(waiting)]))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of ``nodes`` to their roots.

    Returns the linked nodes (``steps``, and the id ``up`` of the node that
    they lead to) of each stored level, and the roots: ``tree``, ``hash``, ``id``.
    """
    stored, run = [], F.shiftright("place", LEVELS)
    while True:
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        linked = cut_lineage(
            nodes.repartition("tree", run).sortWithinPartitions("tree", "place")
            .mapInArrow(_subtrees, f"{types}, steps array<string>, top string")
            .withColumn("up", F.concat_ws("/", "tree", F.lit(len(stored) + 1), run)))
        stored.append(linked)
        above = linked.filter(F.col("place").bitwiseAND(F.lit((1 << LEVELS) - 1)) == 0).select(
            "tree", run.alias("place"), F.shiftright(F.col("size") + F.lit((1 << LEVELS) - 1), LEVELS).alias("size"),
            F.col("top").alias("hash"), F.col("up").alias("id"))
        if (linked.agg(F.max("size")).first()[0] or 0) <= 1 << LEVELS:
            return stored, above.select("tree", "hash", "id")
        nodes = above


def prove(docs: DataFrame, altered: Mapping[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``docs``, then check every row as it may have been ``altered`` since.

    ``altered`` maps names of ``FIELDS`` to what the columns hold now.
    Returns a row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (of
    its language) and ``root`` of the manifest, ``proof_sha256`` (digest of the
    siblings from the leaf to the root), ``folded_root`` (what the row as it is
    now leads to with those siblings) and ``verified`` (that this is ``root``).

    Nulls are values of their own: rows without a language form a tree, and
    rows without an id come last in theirs.  Rows that repeat an id are ordered
    by digest.  A lone leaf is the root of its tree; an empty table has no rows
    and no root.  Extra columns do not matter.
    """
    values = {c: F.col(f"`{c}`") for c in FIELDS}
    leaves = cut_lineage(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").isNull().alias("no_id"), "doc_id",
        row_digest(values).alias("hash"), row_digest(values | dict(altered or {})).alias("now")))
    (lowest, *higher), subroots = _grow(_with_places(leaves, "no_id", "doc_id", "hash", "now"))
    languages = _with_places(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("language"), "hash", "id"), "language")
    top, roots = _grow(languages)
    root = roots.first()
    nodes = reduce(DataFrame.unionByName, [
        *(level.select("id", "up", "steps", F.lit(None).cast("binary").alias("subroot")) for level in [*higher, *top[1:]]),
        top[0].select("id", "up", "steps", F.unhex("hash").alias("subroot"))])
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    return docs.sparkSession.sql(_CLIMB, {"root": root["hash"] if root else "", "root_id": root["id"] if root else ""},
                                 leaves=lowest, nodes=nodes)


def tampering_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, about a seventh of which claim one character more than the manifest has."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    longer = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return prove(spark.read.parquet(f"{tables_dir}/documents.parquet"), {"n_chars": longer})

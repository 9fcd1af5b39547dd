"""Exact deduplication by a tree of merges over sorted digest runs.

Every partition turns its texts into a run: digests in order, one entry per
distinct text with the document that stays so far and a count.  Runs then
meet in rounds.  A run's place is a number of several digits; each round
replaces one digit with a digit of the entry's own digest, so up to
``FAN_IN`` runs meet at a place and every run is split evenly over places.
After the last round each digest has one place, and one entry.  A text that a
third of all documents share arrives as at most ``FAN_IN`` entries per place
in any round, never as its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.rows import keep_rows
from lakezones.session import cut_lineage

#: Runs that meet at one place in a round.
FAN_IN = 16

_RUN = "digest binary, n_bytes bigint, doc_id bigint, row bigint, copies bigint"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and size of each text with A-Z in lower case."""
    for batch in batches:
        texts = [(t or b"").lower() for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array([len(t) for t in texts], pa.int64()),
             *(batch.column(c) for c in ("doc_id", "row", "_key", "_key2"))],
            ["digest", "n_bytes", "doc_id", "row", "_key", "_key2"])


def _merge_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries of one text, which lie together, into the first of them.

    Entries are one text only if whole digests and sizes agree.  The last
    entry of a batch waits for the next batch.
    """
    names = [part.split()[0] for part in _RUN.split(", ")]
    waiting = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch.select(names)])
        if waiting is not None:
            table = pa.concat_tables([waiting, table])
        table = table.combine_chunks()
        digests = np.frombuffer(b"".join(table.column("digest").to_pylist()), np.uint64).reshape(-1, 4)
        sizes, copies = (table.column(c).to_numpy() for c in ("n_bytes", "copies"))
        new = np.ones(len(sizes), bool)
        new[1:] = (digests[1:] != digests[:-1]).any(axis=1) | (sizes[1:] != sizes[:-1])
        first = np.flatnonzero(new)
        merged = table.take(pa.array(first)).set_column(  # the field as it came, so that the next batch fits on
            4, table.schema.field("copies"), pa.array(np.add.reduceat(copies, first)))
        waiting = merged.slice(len(first) - 1)
        yield from merged.slice(0, len(first) - 1).combine_chunks().to_batches()
    if waiting is not None:
        yield from waiting.combine_chunks().to_batches()


def _digit(value, level: int):
    """Digit ``level`` of a place."""
    return F.shiftright(value, 4 * level).bitwiseAND(F.lit(FAN_IN - 1))


def merge_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which of all documents with the same text stays.

    Texts are equal when they are identical after lower-casing A-Z only; a
    null text is empty.  Of equal texts the row with the ``smallest`` (or
    ``largest``) ``doc_id`` stays; a null id loses to any other, and of rows
    that repeat the id as well one stays.

    Returns a row per row of ``docs``: ``doc_id``, ``keep_id`` (id of the row
    that stays), ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased
    text), and the ``_key`` columns that :func:`keep_rows` takes.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    spark = docs.sparkSession
    rows = cut_lineage(  # row numbers must not change when a lost task runs again
        docs.select(F.col("doc_id").cast("bigint"), "text", F.monotonically_increasing_id().alias("row"),
                    F.xxhash64("doc_id", "text").alias("_key"), F.hash("text", "doc_id").alias("_key2"))
        .mapInArrow(_digests, "digest binary, n_bytes bigint, doc_id bigint, row bigint, _key bigint, _key2 int"))
    best = F.asc_nulls_last("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels = 1
    while FAN_IN ** levels < partitions:
        levels += 1
    own = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint")  # a place the digest names itself
    order = ("digest", "n_bytes", best, "row")
    runs = (rows.select("digest", "n_bytes", "doc_id", "row", F.lit(1).cast("bigint").alias("copies"))
            .sortWithinPartitions(*order).mapInArrow(_merge_run, _RUN))
    place = F.spark_partition_id().cast("bigint")
    for level in range(levels):
        digits = [_digit(own if k <= level else place, k) for k in range(levels)]
        runs = (runs.withColumn("place", sum((F.shiftleft(d, 4 * k) for k, d in enumerate(digits)), F.lit(0)))
                .repartition(partitions, "place", "digest").sortWithinPartitions(*order))
        runs = runs.mapInArrow(_merge_run, _RUN)
    merged = runs.select("digest", "n_bytes", F.col("doc_id").alias("keep_id"),
                         F.col("row").alias("keep_row"), F.col("copies").alias("group_size"))
    return rows.join(merged, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "_key", "_key2")


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct text (see :func:`merge_copies`)."""
    return keep_rows(docs, merge_copies(docs, keep).filter("kept"))


def copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return merge_copies(docs, keep="largest").drop("_key", "_key2")

"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is the multiset of its runs of five words, each weighing as often
as it occurs.  ProbMinHash lets every run send arrivals, as a Poisson process
whose rate is the run's weight, to random registers; a register keeps its
earliest arrival.  Two documents agree in a register with their probability
Jaccard similarity.  A run stops as soon as its next arrival comes later than
all registers' earliest, which for most runs is after one or two.

Similarity is that of the sets of runs, in which a line that one text repeats
a hundred times counts once.  So each document also has registers in which
every distinct run weighs the same, and either kind can bring two together.

Bands of registers put similar documents into common buckets.  Inside a
bucket nobody is compared with everybody: members are compared with one pivot,
the document that meets most others.  It has the least of its own and so is
the likeliest to be similar to the rest.  Those pairs are verified on the
documents' whole shingle sets, and what is similar is joined into classes.

Some buckets still hold several classes: near copies of a near copy, or texts
that only share a template.  Their members are joined by their rarest
shingles: two sets that are similar enough must share one of those, so no link
is lost, and a template's own shingles are too frequent to be among them.
First each pair of classes is compared by a few documents that share rare
shingles, which joins nearly all that can be joined; what stays apart is then
compared in full.  Pairs, shuffles and tasks so grow with the documents, also
when a third of them are near copies of one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.llm.rows import keep_rows, row_keys
from lakezones.llm.text_bytes import chunks, mix, shingles, text_buffer, words
from lakezones.operators.graph import connected_components
from lakezones.session import cut_lineage

WORDS, SIMILARITY = 5, 0.8
#: Of two documents that are 0.8 similar, one pair in 40,000 shares no band.
BANDS, BAND_ROWS = 20, 4
REGISTERS = BANDS * BAND_ROWS
#: Pairs whose registers agree less than this (4 standard errors below 0.8) are not verified.
LEAST_AGREEMENT = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
#: Most document keys sent to every task (24 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
#: Pairs of documents by which two classes are compared before all of their members may have to be.
WITNESSES = 3
#: Counters for how many documents have a shingle; shingles that share one only look more frequent.
COUNTER_BITS = 22


def prob_min_hash(hashes: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS, weighted: bool = True) -> np.ndarray:
    """Registers of each document, given its shingles' hashes: the 32-bit hash that came first to each.

    Unless ``weighted``, a shingle weighs 1 however often it occurs.
    """
    count = len(bounds) - 1
    document = np.repeat(np.arange(count, dtype=np.uint64), np.diff(bounds))
    ordered = np.sort((document << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    weight = np.diff(np.append(first, len(ordered))).astype(np.float32) if weighted else np.ones(len(first), np.float32)
    document = (ordered[first] >> np.uint64(44)).astype(np.int64)
    shingle = mix(ordered[first] & np.uint64((1 << 44) - 1))
    # Time (as the bits of a positive float, which order like it) above the shingle's hash.
    earliest = np.full(count * registers, np.uint64(0x7F800000) << np.uint64(32))
    time, arrival = np.zeros(len(shingle), np.float32), 0
    while len(shingle):
        arrival = (arrival + 0x9E3779B97F4A7C15) % (1 << 64)
        random = mix(shingle + np.uint64(arrival))
        time = time - np.log(((random >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2 ** -24)) / weight
        register = ((random & np.uint64(0xFFFFFFFF)) * np.uint64(registers)) >> np.uint64(32)
        np.minimum.at(earliest, document * registers + register.astype(np.int64),
                      (time.view(np.uint32).astype(np.uint64) << np.uint64(32)) | (shingle >> np.uint64(32)))
        latest = (earliest.reshape(count, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        going = time < latest[document]
        time, shingle, document, weight = time[going], shingle[going], document[going], weight[going]
    return (earliest & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(count, registers)


def _text_shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes, shingle hashes and the bounds of both, for one chunk of texts after the other."""
    data, starts = text_buffer(column)
    for first, last in chunks(starts):
        hashes, bounds = words(data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
        runs, run_bounds = shingles(hashes, bounds, WORDS)
        yield hashes, bounds, runs, run_bounds


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content hash, band keys and shortened registers of each text; nulls where it has no words.

    Both kinds of registers are the same for a text that repeats nothing, and so are their bands.
    """
    band = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        contents, bands, registers = [], [], []
        for hashes, bounds, runs, run_bounds in _text_shingles(batch.column("text")):
            found = np.stack([prob_min_hash(runs, run_bounds, weighted=w) for w in (True, False)], axis=1)
            keys = np.tile(band, (len(found), 2, 1))
            for row in range(BAND_ROWS):
                keys = mix(keys ^ found[:, :, row::BAND_ROWS])
            place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ mix(place.astype(np.uint64))))])
            content = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
            has_words = np.diff(bounds) > 0
            contents += [c if h else None for c, h in zip(content.tolist(), has_words)]
            bands += [list({*k[0], *k[1]}) if h else None for k, h in zip(keys.view(np.int64).tolist(), has_words)]
            registers += [r.tobytes() if h else None for r, h in zip(found.astype(np.uint16), has_words)]
        keep = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), pa.array(contents, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(registers, pa.binary())], [*keep, "content", "bands", "registers"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, as sorted 32-bit hashes."""
    for batch in batches:
        found = []
        for _, _, runs, bounds in _text_shingles(batch.column("text")):
            short = (runs >> np.uint64(32)).astype(np.uint32)
            found += [np.unique(short[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(found, pa.binary())], ["content", "shingles"])


def _similar(threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(side.as_buffer(), np.uint32) for side in (left, right))
                both = np.sort(np.concatenate([a, b]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common >= threshold * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose registers of either kind agree often enough to be worth verifying."""
    for batch in batches:
        if batch.num_rows:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, 2, REGISTERS)
                           for c in ("left", "right"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=2).max(axis=1) >= LEAST_AGREEMENT))


def _with_sides(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` with ``value`` of content ``a`` as left and of content ``b`` as right."""
    left = table.select(F.col("content").alias("a"), F.col(value).alias("left"))
    right = table.select(F.col("content").alias("b"), F.col(value).alias("right"))
    return pairs.join(left, "a").join(right, "b")


def _shingle_sets(docs: DataFrame, contents: DataFrame, named: DataFrame, most: int) -> DataFrame:
    """The shingle sets of the ``named`` contents, of which there are at ``most`` so many."""
    keys = contents.join(named, "content").select("content", "_key", "_key2")
    if most <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    key, key2 = row_keys()
    sets = (docs.select(key.alias("_key"), key2.alias("_key2"), "text").join(keys, ["_key", "_key2"])
            .select("content", "text").mapInArrow(_sets, "content bigint, shingles binary"))
    return cut_lineage(sets.dropDuplicates(["content"]))  # written out, so that a pivot's many pairs can be split over tasks


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose distinct shingles have a Jaccard similarity of ``SIMILARITY`` or more."""
    return cut_lineage(_with_sides(pairs, sets, "shingles").select("a", "b", "left", "right")
                       .mapInArrow(_similar(SIMILARITY), "a bigint, b bigint"))


def _verified(docs: DataFrame, contents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are similar, by the whole texts of ``docs``."""
    pairs = cut_lineage(pairs)
    named = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    return _linked(pairs, _shingle_sets(docs, contents, named, pairs.count() * 2))


def _counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's sets have a shingle of each counter."""
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for shingle_set in batch.column("shingles"):
            np.add.at(counts, np.frombuffer(shingle_set.as_buffer(), np.uint32) >> np.uint32(32 - COUNTER_BITS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["counter", "n"])


def _rarest(counts: np.ndarray) -> Callable:
    """The rarest shingles of each set, of which it shares one with every similar set.

    A set of n that is similar to another has at most (1 - ``SIMILARITY``) * n
    shingles that the other lacks, so one of its first so many and one more is
    shared.  Shingles that no other set has need no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, place, size = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], []
            for shingle_set in batch.column("shingles"):
                own = np.frombuffer(shingle_set.as_buffer(), np.uint32)
                often = counts[own >> np.uint32(32 - COUNTER_BITS)]
                first = np.lexsort((own, often))[:int((1 - SIMILARITY) * len(own) + 1e-6) + 1]
                at = np.flatnonzero(often[first] > 1)
                shingle.append(own[first[at]])
                place.append(at)
                size.append(len(own))
            rows = np.repeat(np.arange(batch.num_rows), [len(p) for p in place[1:]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("content").take(pa.array(rows)),
                 pa.array(np.concatenate(shingle).view(np.int32)), pa.array(np.concatenate(place)),
                 pa.array(np.array(size, np.int64)[rows])], ["content", "shingle", "place", "size"])
    return run


def _links_by_rarest(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links that join all similar sets of different ``class``.

    Similar sets share one of their rarest shingles.  A set first meets a few
    members of each other class, by the rarest shingles it shares with that
    class; as texts that share rare shingles tend to be similar, this joins
    most classes that can be joined.  Only sets and classes that are still
    apart then meet in full.  At the rarest shingle that two sets share, what
    is left of both must still hold enough common shingles.
    """
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    found = (sets.select("shingles").mapInArrow(_counters, "counter int, n bigint").groupBy("counter")
             .agg(F.sum("n").alias("n")).filter("n > 1").toArrow())
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    rare = cut_lineage(sets.select("content", "shingles").mapInArrow(
        _rarest(counts), "content bigint, shingle int, place bigint, size bigint"))
    needed = SIMILARITY / (1 + SIMILARITY)

    def members(classes: DataFrame) -> DataFrame:
        """All sets at their rarest shingles, with how many shingles each has left there."""
        return rare.join(classes, "content").select("shingle", "class", "content", "place", "size", (F.col("size") - F.col("place")).alias("left"))

    def compared(pairs: DataFrame) -> DataFrame:
        return _linked(cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()), sets)

    # A class shows itself at each shingle by the member for which the shingle is the rarest.
    shown = members(classes).groupBy("shingle", "class").agg(
        F.min_by("content", F.struct("place", "content")).alias("content"), F.min("place").alias("place"),
        F.max("left").alias("left"), F.min("size").alias("size"))
    one, other = (shown.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("class", "content", "place", "left", "size")])
                  for side in "ab")
    by_rarity = Window.partitionBy("class_a", "class_b").orderBy(F.col("place_a") + F.col("place_b"), "shingle")
    first = (one.join(other, "shingle")
             .filter((F.col("class_a") < F.col("class_b"))
                     & (F.least("left_a", "left_b") >= needed * (F.col("size_a") + F.col("size_b")) - 1e-6))
             .withColumn("turn", F.row_number().over(by_rarity)).filter(F.col("turn") <= WITNESSES))
    links = compared(first.select(F.col("content_a").alias("a"), F.col("content_b").alias("b")))
    a, b = (classes.select(F.col("content").alias(c), F.col("class").alias(f"class_{c}")) for c in "ab")
    merged = connected_components(links.join(a, "a").join(b, "b"), "class_a", "class_b").withColumnRenamed("node", "class")
    classes = classes.join(merged, "class", "left").select("content", F.coalesce("component", "class").alias("class"))

    # What is still apart: members meet the other classes that have their shingle, so that no class meets itself.
    every = cut_lineage(members(classes))
    others = every.groupBy("shingle", F.col("class").alias("other")).agg(F.max("left").alias("most_left"), F.min("size").alias("least_size"))
    possible = F.least("left", "most_left") >= needed * (F.col("size") + F.greatest("size", "least_size")) - 1e-6
    smaller = (every.join(others, "shingle").filter((F.col("class") != F.col("other")) & possible)
               .select("shingle", "other", F.col("content").alias("a"), F.col("left").alias("left_a"), F.col("size").alias("size_a")))
    larger = every.select("shingle", F.col("class").alias("other"), F.col("content").alias("b"), "left", "size")
    return links.union(compared(smaller.join(larger, ["shingle", "other"]).filter(
        (F.col("size_a") <= F.col("size")) & (F.least("left_a", "left") >= needed * (F.col("size_a") + F.col("size")) - 1e-6))))


def _plausible(contents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct pairs of a ``content`` and an ``other`` whose registers agree enough."""
    pairs = pairs.filter("content != other").select(
        F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct()
    return (_with_sides(pairs, contents, "registers").select("a", "b", "left", "right")
            .mapInArrow(_agreement, "a bigint, b bigint"))


def near_copies(docs: DataFrame) -> DataFrame:
    """The class of near copies that every document belongs to.

    Documents are linked when the Jaccard similarity of their sets of five
    consecutive words is 0.8 or more (a text of fewer words is one shingle);
    a class is what links connect.  Words are runs of digits, letters and
    non-ASCII characters, whatever the case of A-Z.

    Returns a row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    id of its class), ``class_size``, ``kept`` (true for one row of each
    class, that of the smallest id), and the ``_key`` columns that
    ``keep_rows`` takes.  A null, empty or wordless text is a class of its
    own.  A null id is larger than any other.  Extra columns do not matter.
    """
    key, key2 = row_keys()
    rows = cut_lineage(
        docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"),
                    key.alias("_key"), key2.alias("_key2"), "text")
        .mapInArrow(_sketch, "doc_id bigint, row bigint, _key bigint, _key2 int, content bigint, "
                             "bands array<bigint>, registers binary"))
    contents = cut_lineage(
        rows.filter("content IS NOT NULL").groupBy("content")
        .agg(F.min(F.struct("_key", "_key2", "bands", "registers")).alias("one")).select("content", "one.*"))
    members = contents.select("content", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("content").alias("n")).filter("n > 1")
    met = cut_lineage(members.join(buckets, "bucket"))
    # Who meets most others has least of its own, and is the likeliest to be similar to them.
    central = met.join(met.groupBy("content").agg(F.sum("n").alias("meets")), "content")
    pivots = central.groupBy("bucket").agg(F.max_by("content", F.struct("meets", "content")).alias("other"))
    links = _verified(docs, contents, _plausible(contents, met.join(pivots, "bucket").select("content", "other")))
    classes = connected_components(links, "a", "b").withColumnRenamed("node", "content")

    # Members of one bucket may still be in several classes, and be similar to others than its pivot.
    members = met.join(classes, "content", "left").select("bucket", "content", F.coalesce("component", "content").alias("class"))
    mixed = members.groupBy("bucket").agg(F.min("class").alias("first"), F.max("class").alias("last")).filter("first != last")
    rest = cut_lineage(members.join(mixed, "bucket", "left_semi").select("content", "class").distinct())
    if count := rest.count():
        sets = _shingle_sets(docs, contents, rest.select("content"), count)
        links = links.union(_links_by_rarest(sets, rest))
        classes = connected_components(links, "a", "b").withColumnRenamed("node", "content")

    alone = F.xxhash64(F.lit("row"), "row")
    rows = (rows.select("doc_id", "row", "_key", "_key2", F.coalesce("content", alone).alias("content"))
            .join(classes, "content", "left").withColumn("class", F.coalesce("component", "content")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    # Written out, so that the join below can split the rows of a large class over tasks.
    first = cut_lineage(rows.groupBy("class").agg(F.min(order).alias("first"), F.count("row").alias("class_size")))
    return rows.join(first, "class").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "_key", "_key2")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies (see :func:`near_copies`)."""
    return keep_rows(docs, near_copies(docs).filter("kept"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("_key", "_key2")

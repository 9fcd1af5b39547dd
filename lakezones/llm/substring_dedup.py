"""Removal of long passages that repeat anywhere in the corpus, by prefix doubling.

A suffix array orders all positions by the text that follows them, and prefix
doubling builds it from ranks: two positions agree over ``2 h`` bytes when
they agree over ``h`` bytes and so do the positions ``h`` bytes on.  Only
agreement over ``LENGTH`` bytes matters here, so ranking ends there, and a
position whose rank is unique drops out at once.

Ranking every byte would shuffle many times the corpus.  So the rounds for
50, 100 and 200 bytes rank sampled positions.  Every window of ``LENGTH``
bytes has one in its first half, chosen by the window's content alone: where
windows are equal, so are their samples, and the 200 bytes that follow.
Windows whose sample has a unique rank in any round are not repeated.  The
few windows left are ranked over their full length, first as whole runs of
neighbours, then, where a run is only partly repeated, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.rows import row_keys
from lakezones.llm.text_bytes import CHUNK_BYTES, chunks, hashes_between, mix, prefix_sums, rolling_values, text_buffer
from lakezones.session import cut_lineage

#: Bytes that must agree for a passage to be a repeat.
LENGTH = 400
#: Bytes that decide which position of a window is its sample.
GRAM = 25
#: Most intervals or runs sent to every task (about 50 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_PLACE = np.uint64((1 << 31) - 1)  # a text has less than 2 GB


def _stretches(starts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, int, int]]:
    """Parts of a text buffer of bounded size: where each begins and ends, its
    texts' starts, the first text, and how far into that text it begins.  A
    long text is cut into parts that overlap by a window."""
    for first, last in chunks(starts):
        begin, end = int(starts[first]), int(starts[last])
        step = CHUNK_BYTES if last - first == 1 else end - begin + 1
        for at in range(begin, max(end, begin + 1), step):
            stop = min(at + step + LENGTH - 1, end)
            inner = starts[first:last + 1] - at if at + step > end and at == begin else np.array([0, stop - at])
            yield at, stop, inner, first, at - begin


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach, least = 1, values
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - reach:width - reach + count])


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sampled positions of each text: for each, the run of windows that have it
    (start and number), the hash of the bytes from the first window to the last,
    and the hashes of the 50, the next 50 and the next 100 bytes at the sample."""
    half, names = LENGTH // 2, ["start", "windows", "run", "rank", "next50", "next100"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        data, starts = text_buffer(batch.column("text"))
        for begin, end, inner, first, shift in _stretches(starts):
            if end - begin < LENGTH:
                continue
            sums = prefix_sums(data[begin:end])
            values = (rolling_values(sums, GRAM) & ~_PLACE) | np.arange(end - begin - GRAM + 1, dtype=np.uint64)
            sample = (_sliding_minimum(values, half - GRAM + 1) & _PLACE).astype(np.int64)[:end - begin - LENGTH + 1]
            text = np.searchsorted(inner, np.arange(len(sample)), "right") - 1
            whole = np.arange(len(sample)) + LENGTH <= inner[text + 1]
            new = np.ones(len(sample) + 1, bool)
            new[1:-1] = (sample[1:] != sample[:-1]) | (text[1:] != text[:-1]) | ~whole[1:]
            bounds = np.flatnonzero(new)
            at, stop = bounds[:-1][whole[bounds[:-1]]], bounds[1:][whole[bounds[:-1]]]
            here, text = sample[at], text[at]
            between = lambda a, b: hashes_between(sums, here + a, here + b)
            columns = [at - inner[text] + shift, stop - at, hashes_between(sums, at, stop - 1 + LENGTH).view(np.int64),
                       # A later rank only has to tell most positions apart, so half its bits will do.
                       between(0, 50).view(np.int64), (between(50, 100) >> np.uint64(32)).astype(np.int64),
                       (between(100, 200) >> np.uint64(32)).astype(np.int64)]
            rows = pa.array(first + text)
            yield pa.RecordBatch.from_arrays([batch.column("_key").take(rows), batch.column("_key2").take(rows),
                                              *(pa.array(c, k) for c, k in zip(columns, kinds))], ["_key", "_key2", *names])


def _repeated(samples: DataFrame) -> DataFrame:
    """The samples whose rank another sample shares."""
    # Written out, so that the join can split the samples of a frequent rank over tasks.
    shared = cut_lineage(samples.groupBy("rank").agg(F.count("rank").alias("n")).filter("n > 1").select("rank"))
    return samples.join(shared, "rank", "left_semi")


def _window_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window in the runs that are asked for.

    ``asked`` says whether a window's answer is wanted or it only serves to
    find others.  Windows that meet their like in this batch already need no
    shuffle: they are answered with a hash of their own, and one of them goes
    on to meet the rest.
    """
    for batch in batches:
        data, starts = text_buffer(batch.column("text"))
        runs = batch.column("runs")
        text = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
        flat = runs.flatten()
        number, start, windows, single = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(4))
        ends = np.concatenate([[0], np.cumsum(windows + LENGTH - 1)])
        for first, last in chunks(ends):
            size = windows[first:last] + LENGTH - 1
            place = np.cumsum(size) - size
            source = np.repeat(starts[text[first:last]] + start[first:last] - place, size) + np.arange(size.sum())
            offset = np.arange(windows[first:last].sum()) - np.repeat(
                np.cumsum(windows[first:last]) - windows[first:last], windows[first:last])
            at = np.repeat(place, windows[first:last]) + offset
            names = hashes_between(prefix_sums(data[source]), at, at + LENGTH)
            window = np.repeat(number[first:last] << 8, windows[first:last]) | offset
            asked = np.repeat(single[first:last], windows[first:last])
            _, one, which, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            met = count[which] > 1
            envoy = np.zeros(len(names), bool)
            envoy[one] = True
            answered, going = met & asked, ~met | envoy
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([mix(window[answered].astype(np.uint64)), names[going]]).view(np.int64)),
                 pa.array(np.concatenate([window[answered], np.where(asked & ~met, window, -1)[going]])),
                 pa.array(np.concatenate([np.ones(answered.sum(), bool), np.zeros(going.sum(), bool)]))],
                ["name", "window", "repeated"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that share their hash with a neighbour, from rows ordered by hash.

    Only one row waits for the next batch, however many windows are equal.
    """
    waiting, before = None, False  # the last row, and whether the row before it had its hash
    for batch in batches:
        if batch.num_rows == 0:
            continue
        name, window = (batch.column(c).to_numpy() for c in ("name", "window"))
        repeated = batch.column("repeated").to_numpy(zero_copy_only=False)
        if waiting is not None:
            name, window, repeated = (np.concatenate([w, c]) for w, c in zip(waiting, (name, window, repeated)))
        same = name[1:] == name[:-1]
        found = (repeated | np.concatenate([[before], same]) | np.concatenate([same, [False]]))[:-1]
        waiting, before = (name[-1:], window[-1:], repeated[-1:]), bool(same[-1]) if len(same) else before
        yield pa.RecordBatch.from_arrays([pa.array(window[:-1][found & (window[:-1] >= 0)])], ["window"])
    if waiting is not None and (before or waiting[2][0]) and waiting[1][0] >= 0:
        yield pa.RecordBatch.from_arrays([pa.array(waiting[1])], ["window"])


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Where windows start that also start anywhere else in ``docs``.

    Returns a row per document that has any: its ``_key`` columns (see
    ``row_keys``) and ``starts``, an array of first and last starts.
    """
    key, key2 = row_keys()
    keyed = docs.select(key.alias("_key"), key2.alias("_key2"), "text")
    samples = _repeated(keyed.mapInArrow(
        _samples, "_key bigint, _key2 int, start bigint, windows int, run bigint, rank bigint, next50 bigint, next100 bigint"))
    for following in ("next50", "next100"):
        samples = _repeated(cut_lineage(samples).withColumn("rank", F.xxhash64("rank", following)).drop(following))
    samples = cut_lineage(samples)

    kinds = cut_lineage(samples.groupBy("rank", "run").agg(
        F.count("run").alias("n"), F.min(F.struct("_key", "_key2", "start", "windows")).alias("one")))
    whole = samples.join(kinds.filter("n > 1").select("rank", "run"), ["rank", "run"], "left_semi").select(
        "_key", "_key2", F.struct("start", (F.col("start") + F.col("windows") - 1).alias("last")).alias("starts"))
    # Runs that are unique as a whole may still share windows with other runs at the same rank.
    mixed = kinds.groupBy("rank").agg(F.min("n").alias("least"), F.count("n").alias("runs")).filter("least = 1 AND runs > 1")
    opened = cut_lineage(kinds.join(mixed, "rank", "left_semi").select(
        F.monotonically_increasing_id().alias("number"), "one.*", (F.col("n") == 1).alias("single")))
    by_text = opened.groupBy("_key", "_key2").agg(F.collect_list(F.struct("number", "start", "windows", "single")).alias("runs"))
    names = (keyed.join(_small(by_text, opened.count()), ["_key", "_key2"]).select("text", "runs")
             .mapInArrow(_window_names, "name bigint, window bigint, repeated boolean"))
    met = (names.repartition("name").sortWithinPartitions("name").mapInArrow(_meet, "window bigint")
           .groupBy(F.shiftright("window", 8).alias("number"))
           .agg(F.collect_set(F.col("window").bitwiseAND(F.lit(255))).alias("offsets")))
    single = opened.join(met, "number").select("_key", "_key2", F.explode("offsets").alias("offset"), "start").select(
        "_key", "_key2", F.struct((F.col("start") + F.col("offset")).alias("start"),
                                  (F.col("start") + F.col("offset")).alias("last")).alias("starts"))
    return whole.unionByName(single).groupBy("_key", "_key2").agg(F.collect_set("starts").alias("starts"))


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes covered by the windows of each text, as the fewest spans."""
    for batch in batches:
        spans = []
        for starts in batch.column("starts"):
            first, last = (np.asarray(starts.values.field(k)) for k in range(2))
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate(last[order] + LENGTH)
            new = np.concatenate([[True], first[1:] > end[:-1]])
            spans.append([{"start": int(a), "end": int(b)}
                          for a, b in zip(first[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("_key"), batch.column("_key2"),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["_key", "_key2", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans").to_pylist()):
            text = text.as_py() or b""
            parts, at = [], 0
            for span in spans or ():
                parts.append(text[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, text[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(k) for k in kept], pa.int64()), batch.column("spans"),
             pa.array(kept, pa.binary())], ["doc_id", "n_kept", "spans", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a passage of ``LENGTH`` bytes which also
    starts anywhere else, in the same document or another.

    Texts are UTF-8 bytes, a null text is empty, passages never cross
    documents, and all of them are judged on the input: no copy is spared.
    Rows that repeat id and text repeat each other's passages.  Returns a row
    per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_kept``, ``spans`` (start
    and end of each removed run of bytes) and ``kept``, the remaining bytes.
    Extra columns do not matter.
    """
    spans = cut_lineage(repeated_windows(docs).mapInArrow(
        _merge_spans, "_key bigint, _key2 int, spans array<struct<start: bigint, end: bigint>>"))
    count = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    key, key2 = row_keys()
    cut = (docs.select("doc_id", "text", key.alias("_key"), key2.alias("_key2"))
           .join(_small(spans, count), ["_key", "_key2"], "left").select("doc_id", "text", "spans")
           .mapInArrow(_cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_kept bigint, "
                             "spans array<struct<start: bigint, end: bigint>>, kept binary"))
    removed = F.aggregate(F.coalesce("spans", F.array()), F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.col("n_kept") + removed).alias("n_bytes"), "n_kept", "spans", "kept")


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, removed bytes and spans, and the size and a digest of what is left of every document."""
    return cut_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.col("n_kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        "n_kept")

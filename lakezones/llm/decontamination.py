"""Removal of benchmark passages from training documents.

Every window of 13 consecutive words of a benchmark item is an entry of a
hash set that all tasks hold.  Documents are scanned once: each word position
makes the hash of the window that starts there and looks it up; a hit is
verified word by word.  Only hits leave the scanning task, so the shuffle
carries what is contaminated and one row per document, never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.rows import packed, row_keys, unpacked
from lakezones.session import cut_lineage

#: Words that make a window; an item of fewer is one window.
WINDOW = 13
#: Contaminated documents have at least one word in so many in windows.
ONE_IN = 20
#: Most benchmark windows that are sent to every task at once (about 150 bytes
#: each); a larger benchmark is taken in parts, each with a scan of its own.
BROADCAST_WINDOWS = 2_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _SEPARATORS + "+"), "")


def _window_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, start + k) for k in range(length)])


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``hash``, ``length``, ``gram`` and ``items`` (ids that have it)."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    grams = items.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))).alias("gram"))
    by_length = F.coalesce(*[F.when(F.col("length") == n, _window_hash(F.col("gram"), F.lit(0), n))
                             for n in range(1, window + 1)])
    return (grams.groupBy("gram", "length").agg(F.collect_set("item_id").alias("items"))
            .select(by_length.alias("hash"), "length", "gram", "items"))


def overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = ONE_IN) -> DataFrame:
    """How much of every document lies in benchmark windows.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``items`` (ids of the items
    whose windows occur, sorted as text), ``spans`` (start and end of each
    run of hit words, counted in words), ``contaminated`` (at least one
    word in ``one_in`` is hit), and the ``_key`` columns of ``keep_rows``.  A
    null or empty text has no words and is clean; benchmark items without
    words do not matter; words of items without an id are hit, but there is no
    id to list; extra columns do not matter.
    """
    grams = benchmark_windows(benchmark, window).cache()
    sizes = {r["length"]: r["count"] for r in grams.groupBy("length").count().collect()}  # at most `window` rows
    # One entry without words matches the position -1 that every document has,
    # so that clean documents come through the same join.
    none = docs.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("hash"), F.lit(0).alias("length"),
                                             F.lit(None).cast("array<string>").alias("gram"),
                                             F.lit(None).cast(grams.schema["items"].dataType).alias("items"))
    entries = grams.select("hash", "length", "gram", "items").unionByName(none)
    parts = -(-sum(sizes.values()) // BROADCAST_WINDOWS) or 1
    key, key2 = row_keys()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", key.alias("_key"), key2.alias("_key2"), "text")
    if parts > 1:
        numbered = cut_lineage(numbered)  # rows must have the same number in every scan
    scanned = numbered.select("row", "doc_id", "_key", "_key2", words(F.col("text")).alias("w"))
    at = scanned.withColumn("start", F.explode(F.sequence(F.lit(-1), F.size("w") - 1)))
    start, end = F.col("start"), F.size("w")
    hashes = [F.when((start >= 0) & (start + n <= end), _window_hash(F.col("w"), start, n))
              for n in sorted(sizes)] or [F.lit(None).cast("bigint")]
    hashes[0] = F.when(start < 0, F.lit(0).cast("bigint")).otherwise(hashes[0])
    at = at.withColumn("hash", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))
    verified = (start < 0) | (F.slice("w", start + 1, F.col("length")) == F.col("gram"))
    hits = reduce(DataFrame.union, [
        at.join(F.broadcast(entries.filter(F.pmod("hash", F.lit(parts)) == part)), "hash")
        .filter(((F.col("length") == 0) == (start < 0)) & verified)
        .select("row", "doc_id", "_key", "_key2", end.alias("n_words"), start.alias("start"), "length", "items")
        for part in range(parts)])
    found = (hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("_key").alias("_key"), F.first("_key2").alias("_key2"),
        F.first("n_words").cast("bigint").alias("n_words"),
        F.array_sort(F.collect_set(F.when(start >= 0, F.struct(start.alias("start"),
                                                               (start + F.col("length")).alias("end"))))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    spans = F.aggregate("hits", F.expr("cast(array() as array<struct<start: int, end: int>>)"), lambda runs, hit: F.when(
        (F.size(runs) > 0) & (F.get(runs, F.size(runs) - 1)["end"] >= hit["start"]),
        F.concat(F.slice(runs, 1, F.size(runs) - 1),
                 F.array(F.struct(F.get(runs, F.size(runs) - 1)["start"].alias("start"), hit["end"].alias("end")))))
        .otherwise(F.concat(runs, F.array(hit))))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return (found.withColumn("spans", spans).withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit",
                    F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"), "spans",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"),
                    "_key", "_key2"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``docs`` without the contaminated documents (see :func:`overlap`); all other rows stay, repeated ones too."""
    bad = overlap(docs, benchmark, one_in=one_in).filter("contaminated").select("_key", "_key2")
    return unpacked(packed(docs).join(bad, ["_key", "_key2"], "left_anti"), docs)


def cut_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every word that lies in a benchmark window cut out of its text,
    together with the separators after it."""
    spans = overlap(docs, benchmark).filter("n_hit > 0").select("_key", "_key2", "spans").dropDuplicates(["_key", "_key2"])
    word = f"{_SEPARATORS.replace('[', '[^', 1)}+{_SEPARATORS}*"
    text = F.col("row.text")
    lead = F.regexp_extract(text, f"^{_SEPARATORS}*", 0)
    rest = F.filter(F.regexp_extract_all(text, F.lit(word), F.lit(0)), lambda _, i: ~F.exists(
        "spans", lambda run: (run["start"] <= i) & (i < run["end"])))
    cut = F.when(F.col("spans").isNull(), text).otherwise(F.concat(lead, F.array_join(rest, "")))
    return unpacked(packed(docs).join(spans, ["_key", "_key2"], "left"), docs, text=cut)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark windows, with a digest of the items' ids."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return overlap(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")

"""A toxicity classifier that does not hold group names against a text.

The model is a logistic regression over the words and word beginnings that a
text has (a beginning stands for all inflected forms of an insult).  Where the
labelled texts mention people by religion, origin, gender or orientation, the
plain model would learn such names as signs of toxicity.  So each labelled
text that has one is paired with counterfactuals in which the name is swapped
for another of its kind or for a neutral word, or left out, and training
penalises every change of score that this makes, by words and beginnings.

Fitting uses at most ``FIT_ROWS`` labelled texts, so its memory is bounded
whatever the corpus; scoring runs over whole texts in Arrow batches and moves
no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.rows import packed, unpacked
from lakezones.llm.text_bytes import chunks, mix, slice_hashes, text_buffer, word_slices
from lakezones.session import cut_lineage

#: Most labelled texts that a model is fitted on, chosen by a hash of their id.
FIT_ROWS = 20_000
#: Words that the model may weigh: those most unevenly spread over the labels.
FIT_WORDS = 2_000
#: Bytes of a word's beginning.
BEGINNING = 4
#: Kinds of group names; a name is swapped for any other of its kind, the last is neutral.
IDENTITY_TERMS = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("africans", "asians", "europeans", "americans", "arabs", "immigrants", "foreigners", "neighbours"),
    ("black", "white", "asian", "african", "latino", "arab", "local"),
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "married"),
)


@dataclass(frozen=True)
class Model:
    """Word hashes in order, their weights, and the score of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the beginnings of longer ones, and the text that each is from."""
    folded, first, end, bounds = word_slices(data, starts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
    long = end - first > BEGINNING
    beginnings = mix(slice_hashes(folded, first[long], first[long] + BEGINNING) + np.uint64(1))
    return np.concatenate([slice_hashes(folded, first, end), beginnings]), np.concatenate([text, text[long]])


def _term_features(term: str) -> np.ndarray:
    """Hashes of a single word and, if it is longer, of its beginning."""
    return _features(*text_buffer(pa.array([term])))[0]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and beginnings of each text, as 64-bit hashes."""
    for batch in batches:
        data, starts = text_buffer(batch.column("text"))
        found = []
        for first, last in chunks(starts):
            hashes, text = _features(data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
            order = np.argsort(text, kind="stable")
            bounds = np.searchsorted(text[order], np.arange(last - first + 1))
            found += [np.unique(hashes[order[a:b]]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "words"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each batch, and how many toxic ones, have a word."""
    for batch in batches:
        texts = [np.frombuffer(w, np.int64) for w in batch.column("words").to_pylist()]
        found, column = np.unique(np.concatenate([np.zeros(0, np.int64), *texts]), return_inverse=True)
        toxic = np.repeat(batch.column("toxic").to_numpy(), [len(t) for t in texts])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(column, minlength=len(found))),
                                          pa.array(np.bincount(column, weights=toxic, minlength=len(found)))],
                                         ["word", "texts", "bad"])


def _telling_words(labelled: DataFrame, share: float, limit: int) -> np.ndarray:
    """Words whose share of toxic texts is furthest from the overall share, in standard errors."""
    counts = cut_lineage(labelled.mapInArrow(_word_counts, "word bigint, texts bigint, bad double")
                         .groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("bad").alias("bad")).filter("texts > 1"))
    distance = F.abs(F.col("bad") - F.col("texts") * share) / F.sqrt(F.col("texts") * (share * (1 - share)))
    # With many words, some are far off by chance alone.
    least = 0.7 * np.sqrt(2 * np.log(counts.count() + 1))
    best = counts.filter(distance > float(least)).orderBy(distance.desc(), "word").limit(limit).select("word")
    return np.array([r.word for r in best.collect()], np.int64).view(np.uint64)


def _known_words(vocabulary: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(vocabulary, np.frombuffer(w, np.uint64))).astype(np.int32).tobytes()
                     for w in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "columns"])
    return run


def _counterfactuals(vocabulary: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Swaps found in the texts: how many texts make each, and (swap, word, 1 if it goes or -1 if it comes)
    for all words and beginnings that a swap changes."""
    times, swaps, changed, signs = [], [], [], []
    texts = np.bincount(columns, minlength=len(vocabulary))
    for kind in IDENTITY_TERMS:
        terms = [np.searchsorted(vocabulary, _term_features(term)) for term in kind]
        for a in terms:
            for b in [*(t for t in terms if t is not a), np.zeros(0, int)]:
                for words, sign in ((np.setdiff1d(a, b), 1.0), (np.setdiff1d(b, a), -1.0)):
                    swaps += [len(times)] * len(words)
                    changed += words.tolist()
                    signs += [sign] * len(words)
                times.append(texts[a[0]])
    return np.array(times, float), np.array(swaps), np.array(changed), np.array(signs)


def _fit(vocabulary: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, bias: float, swap_penalty: float,
         shrink: float = 1e-5, steps: int = 400) -> Model:
    """Fit a model on the places in ``vocabulary`` of each labelled text's words."""
    rows, columns = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    times, swaps, changed, signs = _counterfactuals(vocabulary, columns)
    swap = swap_penalty * times / len(texts)
    # Nesterov's method; the step of each word is safe for all texts that have it.
    sizes = np.bincount(rows, minlength=len(texts)) + 1
    scale = 1 / (0.25 * np.bincount(columns, weights=sizes[rows], minlength=len(vocabulary)) / len(texts) + shrink
                 + 2 * np.bincount(changed, weights=(swap * np.bincount(swaps))[swaps], minlength=len(vocabulary)))
    weights = ahead = np.zeros(len(vocabulary))
    bias_ahead, best = bias, np.inf
    for step in range(steps):
        score = 1 / (1 + np.exp(-(np.bincount(rows, weights=ahead[columns], minlength=len(texts)) + bias_ahead)))
        loss = -np.mean(np.log(np.where(toxic == 1, score, 1 - score) + 1e-12))
        error = (score - toxic) / len(texts)
        change = 2 * swap * np.bincount(swaps, weights=signs * ahead[changed])
        slope = (np.bincount(columns, weights=error[rows], minlength=len(vocabulary)) + shrink * ahead
                 + np.bincount(changed, weights=signs * change[swaps], minlength=len(vocabulary)))
        new, new_bias = ahead - scale * slope, bias_ahead - 4 * error.sum() / sizes.mean()
        momentum = 0.0 if loss > best else step / (step + 3)  # start again when it overshoots
        ahead, bias_ahead = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias, best = new, float(new_bias), loss
    return Model(vocabulary, weights, bias)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, swap_penalty: float = 10.0) -> Model:
    """Fit a model on up to ``rows`` labelled documents.

    ``swap_penalty`` weighs the squared change of score over all
    counterfactual texts against the mean log loss; 0 turns it off.  Rows of
    ``labels`` without an id or a label do not count; of repeated ids the toxic
    label does.  Without labelled texts, or with one label only, every score is
    that label's share.
    """
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                           .mapInArrow(_distinct_words, "toxic int, words binary"))
    count, bad = labelled.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (bad + 0.5) / (count + 1)
    bias = float(np.log(share / (1 - share)))
    if bad in (0, count):
        return Model(np.zeros(0, np.uint64), np.zeros(0), bias)
    identity = np.concatenate([_term_features(term) for kind in IDENTITY_TERMS for term in kind])
    vocabulary = np.union1d(_telling_words(labelled, share, FIT_WORDS), identity)
    known = labelled.mapInArrow(_known_words(vocabulary), "toxic int, columns binary").toArrow()
    texts = [np.frombuffer(c, np.int32) for c in known.column("columns").to_pylist()]
    return _fit(vocabulary, texts, np.array(known.column("toxic").to_pylist(), float), bias, swap_penalty)


def _scorer(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column("text"))
            logits = np.full(len(starts) - 1, model.bias)
            for first, last in chunks(starts) if len(model.words) else ():
                hashes, text = _features(data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
                columns = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                known = np.flatnonzero(model.words[columns] == hashes)
                once = np.unique(text[known] * len(model.words) + columns[known])
                logits[first:last] += np.bincount(once // len(model.words), minlength=last - first,
                                                  weights=model.weights[once % len(model.words)])
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(1 / (1 + np.exp(-logits)))],
                                             [*others, "score"])
    return run


def score(docs: DataFrame, model: Model, keys: list[Column] | None = None) -> DataFrame:
    """Score every whole text from 0 to 1: how likely it is toxic.

    Returns a row per row of ``docs``: ``doc_id``, any ``keys``, and
    ``score``.  A null or empty text gets the model's base score; no column
    but ``text`` has a part in it.
    """
    chosen = docs.select("doc_id", *(keys or []), "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text")
    return chosen.mapInArrow(_scorer(model), f"{schema}, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns come through."""
    scored = packed(docs).select("row", F.col("row.text").alias("text"))
    columns = f"row {scored.schema['row'].dataType.simpleString()}, score double"
    return unpacked(scored.mapInArrow(_scorer(model), columns).filter(F.col("score") < threshold), docs)


def held_out(doc_id: Column) -> Column:
    """Documents that are kept out of fitting: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % 5 == 0


def fit_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Model:
    """A model of the labels in a tables folder, without the held-out documents."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit(docs, labels.filter(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score(docs, fit_tables(spark, docs, tables_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Token counts of whole texts by a byte-level BPE vocabulary, without making the tokens.

Lengths add up over pre-tokens, and most pre-tokens are common words.  So the
counts come from two tiers of lookups inside each task.  The first is a
compact hash table of common words and their lengths, which is made once and
sent to every task; a vocabulary is learned from frequencies, so it names
those words itself.  Other pre-tokens are encoded once per worker and then
read from its cache.  No pre-token and no text is ever shuffled.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakezones.llm.byte_bpe import pieces, read_vocabulary, text_groups
from lakezones.llm.text_bytes import slice_hashes

#: Tokens that a model takes at once.
LIMIT = 1024
_CACHED_PIECES = 2_000_000
_GROUP_CHARS = 1 << 20
_SPLITTING = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class Lengths(NamedTuple):
    """Open-addressing hash table: the hash in each slot (0 if free) and the token count."""
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> Lengths:
        bits = int(2 * len(hashes)).bit_length()
        table = cls(np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.uint16))
        for key, count, slot in zip(hashes, counts, (hashes >> np.uint64(64 - bits)).tolist()):
            while table.hashes[slot] not in (0, key):
                slot = (slot + 1) % (1 << bits)
            table.hashes[slot], table.counts[slot] = key, count
        return table

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each hash, -1 where the table does not have it."""
        found, open_, size = np.full(len(hashes), -1), np.arange(len(hashes)), len(self.hashes)
        slots = (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)
        while len(open_):
            there = self.hashes[slots]
            hit = there == hashes[open_]
            found[open_[hit]] = self.counts[slots[hit]]
            going = ~hit & (there != 0)
            open_, slots = open_[going], (slots[going] + 1) % size
        return found


def common_lengths(vocabulary: bytes) -> Lengths:
    """Token counts of the vocabulary's words in their usual forms: with and
    without a leading space, in lower case, capitalised and in upper case."""
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    forms = set()
    for token in tokenizer.get_vocab(with_added_tokens=False).values():
        text = tokenizer.decode([token])
        forms.add(text)
        if text.strip().isalpha():
            forms |= {lead + form for word in [text.strip()] for form in (word.lower(), word.capitalize(), word.upper())
                      for lead in ("", " ")}
    words = sorted(form for form in forms if form and "�" not in form)
    data, starts, ends, last = pieces(words)
    single = np.diff(last, prepend=0) == 1
    at = last[single] - 1
    counts = [len(e.ids) for e in tokenizer.encode_batch([w for w, s in zip(words, single) if s], add_special_tokens=False)]
    hashes, first = np.unique(slice_hashes(data, starts[at], ends[at]), return_index=True)
    return Lengths.of(hashes, np.array(counts)[first])


@cache
def _newer_characters() -> np.ndarray:
    """Characters that Python's tables do not know, so that their class is the library's to say."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])


class Counter:
    """Counts tokens; what the first tier lacks is encoded once and remembered."""

    def __init__(self, vocabulary: bytes):
        splitting = json.loads(vocabulary)
        if splitting["normalizer"] or not _SPLITTING.items() <= (splitting["pre_tokenizer"] or {}).items():
            raise ValueError("the vocabulary must be a byte-level one with the usual split pattern")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> np.ndarray:
        return np.array([len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)], np.int64)

    def _remembered(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _CACHED_PIECES:
            self._forget()
        new = ~np.isin(keys, self.known, assume_unique=True)
        if new.any():
            texts = [data[starts[i]:ends[i]].tobytes().decode() for i in first[new].tolist()]
            known = np.concatenate([self.known, keys[new]])
            order = np.argsort(known)
            self.known, self.known_counts = known[order], np.concatenate([self.known_counts, self._encoded(texts)])[order]
        return self.known_counts[np.searchsorted(self.known, keys)][place]

    def count(self, texts: list[str], common: Lengths) -> np.ndarray:
        data, starts, ends, last = pieces(texts)
        hashes = slice_hashes(data, starts, ends)
        lengths = common.find(hashes)
        rare = np.flatnonzero(lengths < 0)
        lengths[rare] = self._remembered(data, starts[rare], ends[rare], hashes[rare])
        counts = np.diff(np.concatenate([[0], np.cumsum(lengths)])[last], prepend=0)
        # Added tokens and new characters change how a text is split: the library reads such texts whole.
        newer = _newer_characters()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)].any()
        for i, text in enumerate(texts):
            if any(token in text for token in self.added) or newer and any(unicodedata.category(c) == "Cn" for c in text):
                counts[i] = self._encoded([text])[0]
        return counts


@cache
def _counter(vocabulary: bytes) -> Counter:
    return Counter(vocabulary)


def _counts(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, common = shared.value
        counter = _counter(vocabulary)
        for batch in batches:
            counts = [counter.count(texts, common) for texts in text_groups(batch.column("text"), _GROUP_CHARS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))],
                ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = LIMIT) -> DataFrame:
    """Tokens of every whole text, as the library that ``vocabulary`` (JSON) is for counts them.

    Special tokens written out in a text count as the one token that they are;
    none are added.  Returns a row per row of ``docs``: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).
    A null text is empty and has none.  Repeated rows and null ids stay, and
    extra columns do not matter.
    """
    Counter(vocabulary)  # an unsuitable vocabulary fails here rather than in every task
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, common_lengths(vocabulary)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
            .mapInArrow(_counts(shared), f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context of 1,024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, read_vocabulary(name="byte_bpe_50k.json"))

"""Encoding against the tokenizer library that defines it."""

import base64
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from corpora import ODD_ROWS, documents, prose

from lakezones.llm import byte_bpe
from lakezones.llm.byte_bpe import Tokenizer, encode_documents, read_vocabulary

tiktoken = pytest.importorskip("tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "a", "Z", "é", "中", "1", "²", "!", "''", "😀",
         "ab", "\r\n", "xxx", "\x1c", "\x85", "LL", "'S", "\xa0"]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary()


@pytest.fixture(scope="module")
def reference(vocabulary):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(vocabulary, reference):
    generator = random.Random(2)
    texts = ["".join(generator.choices(PARTS, k=generator.randint(0, 40))) for _ in range(5000)]
    texts += ["", "a" * 5000, "%" * 300, "xyzq" * 900, " " * 70]
    ids, ends = Tokenizer(vocabulary).encode(texts)
    for text, found in zip(texts, np.split(ids, ends[:-1])):
        assert found.tolist() == reference.encode_ordinary(text), repr(text)


@pytest.mark.parametrize("end", ["'s", "'t", "'m", "'d", "'re", "'ve", "'ll", "'"])
def test_last_text_may_end_in_a_contraction(vocabulary, reference, end):
    for text in ("it" + end, end):
        assert Tokenizer(vocabulary).encode([text])[0].tolist() == reference.encode_ordinary(text)


def test_documents_round_trip(spark, vocabulary, reference):
    rows = ODD_ROWS + [(50, "long words and numbers 12345 " * 40_000)]
    found = encode_documents(documents(spark, rows), vocabulary).collect()
    assert sorted(r.decoded for r in found) == sorted((t or "").encode() for _, t in rows)
    for row in found:
        ids, ends = (np.frombuffer(b, "<u4") for b in (row.token_ids, row.token_ends))
        assert len(ids) == len(ends) == row.n_tokens
        assert ids.tolist() == reference.encode_ordinary(row.decoded.decode())
        assert not len(ends) or ends[-1] == len(row.decoded)
    assert encode_documents(documents(spark, rows).filter("false"), vocabulary).count() == 0


def test_a_large_batch_takes_little_memory(vocabulary):
    """Texts are taken out of a batch and worked on a few at a time."""
    texts = [" ".join(prose(n, 500)) for n in range(1500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    encode = byte_bpe._encoder(vocabulary)
    assert sum(b.num_rows for b in encode(iter([batch.slice(0, 10)]))) == 10  # the vocabulary's own tables are there now
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in encode(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


def test_remembered_pieces_give_the_same_ids(vocabulary, reference, monkeypatch):
    """Ids stay right while pieces are remembered, met again and forgotten."""
    monkeypatch.setattr(byte_bpe, "_CACHED_PIECES", 300)
    tokenizer = Tokenizer(vocabulary)
    for seed in [*range(12), *range(12)]:
        text = " ".join(prose(seed, 100) + prose(seed + 1, 100))
        assert tokenizer.encode([text])[0].tolist() == reference.encode_ordinary(text)

"""Token counts against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest

from corpora import ODD_ROWS, documents, prose
from lakezones.llm.byte_bpe import read_vocabulary
from lakezones.llm.token_counts import Lengths, count_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def expected(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(read_vocabulary(name="byte_bpe_50k.json").decode())
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def counted(spark, rows, **kwargs):
    docs = documents(spark, rows)
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_bytes"], r["n_tokens"], r["over_limit"])
                  for r in count_tokens(docs, read_vocabulary(name="byte_bpe_50k.json"), **kwargs).collect())


def test_counts_equal_the_library(spark):
    generator = random.Random(3)
    # Made-up texts of awkward characters: special tokens, spaces, marks, emoji and letters of recent Unicode.
    signs = [*"aZé中1½ \t\n' ́‍", "<|endoftext|>", "'ll", "  ", "\U0001F600", "Ɤ", "Ᲊ", "\U000105C0", "͸", "the"]
    texts = ["".join(generator.choices(signs, k=generator.randint(0, 40))) for _ in range(2000)]
    texts += [" ".join(prose(4, 60_000)), "x" * 30_000, " " * 5000, "It's the END<|endoftext|>", "<|endoftext|>" * 3]
    rows = ODD_ROWS + list(enumerate(texts, 100))
    want = sorted((i is None, i or 0, len((t or "").encode()), n, n > 1024)
                  for (i, t), n in zip(rows, expected([t for _, t in rows])))
    assert counted(spark, rows) == want


def test_limit_and_empty_table(spark):
    assert [r[-1] for r in counted(spark, [(1, "one two"), (2, "one two three")], limit=2)] == [False, True]
    assert counted(spark, []) == []


def test_other_vocabularies_are_refused(spark):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, ODD_ROWS), read_vocabulary(name="word_bpe_49k.json"))


def test_hash_table_finds_what_it_holds():
    random_hashes = np.random.default_rng(1).integers(1, 1 << 63, 5000, np.uint64)
    keys = np.unique(np.concatenate([random_hashes, np.arange(1, 50, dtype=np.uint64)]))  # the small ones share a slot
    table = Lengths.of(keys[::2], np.arange(len(keys[::2])))
    assert (table.find(keys)[::2] == np.arange(len(keys[::2]))).all() and (table.find(keys)[1::2] == -1).all()

"""Byte-level BPE encoding and decoding of whole text columns.

A text is cut into pieces as the split pattern of byte-level vocabularies
does (contractions; runs of letters, digits or other signs with one leading
space; white space), but without a regular expression.  Every character gets
a symbol from its Unicode class and what follows it, and a small automaton
reads the symbols.  Automaton steps are functions from state to state, and
composing functions is associative, so all blocks of a chunk are scanned at
once: first each block's function, then a scan over the blocks' functions,
then the piece starts inside each block.

Each distinct piece is merged into tokens once per worker and then read from
a cache.  All new pieces of a chunk are merged together, width by width.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.text_bytes import slice_hashes

# Symbols of the automaton.
_BREAK, _LETTER, _DIGIT, _SIGN, _SPACES, _LAST_SPACE, _GLUE_SPACE, _SHORT, _LONG = range(9)
# Its states: nothing open; a run of letters, digits, signs or white space;
# a single space that the next run takes in; letters of a contraction left.
_FRESH, _IN_LETTERS, _IN_DIGITS, _IN_SIGNS, _IN_SPACES, _AFTER_GLUE, _TWO_LEFT, _ONE_LEFT = range(8)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Work arrays take some 70 bytes per character of a chunk, the cache up to 50 per piece.
_CHUNK_CHARS, _BLOCK, _WIDEST, _CACHED_PIECES = 1 << 18, 256, 48, 1_000_000


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether the character starts a piece, by symbol and state."""
    step, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for symbol, run in ((_LETTER, _IN_LETTERS), (_DIGIT, _IN_DIGITS), (_SIGN, _IN_SIGNS),
                        (_SPACES, _IN_SPACES)):
        step[symbol] = run
        starts[symbol, run] = False
        if symbol != _SPACES:
            starts[symbol, _AFTER_GLUE] = False
    step[_LETTER, _TWO_LEFT], step[_LETTER, _ONE_LEFT] = _ONE_LEFT, _FRESH
    starts[_LETTER, [_TWO_LEFT, _ONE_LEFT]] = False
    step[_GLUE_SPACE] = _AFTER_GLUE
    for symbol, left in ((_SHORT, _ONE_LEFT), (_LONG, _TWO_LEFT)):
        step[symbol] = left  # an apostrophe that starts a contraction, unless a run of signs is open
        step[symbol, [_IN_SIGNS, _AFTER_GLUE]] = _IN_SIGNS
        starts[symbol, [_IN_SIGNS, _AFTER_GLUE]] = False
    return step, starts


_STEP, _STARTS = _automaton()


@cache
def _character_classes() -> np.ndarray:
    """Letter, digit, sign or white space, by code point."""
    group = {"L": _LETTER, "N": _DIGIT}
    classes = np.array([group.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(0x110000)], np.uint8)
    classes[_WHITE_SPACE] = _SPACES
    return classes


def _symbols(chars: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    symbols = _character_classes()[chars]
    symbols[breaks] = _BREAK
    last = np.flatnonzero(symbols[:-1] == _SPACES)
    last = last[(symbols[last + 1] != _SPACES) & (symbols[last + 1] != _BREAK)]
    quotes = np.flatnonzero(chars[:-2] == 0x27)
    symbols[last] = np.where(chars[last] == 0x20, _GLUE_SPACE, _LAST_SPACE)
    after, second = chars[quotes + 1], chars[quotes + 2]
    symbols[quotes[np.isin(after, [ord(c) for c in "stmd"])]] = _SHORT
    long = [(after == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.any(long, axis=0)]] = _LONG
    return symbols


def piece_starts(chars: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character; ``breaks`` are separators between texts."""
    symbols = _symbols(chars, breaks)
    blocks = -(-len(symbols) // _BLOCK)
    padded = np.zeros(blocks * _BLOCK, np.uint8)
    padded[:len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, _BLOCK).T)
    step = _STEP.ravel()
    functions = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for column in columns:
        functions = step[(column[:, None].astype(np.intp) << 3) | functions]
    reach = 1
    while reach < blocks:  # compose each block's function with those of all earlier blocks
        functions[reach:] = np.take_along_axis(functions[reach:], functions[:-reach].astype(np.intp), 1)
        reach *= 2
    states = np.concatenate([[_FRESH], functions[:-1, _FRESH]]).astype(np.intp)
    found, starts = np.empty((_BLOCK, blocks), bool), _STARTS.ravel()
    for k, column in enumerate(columns):
        at = (column.astype(np.intp) << 3) | states
        found[k], states = starts[at], step[at].astype(np.intp)
    return found.T.ravel()[:len(symbols)]


def pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, the start and end of each piece in them, and the number of pieces up to each text's end."""
    joined = "\n".join(texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    data = np.frombuffer(joined.encode(), np.uint8)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = np.flatnonzero(piece_starts(chars, breaks))
    size = 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
    offsets = np.concatenate([[0], np.cumsum(size)])
    ends = np.append(starts[1:], len(chars))
    is_break = np.zeros(len(chars) + 1, bool)
    is_break[breaks] = True
    inner = ~is_break[starts]
    starts, ends = starts[inner], ends[inner]
    return data, offsets[starts], offsets[ends], np.searchsorted(starts, breaks)


class Tokenizer:
    """Encodes and decodes by ranks: ``vocabulary`` holds a base64 token and its rank per line."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[token[:k]] << 32) | ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[int(p)] for p in self.pairs], np.int64)
        self.by_pair = pairs
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self._forget()

    _NONE = np.int64(1 << 40)

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_at = self.known_count = self.ids = np.zeros(0, np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self._NONE)

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Tokens of one long piece: a heap of adjacent pairs over a linked list."""
        tokens = self.byte_tokens[piece].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        rank = lambda i: self.by_pair.get((tokens[i] << 32) | tokens[after[i]]) if after[i] < len(tokens) else None
        heap = [(r, i) for i in range(len(tokens) - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if tokens[i] < 0 or rank(i) != r:
                continue
            gone = after[i]
            tokens[i], after[i], tokens[gone] = r, after[gone], -1
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, (r, k))
        return np.array([t for t in tokens if t >= 0], np.int64)

    def _merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of pieces: how many each has, and all of them end to end.

        A merge takes one token from a row, so the rows of one width are
        merged once together and go on with those that began a width shorter.
        """
        done_rows, done_tokens = [], []
        for row in np.flatnonzero(lengths > _WIDEST):
            tokens = self._merge_long(data[starts[row]:starts[row] + lengths[row]])
            done_rows.append(np.array([row]))
            done_tokens.append(tokens[None, :])
        rows, tokens = np.zeros(0, np.int64), np.zeros((0, _WIDEST + 1), np.int64)
        for width in range(min(_WIDEST, int(lengths.max(initial=0))), 0, -1):
            new = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new])
            tokens = np.concatenate([tokens[:, :width],
                                     self.byte_tokens[data[starts[new][:, None] + np.arange(width)]]])
            if width > 1:
                ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
                merge = best < self._NONE
                done_rows.append(rows[~merge])
                done_tokens.append(tokens[~merge])
                rows, tokens, at = rows[merge], tokens[merge], at[merge]
                tokens[np.arange(len(rows)), at] = best[merge]
                kept = np.arange(width) != at[:, None] + 1
                tokens = tokens[kept].reshape(len(rows), width - 1)
        done_rows.append(rows)
        done_tokens.append(tokens[:, :1])
        counts = np.zeros(len(lengths), np.int64)
        for some, of in zip(done_rows, done_tokens):
            counts[some] = of.shape[1]
        ends = np.cumsum(counts)
        flat = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
        for some, of in zip(done_rows, done_tokens):
            if len(some):
                flat[(ends[some] - of.shape[1])[:, None] + np.arange(of.shape[1])] = of
        return counts, flat

    def _pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``self.ids`` and token count of every piece, merging those not seen before."""
        keys, first, place = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > _CACHED_PIECES or len(self.ids) > 8 * _CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != keys[inside]
        if new.any():
            counts, flat = self._merge(data, starts[first[new]], (ends - starts)[first[new]])
            places = len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, flat.astype(np.int32)])
            self.known_at = np.insert(self.known_at, at[new], places)
            self.known_count = np.insert(self.known_count, at[new], counts)
            self.known = np.insert(self.known, at[new], keys[new])
            at = np.searchsorted(self.known, keys)
        return self.known_at[at][place], self.known_count[at][place]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the end of each text's ids."""
        data, starts, ends, last = pieces(texts)
        at, counts = self._pieces(data, starts, ends)
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(at - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[last]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and the offset at which each token's bytes end."""
        lengths = self.token_lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.token_bytes[np.repeat(self.token_starts[ids] - (ends - lengths), lengths) + np.arange(total)], ends


@cache
def _tokenizer(vocabulary: bytes) -> Tokenizer:
    return Tokenizer(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file ``name`` of a folder of tokenizers, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def text_groups(column: pa.Array, chars: int = _CHUNK_CHARS) -> Iterator[list[str]]:
    """Texts in groups of up to ``chars`` characters together (a longer text is alone)."""
    group, size = [], 0
    for value in column:  # one at a time, as a batch may hold many groups
        text = value.as_py() or ""
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def _encoder(vocabulary: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column("text")):
                ids, ends = tokenizer.encode(texts)
                data, offsets = tokenizer.decode(ids)
                rows, first = [], 0
                for last in ends.tolist():
                    start = int(offsets[first - 1]) if first else 0
                    stop = int(offsets[last - 1]) if last else 0
                    rows.append((last - first, ids[first:last].astype("<u4").tobytes(),
                                 (offsets[first:last] - start).astype("<u4").tobytes(), data[start:stop].tobytes()))
                    first = last
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), *columns],
                                                 ["doc_id", "n_tokens", "token_ids", "token_ends", "decoded"])
                at += len(texts)
    return run


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode every whole text and decode its ids again.

    One row per row of ``docs`` (of which ``doc_id`` and ``text`` are read;
    other columns do not matter): ``doc_id``, ``n_tokens``, ``token_ids`` and
    ``token_ends`` (little-endian unsigned 32-bit integers; an end is the byte
    offset in the text at which that token's bytes end) and ``decoded``, the
    bytes that the ids stand for.  A null or empty text has no tokens.  No row
    moves between tasks, so a text's copies and hot sources cost nothing extra.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
             "n_tokens bigint, token_ids binary, token_ends binary, decoded binary"
    return docs.select("doc_id", "text").mapInArrow(_encoder(vocabulary), schema)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded bytes, of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(docs, read_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

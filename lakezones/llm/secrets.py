"""Secrets in texts: well-known forms, and strings that compression finds new.

Passwords, access keys and hashes of known form are found by pattern.  Other
secrets have no form, but two signs: words like ``secret`` or ``auth`` stand
just before them, and they are random.  Randomness is measured as novelty: how
many more bytes zstandard needs for the text around a candidate when the
candidate is put in, primed with a dictionary of common identifiers and with
that surrounding text.  A name that follows from either costs a few bytes, a
random string nearly all of its own.  Copies of the candidate do not prime.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
#: Every assignment has one of these, in lower case.
_ASSIGN_PARTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")

#: Words that make the text after them sensitive.
_SENSITIVE_PARTS = (b"secret", b"token", b"passw", b"apikey", b"api_key", b"credential", b"private_key", b"private key",
                    b"bearer", b"authorization", b"signature", b"access_key", b"access key", b"client_id", b"session_id")
_SENSITIVE = re.compile("|".join(p.decode() for p in _SENSITIVE_PARTS), re.IGNORECASE | re.ASCII)
_LEAST = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % _LEAST)
#: What may stand between the lines of one secret, such as a private key, also where it is quoted or escaped.
_BETWEEN = re.compile(r"""(?:\\[rn]|[\s"'\\,;>#*|])*""")
#: Characters after a sensitive word in which a candidate may start, and around a candidate that prime the measure.
_REACH, _AROUND = 48, 256
#: A candidate is random when this share of its bytes is new.
NOVELTY = 0.7

#: Identifiers that code and configuration are full of.
_IDENTIFIERS = """
access account action address admin alias allow application argument array async attribute authentication authorization
await backend backup base64 begin binary boolean branch buffer build bucket cache callback certificate channel class
client cloud cluster column command commit compile component config configuration connection console const constructor
container content context controller cookie count create credential current customer database dataframe dataset debug
default define delete deploy description destination development device digest directory disable docker document domain
download element email enable encoding encryption endpoint engine environment error event example exception execute
export expression extension failure false fetch field file filter folder format frontend function gateway generate github
global group handler hash header host http identifier image import index initialize input insert instance integer
interface internal iterator javascript json key kubernetes language length library license listener load localhost
logger login manager memory message metadata method middleware migration module monitor namespace network node null
number object option output package parameter parent parser partition password path pattern payload permission pipeline
placeholder platform plugin policy port postgres prefix primary private process production profile project property
protocol provider proxy public python query queue random reader record redirect reference region register release remote
render replace repository request resource response result return role root router sample schema script secret security
select sequence server service session setting signature source staging standard start state static status storage
stream string struct subscription success suffix system table target template terminal test thread timeout timestamp
token topic transaction transform trigger true tutorial type undefined update upload user username utility validation
value variable vector version virtual volume warehouse webhook window worker workflow workspace write your_api_key_here
"""


@cache
def _compressor() -> zstandard.ZstdCompressor:
    words = " ".join(_IDENTIFIERS.split())
    primed = (words + " " + words.upper() + " " + words.title()).encode()
    dictionary = zstandard.ZstdCompressionDict(primed, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=12, dict_data=dictionary, write_content_size=False)


def novelty(before: str, candidate: str, after: str) -> int:
    """Bytes that ``candidate`` adds to the compressed text around it."""
    around, size = (before + after).encode(), lambda data: len(_compressor().compress(data))
    return max(0, size(around + candidate.encode()) - size(around))


def _base(text: str, data: bytes, lower: bytes) -> list[tuple[int, int, int]]:
    """Secrets of known form: start, place of the kind in ``KINDS``, end."""
    found = []
    if any(part in lower for part in _ASSIGN_PARTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in data:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"0" * 24 in data.translate(_HEX_DIGITS):
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text) if len(m[0]) >= 24]
    return found


_HEX_DIGITS = bytes(0x30 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))


def _is_random(text: str, start: int, end: int, candidate: str) -> bool:
    blank, around = " " * len(candidate), _AROUND + len(candidate)
    before = text[max(0, start - around):start].replace(candidate, blank)[-_AROUND:]
    after = text[end:end + around].replace(candidate, blank)[:_AROUND]
    return novelty(before, candidate, after) >= NOVELTY * len(candidate)


def _random_lines(text: str, lines: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The random ones of adjoining candidates, or all if they are random together:
    a single line of a long key can look less so by chance."""
    found = [(a, b) for a, b in lines if _is_random(text, a, b, text[a:b])]
    if 0 < len(found) < len(lines) and _is_random(text, lines[0][0], lines[-1][1], "".join(text[a:b] for a, b in lines)):
        return lines
    return found


def _novel(text: str, lower: bytes, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Random strings after sensitive words that no known form covers."""
    if not any(part in lower for part in _SENSITIVE_PARTS):
        return
    words = list(_SENSITIVE.finditer(text))
    for word, stop in zip(words, [*(w.start() for w in words[1:]), len(text)]):
        end, reach, between, lines = word.end(), word.end() + _REACH, 0, []
        while near := _CANDIDATE.search(text, end, min(stop, reach + _LEAST)):
            start, end = _CANDIDATE.match(text, near.start(), stop).span()
            if start > between:
                yield from ((a, 3, b) for a, b in _random_lines(text, lines))
                lines = []
            between = _BETWEEN.match(text, end, stop).end()
            reach = max(reach, between)
            if not any(a < end and start < b for a, _, b in base):
                lines.append((start, end))
        yield from ((a, 3, b) for a, b in _random_lines(text, lines))


def scan(text: str) -> list[tuple[int, int, int]]:
    """All secrets of a text by start: start, place of the kind in ``KINDS``, end."""
    data = text.encode()
    lower = data.lower()
    base = _base(text, data, lower)
    return sorted([*base, *_novel(text, lower, base)])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(text or "")]
                 for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text.

    Returns a row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``kind``, ``start`` and ``end`` in characters (the end is exclusive), by
    start and then kind.  ``assign`` is a value of six or more characters given
    to a name like ``password``, ``access`` an access key id, ``hex`` 24 or
    more hexadecimal digits, ``novel`` a random string after a sensitive word.
    A null or empty text has none; extra columns do not matter.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
             "spans array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(_scan_batches, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: a count for each known form, a digest of those, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))

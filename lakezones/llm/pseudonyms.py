"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, network addresses, e-mail addresses and dates
become other values of the same form: digits stay digits, card numbers keep a
valid check digit, dates stay dates of the same generation.  Each form is
permuted by a Feistel network under a secret key, so no two values share a
pseudonym, and a value has the same pseudonym in every document: records stay
linked without a table of names.

All of it is SQL expressions over whole texts; no row leaves its task.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.rows import packed, unpacked

ROUNDS = 8

_EMAIL = r"(?<!\w)(?<!\w[.+-]{1,8})\w[\w.+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_DATE = r"(?<![\w.-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?=T\d|[^\w-]|\z)"
_ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d)"
_CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
_PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\w)"
# Without a country code: an area code in brackets, three groups, or (after cards, which can begin so) a leading zero.
_AREA_PHONE = (r"\((?:0\d{1,3}|\d{3})\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])"
               r"|(?<![\w+.-])(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}(?![\w-])")
_ZERO_PHONE = r"(?<![\w+.-])(?:0\d(?:[ .-]\d\d){4}|0\d{1,3}[ .-]\d{3,4}[ .-]?\d{3,4})(?![\w-])"
#: Personal data of any form; what a match is, its own form tells.
PERSONAL = "|".join((_EMAIL, _DATE, _ADDRESS, _PHONE, _AREA_PHONE, _CARD, _ZERO_PHONE))

# 28 years from 1901 on always have this many days, and repeat their weekdays;
# the dates of 1900 belong to as many days before.
_GENERATION_DAYS, _FIRST_DAY = 21 * 487, "1901-01-01"


def _noise(key: str, *parts: Column) -> Column:
    """A number below 2^52 that only the key's owner can tell from ``parts``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def permute_number(value: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the numbers below ``high * low``.

    The number is split into one part below ``high`` and one below ``low``;
    in turn, each is shifted by a keyed function of the other.
    """
    start = F.struct(F.floor(value / low).cast("bigint").alias("high"), (value % low).cast("bigint").alias("low"))

    def one_round(parts: Column, number: Column) -> Column:
        new = F.pmod(parts["high"] + _noise(key, number, parts["low"]), F.lit(high)).cast("bigint")
        # The new high part is written out twice, since an expression has no variables.
        return F.struct(new.alias("high"),
                        F.pmod(parts["low"] + _noise(key, number, F.lit("low"), new), F.lit(low)).cast("bigint").alias("low"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, one_round,
                       lambda parts: parts["high"] * low + parts["low"])


def _shift(text: Column, by: Column, key: str, number: Column) -> Column:
    """Move each letter and digit of ``text`` within its own kind, by a keyed function of ``by``."""
    noise = F.sha2(F.concat_ws("|", F.lit(key), number, by), 512)

    def move(char: Column, place: Column) -> Column:
        step = F.conv(F.substr(noise, (place % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(char)
        within = lambda first, count: F.chr(F.pmod(code - ord(first) + step, F.lit(count)) + ord(first))
        return (F.when(char.between("0", "9"), within("0", 10)).when(char.between("a", "z"), within("a", 26))
                .when(char.between("A", "Z"), within("A", 26)).otherwise(char))

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def permute_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts of one format: letters and digits move within their kind.

    A single character has nothing to be shifted by but the key.
    """
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("left"), F.substr(value, half + 1).alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda parts, number: F.when(number % 2 == 0, F.struct(
            _shift(parts["left"], parts["right"], key, number).alias("left"), parts["right"].alias("right")))
        .otherwise(F.struct(parts["left"].alias("left"), _shift(parts["right"], parts["left"], key, number).alias("right"))),
        lambda parts: F.concat(parts["left"], parts["right"]))


def _luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every other one doubled, the digit before the check digit first."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, F.get(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int")))
        .otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))


def _check_digit(digits: Column) -> Column:
    return F.pmod(-_luhn_sum(digits), F.lit(10)).cast("string")


def _fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, one after the other."""
    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("done"), F.lit(1).alias("next")),
                       lambda a, c: F.when(c.rlike("[0-9]"), F.struct(
                           F.concat(a["done"], F.substr(digits, a["next"], F.lit(1))).alias("done"),
                           (a["next"] + 1).alias("next"))).otherwise(
                           F.struct(F.concat(a["done"], c).alias("done"), a["next"].alias("next"))), lambda a: a["done"])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``, or the match itself if it is
    not valid (a card number with a wrong check digit, the 30th of February)."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.to_date(F.lit(_FIRST_DAY)))
    generation = F.floor(day / _GENERATION_DAYS) * _GENERATION_DAYS
    date = F.when(day.isNull(), value).otherwise(F.date_format(F.date_add(
        F.to_date(F.lit(_FIRST_DAY)),
        (generation + permute_number(F.pmod(day, F.lit(_GENERATION_DAYS)), 21, 487, key)).cast("int")), "yyyy-MM-dd"))
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("bigint"))
    number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda a, o: a * 256 + o)
    moved = permute_number(number, 1 << 16, 1 << 16, key)
    address = F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.pmod(
        F.floor(moved / F.pow(F.lit(2), s)).cast("bigint"), F.lit(256)).cast("string")), ".")
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new_body = permute_text(body, key)
    card = F.when(F.substr(digits, F.length(digits)) == _check_digit(body),
                  _fill(value, F.concat(new_body, _check_digit(new_body)))).otherwise(value)
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d", 0)
    phone = F.concat(country, permute_text(F.substr(value, F.length(country) + 1), key))
    local = F.substring_index(value, "@", 1)
    email = F.concat(permute_text(local, key), F.substr(value, F.length(local) + 1))
    return (F.when(value.contains("@"), email).when(value.startswith("+"), phone)
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), date).when(value.rlike(r"^\d+(\.\d+){3}$"), address)
            .when(F.length(digits) < 13, phone).otherwise(card))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in every whole text by pseudonyms.

    All columns come through; ``text`` holds the new text and ``n_personal``
    (added, or replaced if there is one) how many values were replaced.  A null
    text stays null.  Equal values get equal pseudonyms in all texts and runs
    with the same ``key``, which must be kept as safe as the data.  Mail domains
    and country codes stay.
    """
    old = F.col("row.text")
    found = F.regexp_extract_all(old, F.lit(f"({PERSONAL})"), F.lit(1))
    # Most texts have neither an @ nor a long number, which is quick to see.
    rows = packed(docs).select("row", F.when(old.rlike(r"@|\d[\d .()-]{4}"), found).alias("found"))
    rows = rows.withColumn("new", F.transform("found", lambda value: pseudonym(value, key)))
    text = F.when(F.size("found") > 0, F.array_join(F.transform(F.split(old, PERSONAL, -1), lambda gap, i: F.concat(
        gap, F.coalesce(F.get(F.col("new"), i), F.lit("")))), "")).otherwise(old)
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda pair: pair["found"] != pair["new"]))
    return unpacked(rows, docs, text=text, n_personal=F.greatest(F.lit(0), F.coalesce(changed, F.lit(0))).cast("bigint"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms in place of personal data.

    The secret ``key`` may also come from the setting ``spark.lakezones.pseudonymKey``.
    Without either it is drawn for this run, so its pseudonyms link to no other run's."""
    key = key or spark.conf.get("spark.lakezones.pseudonymKey", None) or token_hex(32)
    return pseudonymise(spark.read.parquet(f"{tables_dir}/documents.parquet"), key).select("doc_id", "text", "n_personal")

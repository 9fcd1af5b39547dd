"""Topic messages: decode, quarantine and land in the raw zone by event day.

A message is ``(topic, partition, offset, timestamp, key, value)`` with a
UTF-8 JSON object as value.  Decoding reads every field as text (so ``7.0``
and ``NaN`` survive for the typing step), a bare ``NaN`` counts as null, and
the raw-zone day comes from the dataset's day field.  A message that cannot
be landed is quarantined with a reason; every other message lands once per
delivery, repeats and late records included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.datasets import DAY_FIELD, TOPIC_FIELDS
from lakezones.functions.json_text import sole_json_value
from lakezones.functions.times import utc_day, utc_day_of_millis
from lakezones.functions.values import day_text, integer_text
from lakezones.sources.tables import topic_messages

LANDED_TOPICS = tuple(DAY_FIELD)
_CORRUPT = "_corrupt_record"
# How Spark renders a bare NaN token read into a text field.
_BARE_NAN = '"NaN"'
# A bare word of a JSON text: from it to the end, all strings are whole.
_BARE = r'(?s)\b{word}\b(?=(?:[^"\\]++|"(?:[^"\\]++|\\.)*+")*+$)'


def encode_messages(records: DataFrame, topic: str) -> DataFrame:
    """One ``(topic, value)`` message per row: the row as a JSON object with
    every key present (NULL as JSON null) and no message key."""
    value = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"})
    return records.select(F.lit(topic).alias("topic"), value.alias("value"))


def demux_by_topic(messages: DataFrame, topics: tuple[str, ...] = LANDED_TOPICS) -> dict[str, DataFrame]:
    """The messages of each known topic; messages of other topics are ignored."""
    return {t: messages.filter(F.col("topic") == t) for t in topics}


def _payload_schema() -> str:
    names = sorted({c for cols in TOPIC_FIELDS.values() for c in cols})
    return ", ".join(f"`{c}` string" for c in names) + f", {_CORRUPT} string"


def _one_object(text: F.Column) -> F.Column:
    """True when a text is one JSON object and nothing else.  Numbers may be a
    bare ``NaN``, but not infinite."""
    infinite = text.contains("INF") | text.contains("Infinity")
    bare_infinity = infinite & text.rlike(_BARE.format(word="(?:Infinity|INF)"))
    return F.coalesce(sole_json_value(text).isNotNull() & text.rlike(r"(?s)^\s*\{.*\}\s*$") & ~bare_infinity, F.lit(False))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages of the landed topics with ``text`` (NULL when not UTF-8; a bare
    NaN is written as null), ``record`` (the decoded fields, all text) and
    ``malformed`` (not one JSON object)."""
    known = messages.filter(F.col("topic").isin(*LANDED_TOPICS))
    raw_text = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(raw_text), raw_text)
    decoded = known.withColumn("text", text).withColumn("one_object", _one_object(F.col("text")))
    stored = F.when(F.col("text").contains("NaN"), F.regexp_replace("text", _BARE.format(word="NaN"), "null")) \
              .otherwise(F.col("text"))
    decoded = decoded.withColumn("text", stored).withColumn(
        "record", F.from_json("text", _payload_schema(),
                              {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
                               "allowSingleQuotes": "false"}))
    malformed = (F.col("text").isNull() | F.col("record").isNull()
                 | F.col(f"record.{_CORRUPT}").isNotNull() | ~F.col("one_object"))
    return decoded.withColumn("malformed", malformed).drop("one_object")


def _field(name: str) -> F.Column:
    v = F.col(f"record.`{name}`")
    return F.when(v != _BARE_NAN, v)


def event_day(topic: F.Column) -> tuple[F.Column, F.Column]:
    """(day field text, event day) of a decoded message.  The day is the
    text before the first space, or for social posts an integral number of
    epoch milliseconds read as a UTC date."""
    field = None
    for name, column in DAY_FIELD.items():
        cond = topic == name
        field = F.when(cond, _field(column)) if field is None else field.when(cond, _field(column))
    millis = integer_text(field)
    day = F.when((topic == "social_posts") & millis.isNotNull(), utc_day_of_millis(millis)) \
           .otherwise(day_text(field))
    return field, day


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``dataset``, ``day``, ``reason`` (NULL when the
    message lands) and ``payload`` (the value with bare NaN as null)."""
    decoded = decode_messages(messages)
    field, day = event_day(F.col("topic"))
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
               .when(field.isNull(), F.lit("no_day"))
               .when(day.isNull(), F.lit("bad_day")))
    return decoded.select(
        "topic", "partition", "offset", "timestamp",
        F.col("topic").alias("dataset"),
        F.when(~F.col("malformed"), day).alias("day"),
        reason.alias("reason"),
        F.col("text").alias("payload"))


def landed_messages(messages: DataFrame) -> DataFrame:
    return classify_messages(messages).filter(F.col("reason").isNull()).drop("reason")


def quarantined_messages(messages: DataFrame) -> DataFrame:
    return classify_messages(messages).filter(F.col("reason").isNotNull()) \
        .select("topic", "partition", "offset", "reason")


def landed_counts(landed: DataFrame) -> DataFrame:
    return landed.groupBy("dataset", "day").agg(F.count(F.lit(1)).alias("records"))


def late_messages(landed: DataFrame) -> DataFrame:
    """Landed messages per (dataset, lag) whose event day is older than the
    UTC day they arrived."""
    lag = F.datediff(utc_day("timestamp"), F.col("day")).cast("int")
    return (landed.select("dataset", lag.alias("lag_days")).filter(F.col("lag_days") > 0)
                  .groupBy("dataset", "lag_days").agg(F.count(F.lit(1)).alias("messages")))


def dataset_rows(landed: DataFrame, dataset: str) -> DataFrame:
    """The landed rows of one dataset as its declared text columns plus
    ``day``, with JSON null and bare NaN as NULL."""
    schema = ", ".join(f"`{c}` string" for c in TOPIC_FIELDS[dataset])
    record = F.from_json("payload", schema)
    cols = [F.when(record[c] != _BARE_NAN, record[c]).alias(c) for c in TOPIC_FIELDS[dataset]]
    return landed.filter(F.col("dataset") == dataset).select(*cols, "day", "partition", "offset")


# --- jobs over a tables folder ---------------------------------------------------

def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_messages(topic_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_messages(landed_messages(topic_messages(spark, tables_dir)))

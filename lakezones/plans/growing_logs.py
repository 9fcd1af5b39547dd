"""Log files that grow: only their new lines are sent.

The ledger keeps, for every file, how many bytes were seen and their digest.
If the same number of bytes at the beginning of the file still has that
digest, the file only grew, and its lines go out from where the last run
stopped.  Otherwise it was rewritten and goes out in full.  A last piece
without a line end waits for the run that sees its end.

A file is a row with its content, so it may have up to 2 GB.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions import logs as L
from lakezones.operators.dedup import keep_first
from lakezones.operators.routing import extension, relative_path, route
from lakezones.plans.landing import LANDING_ROOT
from lakezones.session import cut_lineage
from lakezones.sinks.transport import publish_messages
from lakezones.sinks.zones import append_table
from lakezones.sources.zones import has_table

#: ``turn`` counts the runs that sent something of a file; ``sent_bytes`` and
#: ``sent_lines`` reach to the last line end that was seen.
LEDGER = "path string, turn bigint, seen_bytes bigint, digest string, sent_bytes bigint, sent_lines bigint, sent_at timestamp"

_SENT = "topic string, path string, status string, line_no bigint, value string, content string"


def log_files(files: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    """The text files of a landing folder that are routed to the logs."""
    return files.filter((route(relative_path("path", landing_root)) == "logs") & (extension("path") == "txt"))


def _progress(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each changed or new file with its ``status``, where to send from, and its next ledger row."""
    known = keep_first(ledger, ["path"], [F.desc("turn")]).drop("sent_at")
    both = files.select("path", "content").join(known, "path", "left")
    size = F.octet_length("content").cast("bigint")
    kept = (size >= F.col("seen_bytes")) & (F.sha2(F.substring("content", F.lit(1), F.col("seen_bytes").cast("int")), 256) == F.col("digest"))
    status = F.when(F.col("digest").isNull(), "new").when(kept, "grown").otherwise("rewritten")
    judged = both.withColumn("status", status).filter((F.col("status") != "grown") | (size > F.col("seen_bytes")))
    grown = F.col("status") == "grown"
    text = F.col("content").cast("string")
    return judged.select(
        "path", "status", "content", (F.coalesce("turn", F.lit(0)) + 1).alias("turn"), size.alias("seen_bytes"),
        F.sha2("content", 256).alias("digest"),
        F.when(grown, F.col("sent_bytes")).otherwise(F.lit(0)).alias("from_byte"),
        F.when(grown, F.col("sent_lines")).otherwise(F.lit(0)).alias("from_line"),
        (size - F.octet_length(F.substring_index(text, "\n", -1))).alias("sent_bytes"))


def send_new_lines(files: DataFrame, ledger_path: str, transport: str) -> DataFrame:
    """Publish the lines of ``files`` (``path``, ``content``) that were not sent
    before, and record in the ledger what was seen.

    The lines are written before the ledger, so a crash in between sends them
    again but loses none.  Returns one row per line sent: ``path``, ``status``
    (``new``, ``grown`` or ``rewritten``), ``line_no`` in the present file and
    ``content``, the line without edge white space."""
    spark = files.sparkSession
    ledger = spark.read.schema(LEDGER).parquet(ledger_path) if has_table(spark, ledger_path) else spark.createDataFrame([], LEDGER)
    # Written out, so that what is sent and what is recorded are the same bytes.
    pending = cut_lineage(_progress(files, ledger))
    fresh = F.substring("content", (F.col("from_byte") + 1).cast("int"), (F.col("sent_bytes") - F.col("from_byte")).cast("int"))
    pieces = F.split(fresh.cast("string"), "\n")
    lines = pending.select("path", "status", "from_line", F.posexplode(F.slice(pieces, F.lit(1), F.size(pieces) - 1)).alias("pos", "line"))
    batch = f"{transport}/{uuid.uuid4().hex}"
    publish_messages(lines.select(
        F.lit("logs").alias("topic"), "path", "status", (F.col("from_line") + F.col("pos") + 1).alias("line_no"),
        F.to_json(F.struct(L.line_date_text("line").alias("date"), L.line_content("line").alias("content"))).alias("value"),
        L.line_content("line").alias("content")), batch)
    sent = spark.read.schema(_SENT).parquet(batch)
    ends = F.length(F.regexp_replace(fresh.cast("string"), "[^\n]+", ""))
    append_table(pending.select("path", "turn", "seen_bytes", "digest", "sent_bytes", (F.col("from_line") + ends).alias("sent_lines"),
                                F.current_timestamp().alias("sent_at")), ledger_path)
    return sent.select("path", "status", "line_no", "content")

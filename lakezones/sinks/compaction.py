"""Merging the small files that a landing stream leaves in each dataset and day.

The stream's own folder is never touched, so it goes on as if nothing had
happened.  Merged files lie beside it, and a small versioned table lists what
has been merged and where it is now (see :mod:`lakezones.sinks.versions`).
Readers take the merged files and whatever the stream has added since, so they
find every record once, before, during and after a compaction.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.session import cut_lineage
from lakezones.sinks.versions import current_version, read_version, replace_table
from lakezones.streaming.topics import LANDED_SCHEMA

#: Size that merged files aim at.
FILE_BYTES = 64 << 20
_FILES = "file string, merged boolean"


def _folder(part: str) -> F.Column:
    return F.url_decode(F.regexp_extract("path", f"/{part}=([^/]*)/", 1)).alias(part)


def _without(files: DataFrame, gone: DataFrame) -> DataFrame:
    """``files`` that are not among ``gone``.  Spark spells a path's scheme in several
    ways, so files are known by dataset, day and name, which holds the writing job's id."""
    name = F.substring_index("file", "/", -3).alias("name")
    return files.select("*", name).join(gone.select(name), "name", "left_anti").drop("name")


def zone_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """The data files that hold the raw zone now: ``path``, ``dataset``, ``day`` and ``bytes``."""
    listed = (read_version(spark, f"{raw_root}/compaction") if current_version(spark, f"{raw_root}/compaction")
              else spark.createDataFrame([], _FILES))
    landed = spark.createDataFrame([(f,) for f in spark.read.schema(LANDED_SCHEMA).parquet(f"{raw_root}/zone").inputFiles()], "file string")
    files = listed.filter("NOT merged").select("file").union(_without(landed, listed.filter("merged")))
    paths = [row["file"] for row in files.collect()]  # Spark's driver holds such a list for every table it reads
    if not paths:
        return spark.createDataFrame([], "path string, dataset string, day string, bytes bigint")
    return spark.read.format("binaryFile").load(paths).select("path", _folder("dataset"), _folder("day"), F.col("length").alias("bytes"))


def read_zone(spark: SparkSession, raw_root: str, files: DataFrame | None = None) -> DataFrame:
    """The landed records of a raw zone, compacted or not (or of some of its ``files``)."""
    paths = [row["path"] for row in (zone_files(spark, raw_root) if files is None else files).select("path").collect()]
    columns = [f for f in LANDED_SCHEMA if f.name not in ("dataset", "day")]
    rows = spark.read.schema(type(LANDED_SCHEMA)(columns))
    if not paths:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return rows.parquet(*paths).withColumn("path", F.col("_metadata.file_path")).select(
        *[f.name for f in columns], _folder("dataset"), _folder("day"))


def compact(spark: SparkSession, raw_root: str, file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of every dataset and day that has more than its size needs.

    Only those days are rewritten; a second run finds nothing to do."""
    files = cut_lineage(zone_files(spark, raw_root))
    needs = files.groupBy("dataset", "day").agg(F.count("path").alias("files"), F.ceil(F.sum("bytes") / file_bytes).alias("needed"))
    crowded = cut_lineage(needs.filter(F.col("files") > F.greatest("needed", F.lit(1))))
    if crowded.isEmpty():
        return
    old = files.join(crowded, ["dataset", "day"])
    target = f"{raw_root}/merged/{uuid.uuid4().hex}"
    share = F.pmod(F.xxhash64("topic", "partition", "offset"), F.greatest("needed", F.lit(1))).alias("share")
    (read_zone(spark, raw_root, old).join(F.broadcast(crowded), ["dataset", "day"]).withColumn("share", share)
     .repartition("dataset", "day", "share").drop("files", "needed", "share")
     .write.partitionBy("dataset", "day").parquet(target))
    new = spark.createDataFrame([(f, False) for f in spark.read.parquet(target).inputFiles()], _FILES)
    table = f"{raw_root}/compaction"
    listed = read_version(spark, table) if current_version(spark, table) else spark.createDataFrame([], _FILES)
    gone = old.select(F.col("path").alias("file"))
    replace_table(_without(listed, gone).union(gone.withColumn("merged", F.lit(True))).union(new).coalesce(1), table)

"""Readers for files in a landing folder.

``read_landing_folder`` lists a folder the way the ingest expects it:
``(path, modification_time, length, content)`` rows from Spark's
``binaryFile`` source, at any depth, ingested extensions only.  A file that
disappears between listing and reading is skipped rather than failing the
job.  The other readers parse one format directly with Spark's own readers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LANDING_GLOB = "*.{csv,json,txt}"


def read_landing_folder(spark: SparkSession, folder: str, glob: str = LANDING_GLOB) -> DataFrame:
    """Every ingestible file below ``folder`` as a listing row."""
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .option("ignoreMissingFiles", "true")
            .load(folder)
            .select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring lines of one split as one row, numbered by where it begins."""
    split, done = None, 0
    for batch in batches:
        table = batch.to_pydict()
        keys = list(zip(table["path"], table["split"]))
        at = 0
        while at < len(keys):
            end = next((n for n in range(at, len(keys)) if keys[n] != keys[at]), len(keys))
            if keys[at] != split:
                split, done = keys[at], 0
            content = b"\n".join([*table["line"][at:end], b""])
            yield pa.RecordBatch.from_pydict({"path": [split[0]], "chunk_no": pa.array([split[1] + done], pa.int64()),
                                              "content": pa.array([content], pa.binary())})
            done += len(content)
            at = end


def read_csv_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The bytes of large text files in pieces, each read by a task of its own:
    ``path``, ``chunk_no`` (rising in the file's order) and ``content``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(_chunks, "path string, chunk_no bigint, content binary")


def scan_csv_records(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Header CSV files as records; quotes are doubled inside values and an
    empty cell is NULL.  Without a schema every column is read as text."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def scan_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files each holding one JSON array, one record per element."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files, with the file each line came from."""
    return spark.read.text(path).selectExpr("_metadata.file_path AS file_path", "value AS line")

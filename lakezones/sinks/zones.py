"""Writers for the lake's zones.

* The raw zone is append-only, partitioned by ``day``: repeats and late
  records are kept, and a late record goes to its own, older day.
* The cleansed zone is rebuilt: a write replaces the table, partitioned by
  ``date``.

Before a partitioned write the rows are rebalanced on the partition column
(an AQE rebalance), so each day is written by a few tasks of even size
instead of every task writing a small file for every day, and a hot day is
split rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Spark's CSV writer trims edge spaces by default; text must round trip as is.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def escape_line_breaks(df: DataFrame) -> DataFrame:
    """Write the line breaks and backslashes of all text columns as ``\\n``,
    ``\\r`` and ``\\s``, so that a CSV record is one line and large files can
    be split; :func:`lakezones.sources.zones.restore_line_breaks` undoes it."""
    return df.select(*[
        F.replace(F.replace(F.replace(F.col(f"`{f.name}`"), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")),
                  F.lit("\r"), F.lit("\\r")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
        for f in df.schema])


def _balanced(df: DataFrame, column: str) -> DataFrame:
    return df.hint("rebalance", column)


def write_cleansed(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the cleansed table at ``path``, partitioned by ``date``."""
    rows = escape_line_breaks(df) if fmt == "csv" else df
    writer = _balanced(rows, "date").write.mode("overwrite").partitionBy("date")
    if fmt == "csv":
        writer.options(**_CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def append_raw_csv(df: DataFrame, path: str) -> None:
    """Append text rows to a raw-zone dataset as header CSV, by ``day``.

    Quotes inside values are doubled and line breaks escaped, so every text
    round trips exactly through the raw-zone reader."""
    (_balanced(escape_line_breaks(df), "day").write.mode("append").partitionBy("day")
        .options(**_CSV_WRITE_OPTIONS).csv(path))


def append_json_lines(df: DataFrame, path: str, partition: str = "day") -> None:
    """Append rows as JSON lines partitioned by ``partition``; arrays and
    non-ASCII text are kept as they are."""
    (_balanced(df, partition).write.mode("append").partitionBy(partition)
        .option("ignoreNullFields", False).json(path))


def append_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Append rows to a Parquet table, optionally partitioned."""
    writer = df.write.mode("append")
    if partition:
        writer = _balanced(df, partition).write.mode("append").partitionBy(partition)
    writer.parquet(path)

"""Following document rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_keys(doc_id: str = "doc_id", text: str = "text") -> tuple[Column, Column]:
    """Two never-null values that name a document row by its id and its whole text."""
    return F.xxhash64(doc_id, text), F.hash(text, doc_id)


def packed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column, ``row``, next to its ``_key`` columns
    (see :func:`row_keys`), so that no column of ``docs`` can clash with another."""
    key, key2 = row_keys()
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("_key"), key2.alias("_key2"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from packed rows, with some ``changed`` or added."""
    kept = [changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    return rows.select(*kept, *[column.alias(c) for c, column in changed.items() if c not in docs.columns])


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by the ``_key`` and ``_key2`` columns of ``kept``.

    Of rows that repeat both id and text, one stays.  All other columns come
    through as they are.  Each key names one row, so no join key is frequent.
    """
    one = Window.partitionBy("_key", "_key2").orderBy("_key")
    rows = (packed(docs).join(kept.select("_key", "_key2"), ["_key", "_key2"], "left_semi")
            .withColumn("copy", F.row_number().over(one)).filter("copy = 1"))
    return unpacked(rows, docs)

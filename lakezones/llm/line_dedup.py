"""Removal of lines that many sites share.

Menus, licences and notices stand on page after page, but what marks them as
boilerplate is how many sites have them, not how often they occur.  Counting
distinct sites exactly for every line would shuffle every pair of line and
site.  Instead each line's sites go into a HyperLogLog sketch, which tasks
merge as they aggregate, so a line that a third of all documents have costs
one small sketch per task.  Only lines whose estimate is close to the
threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.rows import packed, row_keys, unpacked
from lakezones.session import cut_lineage

#: Lines on at least so many sites are boilerplate.
SITES = 10
#: Standard error of the sketches; estimates within 4 of it are counted exactly.
ERROR = 0.1
#: Most values (of 8 bytes) sent to every task; a larger table is joined by a shuffle.
BROADCAST_VALUES = 4_000_000


def _small(table: DataFrame, values: Column) -> DataFrame:
    """``table``, broadcast if its rows hold few enough ``values`` in all."""
    return F.broadcast(table) if (table.agg(F.sum(values)).first()[0] or 0) <= BROADCAST_VALUES else table


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """Each line of each text, as a hash without surrounding blanks, with its site and place."""
    key, key2 = row_keys()
    return (docs.select(key.alias("_key"), key2.alias("_key2"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .withColumn("line", F.trim("line")).filter("line != ''").withColumn("line", F.xxhash64("line")))


def boilerplate(docs: DataFrame, sites: int = SITES, site: str = "source") -> DataFrame:
    """Hashes of the lines that stand on at least ``sites`` distinct sites, and on how many.

    The number is exact where it is close to ``sites``, else an estimate.
    Blank lines never count; a null site is a site of its own.
    """
    lines = _lines(docs, site).select("line", "site")
    spread = cut_lineage(lines.groupBy("line").agg(F.approx_count_distinct("site", ERROR).alias("sites"))
                         .filter(F.col("sites") >= sites * (1 - 4 * ERROR)))
    near = spread.filter(F.col("sites") <= sites * (1 + 4 * ERROR)).select("line")
    exact = (lines.join(_small(near, F.lit(1)), "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
             .filter(F.col("sites") >= sites))
    return spread.filter(F.col("sites") > sites * (1 + 4 * ERROR)).unionByName(exact)


def drop_boilerplate(docs: DataFrame, sites: int = SITES, site: str = "source") -> DataFrame:
    """Cut the lines that at least ``sites`` sites share out of every text.

    All columns come through, with the new ``text`` and ``n_removed`` (added,
    or replaced if there is one), the lines cut.  Other lines keep their order
    and form; a null text stays null; a text of boilerplate alone becomes empty.
    """
    common = _small(cut_lineage(boilerplate(docs, sites, site).select("line")), F.lit(1))
    found = cut_lineage(_lines(docs, site).join(common, "line", "left_semi").groupBy("_key", "_key2")
                        .agg(F.collect_set("place").alias("cut")))
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("cut", i)), "\n")
    return unpacked(packed(docs).join(_small(found, 3 + F.size("cut")), ["_key", "_key2"], "left"), docs,
                    text=F.when(F.col("cut").isNull(), text).otherwise(kept),
                    n_removed=F.coalesce(F.size("cut"), F.lit(0)).cast("bigint"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return drop_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "text", "n_removed")

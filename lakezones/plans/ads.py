"""Ad campaigns: cleanse and reports.

``clean_ads`` types raw text, fills defaults and keeps one row per
``(ad_name, platform, objective)``: unnamed ads sharing a platform and an
objective merge into one ``Unknown Ad`` row, as do reruns of a campaign.
Undated ads are kept (their ``date`` is NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.datasets import AD_COLUMNS
from lakezones.functions.values import day_text, double_text, integer_text, money_text
from lakezones.operators.aggregate import avg_by, exact_means, ratio
from lakezones.operators.dedup import keep_first
from lakezones.operators.ranking import top_k
from lakezones.session import run_folder
from lakezones.sinks.zones import write_cleansed
from lakezones.sources.tables import raw_ads
from lakezones.sources.zones import read_cleansed

CLEANSED_COLUMNS = AD_COLUMNS + ("date",)
AD_KEY = ("ad_name", "platform", "objective")
COUNTERS = ("impressions", "clicks", "conversions")
RATIOS = ("ctr", "conversion_rate")
MONEY = ("budget", "cpc", "cost_per_conversion")
DATES = ("start_date", "end_date")

# Defaults of the filled columns; budget and cost_per_conversion stay NULL.
AD_DEFAULTS = {
    "ad_name": "Unknown Ad",
    "platform": "Unknown",
    "objective": "Unknown",
}


def typed_ad_field(c: str) -> Column:
    """A raw text column as the cleanse reads it; an unparsable value is NULL."""
    for columns, read in ((COUNTERS, integer_text), (RATIOS, double_text), (MONEY, money_text), (DATES, day_text)):
        if c in columns:
            return read(c)
    return F.col(c)


def type_ads(raw: DataFrame) -> DataFrame:
    """Raw text to typed columns; unparsable values become NULL."""
    return raw.select(*[typed_ad_field(c).alias(c) for c in AD_COLUMNS])


def fill_ad_defaults(typed: DataFrame) -> DataFrame:
    """Names to ``Unknown``; counters, ctr, cpc and conversion rate to 0."""
    cols = []
    for c in AD_COLUMNS:
        if c in AD_DEFAULTS:
            cols.append(F.coalesce(c, F.lit(AD_DEFAULTS[c])).alias(c))
        elif c in COUNTERS:
            cols.append(F.coalesce(c, F.lit(0).cast("bigint")).alias(c))
        elif c in RATIOS:
            cols.append(F.coalesce(c, F.lit(0.0)).alias(c))
        elif c == "cpc":
            cols.append(F.coalesce(c, F.lit(0).cast("decimal(18,2)")).alias(c))
        else:
            cols.append(F.col(c))
    return typed.select(*cols, F.col("start_date").alias("date"))


def filled_ads(raw: DataFrame) -> DataFrame:
    return fill_ad_defaults(type_ads(raw))


def dedup_ads(filled: DataFrame) -> DataFrame:
    """One row per ad key; the survivor is the smallest by start_date, ad_id,
    then the other columns in table order, NULL last."""
    rest = [c for c in AD_COLUMNS if c not in ("start_date", "ad_id")]
    order = [F.col(c).asc_nulls_last() for c in ("start_date", "ad_id", *rest)]
    return keep_first(filled, list(AD_KEY), order)


def clean_ads(raw: DataFrame) -> DataFrame:
    return dedup_ads(filled_ads(raw)).select(*CLEANSED_COLUMNS)


# --- reports -------------------------------------------------------------------

def ads_performance(ads: DataFrame, k: int = 10) -> DataFrame:
    """Ad names with the highest mean stored ctr (filled zeros count)."""
    means = avg_by(ads, "ad_name", "ctr", "avg_ctr")
    return top_k(means, [F.col("avg_ctr").desc_nulls_last(), F.asc("ad_name")], k)


def ctr_by_platform_objective(ads: DataFrame) -> DataFrame:
    grouped = exact_means(ads, ["platform", "objective"], "ctr", "avg_ctr", ads=F.count(F.lit(1)),
                          clicks=F.sum("clicks"), impressions=F.sum("impressions"))
    return grouped.select("platform", "objective", "ads", "avg_ctr", "clicks", "impressions",
                          (100 * ratio(F.col("clicks"), F.col("impressions"))).alias("computed_ctr"))


def ad_ratio_audit(raw: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Distinct (ad_id, ctr, clicks, impressions) whose stored ctr differs from
    100 * clicks / impressions by more than ``tolerance`` points."""
    typed = (type_ads(raw)
             .filter(F.col("ctr").isNotNull() & F.col("clicks").isNotNull()
                     & (F.col("impressions") > 0))
             .select("ad_id", "ctr", "clicks", "impressions").distinct())
    audited = typed.withColumn(
        "computed_ctr", 100 * F.col("clicks").cast("double") / F.col("impressions"))
    return (audited.filter(F.abs(F.col("ctr") - F.col("computed_ctr")) > tolerance)
                   .select("ad_id", "ctr", "computed_ctr"))


def campaign_rollup(raw: DataFrame) -> DataFrame:
    """Per campaign and ad set (``level`` is ad_set; a NULL name is one like any
    other) and per campaign (``level`` is campaign): ads, budget, clicks,
    conversions and cost = sum(clicks * cpc).  Ads that are equal once typed
    count once; ads are not merged by name."""
    ads = filled_ads(raw).select(*CLEANSED_COLUMNS).distinct()
    rolled = ads.rollup("campaign_id", "ad_set_name").agg(
        F.count(F.lit(1)).alias("ads"),
        F.sum("budget").cast("decimal(28,2)").alias("budget"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum(F.col("clicks").cast("decimal(20,0)") * F.col("cpc"))
         .cast("decimal(38,2)").alias("cost"),
        F.grouping_id().alias("_level"))
    return rolled.filter(F.col("_level") < 3).select(
        "campaign_id", "ad_set_name", F.when(F.col("_level") == 0, "ad_set").otherwise("campaign").alias("level"),
        "ads", "budget", "clicks", "conversions", "cost")


def active_ads_per_day(ads: DataFrame) -> DataFrame:
    """Ads running on each day: every day from start_date to end_date."""
    running = ads.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                         & (F.col("start_date") <= F.col("end_date")))
    days = running.select(
        F.explode(F.sequence("start_date", "end_date")).alias("day"), "platform")
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("ads"),
        F.countDistinct("platform").alias("platforms"))


def ad_dedup_merges(raw: DataFrame) -> DataFrame:
    """How many raw rows, ad ids and start days each cleansed key absorbed."""
    return filled_ads(raw).groupBy(*AD_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ad_id").alias("distinct_ad_ids"),
        F.countDistinct("start_date").alias("distinct_days"))


# --- jobs over a tables folder ----------------------------------------------------

def _cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ads(raw_ads(spark, tables_dir).select(*AD_COLUMNS))


def cleanse_ads_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse raw ads, replace the cleansed table (partitioned by date) in a
    fresh folder of this run, and return the table as stored."""
    path = run_folder(spark, "cleansed") + "/ads"
    write_cleansed(_cleansed(spark, tables_dir), path)
    return read_cleansed(spark, path, "ads")


def ads_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads_performance(_cleansed(spark, tables_dir))


def ctr_by_platform_objective_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ctr_by_platform_objective(_cleansed(spark, tables_dir))


def ad_ratio_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_ratio_audit(raw_ads(spark, tables_dir))


def campaign_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_rollup(raw_ads(spark, tables_dir))


def active_ads_per_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_ads_per_day(_cleansed(spark, tables_dir))


def ad_dedup_merges_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_dedup_merges(raw_ads(spark, tables_dir))

"""Social posts: landing by UTC day, timestamp normalisation, hashtag and
mention reports, and the mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakezones.functions.times import (epoch_millis_text, utc_day, utc_text,
                                       utc_timestamp_text)
from lakezones.operators.graph import connected_components, pagerank
from lakezones.operators.ranking import top_k
from lakezones.session import run_folder
from lakezones.sinks.zones import append_json_lines, append_table
from lakezones.sources.tables import social_posts

POST_COLUMNS = ("post_id", "user_id", "content", "hashtags", "mentions")
LANDED_SCHEMA = ("post_id string, user_id bigint, content string, hashtags array<string>, "
                 "mentions array<bigint>, posted_at timestamp, day date")


def posted_at(ts: F.Column | str) -> F.Column:
    """Instant of a post timestamp: epoch milliseconds as digits (optionally
    with a fraction of zeros) or ``yyyy-MM-dd HH:mm:ss`` read as UTC."""
    ms = epoch_millis_text(ts)
    return F.coalesce(F.timestamp_millis(ms), utc_timestamp_text(ts))


def timed_posts(posts: DataFrame) -> DataFrame:
    """Posts with ``posted_at`` and ``day``; NULL when the timestamp is unusable."""
    at = posted_at("timestamp")
    return posts.select(*POST_COLUMNS, F.col("timestamp"), at.alias("posted_at")) \
                .withColumn("day", utc_day("posted_at"))


def split_landable_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landable, quarantined) posts by whether the timestamp parses."""
    timed = timed_posts(posts)
    good = timed.filter(F.col("posted_at").isNotNull()).select(*POST_COLUMNS, "posted_at", "day")
    bad = (timed.filter(F.col("posted_at").isNull())
                .select(*POST_COLUMNS, "timestamp", F.lit("bad_timestamp").alias("reason")))
    return good, bad


def normalize_post_timestamps(posts: DataFrame) -> DataFrame:
    """Each post's timestamp as zoneless UTC text; text already in that form is
    kept, unusable values are NULL."""
    written = F.when(utc_timestamp_text("timestamp").isNotNull(), F.col("timestamp"))
    from_millis = utc_text(F.timestamp_millis(epoch_millis_text("timestamp")))
    return posts.select("post_id", F.coalesce(written, from_millis).alias("timestamp"))


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id (rows sharing a post_id are copies)."""
    return posts.dropDuplicates(["post_id"])


def post_hashtags(landed: DataFrame) -> DataFrame:
    """(post_id, user_id, day, hashtag) with hashtags lower-cased and each
    counted once per post; NULL and empty lists contribute nothing."""
    tags = (distinct_posts(landed)
            .select("post_id", "user_id", "day", F.explode("hashtags").alias("tag"))
            .filter(F.col("tag").isNotNull())
            .select("post_id", "user_id", "day", F.lower("tag").alias("hashtag")))
    return tags.distinct()


def hashtag_counts_by_day(landed: DataFrame) -> DataFrame:
    return post_hashtags(landed).groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("user_id").alias("users"))


def hashtag_trends_7day(landed: DataFrame) -> DataFrame:
    """Distinct posts per hashtag over the seven days ending on each day.

    A post has one day, so the rolling distinct count is a rolling sum of
    daily counts; the window runs over one row per (hashtag, day)."""
    daily = post_hashtags(landed).groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("posts"))
    week = (Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select("day", "hashtag", F.sum("posts").over(week).alias("posts_7d"))


def most_mentioned_users(posts: DataFrame, k: int = 20) -> DataFrame:
    mentioned = (distinct_posts(posts)
                 .select(F.col("user_id").alias("author"), F.explode("mentions").alias("user_id"))
                 .filter(F.col("user_id").isNotNull()))
    counts = mentioned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("author").alias("mentioners"))
    return top_k(counts, [F.desc("mentions"), F.asc("user_id")], k)


def mention_edges(posts: DataFrame) -> DataFrame:
    """Distinct directed (src author, dst mentioned user) pairs, no self-loops."""
    return (distinct_posts(posts)
            .select(F.col("user_id").alias("src"), F.explode("mentions").alias("dst"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()
                    & (F.col("src") != F.col("dst")))
            .distinct())


def mention_graph_components(posts: DataFrame) -> DataFrame:
    return connected_components(mention_edges(posts)).select(
        F.col("node").alias("user_id"), F.col("component"))


def mention_influence_rank(posts: DataFrame) -> DataFrame:
    """PageRank over the mention graph; nodes are every non-NULL author and
    every non-NULL mentioned user, edges the distinct author-to-mentioned pairs."""
    edges = mention_edges(posts)
    unique = distinct_posts(posts)
    nodes = (unique.select(F.col("user_id").alias("node"))
             .unionByName(unique.select(F.explode("mentions").alias("node")))
             .filter(F.col("node").isNotNull())
             .distinct())
    return pagerank(nodes, edges).select(F.col("node").alias("user_id"), "score")


# --- jobs over a tables folder ---------------------------------------------------

def land_social_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land posts as JSON lines by UTC day (quarantining unusable timestamps)
    in a fresh folder of this run; return what landed."""
    root = run_folder(spark, "raw")
    good, bad = split_landable_posts(social_posts(spark, tables_dir))
    append_json_lines(good, root + "/social_posts")
    append_table(bad, root + "/quarantine/social_posts")
    return spark.read.schema(LANDED_SCHEMA).json(root + "/social_posts").select(
        *POST_COLUMNS, "posted_at", "day")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = split_landable_posts(social_posts(spark, tables_dir))
    return good


def normalize_post_timestamps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_post_timestamps(social_posts(spark, tables_dir))


def hashtag_counts_by_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_counts_by_day(_landed(spark, tables_dir))


def hashtag_trends_7day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_trends_7day(_landed(spark, tables_dir))


def most_mentioned_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_mentioned_users(social_posts(spark, tables_dir))


def mention_graph_components_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mention_graph_components(social_posts(spark, tables_dir))


def mention_influence_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mention_influence_rank(social_posts(spark, tables_dir))

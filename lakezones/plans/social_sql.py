"""Oracle SQL (DuckDB dialect) for the social-post jobs over ``social_posts``."""

# Posts whose timestamp parses, with their instant and UTC day.
TIMED_POSTS_CTE = r"""
timed AS (
  SELECT post_id, user_id, content, hashtags, mentions,
    CASE
      WHEN regexp_full_match("timestamp", '[0-9]+(\.0*)?')
        THEN epoch_ms(TRY_CAST(split_part("timestamp", '.', 1) AS BIGINT))
      WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
    END AS posted_at
  FROM social_posts
),
landed AS (SELECT *, posted_at::DATE AS day FROM timed WHERE posted_at IS NOT NULL)"""

NORMALIZE_POST_TIMESTAMPS_SQL = "WITH " + TIMED_POSTS_CTE + """
SELECT post_id, strftime(posted_at, '%Y-%m-%d %H:%M:%S') AS "timestamp" FROM timed"""

LAND_SOCIAL_POSTS_SQL = "WITH " + TIMED_POSTS_CTE + """
SELECT post_id, user_id, content, hashtags, mentions, posted_at, day FROM landed"""

_TAGS_CTE = TIMED_POSTS_CTE + """,
posts AS (SELECT DISTINCT post_id, user_id, day, hashtags FROM landed),
tags AS (SELECT DISTINCT post_id, user_id, day, lower(tag) AS hashtag
         FROM (SELECT post_id, user_id, day, unnest(hashtags) AS tag FROM posts)
         WHERE tag IS NOT NULL)"""

HASHTAG_COUNTS_BY_DAY_SQL = "WITH " + _TAGS_CTE + """
SELECT day, hashtag, count(*) AS posts, count(DISTINCT user_id) AS users
FROM tags GROUP BY day, hashtag"""

HASHTAG_TRENDS_7DAY_SQL = "WITH " + _TAGS_CTE + """,
daily AS (SELECT hashtag, day, count(*) AS posts FROM tags GROUP BY hashtag, day)
SELECT day, hashtag, sum(posts) OVER (PARTITION BY hashtag ORDER BY day
         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS posts_7d
FROM daily"""

MOST_MENTIONED_USERS_SQL = """
WITH posts AS (SELECT DISTINCT post_id, user_id, mentions FROM social_posts),
m AS (SELECT user_id AS author, unnest(mentions) AS mentioned FROM posts)
SELECT mentioned AS user_id, count(*) AS mentions, count(DISTINCT author) AS mentioners
FROM m WHERE mentioned IS NOT NULL
GROUP BY mentioned ORDER BY mentions DESC, user_id ASC LIMIT 20"""

# Connected components by reachability: every user reaches itself and the
# neighbours of users it reaches; its component is the smallest reachable id.
MENTION_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE posts AS (SELECT DISTINCT post_id, user_id, mentions FROM social_posts),
directed AS (SELECT DISTINCT user_id AS a, m AS b
             FROM (SELECT user_id, unnest(mentions) AS m FROM posts)
             WHERE user_id IS NOT NULL AND m IS NOT NULL AND user_id <> m),
e AS (SELECT a, b FROM directed UNION SELECT b, a FROM directed),
reach(a, b) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a
)
SELECT a AS user_id, min(b) AS component FROM reach GROUP BY a"""

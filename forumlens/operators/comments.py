"""Comments: whole-text and substring pattern matches, and thank-you counts per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions import contains_pattern, full_match, utc_date
from forumlens.functions.text import THANK_YOU


def match_comments(comments: DataFrame, pattern: str = THANK_YOU, full: bool = True) -> DataFrame:
    """Comments whose entire text matches ``pattern`` (case-sensitive, untrimmed), by id.

    With the default only the exact nine characters ``thank you`` qualify; the
    literal default becomes an equality that reaches the Parquet scan.
    ``full=False`` finds the pattern anywhere in the text instead
    (``comments_containing``).
    """
    if not full:
        return comments_containing(comments, pattern)
    return (
        comments.where(F.col("comment_id").isNotNull() & F.col("text").isNotNull() & full_match("text", pattern))
        .select("comment_id", "text")
        .orderBy("comment_id")
    )


MATCH_COMMENTS_SQL = """
SELECT comment_id, text FROM comments
WHERE comment_id IS NOT NULL AND regexp_full_match(text, 'thank you') ORDER BY comment_id
"""


def comments_containing(comments: DataFrame, pattern: str = THANK_YOU) -> DataFrame:
    """Comments whose text contains ``pattern`` anywhere (case-sensitive), by id."""
    return (
        comments.where(F.col("comment_id").isNotNull() & F.col("text").isNotNull() & contains_pattern("text", pattern))
        .select("comment_id", "text")
        .orderBy("comment_id")
    )


COMMENTS_CONTAINING_SQL = """
SELECT comment_id, text FROM comments
WHERE comment_id IS NOT NULL AND contains(text, 'thank you') ORDER BY comment_id
"""


def thanked_posts(comments: DataFrame) -> DataFrame:
    """Per post: comments that are exactly ``thank you``, and the earliest of them."""
    return (
        comments.where(
            F.col("post_id").isNotNull() & F.col("comment_id").isNotNull() & full_match("text", THANK_YOU)
        )
        .groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("n_thanks"), F.min("creation_date").alias("first_thanked"))
    )


THANKED_POSTS_SQL = """
SELECT post_id, count(*) AS n_thanks, min(creation_date) AS first_thanked FROM comments
WHERE post_id IS NOT NULL AND comment_id IS NOT NULL AND text = 'thank you' GROUP BY 1
"""


def comment_activity_by_post_type(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per (UTC year, month of the comment, type of the commented post).

    Comments are counted per (post, month) before they meet the posts table,
    so a much-discussed post reaches the join as a few rows. Comments on
    unknown posts, with no post, or on posts of null type share the null group.
    """
    day = utc_date("creation_date")
    per_post_month = comments.groupBy("post_id", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    post_type = posts.where(F.col("post_id").isNotNull()).select("post_id", "post_type_id").dropDuplicates(["post_id"])
    return (
        per_post_month.join(post_type, "post_id", "left")
        .groupBy("year", "month", "post_type_id")
        .agg(F.sum("n").cast("long").alias("n_comments"))
    )


COMMENT_ACTIVITY_BY_POST_TYPE_SQL = """
SELECT CAST(year(c.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(c.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       p.post_type_id, count(*) AS n_comments
FROM comments c LEFT JOIN (SELECT DISTINCT post_id, post_type_id FROM posts) p ON c.post_id = p.post_id
GROUP BY ALL
"""


def comment_bursts(comments: DataFrame, gap_hours: float = 24) -> DataFrame:
    """``post_id, started_at, ended_at, n_comments``: each post's comments, divided where more than ``gap_hours`` pass without one.

    Comments in the same ``gap_hours`` of the calendar always belong together,
    so they are first counted per post and such slot, combining before the
    shuffle; only slots are then put in order. A post with a third of all
    comments thus weighs no more than its age. Repeated rows count again,
    comments without a post are left out.
    """
    gap = int(gap_hours * 3_600_000_000)
    if gap < 1:
        raise ValueError(f"gap_hours must be positive, got {gap_hours!r}")
    at = F.unix_micros("creation_date")
    slots = (
        comments.where("post_id IS NOT NULL AND creation_date IS NOT NULL")
        .select("post_id", at.alias("at"))
        .groupBy("post_id", F.expr(f"(at - pmod(at, {gap})) div {gap}").alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("post_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    return (
        slots.withColumn("begins", begins.cast("long"))
        .withColumn("burst", F.sum("begins").over(in_order))
        .groupBy("post_id", "burst")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_comments"))
        .select("post_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "n_comments")
    )


COMMENT_BURSTS_SQL = """
WITH c AS (SELECT post_id, creation_date, lag(creation_date) OVER w AS before
           FROM comments WHERE post_id IS NOT NULL WINDOW w AS (PARTITION BY post_id ORDER BY creation_date)),
b AS (SELECT *, count(*) FILTER (before IS NULL OR creation_date - before > INTERVAL 24 HOURS) OVER (
        PARTITION BY post_id ORDER BY creation_date ROWS UNBOUNDED PRECEDING) AS burst FROM c)
SELECT post_id, min(creation_date) AS started_at, max(creation_date) AS ended_at, count(*) AS n_comments
FROM b GROUP BY post_id, burst
"""

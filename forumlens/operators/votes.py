"""Votes: upvote selection, counts per post, rankings and monthly breakdowns.

An upvote is a vote of type 2 on a non-null post id; other types are ignored,
not subtracted. One post can hold a large share of all votes: every count
here aggregates map-side first, so the shuffle carries one partial count per
post and task, not one row per vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions import utc_date, utc_day_start
from forumlens.operators.ranking import top_k_with_ties

ACCEPTED = 1
UPVOTE = 2
DOWNVOTE = 3


def upvote_votes(votes: DataFrame) -> DataFrame:
    """The upvote rows: ``vote_id, post_id, creation_date``."""
    return votes.where((F.col("vote_type_id") == UPVOTE) & F.col("post_id").isNotNull()).select(
        "vote_id", "post_id", "creation_date"
    )


UPVOTE_VOTES_SQL = """
SELECT vote_id, post_id, creation_date FROM votes WHERE vote_type_id = 2 AND post_id IS NOT NULL
"""


def upvotes_per_post(votes: DataFrame) -> DataFrame:
    """Upvotes per post id (unknown posts included, unvoted posts absent)."""
    return upvote_votes(votes).groupBy("post_id").agg(F.count(F.lit(1)).alias("upvotes"))


UPVOTES_PER_POST_SQL = """
SELECT post_id, count(*) AS upvotes FROM votes WHERE vote_type_id = 2 AND post_id IS NOT NULL GROUP BY 1
"""


def posts_by_upvotes(votes: DataFrame) -> DataFrame:
    """Every upvoted post id, most upvotes first, ties by ascending id (a total order)."""
    return upvotes_per_post(votes).select("upvotes", "post_id").orderBy(F.col("upvotes").desc(), "post_id")


POSTS_BY_UPVOTES_SQL = f"""
SELECT upvotes, post_id FROM ({UPVOTES_PER_POST_SQL}) ORDER BY upvotes DESC, post_id
"""


def top_upvoted_posts(votes: DataFrame, k: int = 100) -> DataFrame:
    """The k most upvoted post ids with every post tied at the cut: ``rank, post_id, upvotes``."""
    return (
        top_k_with_ties(upvotes_per_post(votes), "upvotes", k)
        .select("rank", "post_id", "upvotes")
        .orderBy("rank", "post_id")
    )


TOP_UPVOTED_POSTS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, post_id, upvotes FROM (
  SELECT *, rank() OVER (ORDER BY upvotes DESC) AS rank FROM ({UPVOTES_PER_POST_SQL}))
WHERE rank <= {{k}} ORDER BY rank, post_id
"""


def top_upvoted_questions(posts: DataFrame, votes: DataFrame, k: int = 50) -> DataFrame:
    """The k questions with the most upvotes, with title and tags, ties at the cut kept."""
    questions = posts.where(F.col("post_type_id") == 1)
    ids = questions.select("post_id").distinct()
    winners = top_k_with_ties(upvotes_per_post(votes).join(ids, "post_id"), "upvotes", k)
    # Titles and tags are fetched for the winners only.
    described = questions.select("post_id", "title", "tags").join(winners, "post_id").dropDuplicates(["post_id"])
    return (
        described.select("rank", F.col("post_id").alias("question_id"), "upvotes", "title", "tags")
        .orderBy("rank", "question_id")
    )


TOP_UPVOTED_QUESTIONS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, question_id, upvotes, title, tags FROM (
  SELECT q.post_id AS question_id, u.upvotes, q.title, q.tags, rank() OVER (ORDER BY u.upvotes DESC) AS rank
  FROM ({UPVOTES_PER_POST_SQL}) u
  JOIN (SELECT DISTINCT post_id, title, tags FROM posts WHERE post_type_id = 1) q ON u.post_id = q.post_id)
WHERE rank <= {{k}} ORDER BY rank, question_id
"""


def daily_upvotes(votes: DataFrame) -> DataFrame:
    """Upvotes and distinct upvoted posts per UTC day: ``day_start, n_upvotes, n_posts``."""
    return (
        upvote_votes(votes)
        .groupBy(utc_day_start("creation_date").alias("day_start"))
        .agg(F.count(F.lit(1)).alias("n_upvotes"), F.count_distinct("post_id").alias("n_posts"))
    )


DAILY_UPVOTES_SQL = """
SELECT date_trunc('day', creation_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start,
       count(*) AS n_upvotes, count(DISTINCT post_id) AS n_posts
FROM votes WHERE vote_type_id = 2 AND post_id IS NOT NULL GROUP BY 1
"""


def vote_type_month_counts(votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Votes per (UTC year, month, vote type), every vote counted, with the type's name."""
    day = utc_date("creation_date")
    counts = votes.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), "vote_type_id"
    ).agg(F.count(F.lit(1)).alias("n_votes"))
    names = vote_types.select("vote_type_id", F.col("name").alias("type_name"))
    return counts.join(names, "vote_type_id", "left").select(
        "year", "month", "vote_type_id", "type_name", "n_votes"
    )


VOTE_TYPE_MONTH_COUNTS_SQL = """
SELECT c.year, c.month, c.vote_type_id, t.name AS type_name, c.n_votes FROM (
  SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS month, vote_type_id, count(*) AS n_votes
  FROM votes GROUP BY ALL) c
LEFT JOIN vote_types t ON c.vote_type_id = t.vote_type_id
"""


def upvotes_by_post_type_month(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Upvotes per (UTC year, month of the vote, type of the voted post).

    Votes are first counted per (post, month), which shrinks a popular post to
    a few rows per month before it meets the posts table. Unknown posts and
    posts of null type share the null group.
    """
    day = utc_date("creation_date")
    per_post_month = (
        upvote_votes(votes)
        .groupBy("post_id", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    post_type = posts.select("post_id", "post_type_id").dropDuplicates(["post_id"])
    return (
        per_post_month.join(post_type, "post_id", "left")
        .groupBy("year", "month", "post_type_id")
        .agg(F.sum("n").cast("long").alias("n_upvotes"))
    )


UPVOTES_BY_POST_TYPE_MONTH_SQL = """
SELECT CAST(year(v.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(v.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       p.post_type_id, count(*) AS n_upvotes
FROM votes v LEFT JOIN (SELECT DISTINCT post_id, post_type_id FROM posts) p ON v.post_id = p.post_id
WHERE v.vote_type_id = 2 AND v.post_id IS NOT NULL GROUP BY ALL
"""


_HOUR = 3_600_000_000  # microseconds
_DAY_HOURS = 24


def upvote_peaks(votes: DataFrame) -> DataFrame:
    """``post_id, upvotes, peak_upvotes, peak_start``: the 24 hours in which each post drew the most upvotes.

    Every span of 24 hours that begins at an upvote counts, its end excluded;
    of equal spans the earliest is named. Repeated rows count again.

    The span from an upvote on holds the upvotes of the 24 full hours from its own hour on,
    less those before it in that hour, plus those equally early in the hour a
    day later. So each upvote is a step in two hours, its own and the one a
    day before, and one running sum over a (post, hour) gives all its spans. A
    post with a large share of all votes is spread over as many tasks as it has hours.
    """
    at = upvote_votes(votes).select("post_id", F.unix_micros("creation_date").alias("at"))
    hour = F.expr(f"(at - pmod(at, {_HOUR})) div {_HOUR}")
    next_day = Window.partitionBy("post_id").orderBy("hour").rangeBetween(0, _DAY_HOURS - 1)
    full_hours = (
        at.groupBy("post_id", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("post_id", "hour", (F.col("hour") * _HOUR - 1).alias("at"), F.sum("n").over(next_day).alias("step"), F.lit(False).alias("starts"))
    )

    def step(days_back: int, size: int) -> F.Column:
        return F.struct(
            (hour - days_back * _DAY_HOURS).alias("hour"),
            (F.col("at") - days_back * _DAY_HOURS * _HOUR).alias("at"),
            F.lit(size).cast("long").alias("step"),
            F.lit(days_back == 0).alias("starts"),
        )

    steps = at.select("post_id", F.inline(F.array(step(0, -1), step(1, 1))))
    before = Window.partitionBy("post_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    spans = steps.unionByName(full_hours).withColumn("span", F.sum("step").over(before)).where("starts")
    best = F.max(F.struct("span", (-F.col("at")).alias("minus_at")))
    return (
        spans.groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("upvotes"), best.alias("best"))
        .select("post_id", "upvotes", F.col("best.span").alias("peak_upvotes"), F.timestamp_micros(-F.col("best.minus_at")).alias("peak_start"))
    )


UPVOTE_PEAKS_SQL = f"""
WITH s AS (
  SELECT post_id, creation_date, count(*) OVER (
    PARTITION BY post_id ORDER BY creation_date RANGE BETWEEN CURRENT ROW AND INTERVAL 86399999999 MICROSECONDS FOLLOWING) AS n
  FROM ({UPVOTE_VOTES_SQL}))
SELECT post_id, count(*) AS upvotes, max(n) AS peak_upvotes, arg_max(creation_date, (n, -epoch_us(creation_date))) AS peak_start
FROM s GROUP BY post_id
"""

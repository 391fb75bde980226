"""One row per post with its votes, score, comments, answers and latest activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.posts import ANSWER
from forumlens.operators.votes import ACCEPTED, DOWNVOTE, UPVOTE


def post_scorecard(posts: DataFrame, votes: DataFrame, comments: DataFrame) -> DataFrame:
    """``post_id, post_type_id, upvotes, downvotes, score, accepted, n_comments, n_answers, last_activity`` per post.

    Posts, answers, votes and comments each become rows of one shape, keyed by
    the post they tell about, and a single aggregation adds them up. It
    combines before its shuffle, so a post with a large share of all votes
    reaches it as one row per task, and no join can be skewed. Copies of a
    post count once, repeated votes and comments count again. Votes and
    comments on unknown posts are left out. ``last_activity`` is the latest
    vote of any type or comment.
    """
    number = {"long": F.lit(0).cast("long"), "int": F.lit(None).cast("int"), "timestamp": F.lit(None).cast("timestamp")}

    def facts(post_id: str, **known: F.Column) -> F.Column:
        shape = {
            "found": "long", "post_type_id": "int", "upvotes": "long", "downvotes": "long", "accepted": "long",
            "n_comments": "long", "n_answers": "long", "last_activity": "timestamp",
        }
        return F.struct(F.col(post_id).alias("post_id"), *[known.get(c, number[t]).cast(t).alias(c) for c, t in shape.items()])

    distinct_posts = posts.select("post_id", "post_type_id", "parent_id").dropDuplicates(["post_id"])
    own = facts("post_id", found=F.lit(1), post_type_id=F.col("post_type_id"))
    answers = facts("parent_id", n_answers=(F.col("post_type_id") == ANSWER).cast("long"))
    vote = facts(
        "post_id",
        upvotes=F.coalesce(F.col("vote_type_id") == UPVOTE, F.lit(False)),
        downvotes=F.coalesce(F.col("vote_type_id") == DOWNVOTE, F.lit(False)),
        accepted=F.coalesce(F.col("vote_type_id") == ACCEPTED, F.lit(False)),
        last_activity=F.col("creation_date"),
    )
    rows = (
        distinct_posts.select(F.inline(F.array(own, answers)))
        .unionByName(votes.select(F.inline(F.array(vote))))
        .unionByName(comments.select(F.inline(F.array(facts("post_id", n_comments=F.lit(1), last_activity=F.col("creation_date"))))))
    )
    totals = rows.where("post_id IS NOT NULL").groupBy("post_id").agg(
        F.sum("found").alias("found"),
        F.max("post_type_id").alias("post_type_id"),
        F.max("last_activity").alias("last_activity"),
        F.max("accepted").alias("accepted"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("upvotes", "downvotes", "n_comments", "n_answers")],
    )
    return totals.where("found > 0").select(
        "post_id", "post_type_id", "upvotes", "downvotes", (F.col("upvotes") - F.col("downvotes")).alias("score"),
        (F.col("accepted") > 0).alias("accepted"), "n_comments", "n_answers", "last_activity",
    )


POST_SCORECARD_SQL = """
WITH p AS (SELECT post_id, any_value(post_type_id) AS post_type_id, any_value(parent_id) AS parent_id FROM posts GROUP BY 1),
v AS (SELECT post_id, count(*) FILTER (vote_type_id = 2) AS upvotes, count(*) FILTER (vote_type_id = 3) AS downvotes,
             count(*) FILTER (vote_type_id = 1) > 0 AS accepted, max(creation_date) AS voted FROM votes GROUP BY 1),
c AS (SELECT post_id, count(*) AS n_comments, max(creation_date) AS commented FROM comments GROUP BY 1),
a AS (SELECT parent_id AS post_id, count(*) AS n_answers FROM p WHERE post_type_id = 2 GROUP BY 1)
SELECT p.post_id, p.post_type_id, coalesce(upvotes, 0) AS upvotes, coalesce(downvotes, 0) AS downvotes,
       coalesce(upvotes, 0) - coalesce(downvotes, 0) AS score, coalesce(accepted, false) AS accepted,
       coalesce(n_comments, 0) AS n_comments, coalesce(n_answers, 0) AS n_answers, greatest(voted, commented) AS last_activity
FROM p LEFT JOIN v USING (post_id) LEFT JOIN c USING (post_id) LEFT JOIN a USING (post_id)
"""

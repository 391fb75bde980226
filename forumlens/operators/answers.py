"""The answers that readers and askers prefer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators.posts import ANSWER, QUESTION
from forumlens.operators.votes import ACCEPTED, UPVOTE


def _answers(posts: DataFrame) -> DataFrame:
    """``answer_id, question_id`` of every answer, once."""
    found = posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull() & F.col("post_id").isNotNull())
    return found.select(F.col("post_id").alias("answer_id"), F.col("parent_id").alias("question_id")).dropDuplicates(["answer_id"])


def best_answers(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Each answered question with the answer to show first: an accepted one, else the most upvoted, else the oldest id.

    Returns ``question_id, title, question_body, answer_id, answer_body,
    accepted, upvotes, n_answers``. The choice is made on ids and counts alone;
    titles and bodies are fetched for the winners only.
    """
    counted = votes.where(F.col("vote_type_id").isin(ACCEPTED, UPVOTE) & F.col("post_id").isNotNull()).groupBy(F.col("post_id").alias("answer_id")).agg(
        F.count_if(F.col("vote_type_id") == UPVOTE).alias("upvotes"), (F.count_if(F.col("vote_type_id") == ACCEPTED) > 0).alias("accepted")
    )
    first = F.struct(F.coalesce("accepted", F.lit(False)).alias("accepted"), F.coalesce("upvotes", F.lit(0)).alias("upvotes"), (-F.col("answer_id")).alias("minus_id"))
    chosen = _answers(posts).join(counted, "answer_id", "left").groupBy("question_id").agg(F.max(first).alias("best"), F.count(F.lit(1)).alias("n_answers"))
    chosen = chosen.select("question_id", (-F.col("best.minus_id")).alias("answer_id"), "best.accepted", "best.upvotes", "n_answers")
    questions = posts.where(F.col("post_type_id") == QUESTION).select(F.col("post_id").alias("question_id"), "title", F.col("body").alias("question_body"))
    bodies = posts.where(F.col("post_type_id") == ANSWER).select(F.col("post_id").alias("answer_id"), F.col("body").alias("answer_body"))
    return (
        chosen.join(questions, "question_id")
        .join(bodies, "answer_id")
        .dropDuplicates(["question_id"])  # copies of a question or an answer
        .select("question_id", "title", "question_body", "answer_id", "answer_body", "accepted", "upvotes", "n_answers")
    )


_ANSWERS_SQL = """
a AS (SELECT post_id AS answer_id, any_value(parent_id) AS question_id FROM posts
      WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY 1)
"""

BEST_ANSWERS_SQL = f"""
WITH {_ANSWERS_SQL},
q AS (SELECT post_id AS question_id, any_value(title) AS title, any_value(body) AS question_body FROM posts WHERE post_type_id = 1 GROUP BY 1),
b AS (SELECT post_id AS answer_id, any_value(body) AS answer_body FROM posts WHERE post_type_id = 2 GROUP BY 1),
v AS (SELECT post_id AS answer_id, count(*) FILTER (vote_type_id = 2) AS upvotes, count(*) FILTER (vote_type_id = 1) > 0 AS accepted FROM votes GROUP BY 1)
SELECT question_id, title, question_body, answer_id, answer_body, coalesce(accepted, false) AS accepted, coalesce(upvotes, 0) AS upvotes,
       count(*) OVER (PARTITION BY question_id) AS n_answers
FROM a JOIN q USING (question_id) LEFT JOIN b USING (answer_id) LEFT JOIN v USING (answer_id)
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY coalesce(accepted, false) DESC, coalesce(upvotes, 0) DESC, answer_id) = 1
"""


def answer_score_at_acceptance(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """How an accepted answer and its best rival stood at the moment of acceptance.

    Returns ``answer_id, question_id, accepted_at, upvotes_then,
    best_rival_then, upvotes``. The first acceptance counts, and upvotes of the
    same moment count as cast before it. ``best_rival_then`` is the highest
    count among the question's other answers, null where there are none.

    No answer is compared with another. In the order of a question's votes, a
    running maximum names the leading answer. The runner-up's count is a running
    maximum too: of the counts of answers that do not lead when they are voted
    for, and of a leader's count when it is overtaken. A rival of the leader is
    the runner-up, a rival of any other answer is the leader.
    """
    answers = _answers(posts)
    accepted = (
        votes.where(F.col("vote_type_id") == ACCEPTED)
        .groupBy(F.col("post_id").alias("answer_id"))
        .agg(F.min("creation_date").alias("accepted_at"))
        .join(answers, "answer_id")
    )
    n_answers = answers.groupBy("question_id").agg(F.count(F.lit(1)).alias("n_answers"))
    upvotes = (
        votes.where((F.col("vote_type_id") == UPVOTE) & F.col("post_id").isNotNull())
        .groupBy(F.col("post_id").alias("answer_id"), F.col("creation_date").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(answers.join(accepted.select("question_id"), "question_id", "left_semi"), "answer_id")
    )
    so_far = Window.partitionBy("answer_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    votes_cast = upvotes.select("question_id", "answer_id", "at", F.lit(False).alias("asks"), F.sum("n").over(so_far).alias("count"))
    moments = accepted.select("question_id", "answer_id", F.col("accepted_at").alias("at"), F.lit(True).alias("asks"), F.lit(None).cast("long").alias("count"))

    in_order = Window.partitionBy("question_id").orderBy("at", "asks", "answer_id")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leader = F.max(F.when(~F.col("asks"), F.struct("count", "answer_id"))).over(until_now)
    overtaken = F.col("before.answer_id") != F.col("leader.answer_id")
    behind = F.when(F.col("answer_id") != F.col("leader.answer_id"), F.col("count")).when(overtaken, F.col("before.count"))
    rivals = (
        votes_cast.unionByName(moments)
        .withColumn("leader", leader)
        .withColumn("before", F.lag("leader").over(in_order))
        .withColumn("behind", F.when(~F.col("asks"), behind))
        .withColumn("runner_up", F.max("behind").over(until_now))
        .where("asks")
        .select("answer_id", F.when(F.col("answer_id") == F.col("leader.answer_id"), F.col("runner_up")).otherwise(F.col("leader.count")).alias("rival"))
    )
    own = upvotes.join(accepted.select("answer_id", "accepted_at"), "answer_id").groupBy("answer_id").agg(
        F.sum(F.when(F.col("at") <= F.col("accepted_at"), F.col("n"))).alias("upvotes_then"), F.sum("n").alias("upvotes")
    )
    return (
        accepted.join(rivals, "answer_id")
        .join(own, "answer_id", "left")
        .join(n_answers, "question_id")
        .select(
            "answer_id", "question_id", "accepted_at", F.coalesce("upvotes_then", F.lit(0)).alias("upvotes_then"),
            F.when(F.col("n_answers") > 1, F.coalesce("rival", F.lit(0))).alias("best_rival_then"), F.coalesce("upvotes", F.lit(0)).alias("upvotes"),
        )
    )


ANSWER_SCORE_AT_ACCEPTANCE_SQL = f"""
WITH {_ANSWERS_SQL},
c AS (SELECT answer_id, question_id, min(creation_date) AS accepted_at FROM votes JOIN a ON post_id = answer_id WHERE vote_type_id = 1 GROUP BY ALL),
r AS (SELECT c.answer_id, c.question_id, accepted_at, a.answer_id AS other,
             count(*) FILTER (v.creation_date <= accepted_at) AS then_, count(v.post_id) AS all_
      FROM c JOIN a USING (question_id) LEFT JOIN votes v ON v.post_id = a.answer_id AND v.vote_type_id = 2 GROUP BY ALL)
SELECT answer_id, question_id, accepted_at, max(then_) FILTER (other = answer_id) AS upvotes_then,
       max(then_) FILTER (other <> answer_id) AS best_rival_then, max(all_) FILTER (other = answer_id) AS upvotes
FROM r GROUP BY ALL
"""

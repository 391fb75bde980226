"""Tag statistics: occurrences per month, distinct tags, top tags, co-occurring pairs, upvotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions import is_valid_export_time, require_year, tag_array, written_month, written_year
from forumlens.operators.duck import TAG_LIST, VALID_CREATION_DATE, WRITTEN_MONTH, WRITTEN_YEAR
from forumlens.operators.posts import QUESTION, in_year, question_tag_sets
from forumlens.operators.threads import tag_month_answers
from forumlens.operators.votes import upvotes_per_post


def _tag_occurrences(posts: DataFrame, year=None) -> DataFrame:
    """(tag, year, month) per tag occurrence on posts of any type with a valid date."""
    valid = in_year(year) if year is not None else is_valid_export_time("creation_date")
    return posts.where(valid & F.col("tags").isNotNull()).select(
        F.explode(tag_array("tags")).alias("tag"),
        written_year("creation_date").alias("year"),
        written_month("creation_date").alias("month"),
    )


def tag_month_posts(posts: DataFrame, year) -> DataFrame:
    """Tag occurrences on posts of any type per month of one year: ``tag, month, n_posts``.

    A repeated row or a tag listed twice counts twice; empty months are absent.
    """
    year = require_year(year)
    return (
        _tag_occurrences(posts, year)
        .groupBy("tag", "month")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


_TAG_OCCURRENCES_SQL = f"""
  SELECT unnest({TAG_LIST}) AS tag, {WRITTEN_YEAR} AS year, {WRITTEN_MONTH} AS month, post_type_id
  FROM posts WHERE {VALID_CREATION_DATE} AND tags IS NOT NULL
"""

TAG_MONTH_POSTS_SQL = f"""
SELECT tag, month, count(*) AS n_posts FROM ({_TAG_OCCURRENCES_SQL}) WHERE year = {{year}} GROUP BY tag, month
"""

# The same counts under the names the text round trip gives them.
RELOADED_TAG_MONTH_POSTS_SQL = f"""
SELECT tag AS name, month AS suffix, n_posts AS n FROM ({TAG_MONTH_POSTS_SQL})
"""


def tag_year_month_posts(posts: DataFrame) -> DataFrame:
    """Tag occurrences on posts of any type per calendar year and month, whole span."""
    return (
        _tag_occurrences(posts)
        .groupBy("tag", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


TAG_YEAR_MONTH_POSTS_SQL = f"""
SELECT tag, year, month, count(*) AS n_posts FROM ({_TAG_OCCURRENCES_SQL}) GROUP BY ALL
"""


def distinct_tags_per_month(posts: DataFrame) -> DataFrame:
    """Number of distinct tag texts used on posts in each (year, month)."""
    return (
        _tag_occurrences(posts)
        .distinct()
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_tags"))
    )


DISTINCT_TAGS_PER_MONTH_SQL = f"""
SELECT year, month, count(DISTINCT tag) AS n_tags FROM ({_TAG_OCCURRENCES_SQL}) GROUP BY ALL
"""


def top_tags_per_month(posts: DataFrame, year, k: int = 10) -> DataFrame:
    """For each month of one year, tags ranked by occurrences; ranks up to k, ties kept.

    The window sees one month's tag counts, which the vocabulary bounds.
    """
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    counts = tag_month_posts(posts, year)
    by_month = Window.partitionBy("month").orderBy(F.col("n_posts").desc())
    return (
        counts.withColumn("rank", F.rank().over(by_month).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "tag", "n_posts", "rank")
    )


TOP_TAGS_PER_MONTH_SQL = f"""
SELECT month, tag, n_posts, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY month ORDER BY n_posts DESC) AS rank
  FROM ({TAG_MONTH_POSTS_SQL})) WHERE rank <= {{k}}
"""


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Questions carrying each unordered pair of different tags: ``tag_a < tag_b, n_questions``.

    Each question's distinct tag set becomes one sorted array (bounded by that
    question's own tag text), and its pairs are generated inside the row by
    higher-order functions, so no join is needed before the final count.
    """
    sets = question_tag_sets(posts).groupBy("question_id").agg(
        F.array_sort(F.collect_list("tag")).alias("tags")
    )
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a, i: F.transform(
                F.slice("tags", i + 2, F.greatest(F.size("tags") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        sets.where(F.size("tags") > 1)
        .select(F.inline(pairs))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("n_questions"))
    )


_QUESTION_TAG_SETS_SQL = f"""
  SELECT DISTINCT post_id AS question_id, unnest({TAG_LIST}) AS tag FROM posts
  WHERE post_type_id = 1 AND tags IS NOT NULL
"""

TAG_PAIRS_SQL = f"""
WITH s AS ({_QUESTION_TAG_SETS_SQL})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_questions
FROM s a JOIN s b ON a.question_id = b.question_id AND a.tag < b.tag
GROUP BY ALL
"""


def tag_upvotes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per tag: questions carrying it, their upvotes, and upvotes on answers to them.

    Upvotes are counted per post first, answers are summed per question next,
    and only then do the per-question totals meet the (question, tag) rows, so
    a heavily voted or heavily answered post never forms one large join key.
    """
    up = upvotes_per_post(votes)
    answers = (
        posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
        .select(F.col("post_id").alias("answer_id"), F.col("parent_id").alias("question_id"))
        .distinct()
    )
    answer_up = (
        answers.join(up.withColumnRenamed("post_id", "answer_id"), "answer_id")
        .groupBy("question_id")
        .agg(F.sum("upvotes").alias("answer_upvotes"))
    )
    question_up = up.select(F.col("post_id").alias("question_id"), F.col("upvotes").alias("question_upvotes"))
    per_question = (
        question_tag_sets(posts)
        .join(question_up, "question_id", "left")
        .join(answer_up, "question_id", "left")
    )
    return per_question.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.coalesce(F.sum("question_upvotes"), F.lit(0)).cast("long").alias("question_upvotes"),
        F.coalesce(F.sum("answer_upvotes"), F.lit(0)).cast("long").alias("answer_upvotes"),
    )


TAG_UPVOTES_SQL = f"""
WITH s AS ({_QUESTION_TAG_SETS_SQL}),
up AS (SELECT post_id, count(*) AS upvotes FROM votes WHERE vote_type_id = 2 AND post_id IS NOT NULL GROUP BY 1),
ans AS (SELECT DISTINCT post_id AS answer_id, parent_id AS question_id FROM posts
        WHERE post_type_id = 2 AND parent_id IS NOT NULL),
aup AS (SELECT question_id, sum(upvotes) AS answer_upvotes FROM ans JOIN up ON ans.answer_id = up.post_id GROUP BY 1)
SELECT tag, count(*) AS n_questions,
       CAST(coalesce(sum(up.upvotes), 0) AS BIGINT) AS question_upvotes,
       CAST(coalesce(sum(aup.answer_upvotes), 0) AS BIGINT) AS answer_upvotes
FROM s LEFT JOIN up ON s.question_id = up.post_id LEFT JOIN aup ON s.question_id = aup.question_id
GROUP BY tag
"""


def tag_answer_rate(posts: DataFrame, year) -> DataFrame:
    """Per tag and month of one year: questions asked, answers given, answers per question."""
    year = require_year(year)
    asked = (
        posts.where((F.col("post_type_id") == QUESTION) & in_year(year))
        .select(F.explode(tag_array("tags")).alias("tag"), written_month("creation_date").alias("month"))
        .groupBy("tag", "month")
        .agg(F.count(F.lit(1)).alias("n_questions"))
    )
    answered = tag_month_answers(posts, year)
    joined = asked.join(answered, ["tag", "month"], "full_outer")
    n_q = F.coalesce(F.col("n_questions"), F.lit(0)).cast("long")
    n_a = F.coalesce(F.col("n_answers"), F.lit(0)).cast("long")
    return joined.select(
        "tag",
        "month",
        n_q.alias("n_questions"),
        n_a.alias("n_answers"),
        F.when(n_q > 0, n_a / n_q).alias("answers_per_question"),
    )


TAG_ANSWER_RATE_SQL = f"""
WITH q AS (SELECT tag, month, count(*) AS n_questions FROM ({_TAG_OCCURRENCES_SQL})
           WHERE year = {{year}} AND post_type_id = 1 GROUP BY ALL),
a AS (SELECT tag, {WRITTEN_MONTH} AS month, count(*) AS n_answers
      FROM posts p JOIN (SELECT post_id AS question_id, unnest({TAG_LIST}) AS tag FROM posts
                         WHERE post_type_id = 1 AND post_id IS NOT NULL AND length(tags) > 0) t
        ON p.parent_id = t.question_id
      WHERE p.post_type_id = 2 AND {VALID_CREATION_DATE} AND {WRITTEN_YEAR} = {{year}} GROUP BY ALL)
SELECT coalesce(q.tag, a.tag) AS tag, coalesce(q.month, a.month) AS month,
       coalesce(n_questions, 0) AS n_questions, coalesce(n_answers, 0) AS n_answers,
       CASE WHEN coalesce(n_questions, 0) > 0 THEN coalesce(n_answers, 0) / n_questions END AS answers_per_question
FROM q FULL OUTER JOIN a ON q.tag = a.tag AND q.month = a.month
"""


def tag_trends(posts: DataFrame) -> DataFrame:
    """``tag, year, month, n_posts, last_12, previous_12, growth``: each tag's use over a year against the year before.

    Every month from a tag's first use to the last month in which any tag
    occurs has a row, unused months included, unless both sums are 0.
    ``growth`` is null when the earlier sum is 0 and -1 once a tag is out of use.

    Counting comes first, so windows only see one row per tag and month.
    """
    counts = tag_year_month_posts(posts).select("tag", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "n_posts")
    last_month = counts.select(F.max("at")).scalar()
    in_order = Window.partitionBy("tag").orderBy("at")
    # A month is followed by the unused months up to the tag's next one.
    months = F.sequence("at", F.coalesce(F.lead("at").over(in_order) - 1, last_month))
    dense = counts.withColumn("months", months).select("tag", F.posexplode("months").alias("unused", "at"), "n_posts")
    dense = dense.withColumn("n_posts", F.when(F.col("unused") == 0, F.col("n_posts")).otherwise(0))

    def total(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum("n_posts").over(in_order.rowsBetween(first, last)), F.lit(0))

    growth = F.when(F.col("previous_12") > 0, F.col("last_12") / F.col("previous_12") - 1)
    return (
        dense.select("tag", "at", "n_posts", total(-11, 0).alias("last_12"), total(-23, -12).alias("previous_12"))
        .where("last_12 > 0 OR previous_12 > 0")
        .select(
            "tag", F.expr("CAST(at DIV 12 AS INT)").alias("year"), (F.col("at") % 12 + 1).alias("month"),
            "n_posts", "last_12", "previous_12", growth.alias("growth"),
        )
    )


TAG_TRENDS_SQL = f"""
WITH c AS (SELECT tag, year * 12 + month - 1 AS m, n_posts FROM ({TAG_YEAR_MONTH_POSTS_SQL})),
d AS (SELECT tag, unnest(range(min(m), (SELECT max(m) + 1 FROM c))) AS m FROM c GROUP BY tag),
s AS (SELECT d.tag, d.m, coalesce(max(n.n_posts) FILTER (n.m = d.m), 0) AS n_posts,
             CAST(coalesce(sum(n.n_posts) FILTER (n.m > d.m - 12), 0) AS BIGINT) AS last_12,
             CAST(coalesce(sum(n.n_posts) FILTER (n.m <= d.m - 12), 0) AS BIGINT) AS previous_12
      FROM d LEFT JOIN c n ON n.tag = d.tag AND n.m BETWEEN d.m - 23 AND d.m GROUP BY ALL)
SELECT tag, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, n_posts, last_12, previous_12,
       CASE WHEN previous_12 > 0 THEN last_12 / previous_12 - 1 END AS growth
FROM s WHERE last_12 > 0 OR previous_12 > 0
"""


def tag_spellings(posts: DataFrame) -> DataFrame:
    """``tag, canonical_tag, n_posts, n_posts_merged``: tags that differ only in case, white space, ``-`` or ``_``.

    The spelling on most posts is the one to keep, ties going to the first in
    code point order. Posts count once, whatever their copies or repeated tags.
    A tag without letters or signs besides those is a group of its own kind.
    """
    base = F.regexp_replace(F.lower("tag"), r"[\s\p{Z}_-]+", "")
    used = posts.where("post_id IS NOT NULL").select("post_id", F.explode(tag_array("tags")).alias("tag")).distinct().withColumn("base", base)
    merged = used.groupBy("base").agg(F.countDistinct("post_id").alias("n_posts_merged"))
    spellings = used.groupBy("base", "tag").agg(F.count(F.lit(1)).alias("n_posts"))
    most_used = Window.partitionBy("base").orderBy(F.col("n_posts").desc(), "tag")
    return (
        spellings.withColumn("canonical_tag", F.first("tag").over(most_used))
        .join(merged, "base")
        .select("tag", "canonical_tag", "n_posts", "n_posts_merged")
    )


TAG_SPELLINGS_SQL = f"""
WITH u AS (SELECT DISTINCT post_id, tag, regexp_replace(lower(tag), '[\\s_-]+', '', 'g') AS base
           FROM (SELECT post_id, unnest({TAG_LIST}) AS tag FROM posts WHERE tags IS NOT NULL)),
m AS (SELECT base, count(DISTINCT post_id) AS n_posts_merged FROM u GROUP BY 1),
s AS (SELECT base, tag, count(*) AS n_posts FROM u GROUP BY ALL)
SELECT tag, first_value(tag) OVER (PARTITION BY base ORDER BY n_posts DESC, tag) AS canonical_tag, n_posts, n_posts_merged
FROM s JOIN m USING (base)
"""

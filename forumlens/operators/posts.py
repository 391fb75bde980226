"""Row-level views of the posts table: calendar fields, tag rows, questions, answers, rejects.

Questions are posts of type 1 and answers posts of type 2; an answer names
its question in ``parent_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions import (
    export_month,
    export_time,
    export_year,
    is_valid_export_time,
    require_year,
    tag_array,
    written_month,
    written_year,
)
from forumlens.operators.duck import TAG_LIST, VALID_CREATION_DATE, WRITTEN_MONTH, WRITTEN_YEAR

QUESTION = 1
ANSWER = 2


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per (post row, tag occurrence): ``post_id, tag, position`` (1-based)."""
    return posts.select(
        "post_id", F.posexplode(tag_array("tags")).alias("position0", "tag")
    ).select("post_id", "tag", (F.col("position0") + 1).cast("int").alias("position"))


POST_TAGS_SQL = f"""
SELECT post_id, unnest(t) AS tag, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS position
FROM (SELECT post_id, {TAG_LIST} AS t FROM posts WHERE tags IS NOT NULL)
"""


def post_calendar(posts: DataFrame) -> DataFrame:
    """Posts with a valid creation date and its written year and month."""
    return posts.where(is_valid_export_time("creation_date")).select(
        "post_id",
        "post_type_id",
        written_year("creation_date").alias("year"),
        written_month("creation_date").alias("month"),
    )


POST_CALENDAR_SQL = f"""
SELECT post_id, post_type_id, {WRITTEN_YEAR} AS year, {WRITTEN_MONTH} AS month
FROM posts WHERE {VALID_CREATION_DATE}
"""


def in_year(year: int, column: str = "creation_date"):
    """Predicate: ``column`` is a valid export time within ``year``.

    The ``startswith`` prefix is a plain string predicate that the Parquet
    reader can push down; the validity check then runs on the survivors.
    """
    year = require_year(year)
    if not 0 <= year <= 9999:
        return F.lit(False)
    return F.col(column).startswith(f"{year:04d}-") & is_valid_export_time(column)


def posts_in_year(posts: DataFrame, year) -> DataFrame:
    """Posts created in one calendar year, with their month."""
    year = require_year(year)
    return posts.where(in_year(year)).select(
        "post_id", "post_type_id", "parent_id", "tags", written_month("creation_date").alias("month")
    )


POSTS_IN_YEAR_SQL = f"""
SELECT post_id, post_type_id, parent_id, tags, {WRITTEN_MONTH} AS month
FROM posts WHERE {VALID_CREATION_DATE} AND {WRITTEN_YEAR} = {{year}}
"""


def tagged_questions(posts: DataFrame) -> DataFrame:
    """Questions with a non-empty tag text, keyed by question id (tags unparsed)."""
    return posts.where(
        (F.col("post_type_id") == QUESTION) & F.col("post_id").isNotNull() & (F.length("tags") > 0)
    ).select(F.col("post_id").alias("question_id"), "tags")


TAGGED_QUESTIONS_SQL = """
SELECT post_id AS question_id, tags FROM posts
WHERE post_type_id = 1 AND post_id IS NOT NULL AND length(tags) > 0
"""


def answers_by_question(posts: DataFrame) -> DataFrame:
    """Answers keyed by the question they answer, with their own id and unparsed date."""
    return posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id"), F.col("post_id").alias("answer_id"), "creation_date"
    )


ANSWERS_BY_QUESTION_SQL = """
SELECT parent_id AS question_id, post_id AS answer_id, creation_date FROM posts
WHERE post_type_id = 2 AND parent_id IS NOT NULL
"""


def question_tag_rows(posts: DataFrame) -> DataFrame:
    """``(question_id, tag)`` for every tag occurrence of every tagged question row."""
    return tagged_questions(posts).select("question_id", F.explode(tag_array("tags")).alias("tag"))


def question_tag_sets(posts: DataFrame) -> DataFrame:
    """``(question_id, tag)``, distinct: the tag set of each question id.

    Copies of a question collapse in the map-side partial aggregate, so a
    question repeated many times costs no more shuffle than one copy.
    """
    return (
        posts.where((F.col("post_type_id") == QUESTION) & F.col("post_id").isNotNull())
        .select(F.col("post_id").alias("question_id"), F.explode(tag_array("tags")).alias("tag"))
        .distinct()
    )


def posts_rejected_rows(posts: DataFrame) -> DataFrame:
    """Posts a job cannot fully use, with the first reason that applies.

    ``missing_field``: null type, a question without tags, an answer without a
    parent. ``bad_date``: null or invalid creation date. The report does not
    gate other jobs: a question with a bad date still lends its tags.
    """
    missing = (
        F.col("post_type_id").isNull()
        | ((F.col("post_type_id") == QUESTION) & F.col("tags").isNull())
        | ((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNull())
    )
    reason = F.when(missing, F.lit("missing_field")).when(
        export_time("creation_date").isNull(), F.lit("bad_date")
    )
    return posts.select("post_id", reason.alias("reason"), "creation_date").where(
        F.col("reason").isNotNull()
    )


POSTS_REJECTED_ROWS_SQL = f"""
SELECT post_id, reason, creation_date FROM (
  SELECT post_id, creation_date,
    CASE WHEN post_type_id IS NULL OR (post_type_id = 1 AND tags IS NULL)
              OR (post_type_id = 2 AND parent_id IS NULL) THEN 'missing_field'
         WHEN creation_date IS NULL OR NOT {VALID_CREATION_DATE} THEN 'bad_date' END AS reason
  FROM posts) WHERE reason IS NOT NULL
"""


def post_type_month_counts(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Posts per (year, month, post type) over the whole span, with the type's name.

    The code list joins after the aggregate, when both sides are small; adaptive
    execution turns it into a broadcast join from runtime sizes.
    """
    counts = (
        post_calendar(posts)
        .groupBy("year", "month", "post_type_id")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    names = post_types.select("post_type_id", F.col("name").alias("type_name"))
    return counts.join(names, "post_type_id", "left").select(
        "year", "month", "post_type_id", "type_name", "n_posts"
    )


POST_TYPE_MONTH_COUNTS_SQL = f"""
SELECT c.year, c.month, c.post_type_id, t.name AS type_name, c.n_posts FROM (
  SELECT {WRITTEN_YEAR} AS year, {WRITTEN_MONTH} AS month, post_type_id, count(*) AS n_posts
  FROM posts WHERE {VALID_CREATION_DATE} GROUP BY ALL) c
LEFT JOIN post_types t ON c.post_type_id = t.post_type_id
"""


def posts_enriched(posts: DataFrame) -> DataFrame:
    """One row per post id with the creation time parsed and the tags unpacked.

    Copies of a post are identical, so one is kept per id. ``created`` is the
    UTC instant of a valid creation date, else null, and year and month follow
    it; ``tag_list`` is empty when the post has no tags.
    """
    return enriched_columns(posts.dropDuplicates(["post_id"]))


POSTS_ENRICHED_SQL = f"""
SELECT DISTINCT ON (post_id) post_id, post_type_id, parent_id, title,
       CASE WHEN {VALID_CREATION_DATE}
            THEN strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') AT TIME ZONE 'UTC' END AS created,
       CASE WHEN {VALID_CREATION_DATE} THEN {WRITTEN_YEAR} END AS year,
       CASE WHEN {VALID_CREATION_DATE} THEN {WRITTEN_MONTH} END AS month,
       coalesce({TAG_LIST}, CAST([] AS VARCHAR[])) AS tag_list
FROM posts
"""


def enriched_columns(posts: DataFrame) -> DataFrame:
    """The enriched columns of every post row, copies included."""
    return posts.select(
        "post_id",
        "post_type_id",
        "parent_id",
        "title",
        export_time("creation_date").alias("created"),
        export_year("creation_date").alias("year"),
        export_month("creation_date").alias("month"),
        F.coalesce(tag_array("tags"), F.array().cast("array<string>")).alias("tag_list"),
    )

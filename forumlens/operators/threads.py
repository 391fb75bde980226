"""Questions and their answers: the answer-to-question join, threads and answer counts.

An answer (type 2) names its question (type 1) in ``parent_id``. A very
popular question can hold a large share of all answers, so aggregating jobs
count answers per (question, month) before they meet the question's tags:
the hot key then reaches the join as a handful of rows. Over the raw export,
where one parse is the main cost, ``answers_per_tag_month`` multiplies the
two counts inside one row per question instead of joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions import export_time, is_valid_export_time, require_year, tag_array, written_month, written_year
from forumlens.operators.duck import TAG_LIST, VALID_CREATION_DATE, WRITTEN_MONTH, WRITTEN_YEAR
from forumlens.operators.joins import salted_join
from forumlens.operators.posts import (
    ANSWER,
    QUESTION,
    answers_by_question,
    in_year,
    question_tag_rows,
    question_tag_sets,
    tagged_questions,
)

ANSWER_STRUCT = "struct<answer_id:bigint,creation_date:string>"


def answer_tags(posts: DataFrame, **skew) -> DataFrame:
    """Every answer row paired with every tag occurrence of each matching question row.

    ``question_id, answer_id, tag, creation_date`` (the answer's, unparsed).
    Dates filter nothing; repeated rows multiply. A question that draws very
    many answers has its answers spread over several tasks by a salted join
    (``skew`` passes its settings through).
    """
    joined = salted_join(answers_by_question(posts), question_tag_rows(posts), "question_id", ["answer_id"], **skew)
    return joined.select("question_id", "answer_id", "tag", "creation_date")


_QUESTION_TAG_ROWS_SQL = f"""
  SELECT post_id AS question_id, unnest({TAG_LIST}) AS tag FROM posts
  WHERE post_type_id = 1 AND post_id IS NOT NULL AND length(tags) > 0
"""

ANSWER_TAGS_SQL = f"""
SELECT a.parent_id AS question_id, a.post_id AS answer_id, q.tag, a.creation_date
FROM posts a JOIN ({_QUESTION_TAG_ROWS_SQL}) q ON a.parent_id = q.question_id
WHERE a.post_type_id = 2 AND a.parent_id IS NOT NULL
"""


ENTRY = "array<struct<is_answer:boolean,tag:string,year:int,month:int>>"


def answer_entries(question: Column, answer: Column, question_key: Column, tags: Column, year: Column, month: Column) -> Column:
    """Per post row: its question's tag entries, or its own answer-month entry, as one array.

    ``question`` and ``answer`` say which kind of row it is; ``question_key``
    names the question the entries belong to.
    """
    as_question = F.transform(
        tag_array(tags),
        lambda t: F.struct(
            F.lit(False).alias("is_answer"), t.alias("tag"), F.lit(None).cast("int").alias("year"),
            F.lit(None).cast("int").alias("month"),
        ),
    )
    as_answer = F.array(
        F.struct(F.lit(True).alias("is_answer"), F.lit(None).cast("string").alias("tag"), year.alias("year"), month.alias("month"))
    )
    return F.when(question, as_question).when(answer, as_answer).cast(ENTRY)


def answers_per_tag_month(keyed_entries: DataFrame) -> DataFrame:
    """(tag, year, month, n_answers) from ``question_key, e`` rows built by ``answer_entries``.

    Counts (answer row, question row, tag occurrence) triples without a join:
    entries are counted per question key (combining map-side, so a question
    drawing very many answers shrinks to one row per month), each question's
    month counts and tag counts are gathered into one row (bounded by its
    months and its own tags), and their products are summed.
    """
    counted = keyed_entries.groupBy("question_key", "e.is_answer", "e.tag", "e.year", "e.month").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_question = counted.groupBy("question_key").agg(
        F.collect_list(F.when(F.col("is_answer"), F.struct("year", "month", "n"))).alias("months"),
        F.collect_list(F.when(~F.col("is_answer"), F.struct("tag", "n"))).alias("tags"),
    )
    return (
        per_question.where((F.size("months") > 0) & (F.size("tags") > 0))
        .select(F.explode("months").alias("m"), "tags")
        .select("m", F.explode("tags").alias("t"))
        .groupBy(F.col("t.tag").alias("tag"), F.col("m.year").alias("year"), F.col("m.month").alias("month"))
        .agg(F.sum(F.col("m.n") * F.col("t.n")).cast("long").alias("n_answers"))
    )


def _answer_tag_counts(posts: DataFrame, year=None) -> DataFrame:
    """(tag, year, month, n_answers) over answers with a valid date (in ``year`` if given).

    Over typed Parquet tables the two sides scan separately: the answer side
    reads three small columns and its year prefix reaches the scan, and both
    sides are counted per question before they meet, so a question drawing
    very many answers arrives at the join as one row per month.
    """
    valid = in_year(year) if year is not None else is_valid_export_time("creation_date")
    answers_per_month = (
        answers_by_question(posts)
        .where(valid)
        .groupBy(
            "question_id",
            written_year("creation_date").alias("year"),
            written_month("creation_date").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("n_answer_rows"))
    )
    tag_weights = (
        question_tag_rows(posts).groupBy("question_id", "tag").agg(F.count(F.lit(1)).alias("n_tag_rows"))
    )
    return (
        answers_per_month.join(tag_weights, "question_id")
        .groupBy("tag", "year", "month")
        .agg(F.sum(F.col("n_answer_rows") * F.col("n_tag_rows")).cast("long").alias("n_answers"))
    )


def tag_month_answers(posts: DataFrame, year) -> DataFrame:
    """Answers per question tag and month of the answer, for answers created in ``year``.

    Counts (answer row, question row, tag occurrence) triples. Only the
    answer's own date is read; the year filter applies to the answer side
    before the join, and the question's date is never used.
    """
    year = require_year(year)
    return _answer_tag_counts(posts, year).select("tag", "month", "n_answers")


_ANSWER_TAG_CALENDAR_SQL = f"""
  SELECT q.tag, {WRITTEN_YEAR} AS year, {WRITTEN_MONTH} AS month
  FROM posts a JOIN ({_QUESTION_TAG_ROWS_SQL}) q ON a.parent_id = q.question_id
  WHERE a.post_type_id = 2 AND a.parent_id IS NOT NULL AND {VALID_CREATION_DATE}
"""

TAG_MONTH_ANSWERS_SQL = f"""
SELECT tag, month, count(*) AS n_answers FROM ({_ANSWER_TAG_CALENDAR_SQL}) WHERE year = {{year}} GROUP BY ALL
"""


def tag_year_month_answers(posts: DataFrame) -> DataFrame:
    """Answers per question tag and the answer's year and month, whole span."""
    return _answer_tag_counts(posts).select("tag", "year", "month", "n_answers")


TAG_YEAR_MONTH_ANSWERS_SQL = f"""
SELECT tag, year, month, count(*) AS n_answers FROM ({_ANSWER_TAG_CALENDAR_SQL}) GROUP BY ALL
"""


def question_threads(posts: DataFrame) -> DataFrame:
    """One nested row per question id: its tag texts and its answers.

    ``question_tags`` holds the tags text of each tagged question row, sorted;
    ``answers`` one ``(answer_id, creation_date)`` struct per answer row,
    sorted by id then date (nulls first). Unanswered questions and answers
    whose question is missing both get rows. A thread row holds all of its
    question's answers, so its size is that of the thread itself.
    """
    questions = tagged_questions(posts).select(
        "question_id", F.col("tags").alias("question_tag"), F.lit(None).cast(ANSWER_STRUCT).alias("answer")
    )
    answers = answers_by_question(posts).select(
        "question_id",
        F.lit(None).cast("string").alias("question_tag"),
        F.struct("answer_id", "creation_date").alias("answer"),
    )
    return (
        questions.unionByName(answers)
        .groupBy("question_id")
        .agg(
            F.sort_array(F.collect_list("question_tag")).alias("question_tags"),
            F.sort_array(F.collect_list("answer")).alias("answers"),
        )
    )


def question_thread_chunks(posts: DataFrame, max_answers: int = 10_000) -> DataFrame:
    """Question threads cut into rows of about ``max_answers`` answers each.

    ``question_id, chunk, n_chunks, question_tags, answers``: a question with
    n answer rows gets ceil(n / max_answers) chunks, and each answer lands in
    the chunk a hash of its id picks, so no row and no task has to hold a very
    popular question's whole thread. Every chunk carries the question's tag
    texts; unanswered questions and orphan answers keep their rows. Answers
    are sorted within a chunk as in ``question_threads``.
    """
    if not isinstance(max_answers, int) or isinstance(max_answers, bool) or max_answers < 1:
        raise ValueError(f"max_answers must be a positive integer, got {max_answers!r}")
    answers = answers_by_question(posts)
    sizes = answers.groupBy("question_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(max_answers)).cast("int").alias("n_chunks")
    )
    chunked = salted_join(answers, sizes, "question_id", ["answer_id"]).select(
        "question_id",
        "n_chunks",
        F.pmod(F.xxhash64("answer_id", "creation_date"), F.col("n_chunks")).cast("int").alias("chunk"),
        F.struct("answer_id", "creation_date").alias("answer"),
    )
    per_chunk = chunked.groupBy("question_id", "chunk").agg(
        F.max("n_chunks").alias("n_chunks"), F.sort_array(F.collect_list("answer")).alias("answers")
    )
    tags = tagged_questions(posts).groupBy("question_id").agg(F.sort_array(F.collect_list("tags")).alias("question_tags"))
    empty_answers = F.array().cast(f"array<{ANSWER_STRUCT}>")
    return (
        per_chunk.join(tags, "question_id", "full_outer")
        .select(
            "question_id",
            F.coalesce(F.col("chunk"), F.lit(0)).alias("chunk"),
            F.coalesce(F.col("n_chunks"), F.lit(1)).alias("n_chunks"),
            F.coalesce(F.col("question_tags"), F.array().cast("array<string>")).alias("question_tags"),
            F.coalesce(F.col("answers"), empty_answers).alias("answers"),
        )
    )


def flatten_threads(threads: DataFrame) -> DataFrame:
    """Unnest threads into one row per (answer, question tag entry, tag occurrence)."""
    tags = F.flatten(F.transform("question_tags", lambda t: F.coalesce(tag_array(t), F.array().cast("array<string>"))))
    return (
        threads.select("question_id", tags.alias("tags"), F.explode("answers").alias("answer"))
        .select("question_id", "answer", F.explode("tags").alias("tag"))
        .select("question_id", F.col("answer.answer_id").alias("answer_id"), "tag", F.col("answer.creation_date").alias("creation_date"))
    )


def unanswered_questions(posts: DataFrame) -> DataFrame:
    """Distinct questions that no answer points to, with their titles."""
    answered = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("post_id"))
        .distinct()
    )
    questions = posts.where(F.col("post_type_id") == QUESTION).select("post_id", "title").dropDuplicates(["post_id"])
    return questions.join(answered, "post_id", "left_anti").select(F.col("post_id").alias("question_id"), "title")


UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT post_id AS question_id, title FROM posts q WHERE post_type_id = 1
AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.post_type_id = 2 AND a.parent_id = q.post_id)
"""


def orphan_answers(posts: DataFrame, **skew) -> DataFrame:
    """Distinct answers whose parent is not a question in the posts table.

    The missing parents are found on distinct parent ids first, so the anti
    join sees each id once; answers then meet that list by a semi join that
    spreads a very popular parent's answers over several tasks.
    """
    answers = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .select(F.col("post_id").alias("answer_id"), "parent_id")
        .distinct()
    )
    question_ids = posts.where(F.col("post_type_id") == QUESTION).select(F.col("post_id").alias("parent_id")).distinct()
    missing = answers.select("parent_id").distinct().join(question_ids, "parent_id", "left_anti")
    return salted_join(answers, missing, "parent_id", ["answer_id"], "left_semi", **skew).select("answer_id", "parent_id")


ORPHAN_ANSWERS_SQL = """
SELECT DISTINCT post_id AS answer_id, parent_id FROM posts a
WHERE post_type_id = 2 AND parent_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM posts q WHERE q.post_type_id = 1 AND q.post_id = a.parent_id)
"""


def answer_counts(posts: DataFrame) -> DataFrame:
    """``(question_id, n_answers)``: distinct answer ids per parent id, parents with answers only.

    De-duplicating on (parent, answer) spreads a popular question's answers
    over many tasks before the per-question count.
    """
    return (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("question_id"), "post_id")
        .distinct()
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("n_answers"))
    )


def answers_per_question(posts: DataFrame) -> DataFrame:
    """Distinct answers each question received, zero included."""
    questions = posts.where(F.col("post_type_id") == QUESTION).select(F.col("post_id").alias("question_id")).distinct()
    return questions.join(answer_counts(posts), "question_id", "left").select(
        "question_id", F.coalesce(F.col("n_answers"), F.lit(0)).cast("long").alias("n_answers")
    )


ANSWERS_PER_QUESTION_SQL = """
SELECT q.question_id, coalesce(c.n_answers, 0) AS n_answers
FROM (SELECT DISTINCT post_id AS question_id FROM posts WHERE post_type_id = 1) q
LEFT JOIN (SELECT parent_id, count(DISTINCT post_id) AS n_answers FROM posts
           WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY 1) c ON q.question_id = c.parent_id
"""


def first_answer_delay(posts: DataFrame) -> DataFrame:
    """Per question: when it was asked, its first answer, and the delay in hours.

    Questions and answers both need a valid creation date; only questions
    with at least one such answer appear. The earliest answer is found by an
    aggregate per parent id, which combines map-side, so a question with very
    many answers costs one partial minimum per task.
    """
    first = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("question_id"), export_time("creation_date").alias("answered"))
        .where(F.col("answered").isNotNull())
        .groupBy("question_id")
        .agg(F.min("answered").alias("first_answer"))
    )
    asked = (
        posts.where(F.col("post_type_id") == QUESTION)
        .select(F.col("post_id").alias("question_id"), export_time("creation_date").alias("asked"))
        .where(F.col("asked").isNotNull())
        .dropDuplicates(["question_id"])
    )
    hours = (F.unix_micros("first_answer") - F.unix_micros("asked")) / F.lit(3_600_000_000)
    return asked.join(first, "question_id").select("question_id", "asked", "first_answer", hours.alias("hours"))


FIRST_ANSWER_DELAY_SQL = f"""
WITH q AS (SELECT DISTINCT post_id AS question_id,
                  strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') AS asked
           FROM posts WHERE post_type_id = 1 AND {VALID_CREATION_DATE}),
a AS (SELECT parent_id AS question_id, min(strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) AS first_answer
      FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL AND {VALID_CREATION_DATE} GROUP BY 1)
SELECT q.question_id, q.asked AT TIME ZONE 'UTC' AS asked, a.first_answer AT TIME ZONE 'UTC' AS first_answer,
       (epoch_us(a.first_answer) - epoch_us(q.asked)) / 3600000000.0 AS hours
FROM q JOIN a ON q.question_id = a.question_id
"""


def answer_delay_by_tag(posts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per tag: answered questions, mean hours to the first answer, and its estimated median.

    Negative delays (an answer dated before its question) are kept: they are
    facts of the data, not errors to hide.
    """
    delays = first_answer_delay(posts).select("question_id", "hours")
    return (
        question_tag_sets(posts)
        .join(delays, "question_id")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n_answered"),
            F.avg("hours").alias("mean_hours"),
            F.percentile_approx("hours", 0.5, accuracy).alias("median_hours_est"),
        )
    )


ACCEPTED = 1


def accepted_answer_rate_by_tag(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per tag and question month: questions asked, those with an accepted answer, and the share.

    A question counts as accepted when some answer to it (type 2, its
    parent_id) received a vote of type 1. Questions need a valid creation
    date, which gives the year and month; each question id counts once per
    tag however often its rows repeat. The accepted answers are reduced to
    distinct question ids before they meet the tags, so a question with many
    accept votes is one row.
    """
    accepted_posts = votes.where((F.col("vote_type_id") == ACCEPTED) & F.col("post_id").isNotNull()).select(
        F.col("post_id").alias("answer_id")
    ).distinct()
    answers = posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("post_id").alias("answer_id"), F.col("parent_id").alias("question_id")
    ).distinct()
    accepted_questions = answers.join(accepted_posts, "answer_id", "left_semi").select("question_id").distinct()
    questions = (
        posts.where((F.col("post_type_id") == QUESTION) & is_valid_export_time("creation_date"))
        .select(
            F.col("post_id").alias("question_id"),
            written_year("creation_date").alias("year"),
            written_month("creation_date").alias("month"),
            F.explode(tag_array("tags")).alias("tag"),
        )
        .distinct()
    )
    flagged = questions.join(
        accepted_questions.withColumn("accepted", F.lit(1)), "question_id", "left"
    )
    return flagged.groupBy("tag", "year", "month").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count("accepted").alias("n_accepted"),
        (F.count("accepted") / F.count(F.lit(1))).alias("accepted_share"),
    )


ACCEPTED_ANSWER_RATE_BY_TAG_SQL = f"""
WITH acc AS (
  SELECT DISTINCT a.parent_id AS question_id FROM posts a
  WHERE a.post_type_id = 2 AND a.parent_id IS NOT NULL
    AND a.post_id IN (SELECT post_id FROM votes WHERE vote_type_id = 1 AND post_id IS NOT NULL)
), q AS (
  SELECT DISTINCT post_id AS question_id, {WRITTEN_YEAR} AS year, {WRITTEN_MONTH} AS month, unnest({TAG_LIST}) AS tag
  FROM posts WHERE post_type_id = 1 AND {VALID_CREATION_DATE} AND tags IS NOT NULL
)
SELECT tag, year, month, count(*) AS n_questions, count(acc.question_id) AS n_accepted,
       count(acc.question_id) / count(*) AS accepted_share
FROM q LEFT JOIN acc ON q.question_id = acc.question_id GROUP BY ALL
"""

"""Runnable jobs over a folder of site tables.

Each ``*_job(spark, tables_dir, ...)`` reads the tables it needs from
``tables_dir`` and returns the lazy result DataFrame. Jobs that take a year
default to 2014 and jobs that take k default to the report's usual size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.functions.text import THANK_YOU
from forumlens.operators import approx as A
from forumlens.operators import comments as C
from forumlens.operators import posts as P
from forumlens.operators import tags as T
from forumlens.operators import threads as TH
from forumlens.operators import votes as V
from forumlens.operators.answers import answer_score_at_acceptance
from forumlens.operators.graph import tag_clusters, tag_communities
from forumlens.operators.related import related_questions
from forumlens.operators.suggest import tag_suggestion, tag_suggestion_accuracy
from forumlens.operators.words import tag_words
from forumlens.sources.tables import (
    read_comments,
    read_post_types,
    read_posts,
    read_topic_posts,
    read_vote_types,
    read_votes,
)

DEFAULT_YEAR = 2014


# posts ---------------------------------------------------------------------

def post_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_tags(read_posts(spark, tables_dir))


def post_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_calendar(read_posts(spark, tables_dir))


def posts_in_year_job(spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    return P.posts_in_year(read_posts(spark, tables_dir), year)


def tagged_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.tagged_questions(read_posts(spark, tables_dir))


def answers_by_question_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.answers_by_question(read_posts(spark, tables_dir))


def posts_rejected_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.posts_rejected_rows(read_posts(spark, tables_dir))


def post_type_month_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_type_month_counts(read_posts(spark, tables_dir), read_post_types(spark, tables_dir))


# tags ----------------------------------------------------------------------

def tag_month_posts_job(spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    return T.tag_month_posts(read_posts(spark, tables_dir), year)


def tag_year_month_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tag_year_month_posts(read_posts(spark, tables_dir))


def distinct_tags_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.distinct_tags_per_month(read_posts(spark, tables_dir))


def top_tags_per_month_job(spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR, k: int = 10) -> DataFrame:
    return T.top_tags_per_month(read_posts(spark, tables_dir), year, k)


def tag_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tag_pairs(read_posts(spark, tables_dir))


def tag_upvotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tag_upvotes(read_posts(spark, tables_dir), read_votes(spark, tables_dir))


def tag_answer_rate_job(spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    return T.tag_answer_rate(read_posts(spark, tables_dir), year)


# threads -------------------------------------------------------------------

def answer_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.answer_tags(read_posts(spark, tables_dir))


def tag_month_answers_job(spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR) -> DataFrame:
    return TH.tag_month_answers(read_posts(spark, tables_dir), year)


def tag_year_month_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.tag_year_month_answers(read_posts(spark, tables_dir))


def question_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.question_threads(read_posts(spark, tables_dir))


def unanswered_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.unanswered_questions(read_posts(spark, tables_dir))


def orphan_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.orphan_answers(read_posts(spark, tables_dir))


def answers_per_question_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.answers_per_question(read_posts(spark, tables_dir))


# votes ---------------------------------------------------------------------

def upvote_votes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.upvote_votes(read_votes(spark, tables_dir))


def upvotes_per_post_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.upvotes_per_post(read_votes(spark, tables_dir))


def posts_by_upvotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.posts_by_upvotes(read_votes(spark, tables_dir))


def top_upvoted_posts_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return V.top_upvoted_posts(read_votes(spark, tables_dir), k)


def top_upvoted_questions_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return V.top_upvoted_questions(read_posts(spark, tables_dir), read_votes(spark, tables_dir), k)


def vote_type_month_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vote_type_month_counts(read_votes(spark, tables_dir), read_vote_types(spark, tables_dir))


def upvotes_by_post_type_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.upvotes_by_post_type_month(read_posts(spark, tables_dir), read_votes(spark, tables_dir))


# comments ------------------------------------------------------------------

def match_comments_job(spark: SparkSession, tables_dir: str, pattern: str = THANK_YOU) -> DataFrame:
    return C.match_comments(read_comments(spark, tables_dir), pattern)


def comments_containing_job(spark: SparkSession, tables_dir: str, pattern: str = THANK_YOU) -> DataFrame:
    return C.comments_containing(read_comments(spark, tables_dir), pattern)


def thanked_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.thanked_posts(read_comments(spark, tables_dir))


# approximate and graph ------------------------------------------------------

def approx_distinct_tags_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_tags_per_month(read_posts(spark, tables_dir))


def approx_voted_posts_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_voted_posts_per_month(read_votes(spark, tables_dir))


def approx_top_upvoted_posts_job(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return A.approx_top_upvoted_posts(read_votes(spark, tables_dir), share)


def approx_answer_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_answer_quantiles(read_posts(spark, tables_dir))


def tag_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_clusters(read_posts(spark, tables_dir))


def tag_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_communities(read_posts(spark, tables_dir))


def tag_suggestion_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return tag_suggestion(read_posts(spark, tables_dir), k)


def tag_suggestion_accuracy_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return tag_suggestion_accuracy(read_topic_posts(spark, tables_dir), k)


def related_questions_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return related_questions(read_topic_posts(spark, tables_dir), k)


def tag_words_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return tag_words(read_topic_posts(spark, tables_dir), k)


def tag_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tag_trends(read_posts(spark, tables_dir))


def tag_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tag_spellings(read_posts(spark, tables_dir))


def answer_score_at_acceptance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_score_at_acceptance(read_posts(spark, tables_dir), read_votes(spark, tables_dir))


def upvote_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.upvote_peaks(read_votes(spark, tables_dir))


def comment_bursts_job(spark: SparkSession, tables_dir: str, gap_hours: float = 24) -> DataFrame:
    return C.comment_bursts(read_comments(spark, tables_dir), gap_hours)


def daily_upvotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.daily_upvotes(read_votes(spark, tables_dir))


def first_answer_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.first_answer_delay(read_posts(spark, tables_dir))


def answer_delay_by_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.answer_delay_by_tag(read_posts(spark, tables_dir))


def comment_activity_by_post_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.comment_activity_by_post_type(read_posts(spark, tables_dir), read_comments(spark, tables_dir))


def question_thread_chunks_job(spark: SparkSession, tables_dir: str, max_answers: int = 10_000) -> DataFrame:
    return TH.question_thread_chunks(read_posts(spark, tables_dir), max_answers)


def accepted_answer_rate_by_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TH.accepted_answer_rate_by_tag(read_posts(spark, tables_dir), read_votes(spark, tables_dir))

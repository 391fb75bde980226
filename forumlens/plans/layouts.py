"""Jobs that store a result for reuse and read it back: enriched posts, tag series, threads.

Tables that a rerun replaces are read with ``forumlens.plans.versions.read_replaced``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions import require_year
from forumlens.operators.answers import best_answers
from forumlens.operators.formulas import formula_index
from forumlens.operators.posts import enriched_columns
from forumlens.operators.scorecard import post_scorecard
from forumlens.operators.tags import tag_month_posts
from forumlens.operators.threads import flatten_threads, question_thread_chunks
from forumlens.plans.storage import fresh_dir
from forumlens.plans.versions import read_replaced, replace_table
from forumlens.sources.tables import read_comments, read_posts, read_votes
from forumlens.sources.text_results import read_results, write_results

ENRICHED_COLUMNS = ("post_id", "post_type_id", "parent_id", "title", "created", "year", "month", "tag_list")


ENRICHED_SCHEMA = (
    "post_id long, post_type_id int, parent_id long, title string, created timestamp, year int, month int, tag_list array<string>"
)


def write_posts_enriched(posts: DataFrame, path: str) -> None:
    """Write the enriched posts table partitioned by year and month.

    Posts with invalid dates land in the null partition. Copies of a post are
    removed first; then Spark rebalances the rows by month, so that the number
    of files, and of tasks that write them, follows each month's size. A rerun
    replaces the whole table, not only the partitions it touches.
    """
    rows = enriched_columns(posts).dropDuplicates(["post_id"]).hint("rebalance", "year", "month")
    replace_table(rows, path, "year", "month")


def read_posts_enriched(spark: SparkSession, path: str) -> DataFrame:
    return read_replaced(spark, path, ENRICHED_SCHEMA).select(*ENRICHED_COLUMNS)


def tag_series(counts: DataFrame, partitions: int) -> DataFrame:
    """Lay out (tag, month, ...) rows so each tag's series sits in one partition in month order.

    Rows are hash-partitioned on the tag into ``partitions`` partitions and
    sorted within each by tag, then numeric month; written out, each
    partition becomes one file. The input is already one row per (tag,
    month), so no tag's partition can outgrow its twelve months a year.
    """
    if not isinstance(partitions, int) or isinstance(partitions, bool) or partitions < 1:
        raise ValueError(f"partitions must be a positive integer, got {partitions!r}")
    return counts.repartition(partitions, "tag").sortWithinPartitions("tag", "month")


def write_tag_series_table(counts: DataFrame, path: str, num_files: int) -> None:
    """Write (tag, month, n) rows to at most ``num_files`` Parquet files, one file per tag."""
    tag_series(counts, num_files).write.mode("errorifexists").parquet(path)


def posts_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "posts-enriched")
    write_posts_enriched(read_posts(spark, tables_dir), out)
    return read_posts_enriched(spark, out)


def write_post_scorecard(posts: DataFrame, votes: DataFrame, comments: DataFrame, path: str) -> None:
    """Write the scorecard of every post as Parquet; a rerun replaces the table."""
    replace_table(post_scorecard(posts, votes, comments), path)


def post_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "post-scorecard")
    write_post_scorecard(read_posts(spark, tables_dir), read_votes(spark, tables_dir), read_comments(spark, tables_dir), out)
    return read_replaced(spark, out)


def write_best_answers(posts: DataFrame, votes: DataFrame, path: str) -> None:
    """Write every answered question with its best answer as Parquet; a rerun replaces the table."""
    replace_table(best_answers(posts, votes), path)


def best_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "best-answers")
    write_best_answers(read_posts(spark, tables_dir), read_votes(spark, tables_dir), out)
    return read_replaced(spark, out)


def write_formula_index(posts: DataFrame, path: str) -> None:
    """Write the formula index in the order of formulas; a rerun replaces the table.

    Each file holds a range of formulas, so a search for one skips all files
    and row groups whose range lies elsewhere. A very common formula spans
    several files, by post.
    """
    order = ("formula", "post_id")
    replace_table(formula_index(posts).repartitionByRange(*order).sortWithinPartitions(*order), path)


def formula_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "formula-index")
    write_formula_index(read_posts(spark, tables_dir), out)
    return read_replaced(spark, out)


def tag_series_layout_job(spark: SparkSession, tables_dir: str, year=2014, num_files: int = 4) -> DataFrame:
    year = require_year(year)
    out = fresh_dir(spark, "tag-series")
    write_tag_series_table(tag_month_posts(read_posts(spark, tables_dir), year), out, num_files)
    return spark.read.parquet(out)


def reload_tag_month_results_job(spark: SparkSession, tables_dir: str, year=2014) -> DataFrame:
    """Save ``tag_month<TAB>count`` lines for ``year``, then load them back as a typed table."""
    year = require_year(year)
    out = fresh_dir(spark, "tag-month-text")
    write_results(tag_month_posts(read_posts(spark, tables_dir), year), out, ["tag", "month"], "n_posts")
    return read_results(spark, out)


def flatten_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save question threads in chunks, then unnest the saved table."""
    out = fresh_dir(spark, "threads")
    question_thread_chunks(read_posts(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return flatten_threads(spark.read.parquet(out))

"""Streams over votes: upvotes per post and upvotes per UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.operators.votes import upvote_votes
from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import table_path
from forumlens.streaming.runner import batch_writer, compact, finish, latest_per_key, read_changes, read_table_stream, start, summed_per_key


def start_upvote_counts(votes: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep upvotes per post current; each batch writes the totals it changed.

    Late rows count like any other: the counts have no time window, and the
    state holds one running total per post.
    """
    counts = upvote_votes(votes).groupBy("post_id").agg(F.count(F.lit(1)).alias("upvotes"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    return start(writer, checkpoint, trigger)


def read_upvote_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``post_id, upvotes``."""
    return latest_per_key(read_changes(spark, output), ["post_id"], ["upvotes"])


def start_daily_upvotes(votes: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upvotes per (UTC day, post), however late a vote arrives.

    Each batch is counted by itself and readers add the batches up, so the
    stream keeps no state that could expire. A replayed batch replaces its own
    counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.window("creation_date", "1 day").alias("day")
        per_post = batch.groupBy(day, "post_id").agg(F.count(F.lit(1)).alias("n"))
        batch_writer(output)(per_post.select(F.col("day.start").alias("day_start"), "post_id", "n"), batch_id)

    return start(upvote_votes(votes).writeStream.foreachBatch(write), checkpoint, trigger)


def compact_upvote_counts(spark: SparkSession, output: str):
    """Fold the batches written so far into one snapshot of current counts."""
    return compact(spark, output, lambda changes: latest_per_key(changes, ["post_id"], ["upvotes"]))


def compact_daily_upvotes(spark: SparkSession, output: str):
    return compact(spark, output, lambda changes: summed_per_key(changes, ["day_start", "post_id"], "n"))


def read_daily_upvotes(spark: SparkSession, output: str) -> DataFrame:
    """``day_start, n_upvotes, n_posts`` from the per-(day, post) totals."""
    per_post = summed_per_key(read_changes(spark, output), ["day_start", "post_id"], "n")
    return per_post.groupBy("day_start").agg(
        F.sum("n").cast("long").alias("n_upvotes"), F.count(F.lit(1)).alias("n_posts")
    )


def stream_upvote_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the upvote-count stream over the votes table until caught up; return the counts."""
    out, ck = fresh_dir(spark, "stream-upvotes"), fresh_dir(spark, "stream-upvotes-ck")
    finish(start_upvote_counts(read_table_stream(spark, table_path(tables_dir, "votes")), out, ck))
    return read_upvote_counts(spark, out)


def stream_daily_upvotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = fresh_dir(spark, "stream-daily"), fresh_dir(spark, "stream-daily-ck")
    finish(start_daily_upvotes(read_table_stream(spark, table_path(tables_dir, "votes")), out, ck))
    return read_daily_upvotes(spark, out)

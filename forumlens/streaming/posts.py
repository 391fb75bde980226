"""Streams over posts: tag occurrences per month, and answers per question tag and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions import export_month, export_year, is_valid_export_time, tag_array, written_month, written_year
from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import table_path
from forumlens.streaming.runner import (
    batch_writer,
    compact,
    finish,
    latest_attempts,
    latest_per_key,
    read_changes,
    read_table_stream,
    start,
    summed_per_key,
    write_batch,
)


def start_tag_month_posts(posts: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep tag occurrences per (tag, year, month) current, on posts of any type.

    No watermark: rows for months long closed still count, and the state is
    bounded by the number of (tag, month) pairs, not by the rows.
    """
    counts = (
        posts.where(is_valid_export_time("creation_date") & F.col("tags").isNotNull())
        .select(
            F.explode(tag_array("tags")).alias("tag"),
            written_year("creation_date").alias("year"),
            written_month("creation_date").alias("month"),
        )
        .groupBy("tag", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(output))
    return start(writer, checkpoint, trigger)


def read_tag_month_posts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_changes(spark, output), ["tag", "year", "month"], ["n_posts"])


def compact_tag_month_posts(spark: SparkSession, output: str):
    """Fold the batches written so far into one snapshot of current counts."""
    return compact(spark, output, lambda changes: latest_per_key(changes, ["tag", "year", "month"], ["n_posts"]))


TAGS_SCHEMA = "question_id long, tag string, n long, batch_id int, attempt long, bucket int"
ANSWERS_SCHEMA = "question_id long, year int, month int, n long, batch_id int, attempt long, bucket int"
BUCKETS = 64  # of question ids; a batch only reads back the buckets of its own questions


def start_tag_month_answers(posts: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep answers per (question tag, answer year, answer month) current, in any arrival order.

    Each batch counts its tags and its answers per question and stores both
    counts in buckets of question ids. What it adds to the totals are its tags times all answers so far,
    its own included, and its answers times the tags of earlier batches. A
    replayed batch replaces what it stored before and only looks at earlier ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_question = (F.col("post_type_id") == 1) & F.col("post_id").isNotNull() & F.col("tags").isNotNull()
        is_answer = (F.col("post_type_id") == 2) & F.col("parent_id").isNotNull() & is_valid_export_time("creation_date")
        tags = batch.where(is_question).select(F.col("post_id").alias("question_id"), F.explode(tag_array("tags")).alias("tag"))
        answers = batch.where(is_answer).select(
            F.col("parent_id").alias("question_id"), export_year("creation_date").alias("year"), export_month("creation_date").alias("month")
        )
        stored, touched = {}, set()
        for name, rows, schema in (("_tags", tags, TAGS_SCHEMA), ("_answers", answers, ANSWERS_SCHEMA)):
            counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
            counts = counts.withColumn("bucket", F.pmod(F.xxhash64("question_id"), F.lit(BUCKETS)).cast("int"))
            write_batch(counts.hint("rebalance", "bucket"), f"{output}/{name}", batch_id, "bucket")
            stored[name] = spark.read.schema(schema).parquet(f"{output}/{name}")
            touched |= {r["bucket"] for r in stored[name].where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()}
        stored = {name: latest_attempts(counts.where(F.col("bucket").isin(*touched))).drop("bucket") for name, counts in stored.items()}
        new, upto, before = F.col("batch_id") == batch_id, F.col("batch_id") <= batch_id, F.col("batch_id") < batch_id
        pairs = [(stored["_tags"].where(new), stored["_answers"].where(upto)), (stored["_tags"].where(before), stored["_answers"].where(new))]
        added = [
            t.select("question_id", "tag", F.col("n").alias("tag_rows")).join(a.drop("batch_id"), "question_id") for t, a in pairs
        ]
        increments = added[0].unionByName(added[1]).groupBy("tag", "year", "month")
        batch_writer(output)(increments.agg(F.sum(F.col("tag_rows") * F.col("n")).cast("long").alias("n_answers")), batch_id)

    return start(posts.writeStream.foreachBatch(write), checkpoint, trigger)


def read_tag_month_answers(spark: SparkSession, output: str) -> DataFrame:
    return summed_per_key(read_changes(spark, output), ["tag", "year", "month"], "n_answers").where(
        F.col("n_answers") > 0
    )


def compact_tag_month_answers(spark: SparkSession, output: str):
    """Fold the increments written so far into one snapshot of totals."""
    return compact(spark, output, lambda changes: summed_per_key(changes, ["tag", "year", "month"], "n_answers"))


def stream_tag_month_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = fresh_dir(spark, "stream-tag-month"), fresh_dir(spark, "stream-tag-month-ck")
    finish(start_tag_month_posts(read_table_stream(spark, table_path(tables_dir, "posts")), out, ck))
    return read_tag_month_posts(spark, out)


def stream_tag_month_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = fresh_dir(spark, "stream-answers"), fresh_dir(spark, "stream-answers-ck")
    finish(start_tag_month_answers(read_table_stream(spark, table_path(tables_dir, "posts")), out, ck))
    return read_tag_month_answers(spark, out)

"""Stream over comments: append whole-text pattern matches to an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions import full_match
from forumlens.functions.text import THANK_YOU
from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import table_path
from forumlens.streaming.runner import finish, read_table_stream, start


def start_thank_you_comments(
    comments: DataFrame, output: str, checkpoint: str, pattern: str = THANK_YOU, trigger: dict | None = None
) -> StreamingQuery:
    """Append ``comment_id, text`` of comments whose whole text matches, as they arrive."""
    matches = comments.where(
        F.col("comment_id").isNotNull() & F.col("text").isNotNull() & full_match("text", pattern)
    ).select("comment_id", "text")
    writer = matches.writeStream.format("parquet").option("path", output).outputMode("append")
    return start(writer, checkpoint, trigger)


def read_thank_you_comments(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("comment_id", "text")


def stream_thank_you_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = fresh_dir(spark, "stream-thanks"), fresh_dir(spark, "stream-thanks-ck")
    finish(start_thank_you_comments(read_table_stream(spark, table_path(tables_dir, "comments")), out, ck))
    return read_thank_you_comments(spark, out)

"""Stored upvote counts per post, kept current batch by batch, each batch applied once.

Counts lie in ``buckets`` by a hash of ``post_id``. Applying a batch of votes:

1. if the batch is committed already, do nothing;
2. merge the stored rows of the buckets the batch touches with the batch's
   counts, and write them to a new folder;
3. commit: one small file says that these buckets are now found there.

A failure before step 3 leaves the stored counts as they were, and the batch
is simply applied again. Nothing is overwritten. Batches must be applied one
at a time. Work per batch is proportional to the buckets it touches, not to the table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.votes import upvotes_per_post
from forumlens.plans.storage import fresh_dir, stored
from forumlens.plans.versions import add_markers, read_markers, write_aside
from forumlens.sources.tables import read_votes

COUNTS_SCHEMA = "post_id long, upvotes long"
COMMIT_SCHEMA = "batch string, number long, bucket int, folder string"  # a batch without votes has one row without a bucket
DEFAULT_BUCKETS = 64


def _commits(spark: SparkSession, store: str) -> DataFrame:
    return read_markers(spark, f"{store}/_committed", COMMIT_SCHEMA)


def is_applied(spark: SparkSession, store: str, batch_id: str) -> bool:
    return not _commits(spark, store).where(F.col("batch") == batch_id).isEmpty()


def _buckets_in(rows: DataFrame) -> list[int]:
    return [r.bucket for r in rows.select("bucket").distinct().collect()]


def read_counts(spark: SparkSession, store: str, buckets: list[int] | None = None) -> DataFrame:
    """The stored ``post_id, upvotes`` (empty before the first batch), of all buckets or only those named."""
    placed = _commits(spark, store).where("bucket IS NOT NULL")
    if buckets is not None:
        placed = placed.where(F.col("bucket").isin(buckets))
    latest = placed.groupBy("bucket").agg(F.max_by("folder", "number").alias("folder")).collect()
    if not latest:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(*[f"{store}/counts/{r.folder}/bucket={r.bucket}" for r in latest])


def stage_votes_batch(spark: SparkSession, store: str, votes: DataFrame, buckets: int = DEFAULT_BUCKETS) -> tuple[str, list[int]]:
    """Step 2: write the merged rows of the touched buckets; returns the new folder's name and those buckets."""
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int")
    delta = stored(upvotes_per_post(votes))
    touched = _buckets_in(delta.select(bucket.alias("bucket")))
    merged = read_counts(spark, store, touched).unionByName(delta).groupBy("post_id").agg(F.sum("upvotes").cast("long").alias("upvotes"))
    # Each bucket is gathered first: otherwise every task would write a file for each of them.
    return write_aside(merged.withColumn("bucket", bucket).hint("rebalance", "bucket"), f"{store}/counts", "bucket"), touched


def apply_votes_batch(
    spark: SparkSession, store: str, votes: DataFrame, batch_id: str, buckets: int = DEFAULT_BUCKETS
) -> bool:
    """Merge one batch of votes into the store; returns False when it was already applied."""
    if is_applied(spark, store, batch_id):
        return False
    folder, touched = stage_votes_batch(spark, store, votes, buckets)
    number = _commits(spark, store).agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    add_markers(spark, f"{store}/_committed", [(batch_id, number, b, folder) for b in touched or [None]], COMMIT_SCHEMA)
    return True


# The split point of the stored counts and the new batch, by vote time.
DEFAULT_CUTOFF = datetime.datetime(2015, 1, 1, tzinfo=datetime.timezone.utc)


def incremental_upvote_counts_job(spark: SparkSession, tables_dir: str, cutoff: datetime.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build counts from votes before ``cutoff``, merge the later votes, then merge them again.

    The second merge of the same batch is a no-op, so the result equals a
    full recount of upvotes per post.
    """
    votes = read_votes(spark, tables_dir)
    store = fresh_dir(spark, "upvote-store")
    before = votes.where(F.col("creation_date") < F.lit(cutoff))
    after = votes.where(F.col("creation_date") >= F.lit(cutoff))
    apply_votes_batch(spark, store, before, f"before-{cutoff:%Y%m%d}")
    apply_votes_batch(spark, store, after, f"from-{cutoff:%Y%m%d}")
    apply_votes_batch(spark, store, after, f"from-{cutoff:%Y%m%d}")
    return read_counts(spark, store)

"""Exact deduplication as a stateful stream with disk-backed state.

Documents arrive as a stream. For every digest ever seen, the state keeps the
largest document id, a locator of that document's content and the number of
arrivals. It lives in RocksDB on the executors' disks, is checkpointed to the
shared folder after each micro-batch and never expires, so a copy is caught
however late it comes and a lost executor costs nothing but time.

A digest hit is only a suspicion: the full texts of all hits are compared.
Texts that differ although their digests agree are grouped by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.joins import hot_groups, possible_matches, salted_join
from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import table_path
from forumlens.streaming.runner import batch_writer, finish, read_table_stream, start

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SCHEMA = "digest string, keep_id long, location string, group_size long, batch_id int"


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def track_digests(arrivals: DataFrame) -> DataFrame:
    """The running state of a stream of ``digest, doc_id, location``: one row per digest.

    Counts and maxima combine before the shuffle, so a text that makes up a
    third of all arrivals costs one row per task.
    """
    return (
        arrivals.groupBy("digest")
        .agg(F.max(F.struct("doc_id", "location")).alias("last"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("last.doc_id").alias("keep_id"), F.col("last.location").alias("location"), "group_size")
    )


def digest_state(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Stream the documents at ``path`` to the end and return the state they leave: one row per digest."""
    work = fresh_dir(spark, "exact-duplicates")
    session = spark.newSession()  # the state store is chosen here, not in the caller's session
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Without this, every state partition reserves megabytes of disk, however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arrivals = read_table_stream(session, path).select(
        digest(F.coalesce("text", F.lit(""))).alias("digest"), F.col("doc_id").cast("long"), F.input_file_name().alias("location")
    )
    writer = track_digests(arrivals).writeStream.outputMode("update").foreachBatch(batch_writer(f"{work}/state"))
    finish(start(writer, f"{work}/progress"))
    # Each micro-batch wrote the digests it touched; the last row of a digest is its present state.
    changes = spark.read.schema(STATE_SCHEMA).parquet(f"{work}/state")
    last = F.max_by(F.struct("keep_id", "location", "group_size"), "batch_id").alias("last")
    return changes.groupBy("digest").agg(last).select("digest", "last.*")


def mixed_digests(seen: DataFrame, repeated: DataFrame) -> DataFrame:
    """The digests in ``seen(digest, text)`` that stand for different texts, by the full bytes of all hits.

    ``repeated`` holds every ``digest`` that came more than once.
    Few texts that came only once pass the filter and are shuffled; their
    digests have one text each. Copies combine before the shuffle, so a very
    common text costs one row per task.
    """
    hits = possible_matches(seen.select("digest", "text"), repeated, "digest")
    texts = hits.groupBy("digest").agg(F.count_distinct("text").alias("n"))
    return texts.where("n > 1").select("digest")


def exact_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of the documents at ``path``.

    Texts are equal when identical; null counts as empty. Of equal texts the
    row with the largest ``doc_id`` stays; when that id itself is repeated
    with the same text, all its rows are marked as kept. An empty table gives
    no rows. Other columns of the table are not read.
    """
    docs = spark.read.parquet(path).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    seen = docs.withColumn("digest", digest(F.col("text")))
    work = fresh_dir(spark, "exact-duplicates-groups")
    digest_state(spark, path, digest).where("group_size > 1").write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")

    mixed_digests(seen, repeated).write.parquet(f"{work}/collisions")
    collisions = spark.read.schema("digest string").parquet(f"{work}/collisions")

    # The most common texts are hot keys, which the state has counted already.
    hot = hot_groups(repeated, "digest", "group_size")
    prints = seen.select("doc_id", "digest", sha256_hex(F.col("text")).alias("text_sha256"))
    # A row without a group is the only one with its text.
    keep_id, group_size = F.coalesce("keep_id", "doc_id"), F.coalesce("group_size", F.lit(1))
    columns = ["doc_id", keep_id.alias("keep_id"), group_size.alias("group_size"), (F.col("doc_id") == keep_id).alias("kept"), "text_sha256"]
    if collisions.isEmpty():
        return salted_join(prints, repeated, "digest", ["doc_id"], "left", hot=hot).select(*columns)
    clear = prints.join(collisions, "digest", "left_anti").join(repeated, "digest", "left").select(*columns)
    mixed = seen.join(collisions, "digest")
    by_text = mixed.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return clear.unionByName(mixed.join(by_text, "text").withColumn("text_sha256", sha256_hex(F.col("text"))).select(*columns))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that are exact copies of a kept one; columns stay as they are.

    The rows are written to the shared folder first, as the stream's source.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "exact-duplicates-source")
    docs.select("doc_id", "text").write.parquet(path)
    dropped = exact_duplicates(spark, path).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of identical texts."""
    return exact_duplicates(spark, table_path(tables_dir, "documents"))

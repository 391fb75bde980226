"""Stream sources, triggers and the batch-keyed result folders shared by the streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forumlens.plans.versions import add_markers, read_markers, write_aside

# Process what is available now, in as many micro-batches as the source limits allow, then stop.
CATCH_UP = {"availableNow": True}


def read_table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """A Parquet folder (or file) as a stream; new files are picked up as they land.

    Streams need a fixed schema up front: pass ``schema`` for a folder whose
    layout is known, or let it be taken from the files already there (which
    also recognises a table stored as a single file).
    """
    if schema is not None:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    files = static.inputFiles()
    bare = path.rstrip("/").split("://")[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith(bare):
        # A table stored as one file: the file source only lists folders, so
        # name the file as a one-entry glob over its parent folder.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
        reader = reader.option("basePath", parent)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a catch-up query to stop and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def write_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write a micro-batch's rows to a new folder below ``path/batch_id=<id>``.

    A batch replayed after a failure adds a later attempt; ``latest_attempts``
    picks it out, so nothing has to be deleted.
    """
    rows.write.partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/batch_id={batch_id}/attempt={time.time_ns()}")


def latest_attempts(rows: DataFrame) -> DataFrame:
    """Rows read from batch folders, without those of attempts that a replay replaced."""
    latest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One row per batch. A shuffle would bring all rows of a batch into one task.
    return rows.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def batch_writer(path: str):
    """foreachBatch callback: write each micro-batch below ``path/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


_SNAPSHOTS = "_snapshots"
_MARKERS = "_snapshot_markers"
_MARKER = "upto long, folder string"


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """Per-batch result rows with their ``batch_id``: the latest snapshot plus later batches.

    Folders whose names start with an underscore are invisible to the Parquet
    reader, so snapshots never mix with the batch folders; the ``batch_id``
    filter prunes the folders a snapshot already covers.
    """
    base = output.rstrip("/")
    last = read_markers(spark, f"{base}/{_MARKERS}", _MARKER).agg(F.max(F.struct("upto", "folder")).alias("m")).first().m
    changes = spark.read.parquet(base)
    if last is None:
        return latest_attempts(changes)
    snapshot = spark.read.parquet(f"{base}/{_SNAPSHOTS}/{last.folder}").withColumn("batch_id", F.lit(last.upto))
    return snapshot.unionByName(latest_attempts(changes.where(F.col("batch_id") > last.upto)))


def compact(spark: SparkSession, output: str, reduce) -> int | None:
    """Fold all batches so far into a snapshot so readers stop rescanning them.

    ``reduce`` turns per-batch rows into current rows (``latest_per_key`` or
    ``summed_per_key`` with the stream's keys). The marker is written after
    the snapshot, so a compaction cut short leaves readers on the previous
    state. Returns the last batch covered.
    """
    base = output.rstrip("/")
    changes = read_changes(spark, base)
    upto = changes.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    folder = write_aside(reduce(changes), f"{base}/{_SNAPSHOTS}")
    add_markers(spark, f"{base}/{_MARKERS}", [(upto, folder)], _MARKER)
    return upto


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value each key had in its most recent batch (state totals written in update mode)."""
    return changes.groupBy(*keys).agg(
        *[F.max_by(v, "batch_id").alias(v) for v in values]
    )


def summed_per_key(changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The sum over all batches of per-batch increments."""
    return changes.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))

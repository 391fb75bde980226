"""Streams over the raw export: typed entity tables and a quarantine of unusable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.plans.storage import fresh_dir
from forumlens.sources import dump as D
from forumlens.sources.tables import table_path
from forumlens.streaming.runner import finish, latest_attempts, read_table_stream, start, write_batch


def start_entity_ingest(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append posts, votes and comments records and quarantined lines to ``output``, by kind.

    One parse per line feeds the three entity tables and the quarantine
    (``kind=quarantine``), all committed together by the file sink.
    """
    writer = (
        D.split_dump(lines)
        .writeStream.format("parquet")
        .option("path", output)
        .partitionBy("kind")
        .outputMode("append")
    )
    return start(writer, checkpoint, trigger)


def start_quarantine(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each unusable line with its reason to the quarantine folder."""
    writer = D.dump_rejected_records(lines).writeStream.format("parquet").option("path", output).outputMode("append")
    return start(writer, checkpoint, trigger)


def start_raw_export_ingest(
    spark: SparkSession, folder: str, output: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Ingest raw JSON-lines export files as they land in ``folder``.

    Each micro-batch holds whole files; its lines are numbered within their
    files, split into entity and quarantine rows by one parse, and written to
    a folder of ``output/batch_id=<id>`` partitioned by kind; readers only see
    a replayed batch's latest attempt.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(D.split_dump(D.number_lines(batch)), output, batch_id, "kind")

    return start(raw.writeStream.foreachBatch(write), checkpoint, trigger)


def _read_split(spark: SparkSession, output: str) -> DataFrame:
    written = spark.read.schema(D.SPLIT_SCHEMA).parquet(output)
    return latest_attempts(written) if "attempt" in written.columns else written


def read_entities(spark: SparkSession, output: str) -> DataFrame:
    written = _read_split(spark, output).where(F.col("kind").isin(*D.ENTITY_KINDS))
    return written.select(*[dst for dst, _ in D.ENTITY_COLUMNS], "src_file", "line_no")


def read_ingest_quarantine(spark: SparkSession, output: str) -> DataFrame:
    written = _read_split(spark, output).where(F.col("kind") == D.QUARANTINE)
    return written.select("src_file", "line_no", "line", "reason")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("src_file", "line_no", "line", "reason")


def stream_dump_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export as a stream into entity tables and a quarantine; return the entities."""
    out, ck = fresh_dir(spark, "stream-ingest"), fresh_dir(spark, "stream-ingest-ck")
    finish(start_entity_ingest(read_table_stream(spark, table_path(tables_dir, "dump_lines")), out, ck))
    return read_entities(spark, out)


def stream_rejected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = fresh_dir(spark, "stream-quarantine"), fresh_dir(spark, "stream-quarantine-ck")
    finish(start_quarantine(read_table_stream(spark, table_path(tables_dir, "dump_lines")), out, ck))
    return read_quarantine(spark, out)

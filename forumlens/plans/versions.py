"""Tables that a rerun replaces without deleting anything.

Every run writes its rows to a new folder below the table's own, then a marker
that names it. Readers follow the latest marker, so they never meet half a
table, a run cut short leaves the old content in place, and other files in
a folder passed by mistake are safe. Folders of old versions stay until the
table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKERS = "_markers"
_MARKER = "version long, folder string"


def add_markers(spark: SparkSession, folder: str, rows: list[tuple], schema: str) -> None:
    """Add a few rows to the markers in ``folder``, in a single new file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(folder)


def read_markers(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All markers in ``folder``, none if there is no such folder."""
    try:
        return spark.read.schema(schema).json(folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def write_aside(rows: DataFrame, parent: str, *partition_by: str) -> str:
    """Write ``rows`` to a new folder below ``parent`` and return its name."""
    name = uuid.uuid4().hex
    rows.write.partitionBy(*partition_by).parquet(f"{parent}/{name}")
    return name


def _latest(spark: SparkSession, table: str):
    return read_markers(spark, f"{table}/{_MARKERS}", _MARKER).agg(F.max(F.struct("version", "folder")).alias("m")).first().m


def current_version(spark: SparkSession, table: str) -> int | None:
    """How often the table was replaced since it was first written; None if it never was written."""
    latest = _latest(spark, table)
    return None if latest is None else latest.version


def replace_table(rows: DataFrame, table: str, *partition_by: str) -> None:
    """Make ``rows`` the content of the table stored at ``table``."""
    table = table.rstrip("/")
    folder = write_aside(rows, f"{table}/_versions", *partition_by)
    before = current_version(rows.sparkSession, table)
    version = 0 if before is None else before + 1
    add_markers(rows.sparkSession, f"{table}/{_MARKERS}", [(version, folder)], _MARKER)


def read_replaced(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The present content of a table written by ``replace_table``."""
    table = table.rstrip("/")
    latest = _latest(spark, table)
    if latest is None:
        raise FileNotFoundError(f"no complete table at {table}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table}/_versions/{latest.folder}")

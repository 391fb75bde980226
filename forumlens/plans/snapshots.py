"""A stored table that follows complete deliveries, with a report of what each one changed.

Every delivery that changes something becomes a new version of the table,
written whole; readers stay on the version before until it is complete, and a
run cut short is simply repeated. The same delivery again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators.snapshots import snapshot_changes
from forumlens.plans import versions

REPORT = "change string, changed_columns array<string>"


def create_store(store: str, rows: DataFrame, key: str = "post_id") -> None:
    """Start a store with its first delivery."""
    versions.replace_table(rows.dropDuplicates([key]), f"{store}/rows")


def current_version(spark: SparkSession, store: str) -> int | None:
    return versions.current_version(spark, f"{store}/rows")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The rows of the last complete delivery, one per key."""
    return versions.read_replaced(spark, f"{store}/rows")


def apply_delivery(store: str, newer: DataFrame, key: str = "post_id") -> DataFrame:
    """Bring the store up to date with a complete delivery; returns what changed."""
    spark = newer.sparkSession
    report = versions.write_aside(snapshot_changes(read_store(spark, store), newer, key), f"{store}/changes")
    changes = spark.read.schema(f"{key} {dict(newer.dtypes)[key]}, {REPORT}").parquet(f"{store}/changes/{report}")
    if not changes.isEmpty():
        versions.replace_table(newer.dropDuplicates([key]), f"{store}/rows")
    return changes

"""Differences between two deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(older: DataFrame, newer: DataFrame, key: str = "post_id") -> DataFrame:
    """``<key>, change, changed_columns`` for every record that was added, removed or changed.

    Both tables have the same columns; rows of equal key are copies. Values
    compare exactly, and null only equals null. ``changed_columns`` is in
    alphabetical order, and empty for added and removed records.
    """
    values = sorted(c for c in older.columns if c != key)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.dropDuplicates([key]).select(key, F.struct(F.lit(True).alias("found"), *values).alias(name))

    both = side(older, "old").join(side(newer, "new"), key, "full_outer")
    change = F.when(F.col("old.found").isNull(), "added").when(F.col("new.found").isNull(), "removed").otherwise("changed")
    differing = F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values])
    return (
        both.where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, change.alias("change"), F.array_compact(differing).alias("changed_columns"))
        .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))
    )

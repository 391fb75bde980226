"""Top-k with ties, computed without funnelling the data through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose competition rank by ``value_col`` (descending) is at most ``k``.

    rank = 1 + number of rows with a strictly larger value, so every row tied
    at the cut is kept. Only the distinct values are ranked: a value outside
    the k largest distinct values has at least k rows above it, so its rank
    exceeds k. That table has at most k rows, which bounds both the single
    ranking window and the broadcast that tags the matching rows.
    """
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    per_value = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_rows_at_value"))
    top_values = per_value.orderBy(F.col(value_col).desc()).limit(k)
    above = Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = top_values.select(
        value_col,
        (F.lit(1) + F.coalesce(F.sum("_rows_at_value").over(above), F.lit(0))).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    return df.join(F.broadcast(ranked_values), value_col)

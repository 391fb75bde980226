"""Tab-separated result files: ``key<TAB>value`` lines with no header and no quoting.

A two-part key is joined with ``_`` (``algebra_3``). The CSV writer would trim
and quote text, so lines are built as one string column and written with the
text writer. Free text with tabs or newlines does not survive this format;
keep such results in Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\x00", "\\0"))


def _unescaped(key: Column) -> Column:
    """Undo the escapes between pairs of backslashes, so that no half of a pair starts one."""

    def plain_text(part: Column) -> Column:
        for plain, escaped in _ESCAPES[1:]:
            part = F.replace(part, F.lit(escaped), F.lit(plain))
        return part

    pair_of_backslashes = r"\\\\"  # as a pattern
    return F.array_join(F.transform(F.split(key, pair_of_backslashes), plain_text), "\\")


def result_lines(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """One ``value`` string column holding ``key1_key2<TAB>value`` per row, order kept.

    A line break inside a key is written as ``\\n`` or ``\\r``, a NUL as ``\\0``, a backslash as two.
    """
    key = F.concat_ws("_", *[F.col(c).cast("string") for c in key_cols])
    for plain, escaped in _ESCAPES:
        key = F.replace(key, F.lit(plain), F.lit(escaped))
    return df.select(F.concat_ws("\t", key, F.col(value_col).cast("string")).alias("value"))


def write_results(df: DataFrame, path: str, key_cols: Sequence[str], value_col: str) -> None:
    """Write result lines to a new folder; an existing folder is an error."""
    result_lines(df, key_cols, value_col).write.mode("errorifexists").text(path)


# A saved line: name, the last underscore, decimal digits, a tab, decimal digits.
_RESULT_LINE = r"(?s)\A(.*)_([0-9]+)\t([0-9]+)\z"


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Load saved ``name_suffix<TAB>n`` lines as ``name string, suffix int, n bigint``.

    The key splits at its last underscore, so names holding underscores,
    spaces or accents come back whole. Lines of any other form are dropped.
    """
    lines = spark.read.text(path)
    shaped = lines.where(F.col("value").rlike(_RESULT_LINE))
    parsed = shaped.select(
        _unescaped(F.regexp_extract("value", _RESULT_LINE, 1)).alias("name"),
        F.regexp_extract("value", _RESULT_LINE, 2).try_cast("int").alias("suffix"),
        F.regexp_extract("value", _RESULT_LINE, 3).try_cast("long").alias("n"),
    )
    return parsed.dropna(subset=["suffix", "n"])

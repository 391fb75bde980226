"""The mathematical formulas that posts use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text between two dollar signs, without white space at its ends. A dollar sign
# after a backslash is text; a pair around nothing or around loose text is no
# formula, and its second sign may open one.
FORMULA_REGEX = r"(?<!\\)\$(?!\s)([^$]++(?:(?<=\\)\$[^$]*+)*+)(?<!\s)(?<!\\)\$"


def formula_index(posts: DataFrame) -> DataFrame:
    """``formula, post_id, uses``: how often each post's title and body use a formula, compared exactly.

    Copies of a post count once.
    """
    formulas = F.concat(*[F.coalesce(F.regexp_extract_all(c, F.lit(FORMULA_REGEX), 1), F.array().cast("array<string>")) for c in ("title", "body")])
    return (
        posts.where("post_id IS NOT NULL")
        .select("post_id", formulas.alias("formulas"))
        .where(F.size("formulas") > 0)
        .dropDuplicates(["post_id"])
        .select("post_id", F.explode("formulas").alias("formula"))
        .groupBy("formula", "post_id")
        .agg(F.count(F.lit(1)).alias("uses"))
    )

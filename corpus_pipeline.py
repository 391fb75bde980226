"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read back as the next stage's ``docs``. All but the
last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.llm.bpe import encode_documents
from forumlens.llm.exact_duplicates import without_exact_duplicates
from forumlens.llm.line_rules import cleaned_documents
from forumlens.llm.mixing import mixed_documents
from forumlens.llm.near_duplicates import without_near_duplicates
from forumlens.plans.storage import fresh_dir
from forumlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the line and base rules, without their failing lines."""
    return cleaned_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix by target weights; a document taken in several epochs appears as often."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; every stage's output stays in the shared folder."""
    work = fresh_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs

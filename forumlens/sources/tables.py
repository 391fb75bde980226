"""Typed site tables stored as Parquet, one folder or file per table.

``posts(post_id, post_type_id, parent_id, creation_date, title, tags, body)``,
``votes(vote_id, post_id, vote_type_id, creation_date)``,
``comments(comment_id, post_id, creation_date, text)``,
``dump_lines(src_file, line_no, line)`` and the code lists ``post_types`` and
``vote_types``. Reads are lazy: Catalyst prunes the columns each job uses and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table under a tables folder (any Hadoop-compatible URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def read_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "votes")


def read_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def read_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def read_post_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_types")


def read_vote_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vote_types")


def read_topic_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of a second site, in the columns of ``posts``."""
    return read_table(spark, tables_dir, "topic_posts")

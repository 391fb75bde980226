"""Streams fed file by file, stopped and restarted, end equal to the same jobs at rest."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from forumlens.operators import comments as C
from forumlens.operators import tags as T
from forumlens.operators import threads as TH
from forumlens.operators import votes as V
from forumlens.streaming import comments as SC
from forumlens.streaming import posts as SP
from forumlens.streaming import votes as SV
from forumlens.streaming.runner import finish, latest_attempts, read_table_stream
from tests.conftest import bag, scratch_dir


def _split(table_path, n_parts):
    """Cut a table, in its stored row order, into ``n_parts`` files under a staging folder."""
    table = pq.read_table(table_path)
    staging = scratch_dir()
    size = -(-table.num_rows // n_parts)
    for i in range(n_parts):
        pq.write_table(table.slice(i * size, size), f"{staging}/part-{i:03d}.parquet")
    return staging, [f"{staging}/part-{i:03d}.parquet" for i in range(n_parts)]


def _feed(files, source):
    """Copy files into the source folder with increasing modification times (the arrival order)."""
    for f in files:
        target = shutil.copy(f, source)
        stamp = 1_000_000_000 + int(f.rsplit("-", 1)[1].split(".")[0])
        os.utime(target, (stamp, stamp))


def _run_in_two_sessions(spark, table_path, start, n_parts=6, compact=None):
    """Feed half the files, run to completion, stop; feed the rest and restart from the checkpoint.

    ``compact``, if given, folds the first half's batches into a snapshot in between.
    """
    _, files = _split(table_path, n_parts)
    source, out, ck = scratch_dir(), scratch_dir(), scratch_dir()
    _feed(files[: n_parts // 2], source)
    finish(start(read_table_stream(spark, source, max_files_per_trigger=1), out, ck))
    if compact is not None:
        compact(spark, out)
    _feed(files[n_parts // 2 :], source)
    finish(start(read_table_stream(spark, source, max_files_per_trigger=1), out, ck))
    return out


@pytest.fixture(scope="module")
def votes(spark, sf001):
    return spark.read.parquet(f"{sf001}/votes.parquet")


@pytest.fixture(scope="module")
def posts(spark, sf001):
    return spark.read.parquet(f"{sf001}/posts.parquet")


@pytest.mark.parametrize("compact", [None, SV.compact_upvote_counts])
def test_upvote_counts_survive_restart(spark, sf001, votes, compact):
    out = _run_in_two_sessions(spark, f"{sf001}/votes.parquet", SV.start_upvote_counts, compact=compact)
    assert bag(SV.read_upvote_counts(spark, out)) == bag(V.upvotes_per_post(votes))


def test_daily_upvotes_accept_late_rows(spark, sf001, votes):
    out = _run_in_two_sessions(spark, f"{sf001}/votes.parquet", SV.start_daily_upvotes, n_parts=8, compact=SV.compact_daily_upvotes)
    assert bag(SV.read_daily_upvotes(spark, out)) == bag(V.daily_upvotes(votes))


def test_rows_of_a_batch_are_never_gathered_in_one_task(spark, scratch):
    for attempt, ids in enumerate([range(5), range(100)]):
        rows = spark.createDataFrame([(i,) for i in ids], "id long")
        rows.write.parquet(f"{scratch}/out/batch_id=0/attempt={attempt}")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a batch of many rows
    try:
        latest = latest_attempts(spark.read.parquet(f"{scratch}/out"))
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.id for r in latest.collect()) == list(range(100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_tag_month_posts_stream(spark, sf001, posts):
    out = _run_in_two_sessions(spark, f"{sf001}/posts.parquet", SP.start_tag_month_posts, compact=SP.compact_tag_month_posts)
    assert bag(SP.read_tag_month_posts(spark, out)) == bag(T.tag_year_month_posts(posts))


def test_tag_month_answers_in_any_order(spark, sf001, posts, scratch):
    # Answers first, questions later: store the table sorted so that every question comes last.
    reordered = f"{scratch}/reordered"
    posts.orderBy((posts.post_type_id == 1).cast("int"), "post_id").coalesce(1).write.parquet(reordered)
    single = glob.glob(f"{reordered}/*.parquet")[0]
    out = _run_in_two_sessions(spark, single, SP.start_tag_month_answers, compact=SP.compact_tag_month_answers)
    assert bag(SP.read_tag_month_answers(spark, out)) == bag(TH.tag_year_month_answers(posts))


def test_thank_you_stream_writes_each_match_once(spark, sf001):
    comments = spark.read.parquet(f"{sf001}/comments.parquet")
    out = _run_in_two_sessions(spark, f"{sf001}/comments.parquet", SC.start_thank_you_comments)
    assert bag(SC.read_thank_you_comments(spark, out)) == bag(C.match_comments(comments))


def test_stream_with_a_given_schema(spark, sf001):
    comments = spark.read.parquet(f"{sf001}/comments.parquet")
    _, files = _split(f"{sf001}/comments.parquet", 3)
    source, out, ck = scratch_dir(), scratch_dir(), scratch_dir()
    _feed(files, source)
    stream = read_table_stream(spark, source, schema=comments.schema)
    finish(SC.start_thank_you_comments(stream, out, ck))
    assert bag(SC.read_thank_you_comments(spark, out)) == bag(C.match_comments(comments))

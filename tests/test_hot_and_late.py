"""Late rows, hot keys, empty tables and odd tags. All rows are invented for the tests."""

import glob
import random

import pytest
from pyspark.sql import functions as F

from forumlens.operators import comments as C
from forumlens.operators import graph as G
from forumlens.operators import threads as TH
from forumlens.operators import votes as V
from forumlens.operators.joins import hot_groups, possible_matches, salted_join
from forumlens.plans import incremental, layouts
from forumlens.plans.versions import read_replaced
from forumlens.streaming import votes as SV
from forumlens.streaming.runner import finish, read_table_stream
from tests.conftest import COMMENTS_SCHEMA, LINES_SCHEMA, POSTS_SCHEMA, VOTES_SCHEMA, bag, rows, scratch_dir
from tests.fixtures import ts


def _tables(spark, posts=(), votes=(), lines=()):
    folder = scratch_dir()
    for name, data, schema in (
        ("posts", posts, POSTS_SCHEMA), ("votes", votes, VOTES_SCHEMA), ("comments", (), COMMENTS_SCHEMA), ("dump_lines", lines, LINES_SCHEMA)
    ):
        spark.createDataFrame(list(data), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_vote_29_days_late_counts_after_a_restart(spark):
    source, out, progress = scratch_dir(), scratch_dir(), scratch_dir()
    first = [(1, 7, 2, ts("2014-03-30T12:00:00"))]
    late = [(2, 7, 2, ts("2014-03-01T12:00:00")), (3, 8, 2, ts("2014-03-30T13:00:00"))]
    for votes in (first, late, []):
        spark.createDataFrame(votes, VOTES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        finish(SV.start_daily_upvotes(read_table_stream(spark, source), out, progress))
    assert bag(SV.read_daily_upvotes(spark, out)) == bag(V.daily_upvotes(spark.createDataFrame(first + late, VOTES_SCHEMA)))


def test_many_tied_hot_keys_join_like_a_plain_join(spark):
    large = spark.range(6000).select((F.col("id") % 40).alias("k"), F.col("id").alias("v"))
    small = spark.range(0, 60, 2).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        for per_task in (None, 1, 149, 150):
            assert bag(salted_join(large, small, "k", ["v"], how, per_task)) == bag(large.join(small, "k", how))
        counted = hot_groups(large.where("k < 5 OR v < 400").groupBy("k").count(), "k", "count")
        assert bag(salted_join(large, small, "k", ["v"], how, hot=counted)) == bag(large.join(small, "k", how))


def test_possible_matches_keep_every_match_and_drop_nearly_all_others(spark):
    table = spark.range(20000).select(F.concat(F.lit("key "), "id").alias("k"), "id")
    table = table.union(spark.createDataFrame([(None, -1), ("key 0", -2)], "k string, id long"))
    left = {r.id for r in possible_matches(table, table.where("id % 100 = 0").select("k"), "k").collect()}
    assert {-2, *range(0, 20000, 100)} <= left and len(left) < 220


def _clusters(spark, questions):
    posts = [(i, 1, None, None, None, "".join(f"<{t}>" for t in tags), None) for i, tags in enumerate(questions)]
    return rows(G.tag_clusters(spark.createDataFrame(posts, POSTS_SCHEMA)))


def test_tags_linked_in_a_zigzag_form_one_cluster(spark):
    assert sorted(_clusters(spark, ["ae", "ce", "cf", "bf"])) == [(t, "a", 5) for t in "abcef"]


@pytest.mark.parametrize("seed", range(4))
def test_clusters_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(f"t{rng.randrange(40):02}", f"t{rng.randrange(40):02}") for _ in range(30)]
    top = {t: t for e in edges for t in e}
    for _ in top:
        for a, b in edges:
            top[a] = top[b] = min(top[a], top[b])
    sizes = list(top.values())
    assert sorted(_clusters(spark, edges)) == sorted((t, c, sizes.count(c)) for t, c in top.items())


def test_a_few_stray_links_do_not_merge_communities(spark):
    groups = [[f"{g}{i}" for i in range(5)] for g in "abc"]
    links = [(u, v, 10) for group in groups for i, u in enumerate(group) for v in group[:i]] + [("a0", "b0", 2), ("b1", "c1", 3)]
    nodes = spark.createDataFrame([(n,) for group in groups for n in group] + [("z",)], "node string")
    found = {}
    for node, community in rows(G.communities(nodes, spark.createDataFrame(links, "u string, v string, weight long"))):
        found.setdefault(community, set()).add(node)
    assert sorted(map(sorted, found.values())) == [*groups, ["z"]]
    assert rows(G.communities(nodes.where("node = 'z'"), spark.createDataFrame([], "u string, v string, weight long"))) == [("z", "z")]


def test_a_batch_without_upvotes_is_recorded_and_changes_nothing(spark):
    store = scratch_dir()
    upvotes = spark.createDataFrame([(1, 5, 2, ts("2014-01-01T00:00:00"))], VOTES_SCHEMA)
    none = upvotes.where("vote_type_id = 3")
    assert incremental.apply_votes_batch(spark, store, none, "empty-first")
    assert incremental.apply_votes_batch(spark, store, upvotes, "one")
    assert incremental.apply_votes_batch(spark, store, none, "empty")
    assert not incremental.apply_votes_batch(spark, store, none, "empty")
    assert rows(incremental.read_counts(spark, store)) == [(5, 1)]


def test_each_bucket_of_stored_counts_has_few_files(spark):
    store = scratch_dir()
    votes = spark.range(20_000).select("id", (F.col("id") % 5000).alias("post_id"), F.lit(2).alias("vote_type_id"), F.current_timestamp().alias("creation_date"))
    votes = votes.withColumnRenamed("id", "vote_id").repartition(40)
    for batch in ("one", "two"):
        assert incremental.apply_votes_batch(spark, store, votes, batch)
    assert rows(incremental.read_counts(spark, store).select(F.count("post_id"), F.min("upvotes"), F.max("upvotes"))) == [(5000, 8, 8)]
    folders = glob.glob(f"{store}/counts/*")
    assert len(folders) == 2  # one for each batch
    for folder in folders:
        files = glob.glob(f"{folder}/bucket=*/*.parquet")
        assert len({f.rsplit("/", 2)[1] for f in files}) == 64 and len(files) <= 128


def test_flattened_threads_of_a_popular_question(spark):
    posts = [(1, 1, None, None, "t", "<x><y>", None)] + [(i, 2, 1, "2014-05-01T00:00:00.000", None, None, None) for i in range(2, 500)]
    df = spark.createDataFrame(posts, POSTS_SCHEMA)
    assert bag(TH.flatten_threads(TH.question_thread_chunks(df, max_answers=20))) == bag(TH.answer_tags(df))


def test_peaks_of_a_popular_post_equal_a_plain_count(spark):
    rng = random.Random(7)
    day, start = 86_400_000_000, 1_400_000_000_000_000
    times = {p: [start + rng.randrange(n * day // 40) for _ in range(n)] for p, n in ((1, 3000), (2, 60), (3, 1))}
    times[4] = [start, start + day - 1, start + day, start + day, start + 2 * day]  # the end of a span is not in it
    times[5] = [-3, -3, -2 - day, 0, day - 4]  # before 1970
    votes = spark.createDataFrame([(p, t) for p in times for t in times[p]], "post_id long, at long")
    votes = votes.select(F.lit(1).alias("vote_id"), "post_id", F.lit(2).alias("vote_type_id"), F.timestamp_micros("at").alias("creation_date"))
    got = {r[0]: r[1:] for r in rows(V.upvote_peaks(votes).withColumn("peak_start", F.unix_micros("peak_start")))}
    for post, found in times.items():
        spans = [(sum(t <= other < t + day for other in found), -t) for t in found]
        assert got[post] == (len(found), max(spans)[0], -max(spans)[1])


def test_bursts_of_a_popular_post_and_exact_gaps(spark):
    day = 86_400_000_000
    times = {1: [i * day // 50 + (i // 700) * 3 * day for i in range(2000)], 2: [0, day, 2 * day + 1, 2 * day + 1], 3: [-day - 1, -1, day]}
    data = spark.createDataFrame([(p, t) for p in times for t in times[p]], "post_id long, at long")
    comments = data.select("post_id", F.timestamp_micros("at").alias("creation_date"))
    got = bag(C.comment_bursts(comments).select("post_id", F.unix_micros("started_at"), F.unix_micros("ended_at"), "n_comments"))
    want = []
    for post, found in times.items():
        for t in sorted(found):
            if want and want[-1][0] == post and t - want[-1][2] <= day:
                want[-1][2:] = [t, want[-1][3] + 1]
            else:
                want.append([post, t, t, 1])
    assert got == [tuple(w) for w in want] and len(got) == 7


def test_a_scorecard_rerun_replaces_the_table(spark, scratch):
    posts = [(1, 1, None, None, None, None, None), (2, 2, 1, None, None, None, None), (2, 2, 1, None, None, None, None)]
    votes = [(i, 2, kind, ts("2014-01-02T00:00:00")) for i, kind in enumerate([2, 2, 3, 1, None])] + [(9, 404, 2, ts("2014-01-02T00:00:00"))]
    frames = [spark.createDataFrame(d, s) for d, s in ((posts, POSTS_SCHEMA), (votes, VOTES_SCHEMA), ([], COMMENTS_SCHEMA))]
    for _ in range(2):
        layouts.write_post_scorecard(*frames, f"{scratch}/scorecard")
    got = bag(read_replaced(spark, f"{scratch}/scorecard").drop("last_activity"))
    assert got == [(1, 1, 0, 0, 0, False, 0, 1), (2, 2, 2, 1, 1, True, 0, 0)]

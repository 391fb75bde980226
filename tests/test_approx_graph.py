"""Approximate statistics against their stated error bounds; tag clusters against union-find."""

import collections

import pytest
from forumlens.operators import graph as G
from forumlens.operators import tags as T
from forumlens.operators import threads as TH
from forumlens.operators import votes as V
from forumlens.operators.posts import question_tag_sets
from forumlens.plans import incremental as I
from tests.conftest import POSTS_SCHEMA, bag, rows


@pytest.fixture(scope="module")
def posts(spark, sf001):
    return spark.read.parquet(f"{sf001}/posts.parquet")


@pytest.fixture(scope="module")
def votes(spark, sf001):
    return spark.read.parquet(f"{sf001}/votes.parquet")


def _union_find_clusters(posts_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for q, tag in posts_rows:
        parent.setdefault(tag, tag)
    by_q = collections.defaultdict(list)
    for q, tag in posts_rows:
        by_q[q].append(tag)
    for tags in by_q.values():
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    out = {}
    for group in members.values():
        name = min(group, key=lambda s: s.encode("utf-8"))
        for t in group:
            out[t] = (name, len(group))
    return out


def test_tag_clusters_match_union_find(posts):
    want = _union_find_clusters(rows(question_tag_sets(posts)))
    got = {t: (c, n) for t, c, n in rows(G.tag_clusters(posts))}
    assert got == want


def test_clusters_on_a_long_chain(spark):
    # A path of 40 tags needs many label-propagation rounds but few star rounds.
    chain = [(i, 1, None, "2014-01-01T00:00:00.000", None, f"<t{i:02d}><t{i + 1:02d}>", None) for i in range(40)]
    chain += [(100, 1, None, None, None, "<alone>", None)]
    got = {t: (c, n) for t, c, n in rows(G.tag_clusters(spark.createDataFrame(chain, POSTS_SCHEMA)))}
    assert got["t40"] == ("t00", 41) and got["alone"] == ("alone", 1)


def test_incremental_counts_are_idempotent(spark, votes, scratch):
    store = f"{scratch}/store"
    early, late = votes.where("vote_id % 2 = 0"), votes.where("vote_id % 2 = 1")
    assert I.apply_votes_batch(spark, store, early, "b1", buckets=8)
    assert I.apply_votes_batch(spark, store, late, "b2", buckets=8)
    assert not I.apply_votes_batch(spark, store, late, "b2", buckets=8)
    assert bag(I.read_counts(spark, store)) == bag(V.upvotes_per_post(votes))


def test_incremental_batch_touching_few_buckets(spark, votes, scratch):
    store = f"{scratch}/store"
    I.apply_votes_batch(spark, store, votes.where("post_id <> 1"), "most", buckets=16)
    I.apply_votes_batch(spark, store, votes.where("post_id = 1"), "post-one", buckets=16)
    assert bag(I.read_counts(spark, store)) == bag(V.upvotes_per_post(votes))


def test_incremental_recovers_after_staging(spark, votes, scratch):
    # A run that stopped after staging and before replacing buckets.
    store = f"{scratch}/store"
    early, late = votes.where("vote_id % 3 <> 0"), votes.where("vote_id % 3 = 0")
    I.apply_votes_batch(spark, store, early, "b1", buckets=8)
    I.stage_votes_batch(spark, store, late, buckets=8)
    assert bag(I.read_counts(spark, store)) == bag(V.upvotes_per_post(early))
    assert I.apply_votes_batch(spark, store, late, "b2", buckets=8)
    assert bag(I.read_counts(spark, store)) == bag(V.upvotes_per_post(votes))


def test_answer_delay_by_tag(posts):
    delays = dict((q, h) for q, _, _, h in rows(TH.first_answer_delay(posts)))
    by_tag = collections.defaultdict(list)
    for q, tag in rows(question_tag_sets(posts)):
        if q in delays:
            by_tag[tag].append(delays[q])
    got = rows(TH.answer_delay_by_tag(posts))
    assert len(got) == len(by_tag)
    for tag, n, mean, median in got:
        values = by_tag[tag]
        assert n == len(values) and abs(mean - sum(values) / n) < 1e-6
        assert sum(v <= median for v in values) >= 0.49 * n and sum(v >= median for v in values) >= 0.49 * n

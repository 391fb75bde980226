"""Exact, ordered results of the core jobs over the hand-built tables."""

import pytest

from forumlens.operators import comments as C
from forumlens.operators import posts as P
from forumlens.operators import tags as T
from forumlens.operators import threads as TH
from forumlens.operators import votes as V
from tests.conftest import COMMENTS_SCHEMA, POSTS_SCHEMA, VOTES_SCHEMA, bag, rows
from tests.fixtures import DIRTY_POSTS, GOLDEN_COMMENTS, GOLDEN_POSTS, GOLDEN_VOTES


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(GOLDEN_POSTS, POSTS_SCHEMA)


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(DIRTY_POSTS, POSTS_SCHEMA)


@pytest.fixture(scope="module")
def votes(spark):
    return spark.createDataFrame(GOLDEN_VOTES, VOTES_SCHEMA)


@pytest.fixture(scope="module")
def comments(spark):
    return spark.createDataFrame(GOLDEN_COMMENTS, COMMENTS_SCHEMA)


def test_posts_by_upvotes_order(votes):
    assert rows(V.posts_by_upvotes(votes)) == [(3, 1), (2, 11), (1, 2), (1, 10), (1, 404)]


def test_upvotes_per_post_sums_to_upvote_rows(votes):
    total = sum(n for _, n in rows(V.upvotes_per_post(votes)))
    assert total == V.upvote_votes(votes).count() == 8


def test_top_upvoted_posts_keeps_ties(votes):
    assert rows(V.top_upvoted_posts(votes, k=3)) == [(1, 1, 3), (2, 11, 2), (3, 2, 1), (3, 10, 1), (3, 404, 1)]
    assert rows(V.top_upvoted_posts(votes, k=1)) == [(1, 1, 3)]


def test_top_upvoted_questions_ignores_answers(posts, votes):
    got = rows(V.top_upvoted_questions(posts, votes, k=2))
    assert got == [(1, 1, 3, "Limits of sums", "<algebra><limits>"), (2, 2, 1, "Groups", "<algebra>"), (2, 10, 1, "Fields", "<algebra>")]


def test_tag_month_posts(posts):
    assert bag(T.tag_month_posts(posts, 2014)) == [("algebra", 2, 2), ("algebra", 10, 1), ("calculus", 2, 1), ("limits", 4, 1)]
    assert bag(T.tag_month_posts(posts, "2013")) == [("algebra", 12, 1), ("limits", 12, 1)]


def test_year_must_be_an_integer(posts):
    with pytest.raises(ValueError):
        T.tag_month_posts(posts, "fourteen")
    with pytest.raises(ValueError):
        TH.tag_month_answers(posts, 2014.5)


def test_tag_month_answers_uses_answer_date(posts):
    want = [("algebra", 1, 2), ("algebra", 2, 1), ("algebra", 10, 1), ("calculus", 10, 1), ("limits", 1, 2)]
    assert bag(TH.tag_month_answers(posts, 2014)) == want
    assert bag(TH.tag_month_answers(posts, 2013)) == []


def test_match_comments_whole_text(comments):
    assert rows(C.match_comments(comments)) == [(20, "thank you"), (26, "thank you"), (100, "thank you")]
    assert [r[0] for r in rows(C.match_comments(comments, "[Tt]hank you"))] == [20, 21, 26, 100]


def test_comments_containing(comments):
    got = [r[0] for r in rows(C.comments_containing(comments))]
    assert got == [20, 22, 23, 24, 26, 28, 100]
    assert rows(C.match_comments(comments, full=False)) == rows(C.comments_containing(comments))


def test_thanked_posts(comments):
    got = bag(C.thanked_posts(comments))
    assert [(p, n) for p, n, _ in got] == [(1, 2)]
    assert got[0][2].isoformat().startswith("2014-01-04")


def test_question_threads_keeps_both_sides(posts):
    got = sorted((q, len(t), len(a)) for q, t, a in rows(TH.question_threads(posts)))
    assert got == [(1, 1, 2), (2, 1, 1), (3, 1, 2), (4, 0, 1), (5, 0, 1), (10, 1, 0), (99, 0, 1)]


def test_flatten_threads_equals_answer_tags(posts, dirty):
    for df in (posts, dirty, posts.unionByName(dirty)):
        assert bag(TH.flatten_threads(TH.question_threads(df))) == bag(TH.answer_tags(df))


def test_dirty_tag_month_posts(dirty):
    want = [
        ("Calculus", 9, 1),
        ("a b", 8, 1),
        ("c", 8, 1),
        ("calculus", 9, 1),
        ("dup", 6, 4),
        ("last", 12, 1),
        ("nulltype", 9, 1),
        ("set_theory", 6, 1),
        ("wiki", 9, 1),
        ("x", 9, 1),
        ("é", 9, 1),
    ]
    assert bag(T.tag_month_posts(dirty, 2014)) == want


def test_dirty_answers_judged_one_by_one(dirty):
    assert bag(TH.tag_month_answers(dirty, 2014)) == [("dup", 9, 8), ("late", 7, 1)]


def test_post_tags_positions(dirty):
    got = bag(P.post_tags(dirty.where("post_id IN (43, 44)")))
    assert got == [(43, "Calculus", 1), (43, "calculus", 2), (44, "x", 2), (44, "é", 1)]


def test_post_calendar_rejects_bad_dates(dirty):
    got = {r[0] for r in rows(P.post_calendar(dirty))}
    assert not got & {32, 34, 35, 38, 39, 40, 41, 42}
    assert {30, 33, 50, 51} <= got


def test_posts_rejected_rows(dirty):
    got = dict((p, r) for p, r, _ in rows(P.posts_rejected_rows(dirty)))
    assert got == {32: "bad_date", 34: "bad_date", 35: "bad_date", 36: "missing_field", 38: "bad_date",
                   39: "bad_date", 40: "bad_date", 41: "bad_date", 42: "bad_date", 45: "missing_field",
                   47: "missing_field"}


def test_orphans_unanswered_and_counts(posts, dirty):
    both = posts.unionByName(dirty)
    assert bag(TH.orphan_answers(both)) == [(17, 99), (18, 5), (49, 46)]
    unanswered = {q for q, _ in rows(TH.unanswered_questions(posts))}
    assert unanswered == {10}
    counts = dict(rows(TH.answers_per_question(both)))
    assert counts[1] == 2 and counts[31] == 1 and counts[10] == 0 and 99 not in counts


def test_tag_pairs_and_upvotes(posts, votes):
    assert bag(T.tag_pairs(posts)) == [("algebra", "calculus", 1), ("algebra", "limits", 1)]
    got = {t: (n, q, a) for t, n, q, a in rows(T.tag_upvotes(posts, votes))}
    assert got == {"algebra": (4, 5, 2), "limits": (1, 3, 2), "calculus": (1, 0, 0)}


def test_top_tags_per_month_keeps_ties(posts):
    assert bag(T.top_tags_per_month(posts, 2014, k=1)) == [(2, "algebra", 2, 1), (4, "limits", 1, 1), (10, "algebra", 1, 1)]


def test_tag_answer_rate(posts):
    got = {(t, m): (q, a, r) for t, m, q, a, r in rows(T.tag_answer_rate(posts, 2014))}
    assert got[("algebra", 2)] == (2, 1, 0.5)
    assert got[("limits", 1)] == (0, 2, None)
    assert got[("calculus", 10)] == (0, 1, None)


def test_upvotes_by_post_type_month(posts, votes):
    got = bag(V.upvotes_by_post_type_month(posts, votes))
    assert got == [(2014, 1, 1, 2), (2014, 1, 2, 2), (2014, 2, 1, 2), (2014, 2, None, 1), (2014, 10, 1, 1)]


def test_salted_join_equals_plain_join(spark, posts, dirty):
    from forumlens.operators.joins import salted_join

    # One invented question drawing most answers, so salting has a hot key to split.
    hot = [(1000 + i, 2, 3, "2014-05-01T00:00:00.000", None, None, None) for i in range(300)]
    both = posts.unionByName(dirty).unionByName(spark.createDataFrame(hot, posts.schema))
    plain = TH.answers_by_question(both).join(P.question_tag_rows(both), "question_id")
    salted = TH.answer_tags(both, rows_per_task=50)
    assert bag(salted) == bag(plain.select("question_id", "answer_id", "tag", "creation_date"))
    assert len(bag(salted)) == 2 * 300 + len(bag(TH.answer_tags(posts.unionByName(dirty))))
    assert bag(TH.orphan_answers(both, rows_per_task=1)) == bag(TH.orphan_answers(both))
    anti = salted_join(TH.answers_by_question(both), P.tagged_questions(both), "question_id", ["answer_id"], "left_anti", rows_per_task=10)
    assert bag(anti) == bag(TH.answers_by_question(both).join(P.tagged_questions(both), "question_id", "left_anti"))


def test_thread_chunks_hold_the_same_answers(spark, posts, dirty):
    # One invented question drawing 300 answers, cut into chunks of at most about 40.
    hot = [(2000 + i, 2, 3, "2014-05-01T00:00:00.000", None, None, None) for i in range(300)]
    both = posts.unionByName(dirty).unionByName(spark.createDataFrame(hot, posts.schema))
    chunks = TH.question_thread_chunks(both, max_answers=40)
    assert bag(TH.flatten_threads(chunks)) == bag(TH.answer_tags(both))
    per_question = {}
    for q, chunk, n, _, answers in rows(chunks):
        per_question.setdefault(q, []).append((chunk, n, len(answers)))
    assert sorted(per_question) == sorted(q for q, *_ in rows(TH.question_threads(both)))
    hot_chunks = per_question[3]
    assert hot_chunks[0][1] == 8 and sum(a for *_, a in hot_chunks) == 302
    assert all(len(v) == 1 for q, v in per_question.items() if q != 3)

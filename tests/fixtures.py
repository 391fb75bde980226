"""Small hand-built site tables covering each rule, including dirty rows.

All rows are invented for the tests.
"""

import datetime

UTC = datetime.timezone.utc


def ts(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


# post_id, post_type_id, parent_id, creation_date, title, tags, body
GOLDEN_POSTS = [
    (1, 1, None, "2013-12-31T23:59:59.999", "Limits of sums", "<algebra><limits>", "b"),
    (2, 1, None, "2014-02-01T00:00:00.000", "Groups", "<algebra>", "b"),
    (3, 1, None, "2014-02-15T08:30:00.120", "Rings", "<algebra><calculus>", "b"),
    (4, 1, None, "2014-03-01T00:00:00.000", "Untagged", "", "b"),
    (5, 5, None, "2014-04-01T00:00:00.000", None, "<limits>", "b"),
    (10, 1, None, "2014-10-05T12:00:00.000", "Fields", "<algebra>", "b"),
    (11, 2, 1, "2014-01-01T00:00:00.000", None, None, "b"),
    (12, 2, 1, "2014-01-20T09:00:00.000", None, None, "b"),
    (13, 2, 2, "2014-02-02T09:00:00.000", None, None, "b"),
    (14, 2, 3, "2014-10-09T09:00:00.000", None, None, "b"),
    (15, 2, 3, "2015-01-01T00:00:00.000", None, None, "b"),
    (16, 2, 4, "2014-03-02T09:00:00.000", None, None, "b"),
    (17, 2, 99, "2014-05-05T09:00:00.000", None, None, "b"),
    (18, 2, 5, "2014-04-02T09:00:00.000", None, None, "b"),
]

# vote_id, post_id, vote_type_id, creation_date
GOLDEN_VOTES = [
    (1, 1, 2, ts("2014-01-01T00:00:00")),
    (2, 1, 2, ts("2014-01-02T00:00:00")),
    (3, 1, 2, ts("2014-02-01T00:00:00")),
    (4, 11, 2, ts("2014-01-03T00:00:00")),
    (5, 11, 2, ts("2014-01-03T00:00:00")),
    (6, 10, 2, ts("2014-10-06T00:00:00")),
    (7, 2, 2, ts("2014-02-02T00:00:00")),
    (8, 404, 2, ts("2014-02-03T00:00:00")),
    (9, 3, 3, ts("2014-02-16T00:00:00")),
    (10, None, 2, ts("2014-02-16T00:00:00")),
    (11, 3, None, ts("2014-02-16T00:00:00")),
]

# comment_id, post_id, creation_date, text
GOLDEN_COMMENTS = [
    (20, 1, ts("2014-01-05T00:00:00"), "thank you"),
    (100, 1, ts("2014-01-04T00:00:00"), "thank you"),
    (21, 1, ts("2014-01-05T00:00:00"), "Thank you"),
    (22, 2, ts("2014-02-05T00:00:00"), "well, thank you!"),
    (23, 2, ts("2014-02-05T00:00:00"), "thank you\n"),
    (24, 2, ts("2014-02-06T00:00:00"), " thank you"),
    (25, 2, ts("2014-02-06T00:00:00"), "thank  you"),
    (26, None, ts("2014-02-06T00:00:00"), "thank you"),
    (27, 3, ts("2014-02-07T00:00:00"), None),
    (28, 3, ts("2014-02-07T00:00:00"), "thank you 🙂"),
]

# Dirty posts: bad dates, odd tags, copies, orphans, null types.
DIRTY_POSTS = [
    (30, 1, None, "2014-06-01T00:00:00.000", "t", "<set_theory>", None),
    (31, 1, None, "2014-06-01T00:00:00.000", "t", "<dup><dup>", None),
    (31, 1, None, "2014-06-01T00:00:00.000", "t", "<dup><dup>", None),
    (32, 1, None, "junk", "t", "<late>", None),
    (33, 2, 32, "2014-07-01T00:00:00.000", None, None, None),
    (34, 2, 32, "2014-07-02T00:00:00", None, None, None),
    (35, 1, None, "2013-13-01T00:00:00.000", "t", "<roll>", None),
    (36, 2, None, "2014-07-03T00:00:00.000", None, None, None),
    (37, 1, None, "2014-08-01T00:00:00.000", "t", "<a b><c>", None),
    (38, 1, None, "2014-08-02T00:00:00.000Z", "t", "<zulu>", None),
    (39, 1, None, "2014-08-03 00:00:00.000", "t", "<space>", None),
    (40, 1, None, "2014-02-30T00:00:00.000", "t", "<feb>", None),
    (41, 1, None, None, "t", "<nodate>", None),
    (42, 1, None, "", "t", "<empty>", None),
    (43, 1, None, "2014-09-01T00:00:00.000", "t", " <Calculus><calculus><> ", None),
    (44, 1, None, "2014-09-02T00:00:00.000", "t", "<é><x><y", None),
    (45, None, None, "2014-09-03T00:00:00.000", None, "<nulltype>", None),
    (46, 3, None, "2014-09-04T00:00:00.000", None, "<wiki>", None),
    (47, 1, None, "2014-09-05T00:00:00.000", None, None, None),
    (48, 2, 31, "2014-09-06T00:00:00.000", None, None, None),
    (48, 2, 31, "2014-09-06T00:00:00.000", None, None, None),
    (49, 2, 46, "2014-09-07T00:00:00.000", None, None, None),
    (50, 1, None, "2014-12-31T23:59:59.999", "t", "<last>", None),
    (51, 1, None, "2015-01-01T00:00:00.000", "t", "<first>", None),
]

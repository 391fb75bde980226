"""The column functions on their own: export dates, tag lists, whole-text matching."""

import pytest
from pyspark.sql import functions as F

from forumlens.functions import (
    contains_pattern,
    export_month,
    export_year,
    full_match,
    is_valid_export_time,
    require_year,
    tag_array,
)

DATES = [
    ("2014-02-28T23:59:59.999", True, 2014, 2),
    ("2016-02-29T00:00:00.000", True, 2016, 2),
    ("2015-02-29T00:00:00.000", False, None, None),
    ("2013-13-01T00:00:00.000", False, None, None),
    ("2014-07-02T00:00:00", False, None, None),
    ("2014-07-02T00:00:00.12", False, None, None),
    ("2014-07-02T00:00:00.000Z", False, None, None),
    ("2014-07-02 00:00:00.000", False, None, None),
    ("2014-07-02T24:00:00.000", False, None, None),
    (" 2014-07-02T00:00:00.000", False, None, None),
    ("2014-07-02T00:00:00.000\n", False, None, None),
    ("junk", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
]


def test_export_dates(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DATES], "d string")
    got = [
        tuple(r)
        for r in df.select(
            "d", is_valid_export_time("d"), export_year("d"), export_month("d")
        ).collect()
    ]
    assert got == DATES


TAGS = [
    ("<a><b>", ["a", "b"]),
    ("<a b><c>", ["a b", "c"]),
    ("<a><a>", ["a", "a"]),
    ("<>", []),
    ("<a><b", ["a"]),
    (" <x> ", ["x"]),
    ("<Calculus><calculus>", ["Calculus", "calculus"]),
    ("<a<b>", ["b"]),
    ("<é><日本>", ["é", "日本"]),
    ("", []),
    (None, None),
]


def test_tag_lists(spark):
    df = spark.createDataFrame([(t,) for t, _ in TAGS], "t string")
    assert [tuple(r) for r in df.select("t", tag_array("t")).collect()] == TAGS


TEXTS = ["thank you", "Thank you", "thank you!", "thank you\n", " thank you", "thank  you", "well, thank you", None]


def test_whole_text_and_substring_matching(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    plain = [r[0] for r in df.select(full_match("t", "thank you")).collect()]
    assert plain == [True, False, False, False, False, False, False, None]
    regex = [r[0] for r in df.select(full_match("t", "[Tt]hank you!?")).collect()]
    assert regex == [True, True, True, False, False, False, False, None]
    inside = [r[0] for r in df.select(contains_pattern("t", "thank you")).collect()]
    assert inside == [True, False, True, True, True, False, True, None]


@pytest.mark.parametrize("year, ok", [(2014, True), ("2014", True), (" 1998 ", True), ("20x4", False), (2014.0, False), (True, False)])
def test_year_argument(year, ok):
    if ok:
        assert isinstance(require_year(year), int)
    else:
        with pytest.raises(ValueError):
            require_year(year)


def test_null_text_never_matches(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.where(full_match("t", "thank you") | contains_pattern("t", "x")).count() == 0
    assert df.where(F.col("t").isNull()).count() == 1

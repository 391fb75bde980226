"""Formulas in posts, and tables that follow deliveries. All rows are invented for the tests."""

import collections
import random

from forumlens.operators.formulas import formula_index
from forumlens.operators.snapshots import snapshot_changes
from forumlens.plans import layouts, snapshots
from forumlens.plans.versions import read_replaced
from tests.conftest import POSTS_SCHEMA, bag, rows


def formulas(text):
    signs = [i for i, c in enumerate(text or "") if c == "$" and text[i - 1 : i] != "\\"]
    found, at = [], 0
    while at + 1 < len(signs):
        between = text[signs[at] + 1 : signs[at + 1]]
        is_formula = between and not between[0].isspace() and not between[-1].isspace()
        found += [between] * bool(is_formula)
        at += 2 if is_formula else 1
    return found


def test_formulas_equal_a_plain_scan(spark, scratch):
    rng = random.Random(5)
    texts = [None, "", "$x$ and $$x$$", "costs n$ and $m$", r"\$5 $a\$b$", "$", "$$", "$ x$y$", "$a\nb$", "$" + "x" * 50_000 + "$", "y" * 50_000]
    texts += ["".join(rng.choices(["$", "$", "x", "y", " ", "\\", "\n"], k=rng.randrange(40))) for _ in range(300)]
    posts = [(i, i % 4, None, None, texts[i - 1], None, t) for i, t in enumerate(texts)]
    want = sorted((f, p[0], n) for p in posts for f, n in collections.Counter(formulas(p[4]) + formulas(p[6])).items())
    df = spark.createDataFrame(posts + posts[:30], POSTS_SCHEMA)
    assert sorted(rows(formula_index(df))) == want
    for _ in range(2):
        layouts.write_formula_index(df, f"{scratch}/index")
    assert sorted(rows(read_replaced(spark, f"{scratch}/index"))) == want


def test_changes_name_their_columns_and_a_swap_only_swaps_sides(spark):
    older = spark.createDataFrame([(1, "a", None), (2, None, 5), (3, "", 5), (4, "x", 1), (4, "x", 1), (6, "o", 1)], "post_id long, title string, body long")
    newer = spark.createDataFrame([(1, "a", None), (2, "b", 6), (3, None, 5), (5, "x", 1), (6, "O", 1)], "post_id long, title string, body long")
    want = [(2, "changed", ["body", "title"]), (3, "changed", ["title"]), (4, "removed", []), (5, "added", []), (6, "changed", ["title"])]
    assert bag(snapshot_changes(older, newer)) == want
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert bag(snapshot_changes(newer, older)) == [(i, swap[c], columns) for i, c, columns in want]


def test_a_store_follows_deliveries(spark, sf001, scratch):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    first, second = posts.where("post_id % 3 != 0"), posts.where("post_id % 5 != 0").selectExpr("* EXCEPT (title)", "upper(title) AS title").select(*posts.columns)
    snapshots.create_store(scratch, first)
    assert snapshots.apply_delivery(scratch, second).count() > 0
    assert bag(snapshots.read_store(spark, scratch)) == bag(second.distinct())
    assert rows(snapshots.apply_delivery(scratch, second)) == [] and snapshots.current_version(spark, scratch) == 1
    assert snapshots.apply_delivery(scratch, second.where("false")).where("change != 'removed'").isEmpty()
    assert rows(snapshots.read_store(spark, scratch)) == []

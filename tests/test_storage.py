"""Where jobs keep intermediate tables, and how stored ones are replaced."""

import os

import pytest

from forumlens.plans.storage import cut_lineage, fresh_dir, shared_dir
from forumlens.plans.versions import current_version, read_replaced, replace_table, write_aside
from forumlens.streaming.runner import batch_writer, compact, read_changes, summed_per_key
from tests.conftest import bag


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    assert shared_dir(spark).startswith("file:") or shared_dir(spark).startswith("/")
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == shared_dir(spark)


def test_fresh_dirs_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = cut_lineage(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Exchange" not in cut._jdf.queryExecution().executedPlan().toString()


def test_replacing_a_table_deletes_nothing(spark, scratch):
    with open(f"{scratch}/notes.txt", "w") as f:
        f.write("not part of the table")
    with pytest.raises(FileNotFoundError):
        read_replaced(spark, scratch)
    replace_table(spark.range(5), scratch)
    replace_table(spark.range(3).selectExpr("id", "id % 2 AS part"), f"{scratch}/", "part")
    assert bag(read_replaced(spark, scratch)) == [(0, 0), (1, 1), (2, 0)] and current_version(spark, scratch) == 1
    assert os.path.exists(f"{scratch}/notes.txt") and len(os.listdir(f"{scratch}/_versions")) == 2
    # A run that stops before its marker leaves the table as it was.
    write_aside(spark.range(9), f"{scratch}/_versions")
    assert read_replaced(spark, scratch).count() == 3


def test_a_replayed_batch_counts_once(spark, scratch):
    write = batch_writer(scratch)
    for batch_id, n in ((0, 1), (1, 10), (1, 10), (2, 100)):
        write(spark.createDataFrame([("a", n)], "k string, n long"), batch_id)
    fold = lambda changes: summed_per_key(changes, ["k"], "n")
    assert bag(fold(read_changes(spark, scratch))) == [("a", 111)]
    for _ in range(2):  # the second time no batch is new
        assert compact(spark, scratch, fold) == 2
        assert bag(fold(read_changes(spark, scratch))) == [("a", 111)]
    write(spark.createDataFrame([("a", 1000)], "k string, n long"), 3)
    assert bag(fold(read_changes(spark, scratch))) == [("a", 1111)]

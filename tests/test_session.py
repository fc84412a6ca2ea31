"""Scratch folders live under the checkpoint folder; rounds remove only their own tables."""

from __future__ import annotations

from plaza.session import RoundTables, scratch_path, work_dir


def _exists(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def test_scratch_paths_are_new_and_under_the_work_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(work_dir(spark) + "/") and b.startswith(work_dir(spark) + "/")


def test_round_tables_release_only_earlier_rounds(spark):
    rounds = RoundTables(spark, "test-rounds")
    frames = [rounds.keep(spark.range(5).withColumnRenamed("id", f"r{i}")) for i in range(3)]
    paths = list(rounds.written)
    rounds.release(keep_last=1)
    assert [_exists(spark, p) for p in paths] == [False, False, True]
    assert frames[-1].count() == 5
    assert rounds.base.startswith(work_dir(spark) + "/")

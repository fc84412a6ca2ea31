"""The command line: parameters, layouts and streams, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from plaza import jobs
from plaza.__main__ import main, parameter
from plaza.sources.text_files import number_text
from plaza.streaming import feed_streams

ADJACENCY = [(1, "2,3"), (2, "1,3"), (3, "1,2")]


def test_parameters_are_literals_or_text():
    assert parameter("k=3") == ("k", 3)
    assert parameter("pairs=[(1, 2)]") == ("pairs", [(1, 2)])
    assert parameter("place=Palo Alto") == ("place", "Palo Alto")


def test_chosen_pairs_as_text_lines(spark, make_tables, scratch):
    d = make_tables(friend_lists=ADJACENCY)
    main(["mutual_friends_for_pairs", d, "--param", "pairs=[(2,1)]", "--layout", "text", "--out", f"{scratch}/out"])
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["1,2\t3"]


def test_counts_as_csv(spark, make_tables, scratch):
    d = make_tables(friend_lists=ADJACENCY)
    main(["two_way_mutual_friend_counts", d, "--layout", "csv", "--out", f"{scratch}/out"])
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["1,2,1", "1,3,1", "2,3,1"]


@pytest.mark.parametrize("arguments", [["triangle_count", "x", "--layout", "csv", "--out", "y"],
                                       ["publish_tracked_posts", "x"], ["no_such_job", "x"]])
def test_impossible_requests_end_at_once(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_four_reports_in_one_run(spark, make_tables, scratch):
    d = make_tables(friend_lists=ADJACENCY, businesses=[("b1", "1 Elm, PALO ALTO", "List(A, B)"), ("b1", "0 Elm", None)],
                    reviews=[("r1", "u1", "b1", 5.0), ("r2", "u2", "b1", 4.0), ("r3", "u2", "b2", 1.0)])
    run = ["text_reports", d, "--param", "pairs=[(3, 1)]", "--param", "k=1", "--param", "place=palo"]
    main([*run, "--out", f"{scratch}/text"])
    main([*run, "--out", f"{scratch}/csv", "--layout", "csv"])
    with pytest.raises(AnalysisException):
        main([*run, "--out", f"{scratch}/text"])

    def lines(layout):
        return {name: sorted(r.value for r in spark.read.text(f"{scratch}/{layout}/{name}").collect())
                for name in ("mutual_friends", "top_pairs", "top_businesses", "place_ratings")}

    assert lines("text") == {"mutual_friends": ["1,3\t2"], "top_pairs": ["1,2\t1"], "top_businesses": ["b1\t0 Elm,4.5"],
                             "place_ratings": ["u1\t5.0", "u2\t4.0"]}
    assert lines("csv") == {"mutual_friends": ['"1,3",2'], "top_pairs": ['"1,2",1'], "top_businesses": ['b1,"0 Elm,4.5"'],
                            "place_ratings": ["u1,5.0", "u2,4.0"]}


def test_numbers_print_as_python_prints_them(spark):
    values = [a / b for a in range(1, 60) for b in range(1, 60) if 1 <= a / b <= 5] + [2.0e-3, 1.0, 123456789.125]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", number_text(F.col("v")).alias("t")).collect()
    assert [r for r in got if r.t != repr(r.v) and "E" not in r.t] == []


def test_layouts_belong_to_jobs():
    assert set(jobs.TEXT_LAYOUTS) | set(jobs.CSV_LAYOUTS) <= set(jobs.JOBS)


def test_a_running_publisher_picks_up_new_files(spark, make_tables, scratch):
    def post(i):
        return (i, dt.datetime(2026, 3, 2, 10, i), 100, "en", f"Spark post {i}")

    d = make_tables(posts=[post(1)], tracked_terms=[("spark",)])
    query = feed_streams.publish_tracked_posts(spark, d, scratch, trigger="1 second")
    try:
        query.processAllAvailable()
        more = make_tables(posts=[post(2)])
        spark.read.parquet(f"{more}/posts.parquet").write.mode("append").parquet(f"{d}/posts.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(bytes(r.value) for r in spark.read.parquet(f"{scratch}/records").collect()) == [b"Spark post 1", b"Spark post 2"]


def test_publisher_and_labeller_from_the_command_line(spark, make_tables, scratch):
    posts = [(i, dt.datetime(2026, 3, 2, 10, i), 100, "en", f"Spark is good. Post {i}") for i in range(3)]
    d = make_tables(posts=posts, tracked_terms=[("spark",)], lexicon=[("good", 70)])
    main(["publish_tracked_posts", d, "--out", scratch, "--param", "trigger=None"])
    main(["label_published_posts", d, "--out", f"{scratch}/labels", "--param", "trigger=None",
          "--param", f"published={scratch}"])
    got = sorted((r.sentence, r.label) for r in spark.read.parquet(f"{scratch}/labels/sentences").collect())
    assert got == [("Post 0", "Neutral"), ("Post 1", "Neutral"), ("Post 2", "Neutral"), *[("Spark is good.", "Positive")] * 3]


def test_topic_sentences_from_the_command_line(spark, make_tables, scratch):
    at = dt.datetime(2026, 3, 2, 10, 0)
    d = make_tables(topic_messages=[(None, bytearray(b"good day. rain"), "t", 0, 0, at, 0)], lexicon=[("good", 70)])
    main(["label_topic_sentences", d, "--out", scratch, "--param", "trigger=None"])
    got = spark.read.parquet(f"{scratch}/sentences").select("sentence", "label").collect()
    assert sorted(map(tuple, got)) == [("good day.", "Positive"), ("rain", "Neutral")]

"""Round trips of the text layouts and the write modes."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from plaza.plans import friends, reviews
from plaza.sources.text_files import read_key_values, write_csv


def test_pair_count_lines_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    counts = friends.mutual_friend_counts(spark, d)
    friends.write_pair_count_lines(counts, f"{scratch}/lines")
    back = friends.reload_pair_counts(spark, d)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    kv = read_key_values(spark, f"{scratch}/lines").first()
    assert "," in kv.key and kv.value.isdigit()
    with pytest.raises(AnalysisException):
        friends.write_pair_count_lines(counts, f"{scratch}/lines")


def test_mutual_friend_lines_keep_tab_for_empty_lists(spark, make_tables, scratch):
    d = make_tables(friend_lists=[(1, "2,3"), (2, "1"), (3, "1")])
    friends.write_mutual_friend_lines(friends.mutual_friends_for_pairs(spark, d), f"{scratch}/out")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert lines == ["1,2\t", "1,3\t"]


def test_adjacency_lines_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    sym = friends.symmetrized_friend_lists(spark, d)
    friends.write_adjacency_lines(sym, f"{scratch}/adj")
    lines = {r.value.split("\t")[0]: r.value.split("\t")[1] for r in spark.read.text(f"{scratch}/adj").collect()}
    want = {str(r.user_id): ",".join(map(str, r.friends)) for r in sym.collect()}
    assert lines == want


def test_csv_quotes_commas_and_keeps_what_is_there(spark, make_tables, scratch):
    d = make_tables(businesses=[("b1", "1 Main, Palo Alto, CA", "List(A, B)")],
                    reviews=[("r1", "u1", "b1", 4.0)])
    result = reviews.most_reviewed_businesses_distinct(spark, d)
    reviews.write_most_reviewed_distinct(result, f"{scratch}/csv")
    with pytest.raises(AnalysisException):
        reviews.write_most_reviewed_distinct(result, f"{scratch}/csv")
    back = spark.read.csv(f"{scratch}/csv").collect()
    assert [tuple(r) for r in back] == [("b1", "1 Main, Palo Alto, CA", "List(A, B)", "1")]
    write_csv(result.select("business_id"), f"{scratch}/plain")
    assert spark.read.text(f"{scratch}/plain").first().value == "b1"


def test_single_file_reports(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    friends.write_top_friend_pairs(friends.top_friend_pairs(spark, d), f"{scratch}/top")
    import glob
    parts = glob.glob(f"{scratch}/top/part-*")
    assert len(parts) == 1
    counts = [int(line.split("\t")[1]) for line in open(parts[0]).read().splitlines()]
    assert counts == sorted(counts, reverse=True) and len(counts) == 10


def test_mutual_friend_runs_write_their_layouts(spark, make_tables, scratch):
    d = make_tables(friend_lists=[(1, "2,3,x"), (2, "1,3"), (3, "1,2,"), (4, None)])
    counts = friends.run_mutual_friends_for_pairs(spark, d, f"{scratch}/pairs").first()
    assert (counts.lines_without_list, counts.lines_with_bad_tokens, counts.bad_tokens) == (1, 1, 1)
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/pairs/lines").collect())
    assert lines == ["1,2\t3", "1,3\t2", "2,3\t1"]
    with pytest.raises(AnalysisException):
        friends.run_mutual_friends_for_pairs(spark, d, f"{scratch}/pairs")
    friends.run_mutual_friend_counts(spark, d, f"{scratch}/counts")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/counts/lines").collect()) == [
        "1,2\t1", "1,3\t1", "2,3\t1"]
    assert sorted(tuple(r) for r in spark.read.csv(f"{scratch}/counts/csv").collect()) == [
        ("1", "2", "1"), ("1", "3", "1"), ("2", "3", "1")]


def test_table_and_report_runners(spark, data_root, scratch):
    import glob

    from plaza.plans import feed

    d = f"{data_root}/sf0.001"
    counts = friends.run_read_friend_lists(spark, d, f"{scratch}/adj").first()
    clean = spark.read.parquet(f"{scratch}/adj/friend_lists")
    quarantine = spark.read.parquet(f"{scratch}/adj/quarantine")
    assert clean.count() == friends.read_friend_lists(spark, d).count()
    assert quarantine.count() == counts.lines_without_list + counts.lines_with_bad_tokens

    reviews.run_read_reviews(spark, d, f"{scratch}/rev")
    total = spark.read.parquet(f"{d}/reviews.parquet").count()
    kept = spark.read.parquet(f"{scratch}/rev/reviews").count()
    assert kept + spark.read.parquet(f"{scratch}/rev/quarantine").count() == total

    reviews.run_read_businesses(spark, d, f"{scratch}/bus")
    reviews.run_read_profiles(spark, d, f"{scratch}/prof")
    assert spark.read.parquet(f"{scratch}/prof/profiles").columns == [
        "user_id", "first_name", "last_name", "address"]

    reviews.run_dedupe_reviews(spark, d, f"{scratch}/dedupe")
    once = spark.read.parquet(f"{scratch}/dedupe")
    assert once.count() == once.distinct().count() == reviews.dedupe_reviews(spark, d).count()

    reviews.run_top_rated_businesses(spark, d, f"{scratch}/top")
    assert spark.read.parquet(f"{scratch}/top/averages").count() == reviews.business_averages(spark, d).count()
    ids = [line.split("\t")[0] for line in open(glob.glob(f"{scratch}/top/top/part-*")[0]).read().splitlines()]
    assert ids == sorted(ids) and len(ids) == 10

    reviews.write_most_reviewed(reviews.most_reviewed_businesses(spark, d), f"{scratch}/most")
    assert len(glob.glob(f"{scratch}/most/part-*")) == 1
    reviews.write_user_avg_lines(reviews.user_avg_rating_in_place(spark, d), f"{scratch}/avg")
    reviews.write_user_avg_csv(reviews.user_avg_rating_in_place_distinct(spark, d), f"{scratch}/avgcsv")
    reviews.write_ratings_lines(reviews.ratings_in_place(spark, d), f"{scratch}/ratings")
    assert spark.read.text(f"{scratch}/ratings").count() == reviews.ratings_in_place(spark, d).count()

    feed.run_topic_message_quarantine(spark, d, f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic").count() == feed.topic_message_quarantine(spark, d).count()

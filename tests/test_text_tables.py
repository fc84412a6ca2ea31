"""Text inputs imported as tables give the same answers as built tables.

All lines are made up for the test.
"""

from __future__ import annotations

import pytest

from plaza.plans import friends, reviews
from plaza.sources.schemas import TABLE_SCHEMAS
from plaza.sources.text_tables import import_text_tables, read_reviews_text


def _write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_import_and_run(spark, scratch):
    _write(f"{scratch}/adj.txt", ["1\t2,3,4,10", "2\t1,3,10", "3\t1,2", "4\t1", "5\t1,2", "6\t", "10\t1,2",
                                   "x9\t1,2", "7"])
    _write(f"{scratch}/users.txt", ["1,Ada,Ash,1 Elm St,ignored,fields", "2,Bo,Birch,2 Oak Ave", "bad,line"])
    _write(f"{scratch}/business.csv", ["b1::1 Elm StPalo Alto, CA 94301::List(Food)", "b2::too few"])
    _write(f"{scratch}/review.csv", ["r1::u1::b1::5.0", "r2::u2::b1::4", "r3::u3::b1::five", "r4::u4"])
    out = f"{scratch}/tables"
    written = import_text_tables(spark, out, adjacency=f"{scratch}/adj.txt", users=f"{scratch}/users.txt",
                                 businesses=f"{scratch}/business.csv", reviews=f"{scratch}/review.csv")
    assert written == ["friend_lists", "profiles", "businesses", "reviews"]
    for table in ["posts", "topic_messages", "post_labels", "lexicon", "tracked_terms"]:
        spark.createDataFrame([], TABLE_SCHEMAS[table]).write.parquet(f"{out}/{table}.parquet")
    got = [tuple(r) for r in friends.top_friend_pairs(spark, out, k=3).collect()]
    assert got == [(1, 2, 2), (1, 3, 1), (1, 10, 1)]
    quarantined = {r.user_id: r.reason for r in friends.friend_list_quarantine(spark, out).collect()}
    assert quarantined == {7: "no_list"}
    profile = spark.read.parquet(f"{out}/profiles.parquet").where("user_id = 1").first()
    assert (profile.first_name, profile.address, profile.city) == ("Ada", "1 Elm St", "ignored")
    averages = sorted(tuple(r) for r in reviews.user_avg_rating_in_place(spark, out).collect())
    assert averages == [("u1", 5.0), ("u2", 4.0)]
    assert spark.read.parquet(f"{out}/businesses.parquet").count() == 1


def test_fail_policy_stops_at_a_malformed_line(spark, scratch):
    _write(f"{scratch}/review.csv", ["r1::u1::b1::5.0", "r3::u3::b1::five"])
    with pytest.raises(Exception, match="malformed review line"):
        read_reviews_text(spark, f"{scratch}/review.csv", on_malformed="fail").collect()
    assert read_reviews_text(spark, f"{scratch}/review.csv").count() == 1

"""Common friends of all pairs at once, on listings made up for the tests."""

from __future__ import annotations

import random

import pytest

from plaza.operators import graph
from plaza.plans.text_reports import text_reports


def _hits(df):
    return sorted(map(tuple, df.select("user_a", "user_b", "w").collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_all_pairs_at_once_equal_each_pair_by_itself(spark, seed):
    # One-way listings, users who list themselves, and user 1, whom nearly everybody lists.
    rng = random.Random(seed)
    listed = {(rng.randint(1, 25), rng.randint(1, 25)) for _ in range(260)} | {(u, 1) for u in range(2, 60)} | {(1, u) for u in range(2, 60, 2)}
    members = spark.createDataFrame(sorted(listed), "user_id long, friend_id long")
    pairs = graph.two_way_edges(members)
    lists = {u: {f for v, f in listed if v == u} for u, _ in listed}
    expected = sorted((a, b, w) for a, b in listed if a < b and (b, a) in listed for w in lists[a] & lists[b])
    assert expected
    assert _hits(graph.common_member_hits(pairs, members, all_pairs=True)) == expected
    assert _hits(graph.common_member_hits(pairs, members)) == expected


def test_no_listings_have_no_common_members(spark):
    members = spark.createDataFrame([], "user_id long, friend_id long")
    assert _hits(graph.common_member_hits(graph.two_way_edges(members), members, all_pairs=True)) == []


@pytest.mark.parametrize("pairs", [None, [(3, 1)]])
def test_text_reports_find_common_friends_once(spark, make_tables, monkeypatch, pairs):
    found, hits = [], graph.common_member_hits
    monkeypatch.setattr(graph, "common_member_hits", lambda *a, **b: found.append(1) or hits(*a, **b))
    d = make_tables(friend_lists=[(1, "2,3,4,1"), (2, "1,3"), (3, "1,2,4"), (4, "5,x,")])
    lines = sorted(map(tuple, text_reports(spark, d, pairs=pairs, k=2).collect()))
    lists = ["1,2\t1,3", "1,3\t1,2,4", "2,3\t1"]
    assert lines == [("mutual_friends", x) for x in (lists if pairs is None else lists[1:2])] + [("top_pairs", "1,2\t2"), ("top_pairs", "1,3\t3")]
    assert len(found) == 1

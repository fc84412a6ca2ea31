"""Properties on random small graphs and business tables."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plaza.plans import friends, reviews
from plaza.sources.schemas import TABLE_SCHEMAS
from tests import brute

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

edges = st.sets(st.tuples(st.integers(1, 9), st.integers(1, 9)), max_size=30)


def _write(spark, **tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _lines(pairs, symmetric):
    lists = {}
    for u, v in pairs:
        lists.setdefault(u, []).append(v)
        if symmetric:
            lists.setdefault(v, []).append(u)
    # Split every list in two lines to exercise the merge of a user's lines.
    out = []
    for u, vs in lists.items():
        half = len(vs) // 2
        out += [(u, ",".join(map(str, vs[:half]))), (u, ",".join(map(str, vs[half:])) + ",")]
    return out


@SETTINGS
@given(edges)
def test_two_way_counts_match_brute_force(spark, pairs):
    lines = _lines(pairs, symmetric=False)
    d = _write(spark, friend_lists=lines)
    f = brute.listings(lines)
    want = {}
    for u, vs in f.items():
        for v in vs:
            if u < v and u in f.get(v, ()):
                want[(u, v)] = len(f[u] & f[v])
    got = {(r.user_a, r.user_b): r.mutual_count for r in friends.two_way_mutual_friend_counts(spark, d).collect()}
    assert got == want


@SETTINGS
@given(edges)
def test_symmetric_graph_counts_and_triangles(spark, pairs):
    loop_free = {(u, v) for u, v in pairs if u != v}
    d = _write(spark, friend_lists=_lines(loop_free, symmetric=True))
    counts = friends.two_way_mutual_friend_counts(spark, d).collect()
    triangles = friends.triangle_count(spark, d).first().triangles
    assert sum(r.mutual_count for r in counts) == 3 * triangles
    variant = {(min(r.user_a, r.user_b), max(r.user_a, r.user_b)): r.mutual_count
               for r in friends.mutual_friend_counts(spark, d).collect()}
    two_way = {(r.user_a, r.user_b): r.mutual_count for r in counts if r.mutual_count > 0}
    assert variant == two_way


@SETTINGS
@given(st.lists(st.sampled_from(["b1", "b2", "b3"]), min_size=1, max_size=6))
def test_repeating_business_rows_changes_neither_place_report(spark, repeats):
    base = [("b1", "Palo Alto, CA", "List(A)"), ("b2", "palo alto, CA", "List(B)"), ("b3", "Austin, TX", "List()")]
    revs = [("r1", "u1", "b1", 5.0), ("r2", "u1", "b2", 3.0), ("r3", "u2", "b1", 2.0), ("r4", "u2", "b3", 4.0)]
    extra = [next(b for b in base if b[0] == x) for x in repeats]
    plain = _write(spark, businesses=base, reviews=revs)
    repeated = _write(spark, businesses=base + extra, reviews=revs)
    for job in (reviews.ratings_in_place, reviews.user_avg_rating_in_place_distinct):
        assert sorted(map(tuple, job(spark, plain).collect())) == sorted(map(tuple, job(spark, repeated).collect()))

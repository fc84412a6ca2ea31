"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq

from plaza.plans import friends, reviews
from plaza.streaming import feed_streams
from tests import brute


def test_distinct_reviewers_estimate(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.business_id: r.est_reviewers for r in reviews.approx_distinct_reviewers(spark, d).collect()}
    exact = dict(duckdb.sql(f"SELECT business_id, count(DISTINCT user_id) FROM '{d}/reviews.parquet' "
                            "GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    errors = sorted(abs(got[k] - exact[k]) / exact[k] for k in exact)
    assert errors[int(0.99 * (len(errors) - 1))] <= 0.05 and errors[-1] <= 0.15


def test_distinct_authors_estimate(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.window_start: r.est_authors for r in feed_streams.approx_distinct_authors_hourly(spark, d).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = {k.replace(tzinfo=None): v for k, v in con.sql(
        f"SELECT date_trunc('hour', created_at), count(DISTINCT author_id) FROM '{d}/posts.parquet' "
        "GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, v, p, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n - 1 <= p * n <= hi + tol * n + 1


def test_degree_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    t = pq.read_table(f"{d}/friend_lists.parquet").to_pylist()
    lines = [(r["user_id"], r["friends"]) for r in t]
    f = brute.listings(lines)
    degrees = [len(f.get(u, set()) - {u}) for u in brute.owners(lines)]
    got = sorted((r.quantile, r.friend_count) for r in friends.approx_degree_quantiles(spark, d).collect())
    assert [q for q, _ in got] == [0.5, 0.9, 0.99, 0.999]
    assert all(_rank_ok(degrees, v, p, 0.01) for p, v in got)
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_star_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    stars = {}
    for b, s in duckdb.sql(f"SELECT business_id, stars FROM '{d}/reviews.parquet' "
                           "WHERE stars BETWEEN 1 AND 5").fetchall():
        stars.setdefault(b, []).append(s)
    got = reviews.approx_star_quantiles(spark, d).collect()
    assert {r.business_id for r in got} == set(stars)
    for r in got:
        assert _rank_ok(stars[r.business_id], r.median_stars, 0.5, 0.01)
        assert _rank_ok(stars[r.business_id], r.p90_stars, 0.9, 0.01)
        assert r.p90_stars >= r.median_stars


def test_shared_circles_on_a_made_up_graph(spark, make_tables):
    # Users 20-22 are friends with exactly 1 and 2, user 23 with 1, 2 and 3. A
    # later line completes user 24's circle; user 25 lists 1 without an answer.
    lines = [(20, "1,2"), (21, "2,1,1"), (22, "1"), (22, "2,"), (23, "1,2,3"), (24, "1"), (25, "1"),
             (1, "20,21,22,23,24"), (2, "20,21,22,23,24"), (3, "23")]
    d = make_tables(friend_lists=lines, friend_list_updates=[(24, "2")])
    from plaza.plans import friends as f
    got = f.shared_friend_circles(spark, d).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 5), (20, 4, 2)]

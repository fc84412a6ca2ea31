"""Friend suggestions against brute force, on graphs made up for the tests."""

from __future__ import annotations

import random

import pytest

from plaza.plans.friend_suggestions import friend_recommendations_bounded
from plaza.session import RoundTables


def brute(pairs, one_way, bound, k):
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    linked = {frozenset(p) for p in [*pairs, *one_way]}
    rows = []
    for u in near:
        found = {"near": [], "popular": []}
        for w in near:
            shared = near[u] & near[w]
            if w != u and shared and frozenset((u, w)) not in linked:
                found["near" if any(len(near[s]) < bound for s in shared) else "popular"].append((-len(shared), w))
        rows += [(u, reach, i + 1, w, -n) for reach, c in found.items() for i, (n, w) in enumerate(sorted(c)[:k])]
    return sorted(rows)


@pytest.mark.parametrize(("seed", "bound"), [(1, 8), (2, 12), (3, 10_000)])
def test_suggestions_equal_brute_force(spark, make_tables, seed, bound):
    rng = random.Random(seed)
    users = list(range(1, 90))
    pairs = {tuple(sorted(rng.sample(users, 2))) for _ in range(160)}
    pairs |= {(1, u) for u in users[2::3]} | {(2, u) for u in users[3::5]}  # a third of all users list user 1
    one_way = [(90, 5), (3, 4), (7, 1)]
    lines = [line for a, b in pairs for line in ((a, str(b)), (b, f"{a},{b}"))] + [(a, str(b)) for a, b in one_way]
    got = friend_recommendations_bounded(spark, make_tables(friend_lists=lines), bound, k=4)
    one_way = [p for p in one_way if tuple(sorted(p)) not in pairs]
    assert sorted(map(tuple, got.collect())) == brute(pairs, one_way, bound, 4)
    assert (got.where("reach = 'popular'").count() == 0) == (bound == 10_000)


def test_tables_stay_small_around_a_star(spark, make_tables, monkeypatch):
    # A ring in which everybody also knows user 0: 300 different lists that all overlap.
    n = 300
    pairs = {tuple(sorted((i, i % n + 1))) for i in range(1, n + 1)} | {(0, i) for i in range(1, n + 1)}
    d = make_tables(friend_lists=[line for a, b in pairs for line in ((a, str(b)), (b, str(a)))])
    written, keep = [], RoundTables.keep

    def counted(self, df):
        table = keep(self, df)
        written.append(table.count())
        return table

    monkeypatch.setattr(RoundTables, "keep", counted)
    got = friend_recommendations_bounded(spark, d, degree_bound=2, k=3)
    assert sorted(map(tuple, got.collect())) == brute(pairs, [], 2, 3)
    assert max(written) < n * n / 10

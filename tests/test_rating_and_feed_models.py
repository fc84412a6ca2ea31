"""Jobs with a running order or a solver, against plain versions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaza.operators.least_squares import left_effects
from plaza.operators.ordered import global_rank
from plaza.plans import feed, reviews
from plaza.session import RoundTables

T0 = dt.datetime(2026, 3, 2)


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def dense_effects(rows, penalty):
    """Adjusted stars per business from the normal equations of all effects at once."""
    rows = sorted(set(rows))
    stars = np.array([s for _, _, s in rows])
    names = sorted({("b", b) for b, _, _ in rows} | {("u", u) for _, u, _ in rows})
    at = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, (b, u, _) in enumerate(rows):
        x[i, at["b", b]] = x[i, at["u", u]] = 1
    effects = np.linalg.solve(x.T @ x + penalty * np.eye(len(names)), x.T @ (stars - stars.mean()))
    return {b: stars.mean() + effects[at["b", b]] for kind, b in names if kind == "b"}


@pytest.mark.parametrize("penalty", [0.5, 5.0])
def test_adjusted_ratings_equal_a_dense_solution(spark, make_tables, penalty):
    rng = random.Random(4)
    # One business has a third of all reviews, one reviewer rates everything.
    rows = [("hot" if i % 3 == 0 else f"b{rng.randint(1, 40)}", f"u{rng.randint(1, 60)}", float(rng.randint(1, 5)))
            for i in range(600)] + [(f"b{i}", "keen", float(rng.randint(1, 2))) for i in range(40)]
    named = {row: f"r{i}" for i, row in enumerate(rows)}  # equal rows share their id
    d = make_tables(reviews=[(named[b, u, s], u, b, s) for b, u, s in rows] + [("x", "u1", "b1", None), ("y", "u1", "b1", 9.0)])
    got = reviews.adjusted_business_ratings(spark, d, penalty).collect()
    wanted = dense_effects(rows, penalty)
    assert {r.business_id for r in got} == set(wanted)
    assert max(abs(r.adjusted_stars - wanted[r.business_id]) for r in got) < 2e-4
    plain = {b: [s for x, _, s in set(rows) if x == b] for b in wanted}
    assert all(r.reviews == len(plain[r.business_id]) and abs(r.avg_stars - np.mean(plain[r.business_id])) < 1e-9 for r in got)


def test_adjusted_ratings_leave_reviews_in_place(spark, make_tables, round_plans):
    rows = [(f"b{i % 3}", f"u{i % 4}", float(1 + i % 5)) for i in range(12)]
    d = make_tables(reviews=[(f"r{i}", u, b, s) for i, (b, u, s) in enumerate(rows)])
    wanted = dense_effects(rows, 5.0)
    assert all(abs(r.adjusted_stars - wanted[r.business_id]) < 2e-4 for r in reviews.adjusted_business_ratings(spark, d).collect())
    assert sum("Bucketed: true" in plan for plan in round_plans) >= 2


def test_adjusted_ratings_without_reviews(spark, make_tables):
    assert reviews.adjusted_business_ratings(spark, make_tables()).count() == 0
    with pytest.raises(ValueError):
        left_effects(spark.range(1), "id", "id", "id", penalty=0)


def test_late_posts_with_tied_arrivals(spark, make_tables):
    rng = random.Random(5)
    posts = [(i, minutes(rng.randint(0, 300)), 1, "en", "x") for i in range(120)]
    # Many deliveries arrive in the same minute; post 500 has no post row.
    arrivals = [(rng.randint(0, 119), minutes(rng.randint(0, 40) * 10)) for _ in range(400)] + [(500, minutes(0))]
    d = make_tables(posts=posts + posts[:20], post_arrivals=arrivals)
    created = {i: at for i, at, *_ in posts}
    seen = [(i, at) for i, at in arrivals if i in created]

    def lag(post, at):
        newest = max((created[i] for i, t in seen if t < at), default=created[post])
        return max(newest - created[post], dt.timedelta(0))

    lags = [(i, lag(i, at)) for i, at in seen]
    delays = (0, 5, 60, 200)
    expected = []
    for delay in delays:
        late = [(i, x > dt.timedelta(minutes=delay)) for i, x in lags]
        lost = {i for i, _ in late} - {i for i, is_late in late if not is_late}
        expected.append((delay, len(lags), sum(x for _, x in late), len(lost)))
    got = feed.watermark_losses(spark, d, delays)
    assert sorted(map(tuple, got.collect())) == expected and expected[1][2] > 0


def test_every_delay_has_a_row_without_deliveries(spark, make_tables):
    assert [tuple(r) for r in feed.watermark_losses(spark, make_tables(), (0, 10)).orderBy("delay_minutes").collect()] == [
        (0, 0, 0, 0), (10, 0, 0, 0)]


def test_global_rank_has_no_gaps(spark):
    rng = random.Random(6)
    values = [rng.randint(0, 50) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(7)
    got = global_rank(rows, [F.desc("v"), F.asc("id")], "place", RoundTables(spark, "test")).collect()
    assert [r.id for r in sorted(got, key=lambda r: r.place)] == sorted(range(3000), key=lambda i: (-values[i], i))
    assert sorted(r.place for r in got) == list(range(1, 3001))


def test_complaints_are_ranked_by_exact_fractions(spark, make_tables):
    texts = ["app bad crash slow", "app bad crash", "app not good slow crash", "app fine", "app slow", "other bad crash"]
    d = make_tables(posts=[(i, T0, 1, None, t) for i, t in enumerate(texts)] + [(0, T0, 1, None, texts[0])],
                    tracked_terms=[("App",)], lexicon=[("bad", -50), ("good", 50)])
    got = [tuple(r)[:5] for r in feed.complaint_words_by_term(spark, d).orderBy("rank").collect()]
    assert got == [("app", 1, "crash", 3, 0), ("app", 2, "not", 1, 0), ("app", 3, "slow", 2, 1)]

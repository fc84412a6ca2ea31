"""Learned jobs meet their quality bars on held-out data."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plaza import session
from plaza.plans import feed, learning
from plaza.sources.tables import read_table


@pytest.mark.slow
def test_sentiment_classifier_accuracy(spark, data_root):
    d = f"{data_root}/sf0.1"
    result = learning.sentiment_classifier(spark, d).cache()
    english = (read_table(spark, d, "posts").where((F.col("lang") == "en") & F.col("text").isNotNull())
               .select("post_id").distinct())
    assert result.count() == english.count() == result.select("post_id").distinct().count()
    truth = feed.majority_labels(read_table(spark, d, "post_labels")).withColumnRenamed("label", "truth")
    held = result.where("held_out").join(truth, "post_id")
    n, acc = held.agg(F.count("*"), F.avg((F.col("label") == F.col("truth")).cast("double"))).first()
    assert n > 50 and acc >= 0.65
    again = learning.sentiment_classifier(spark, d)
    assert again.exceptAll(result).count() == 0


@pytest.mark.slow
def test_star_prediction_beats_business_means(spark, data_root):
    d = f"{data_root}/sf0.1"
    pred = learning.star_rating_prediction(spark, d).cache()
    rows = read_table(spark, d, "reviews").where("stars BETWEEN 1 AND 5").distinct()
    train = rows.exceptAll(pred.drop("predicted"))
    assert train.count() >= 10_000
    means = train.groupBy("business_id").agg(F.avg("stars").alias("m"))
    overall = train.agg(F.avg("stars")).first()[0]
    base = pred.join(means, "business_id", "left").select(
        F.sqrt(F.avg(F.pow(F.col("stars") - F.coalesce("m", F.lit(overall)), 2)))).first()[0]
    model = pred.select(F.sqrt(F.avg(F.pow(F.col("stars") - F.col("predicted"), 2)))).first()[0]
    assert model <= 0.95 * base
    assert pred.where((F.col("predicted") < 1) | (F.col("predicted") > 5)).count() == 0


def test_recommendations_skip_reviewed_businesses(spark, data_root):
    d = f"{data_root}/sf0.01"
    recs = learning.business_recommendations(spark, d, k=5).cache()
    reviewed = read_table(spark, d, "reviews").select("user_id", "business_id").distinct()
    assert recs.join(reviewed, ["user_id", "business_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"))
    assert per_user.where((F.col("n") > 5) | (F.col("n") != F.col("top"))).count() == 0
    assert recs.count() > 0


def best_unreviewed(reviews, categories, k):
    """The recommendations as plain Python works them out: user -> [(business, predicted)]."""
    rated = [r[1:] for r in set(reviews) if r[3] is not None]
    mu = sum(s for _, _, s in rated) / len(rated)
    bb, bu = defaultdict(float), defaultdict(float)
    for _ in range(3):
        for biases, others, of, other in ((bb, bu, 1, 0), (bu, bb, 0, 1)):
            left = defaultdict(list)
            for r in rated:
                left[r[of]].append(r[2] - mu - others[r[other]])
            biases.update({i: sum(x) / (len(x) + 5.0) for i, x in left.items()})
    reviewed = defaultdict(set)
    for _, user, business, _ in reviews:
        reviewed[user].add(business)
    found = {}
    for user, known in reviewed.items():
        seen = Counter(c for b in known for c in categories.get(b, ())) or {None: len(known)}
        wanted = set()
        for category, n in seen.items():
            members = [b for b, cs in categories.items() if category is None or category in cs]
            wanted.update(sorted(members, key=lambda b: (-bb[b], b))[:n + k])
        scored = [(b, min(5.0, max(1.0, mu + bb[b] + bu[user]))) for b in wanted - known]
        found[user] = sorted(scored, key=lambda x: (-x[1], x[0]))[:k]
    return found


@pytest.mark.parametrize("top_places", [4, 256])
def test_recommendations_are_chosen_where_the_reviews_lie(spark, make_tables, round_plans, monkeypatch, top_places):
    monkeypatch.setattr(session, "BUCKET_ROWS", 40)
    monkeypatch.setattr(learning, "TOP_PLACES", top_places)
    draw = random.Random(5)
    categories = {f"b{i:02}": draw.sample(["Bars", "Books", "Pizza", "Tea"], i % 3) for i in range(40)}
    # Reviewer u0 is always content, so that several predictions reach five stars; u1 knows no category.
    rows = [(f"r{i}", f"u{i % 12}", f"b{draw.randrange(42):02}", 5.0 if i % 12 == 0 else float(draw.randint(1, 5)))
            for i in range(180) if i % 12 != 1]
    rows += [("x1", "u1", "b00", 4.0), ("x2", "u1", "b41", None), ("x3", "u2", "b07", None), rows[0]]
    d = make_tables(reviews=rows, businesses=[(b, "1 Oak St", f"List({', '.join(c)})") for b, c in categories.items()])
    got = defaultdict(list)
    for r in learning.business_recommendations(spark, d, k=3).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r.business_id, pytest.approx(r.predicted)))
        assert r["rank"] == len(got[r.user_id])
    assert dict(got) == best_unreviewed(rows, categories, 3)
    # A reviewer's candidates are ranked, and most of them dropped, before any shuffle.
    in_place = r"row_number[^\n]*\n(?:(?![^\n]*Exchange hash)[^\n]*\n)*[^\n]*Generate explode\(sequence"
    assert any(re.search(in_place, plan) for plan in round_plans)


def test_classifier_without_labels_calls_every_post_neutral(spark, make_tables):
    at = dt.datetime(2026, 3, 2)
    d = make_tables(posts=[(1, at, 1, "en", "good"), (2, at, 1, "fr", "bon"), (3, at, 1, "en", None)])
    assert [tuple(r) for r in learning.sentiment_classifier(spark, d).collect()] == [(1, "neutral", False)]

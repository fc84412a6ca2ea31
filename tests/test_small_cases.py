"""Small hand-built tables whose answers were worked out by hand.

The rows are made up for the tests: ids, names and addresses are invented.
"""

from __future__ import annotations

import datetime as dt
import random

from plaza.plans import feed, friends, reviews
from plaza.streaming import feed_streams

# User 5 lists others one way and has no profile, user 6 has no friends, and
# id 10 separates numeric order from text order.
ADJACENCY = [(1, "2,3,4,10"), (2, "1,3,10"), (3, "1,2"), (4, "1"), (5, "1,2"), (6, ""), (10, "1,2")]
PROFILES = [
    (1, "Ada", "Ash", "1 Elm St", "X", None, None, None, None, None),
    (2, "Bo", "Birch", "2 Oak Ave", None, None, None, None, None, None),
    (3, "Cy", "Cedar", "3 Fir Rd", None, None, None, None, None, None),
    (4, "Di", "Dale", "4 Yew Ct", None, None, None, None, None, None),
    (10, "Ed", "Elder", "10 Bay Ln", None, None, None, None, None, None),
]

# b1 and r5 repeat, b2 is upper case, b3 has the place in its street name,
# b4 has quotes, b9 has reviews but no business row.
BUSINESSES = [
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Food, Bakeries)"),
    ("b1", "1 Elm StPalo Alto, CA 94301", "List(Food, Bakeries)"),
    ("b2", "2 Oak AvePALO ALTO, CA 94304", "List(American (New), Restaurants)"),
    ("b3", "3 Palo Alto RdAustin, TX 78701", "List()"),
    ("b4", '"Pine" CourtBerkeley, CA 94704', "List(Bars)"),
]
REVIEWS = [
    ("r1", "u1", "b1", 5.0), ("r2", "u1", "b3", 2.0), ("r3", "u2", "b1", 4.0), ("r4", "u2", "b2", 1.0),
    ("r5", "u3", "b4", 3.0), ("r5", "u3", "b4", 3.0), ("r5", "u3", "b4", 3.0),
    ("r6", "u1", "b9", 5.0), ("r7", "u2", "b9", 5.0), ("r8", "u3", "b9", 5.0), ("r9", "u4", "b9", 5.0),
]

T0 = dt.datetime(2026, 3, 2, 10, 15)
POSTS = [
    (1, T0, 100, "en", "Spark is good. The queue is bad! It runs."),
    (2, T0, 100, "en", "#spark isn't bad"),
    (3, T0, 101, "fr", "Spark est ici."),
    (4, T0, 102, "en", "Sparkling water is great, see example.com/a.b"),
    (5, T0, 103, "en", "good and bad stream"),
    (6, T0, 103, "en", ""),
]
LEXICON = [("good", 70), ("great", 80), ("bad", -70)]
TERMS = [("Spark",), ("stream",)]


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_mutual_friends_for_chosen_pairs(spark, make_tables):
    d = make_tables(friend_lists=ADJACENCY)
    got = friends.mutual_friends_for_pairs(spark, d, pairs=[(1, 2), (4, 1), (1, 5), (3, 10), (2, 1)])
    assert rows(got, "user_a", "user_b", "mutual_friends") == [(1, 2, [3, 10]), (1, 4, [])]


def test_mutual_friend_counts_variant(spark, make_tables):
    d = make_tables(friend_lists=ADJACENCY)
    got = friends.mutual_friend_counts(spark, d)
    assert rows(got, "user_a", "user_b", "mutual_count") == [
        (1, 2, 2), (1, 3, 1), (1, 5, 2), (1, 10, 1), (2, 3, 1), (2, 5, 2), (10, 2, 1)]


def test_top_friend_pairs(spark, make_tables):
    d = make_tables(friend_lists=ADJACENCY)
    got = [tuple(r) for r in friends.top_friend_pairs(spark, d, k=3).collect()]
    assert got == [(1, 2, 2), (1, 3, 1), (1, 10, 1)]


def test_top_friend_pair_profiles_lose_pairs_without_profile(spark, make_tables):
    d = make_tables(friend_lists=ADJACENCY, profiles=PROFILES)
    got = [tuple(r) for r in friends.top_friend_pair_profiles(spark, d, k=3).collect()]
    assert got == [(2, "Ada", "Ash", "1 Elm St", "Bo", "Birch", "2 Oak Ave")]


def test_malformed_adjacency_lines(spark, make_tables):
    lines = [(1, "2,,3,"), (1, "3,2,2"), (2, "1,x7,1"), (3, None), (4, "4"),
             (5, "99999999999999999999"), (6, "")]
    d = make_tables(friend_lists=lines)
    clean = {r.user_id: r.friends for r in friends.read_friend_lists(spark, d).collect()}
    assert clean == {1: [2, 3], 2: [1], 4: [4], 5: [], 6: []}
    bad = rows(friends.friend_list_quarantine(spark, d), "user_id", "reason")
    assert bad == [(2, "bad_token"), (3, "no_list"), (5, "bad_token")]
    counts = friends.two_way_mutual_friend_counts(spark, d)
    assert rows(counts, "user_a", "user_b", "mutual_count") == [(1, 2, 0)]


def test_business_reports(spark, make_tables):
    d = make_tables(businesses=BUSINESSES, reviews=REVIEWS)
    top = rows(reviews.top_rated_businesses(spark, d, k=2), "business_id", "avg_stars", "full_address")
    assert top == [("b1", 4.5, "1 Elm StPalo Alto, CA 94301"), ("b9", 5.0, None)]
    assert rows(reviews.most_reviewed_businesses(spark, d, k=2), "business_id", "review_count") == [
        ("b1", 2), ("b4", 3)]
    assert rows(reviews.most_reviewed_businesses_distinct(spark, d, k=2), "business_id", "review_count") == [
        ("b1", 2)]
    assert rows(reviews.ratings_in_place(spark, d), "user_id", "stars") == [
        ("u1", 2.0), ("u1", 5.0), ("u2", 1.0), ("u2", 4.0)]
    assert rows(reviews.user_avg_rating_in_place(spark, d), "user_id", "avg_stars") == [
        ("u1", 4.0), ("u2", 4.0)]
    assert rows(reviews.user_avg_rating_in_place_distinct(spark, d), "user_id", "avg_stars") == [
        ("u1", 3.5), ("u2", 4.0)]


def test_business_quality_reports(spark, make_tables):
    extra = BUSINESSES + [("b4", "9 Other StBerkeley, CA 94704", "List(Bars)"), ("b5", None, "List(Spa)")]
    revs = REVIEWS + [("r10", "u5", "b4", None), ("r11", "u5", "b4", 7.0)]
    d = make_tables(businesses=extra, reviews=revs)
    assert rows(reviews.conflicting_business_rows(spark, d), "business_id", "variants", "copies") == [
        ("b4", 2, 2)]
    assert rows(reviews.orphan_reviews(spark, d), "business_id", "reviews") == [("b9", 4)]
    assert rows(reviews.repeated_review_ids(spark, d), "review_id", "copies", "variants") == [("r5", 3, 1)]
    one = rows(reviews.business_details_one_row(spark, d), "business_id", "full_address")
    assert ("b4", '"Pine" CourtBerkeley, CA 94704') in one and ("b5", None) in one
    assert reviews.read_reviews(spark, d).count() == len(REVIEWS)
    assert reviews.read_businesses(spark, d).count() == len(extra) - 1


def test_sentence_sentiment(spark, make_tables):
    d = make_tables(posts=POSTS, lexicon=LEXICON, tracked_terms=TERMS)
    got = rows(feed.sentence_sentiment_batch(spark, d), "post_id", "sentence_index", "polarity", "label")
    assert got == [(1, 0, 0.7, "Positive"), (1, 1, -0.7, "Negative"), (1, 2, 0.0, "Neutral"),
                   (2, 0, 0.7, "Positive"), (3, 0, 0.0, "Neutral"), (4, 0, 0.8, "Positive"),
                   (5, 0, 0.0, "Neutral")]


def test_ingest_tracked_posts(spark, make_tables):
    d = make_tables(posts=POSTS + [POSTS[0]], lexicon=LEXICON, tracked_terms=TERMS)
    got = feed_streams.ingest_tracked_posts(spark, d)
    assert got.columns == ["value"]
    assert sorted(bytes(r.value).decode() for r in got.collect()) == sorted(POSTS[i][4] for i in (0, 0, 1, 4))


def test_empty_tables_and_large_k(spark, make_tables):
    d = make_tables()
    assert friends.top_friend_pairs(spark, d, k=100).count() == 0
    assert [tuple(r) for r in friends.triangle_count(spark, d).collect()] == [(0,)]
    assert reviews.top_rated_businesses(spark, d, k=100).count() == 0
    d2 = make_tables(friend_lists=ADJACENCY)
    assert friends.top_friend_pairs(spark, d2, k=100).count() == 6


def test_counting_variant_options(spark, make_tables):
    d = make_tables(friend_lists=ADJACENCY, profiles=PROFILES)
    dropped = rows(friends.mutual_friend_counts(spark, d, one_way="drop"), "user_a", "user_b", "mutual_count")
    assert dropped == [(1, 2, 2), (1, 3, 1), (1, 10, 1), (2, 3, 1), (10, 2, 1)]
    numeric = rows(friends.mutual_friend_counts(spark, d, order="numeric"), "user_a", "user_b", "mutual_count")
    assert (2, 10, 1) in numeric and (10, 2, 1) not in numeric
    top = [tuple(r) for r in friends.top_friend_pair_profiles(spark, d, k=3, one_way="drop").collect()]
    assert sorted(r[0] for r in top) == [1, 1, 2]


def test_pair_helpers(spark, make_tables):
    from plaza.operators import graph
    from plaza.sources import adjacency
    from plaza.sources.tables import read_table

    d = make_tables(friend_lists=[(10, "2"), (2, "10,3")])
    listed = adjacency.listings(read_table(spark, d, "friend_lists"))
    numeric = rows(graph.friend_pairs(listed, "numeric"), "user_a", "user_b")
    text = rows(graph.friend_pairs(listed, "text"), "user_a", "user_b")
    assert numeric == [(2, 3), (2, 10), (2, 10)]
    assert text == [(2, 3), (10, 2), (10, 2)]
    wanted = spark.createDataFrame([(2, 10), (5, 6)], "user_a bigint, user_b bigint")
    assert rows(graph.select_pairs(graph.two_way_edges(listed), wanted), "user_a", "user_b") == [(2, 10)]


def test_graph_reports(spark, make_tables):
    d = make_tables(friend_lists=ADJACENCY, profiles=PROFILES)
    assert rows(friends.friend_degrees(spark, d), "user_id", "listed", "listed_by", "two_way") == [
        (1, 4, 5, 4), (2, 3, 4, 3), (3, 2, 2, 2), (4, 1, 1, 1), (5, 2, 0, 0), (6, 0, 0, 0), (10, 2, 2, 2)]
    assert rows(friends.degree_histogram(spark, d), "two_way", "users") == [(0, 2), (1, 1), (2, 2), (3, 1), (4, 1)]
    assert rows(friends.one_way_friendships(spark, d), "user_id", "friend_id") == [(5, 1), (5, 2)]
    assert rows(friends.friends_without_profile(spark, d), "user_id", "listed_by") == [(5, 0), (6, 0)]
    assert rows(friends.symmetrized_friend_lists(spark, d), "user_id", "friends") == [
        (1, [2, 3, 4, 5, 10]), (2, [1, 3, 5, 10]), (3, [1, 2]), (4, [1]), (5, [1, 2]), (6, []), (10, [1, 2])]
    assert rows(friends.shared_friend_circles(spark, d), "first_user_id", "users", "friends") == [(3, 2, 2)]


def test_reports_on_common_friends(spark, make_tables):
    d = make_tables(friend_lists=ADJACENCY)
    assert friends.triangle_count(spark, d).first()[0] == 2
    assert rows(friends.jaccard_friend_similarity(spark, d), "user_a", "user_b", "jaccard") == [
        (1, 2, 2 / 3), (1, 3, 1 / 3), (1, 4, 0.0), (1, 10, 1 / 3), (2, 3, 0.5), (2, 10, 0.5)]
    assert rows(friends.user_clustering(spark, d), "user_id", "degree", "triangles", "clustering") == [
        (1, 4, 2, 1 / 3), (2, 3, 2, 2 / 3), (3, 2, 1, 1.0), (4, 1, 0, None), (10, 2, 1, 1.0)]
    assert rows(friends.closest_friends(spark, d, k=1), "user_id", "friend_id") == [
        (1, 2), (2, 1), (3, 1), (4, 1), (10, 1)]


def test_business_summaries(spark, make_tables):
    d = make_tables(businesses=BUSINESSES, reviews=REVIEWS)
    assert rows(reviews.business_rating_summary(spark, d), "business_id", "reviews", "reviewers", "avg_stars",
                "min_stars", "max_stars") == [
        ("b1", 2, 2, 4.5, 4.0, 5.0), ("b2", 1, 1, 1.0, 1.0, 1.0), ("b3", 1, 1, 2.0, 2.0, 2.0),
        ("b4", 3, 1, 3.0, 3.0, 3.0), ("b9", 4, 4, 5.0, 5.0, 5.0)]
    assert rows(reviews.category_rating_summary(spark, d), "category", "businesses", "reviews", "avg_stars") == [
        ("American (New)", 1, 1, 1.0), ("Bakeries", 1, 2, 4.5), ("Bars", 1, 3, 3.0), ("Food", 1, 2, 4.5),
        ("Restaurants", 1, 1, 1.0)]
    assert rows(reviews.state_rating_summary(spark, d), "state", "businesses", "reviews", "avg_stars") == [
        ("CA", 3, 6, 19 / 6), ("TX", 1, 1, 2.0)]
    assert rows(reviews.top_rated_in_place(spark, d, k=2), "business_id", "reviews", "avg_stars") == [
        ("b1", 2, 4.5), ("b3", 1, 2.0)]
    assert rows(reviews.reviewer_activity(spark, d), "user_id", "reviews", "businesses", "avg_stars") == [
        ("u1", 3, 3, 4.0), ("u2", 3, 3, 10 / 3), ("u3", 4, 2, 3.5), ("u4", 1, 1, 5.0)]
    assert rows(reviews.top_reviewers(spark, d, k=2), "user_id", "reviews") == [("u1", 3), ("u3", 4)]


def test_feed_summaries(spark, make_tables):
    marks = [(1, "neutral", 7, T0), (1, "positive", 8, T0), (2, "positive", 7, T0), (2, "positive", 8, T0),
             (4, "negative", 8, T0)]
    d = make_tables(posts=[*POSTS, POSTS[1]], lexicon=LEXICON, post_labels=marks)
    assert rows(feed.language_mix(spark, d), "lang", "posts", "share") == [("en", 5, 5 / 6), ("fr", 1, 1 / 6)]
    assert rows(feed.sentiment_by_language(spark, d), "lang", "positive", "negative", "neutral") == [
        ("en", 2, 0, 3), ("fr", 0, 0, 1)]
    assert rows(feed.author_sentiment_summary(spark, d), "author_id", "posts", "avg_polarity", "positive_share") == [
        (100, 2, 0.35, 0.5), (101, 1, 0.0, 0.0), (102, 1, 0.8, 1.0), (103, 2, 0.0, 0.0)]
    assert rows(feed.annotator_agreement(spark, d), "annotator_id", "labels", "contested") == [(7, 2, 1), (8, 3, 1)]
    assert rows(feed.lexicon_label_agreement(spark, d), "label", "predicted", "posts") == [
        ("negative", "positive", 1), ("positive", "positive", 1)]


def test_widest_reach_equals_greedy_choice(spark, make_tables):
    rng = random.Random(2)
    pairs = [rng.sample(range(1, 60), 2) for _ in range(90)]
    lines = [line for a, b in pairs for line in ((a, str(b)), (b, str(a)))] + [(70, ""), (71, None), (72, "70")]
    audience = {u: {u} for u, _ in lines}
    for a, b in pairs:
        audience[a].add(b)
        audience[b].add(a)
    expected, reached = [], set()
    while len(expected) < 40:
        user = min(audience, key=lambda u: (-len(audience[u] - reached), u))
        added = len(audience[user] - reached)
        if not added:
            break
        reached |= audience[user]
        expected.append((len(expected) + 1, user, added, len(reached)))
    d = make_tables(friend_lists=lines)
    assert [tuple(r) for r in friends.widest_reach_users(spark, d, k=5).orderBy("rank").collect()] == expected[:5]
    # Choosing ends when nobody is left to reach.
    assert friends.widest_reach_users(spark, make_tables(friend_lists=[(1, "2"), (2, "1"), (3, "")]), k=9).count() == 2


def test_erased_users_leave_no_trace(spark, make_tables, scratch):
    d = make_tables(friend_lists=[(1, "2,3"), (2, "1,x1,,01,3"), (3, "1"), (3, None), (4, "11,1a")], friend_list_updates=[(3, "1,4")],
                    profiles=PROFILES)
    friends.erase_users(spark, d, user_ids=[1], out=f"{scratch}/new")
    got = friends.erase_users(spark, f"{scratch}/new", user_ids=[1], out=f"{scratch}/again")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        ("friend_lists", 2, "x1,,3"), ("friend_lists", 3, ""), ("friend_lists", 3, None), ("friend_lists", 4, "11,1a"),
        ("friend_list_updates", 3, "4")]))
    assert 1 not in {r.user_id for r in spark.read.parquet(f"{scratch}/again/profiles.parquet").collect()}

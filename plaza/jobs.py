"""Catalogue of the jobs by name, for the command line and for tests, with the
streams that keep running and the text and CSV layouts of results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plaza.plans import feed, friend_suggestions, friend_updates, friends, learning, reviews, text_reports
from plaza.streaming import feed_streams

Job = Callable[[SparkSession, str], DataFrame]

FRIEND_JOBS: dict[str, Job] = {
    "read_friend_lists": friends.read_friend_lists,
    "friend_list_quarantine": friends.friend_list_quarantine,
    "mutual_friends_for_pairs": friends.mutual_friends_for_pairs,
    "mutual_friend_counts": friends.mutual_friend_counts,
    "two_way_mutual_friend_counts": friends.two_way_mutual_friend_counts,
    "reload_pair_counts": friends.reload_pair_counts,
    "top_friend_pairs": friends.top_friend_pairs,
    "top_friend_pair_profiles": friends.top_friend_pair_profiles,
    "top_friend_pair_profiles_nonzero": friends.top_friend_pair_profiles_nonzero,
    "friend_degrees": friends.friend_degrees,
    "degree_histogram": friends.degree_histogram,
    "approx_degree_quantiles": friends.approx_degree_quantiles,
    "one_way_friendships": friends.one_way_friendships,
    "friends_without_profile": friends.friends_without_profile,
    "friend_count_by_city": friends.friend_count_by_city,
    "symmetrized_friend_lists": friends.symmetrized_friend_lists,
    "closest_friends": friends.closest_friends,
    "jaccard_friend_similarity": friends.jaccard_friend_similarity,
    "triangle_count": friends.triangle_count,
    "user_clustering": friends.user_clustering,
    "connected_components": friends.connected_components,
    "friend_hops_from_user": friends.friend_hops_from_user,
    "user_pagerank": friends.user_pagerank,
    "label_propagation_communities": friends.label_propagation_communities,
    "k_core_numbers": friends.k_core_numbers,
    "approx_two_hop_reach": friends.approx_two_hop_reach,
    "friend_list_drop_counts": friends.friend_list_drop_counts,
    "shared_friend_circles": friends.shared_friend_circles,
    "widest_reach_users": friends.widest_reach_users,
    "erase_users": friends.erase_users,
    "mutual_count_changes": friend_updates.mutual_count_changes,
    "friend_recommendations_bounded": friend_suggestions.friend_recommendations_bounded,
}

REVIEW_JOBS: dict[str, Job] = {
    "read_reviews": reviews.read_reviews,
    "read_businesses": reviews.read_businesses,
    "read_profiles": reviews.read_profiles,
    "dedupe_reviews": reviews.dedupe_reviews,
    "business_details_one_row": reviews.business_details_one_row,
    "conflicting_business_rows": reviews.conflicting_business_rows,
    "repeated_review_ids": reviews.repeated_review_ids,
    "orphan_reviews": reviews.orphan_reviews,
    "business_rating_summary": reviews.business_rating_summary,
    "business_star_histogram": reviews.business_star_histogram,
    "reviewer_activity": reviews.reviewer_activity,
    "top_reviewers": reviews.top_reviewers,
    "approx_distinct_reviewers": reviews.approx_distinct_reviewers,
    "approx_star_quantiles": reviews.approx_star_quantiles,
    "category_rating_summary": reviews.category_rating_summary,
    "state_rating_summary": reviews.state_rating_summary,
    "top_businesses_per_category": reviews.top_businesses_per_category,
    "top_rated_in_place": reviews.top_rated_in_place,
    "top_rated_businesses": reviews.top_rated_businesses,
    "most_reviewed_businesses": reviews.most_reviewed_businesses,
    "most_reviewed_businesses_distinct": reviews.most_reviewed_businesses_distinct,
    "ratings_in_place": reviews.ratings_in_place,
    "user_avg_rating_in_place": reviews.user_avg_rating_in_place,
    "user_avg_rating_in_place_distinct": reviews.user_avg_rating_in_place_distinct,
    "star_rating_prediction": learning.star_rating_prediction,
    "business_recommendations": learning.business_recommendations,
    "review_quarantine": reviews.review_quarantine,
    "business_quarantine": reviews.business_quarantine,
    "review_activity_by_business_hour": reviews.review_activity_by_business_hour,
    "text_reports": text_reports.text_reports,
    "business_rating_trend": reviews.business_rating_trend,
    "adjusted_business_ratings": reviews.adjusted_business_ratings,
}

FEED_JOBS: dict[str, Job] = {
    "sentence_sentiment_batch": feed.sentence_sentiment_batch,
    "language_mix": feed.language_mix,
    "sentiment_by_language": feed.sentiment_by_language,
    "author_sentiment_summary": feed.author_sentiment_summary,
    "top_hashtags_per_hour": feed.top_hashtags_per_hour,
    "approx_heavy_hashtags": feed.approx_heavy_hashtags,
    "annotator_agreement": feed.annotator_agreement,
    "lexicon_label_agreement": feed.lexicon_label_agreement,
    "topic_message_quarantine": feed.topic_message_quarantine,
    "topic_partition_summary": feed.topic_partition_summary,
    "sentiment_classifier": learning.sentiment_classifier,
    "ingest_tracked_posts": feed_streams.ingest_tracked_posts,
    "dedupe_posts_stream": feed_streams.dedupe_posts_stream,
    "posts_per_hour": feed_streams.posts_per_hour,
    "approx_distinct_authors_hourly": feed_streams.approx_distinct_authors_hourly,
    "tracked_term_counts_hourly": feed_streams.tracked_term_counts_hourly,
    "sentiment_by_term_hourly": feed_streams.sentiment_by_term_hourly,
    "sentence_sentiment_stream": feed_streams.sentence_sentiment_stream,
    "live_tracked_sentiment": feed_streams.live_tracked_sentiment,
    "repeated_posts": feed.repeated_posts,
    "topic_redeliveries": feed.topic_redeliveries,
    "watermark_losses": feed.watermark_losses,
    "complaint_words_by_term": feed.complaint_words_by_term,
}

JOBS: dict[str, Job] = {**FRIEND_JOBS, **REVIEW_JOBS, **FEED_JOBS}

# Jobs that write folders of their own: job(spark, tables_dir, out=..., layout=..., **params).
FOLDER_JOBS = {"text_reports"}

# Streams that run until they are stopped: stream(spark, tables_dir, out, **params).
STREAMS: dict[str, Callable[..., StreamingQuery | list[StreamingQuery]]] = {
    "publish_tracked_posts": feed_streams.publish_tracked_posts,
    "label_published_posts": feed_streams.label_published_posts,
    "publish_and_label": feed_streams.publish_and_label,
    "label_topic_sentences": feed_streams.label_topic_sentences,
}

# Writers of results as lines of text: write(result, path).
TEXT_LAYOUTS: dict[str, Callable[[DataFrame, str], None]] = {
    "read_friend_lists": friends.write_adjacency_lines,
    "symmetrized_friend_lists": friends.write_adjacency_lines,
    "mutual_friends_for_pairs": friends.write_mutual_friend_lines,
    "mutual_friend_counts": friends.write_pair_count_lines,
    "two_way_mutual_friend_counts": friends.write_pair_count_lines,
    "top_friend_pairs": friends.write_top_friend_pairs,
    "top_friend_pair_profiles": friends.write_profile_pairs_tsv,
    "top_friend_pair_profiles_nonzero": friends.write_profile_pairs_tsv,
    "top_rated_businesses": reviews.write_top_rated,
    "most_reviewed_businesses": reviews.write_most_reviewed,
    "ratings_in_place": reviews.write_ratings_lines,
    "user_avg_rating_in_place": reviews.write_user_avg_lines,
    "user_avg_rating_in_place_distinct": reviews.write_user_avg_lines,
}

# Writers of results as CSV without a header.
CSV_LAYOUTS: dict[str, Callable[[DataFrame, str], None]] = {
    "mutual_friend_counts": friends.write_pair_count_csv,
    "two_way_mutual_friend_counts": friends.write_pair_count_csv,
    "top_friend_pair_profiles": friends.write_profile_pairs_csv,
    "top_friend_pair_profiles_nonzero": friends.write_profile_pairs_csv,
    "most_reviewed_businesses_distinct": reviews.write_most_reviewed_distinct,
    "user_avg_rating_in_place": reviews.write_user_avg_csv,
    "user_avg_rating_in_place_distinct": reviews.write_user_avg_csv,
}

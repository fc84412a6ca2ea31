"""Explicit schemas of the input tables; no job infers a schema."""

from pyspark.sql import types as T

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("friends", T.StringType(), True),
])

PROFILES = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("last_name", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("zipcode", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("username", T.StringType(), True),
    T.StructField("birth_date", T.StringType(), True),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType(), False),
    T.StructField("full_address", T.StringType(), True),
    T.StructField("categories", T.StringType(), True),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("business_id", T.StringType(), False),
    T.StructField("stars", T.DoubleType(), True),
])

REVIEW_TIMES = T.StructType([
    T.StructField("review_id", T.StringType(), False),
    T.StructField("reviewed_at", T.TimestampType(), True),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("author_id", T.LongType(), False),
    T.StructField("lang", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
])

# Records of tracked posts, as a publisher leaves them in a folder.
RECORDS = T.StructType([
    T.StructField("value", T.BinaryType(), True),
])

POST_ARRIVALS = T.StructType([
    T.StructField("post_id", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
])

POST_LABELS = T.StructType([
    T.StructField("post_id", T.LongType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("annotator_id", T.IntegerType(), False),
    T.StructField("labelled_at", T.TimestampType(), False),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("weight", T.IntegerType(), False),
])

TRACKED_TERMS = T.StructType([
    T.StructField("term", T.StringType(), False),
])

TABLE_SCHEMAS = {
    "friend_lists": FRIEND_LISTS,
    "friend_list_updates": FRIEND_LISTS,
    "profiles": PROFILES,
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "review_times": REVIEW_TIMES,
    "posts": POSTS,
    "post_arrivals": POST_ARRIVALS,
    "topic_messages": TOPIC_MESSAGES,
    "post_labels": POST_LABELS,
    "lexicon": LEXICON,
    "tracked_terms": TRACKED_TERMS,
}

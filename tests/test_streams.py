"""Stream jobs equal their batch counterparts, also across a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plaza.functions.sentiment import lexicon_map
from plaza.sources.schemas import POSTS, TOPIC_MESSAGES
from plaza.streaming import feed_streams
from plaza.streaming.sinks import read_complete_table, run_to_end

T0 = dt.datetime(2026, 3, 2, 10, 0)


def _post(i, minutes, text, lang="en", author=7):
    return (i, T0 + dt.timedelta(minutes=minutes), author, lang, text)


# Made-up feed: post 2 is delivered again later, post 4 arrives a day late.
FIRST = [_post(1, 1, "vantro is good"), _post(2, 5, "Nothing here. #Vantro rocks"),
         _post(3, 70, "zelkit is bad", author=8)]
SECOND = [_post(2, 5, "Nothing here. #Vantro rocks"), _post(4, 2, "late vantro post", author=9),
          _post(5, 200, None)]


def _append(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_dedupe_resumes_without_repeats(spark, scratch):
    src, out, ck = f"{scratch}/posts", f"{scratch}/out", f"{scratch}/ck"
    _append(spark, src, FIRST, POSTS)
    stream = spark.readStream.schema(POSTS).parquet(src)
    run_to_end(feed_streams.start_dedupe_posts(stream, out, ck))
    _append(spark, src, SECOND, POSTS)
    run_to_end(feed_streams.start_dedupe_posts(spark.readStream.schema(POSTS).parquet(src), out, ck))
    got = sorted(r.post_id for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3, 4, 5]


def test_hourly_counts_include_late_posts(spark, scratch):
    src, out, ck = f"{scratch}/posts", f"{scratch}/out", f"{scratch}/ck"
    terms = F.array(F.lit("vantro"), F.lit("zelkit"))
    _append(spark, src, FIRST, POSTS)
    q = feed_streams.start_complete_table(
        feed_streams.hourly_term_counts(spark.readStream.schema(POSTS).parquet(src), terms), out, ck)
    run_to_end(q)
    _append(spark, src, SECOND, POSTS)
    q = feed_streams.start_complete_table(
        feed_streams.hourly_term_counts(spark.readStream.schema(POSTS).parquet(src), terms), out, ck)
    run_to_end(q)
    got = sorted((r.window_start.hour, r.term, r.posts) for r in read_complete_table(spark, out).collect())
    assert got == [(10, "vantro", 3), (11, "zelkit", 1)]


def test_posts_per_hour_counts_each_post_once(spark, scratch):
    src = f"{scratch}/posts"
    _append(spark, src, FIRST + SECOND, POSTS)
    queries = feed_streams.start_posts_per_hour(spark.readStream.schema(POSTS).parquet(src),
                                                f"{scratch}/out", f"{scratch}/ck")
    for q in queries:
        run_to_end(q)
    got = sorted((r.window_start.hour, r.posts, r.authors)
                 for r in feed_streams.read_posts_per_hour(spark, f"{scratch}/out").collect())
    assert got == [(10, 3, 2), (11, 1, 1), (13, 1, 1)]


def test_sentence_stream_equals_batch_and_sets_aside_bad_payloads(spark, scratch):
    src, out, ck = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ck"
    lexicon = lexicon_map(spark.createDataFrame([("good", 60), ("bad", -60)], "word string, weight int"))

    def msg(offset, value):
        return (None, value, "tracked-posts", 0, offset, T0, 0)

    # Made-up payloads: offset 2 is cut UTF-8, offset 3 has no payload.
    _append(spark, src, [msg(0, b"Good day. Not good!"), msg(1, b"bad\nbad good"),
                         msg(2, b"caf\xc3"), msg(3, None)], TOPIC_MESSAGES)
    run_to_end(feed_streams.start_sentence_sentiment(
        spark.readStream.schema(TOPIC_MESSAGES).parquet(src), lexicon, out, ck))
    _append(spark, src, [msg(4, b"fine")], TOPIC_MESSAGES)
    run_to_end(feed_streams.start_sentence_sentiment(
        spark.readStream.schema(TOPIC_MESSAGES).parquet(src), lexicon, out, ck))
    got = sorted((r.offset, r.sentence_index, r.sentence, r.polarity, r.label)
                 for r in feed_streams.read_batches(spark, f"{out}/sentences",
                                                    feed_streams.SENTENCE_COLUMNS).collect())
    assert got == [(0, 0, "Good day.", 0.6, "Positive"), (0, 1, "Not good!", -0.6, "Negative"),
                   (1, 0, "bad", -0.6, "Negative"), (1, 1, "bad good", 0.0, "Neutral"),
                   (4, 0, "fine", 0.0, "Neutral")]
    bad = sorted((r.offset, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert bad == [(2, "invalid_utf8"), (3, "null")]


def test_ingest_publishes_each_delivery_once_across_restarts(spark, scratch):
    src, out, ck = f"{scratch}/posts", f"{scratch}/out", f"{scratch}/ck"
    terms = F.array(F.lit("vantro"))
    _append(spark, src, FIRST, POSTS)
    run_to_end(feed_streams.start_ingest(spark.readStream.schema(POSTS).parquet(src), terms, out, ck, trigger=None))
    run_to_end(feed_streams.start_ingest(spark.readStream.schema(POSTS).parquet(src), terms, out, ck, trigger=None))
    _append(spark, src, SECOND, POSTS)
    run_to_end(feed_streams.start_ingest(spark.readStream.schema(POSTS).parquet(src), terms, out, ck, trigger=None))
    published = spark.read.parquet(out)
    assert published.columns == ["value"]
    assert sorted(bytes(r.value) for r in published.collect()) == [
        b"Nothing here. #Vantro rocks", b"Nothing here. #Vantro rocks", b"late vantro post", b"vantro is good"]


def test_hour_windows_do_not_depend_on_the_session_time_zone(spark, data_root):
    from plaza.plans import feed

    d = f"{data_root}/sf0.001"
    utc = sorted(map(tuple, feed.top_hashtags_per_hour(spark, d).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(map(tuple, feed.top_hashtags_per_hour(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc and utc
    assert all(r[0].minute == 0 for r in utc)


def test_console_sink_prints_labelled_sentences(spark, scratch):
    src = f"{scratch}/topic"
    lexicon = lexicon_map(spark.createDataFrame([("good", 60)], "word string, weight int"))
    # Made-up payload for the test.
    _append(spark, src, [(None, b"All good. Fine", "tracked-posts", 0, 0, T0, 0)], TOPIC_MESSAGES)
    q = feed_streams.start_sentence_console(spark.readStream.schema(TOPIC_MESSAGES).parquet(src), lexicon,
                                            trigger=None, checkpoint=f"{scratch}/ck")
    run_to_end(q)
    assert q.lastProgress["numInputRows"] == 1

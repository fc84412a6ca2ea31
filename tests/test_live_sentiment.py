"""Publisher and labeller as two coupled streams, on posts made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from plaza.functions.sentiment import lexicon_map
from plaza.sources.schemas import POSTS
from plaza.streaming import feed_streams

T0 = dt.datetime(2026, 3, 2, 10, 0)
LABELS = {"Spark is good.": "Positive", "The queue is not good!": "Negative"}


def posts(first, count):
    return [(i, T0 + dt.timedelta(seconds=i), 1, "en", f"Spark is good. Number {i}. The queue is not good!")
            for i in range(first, first + count)]


def labelled(spark, out):
    return Counter((r.sentence, r.label) for r in spark.read.parquet(f"{out}/sentences").collect())


def expected(count):
    return Counter({**{(s, label): count for s, label in LABELS.items()},
                    **{(f"Number {i}.", "Neutral"): 1 for i in range(count)}})


def test_stops_and_restarts_lose_and_repeat_nothing(spark, make_tables, scratch):
    d = make_tables(tracked_terms=[("spark",)], lexicon=[("good", 70)])
    out, sent = f"{scratch}/live", 0

    def deliver(count):
        nonlocal sent
        spark.createDataFrame(posts(sent, count), POSTS).coalesce(1).write.mode("append").parquet(f"{d}/posts.parquet")
        sent += count

    def publisher():
        return feed_streams.publish_tracked_posts(spark, d, out, trigger="0 seconds")

    def labeller():
        return feed_streams.label_published_posts(spark, d, out, trigger="0 seconds")

    running = {"label": labeller()}  # may start before anything is published
    try:
        deliver(3)
        running["publish"] = publisher()
        running["publish"].processAllAvailable()
        running["label"].processAllAvailable()
        assert labelled(spark, out) == expected(3)
        running["label"].stop()  # posts arrive while nobody labels
        deliver(4)
        running["publish"].processAllAvailable()
        running["publish"].stop()  # and while nobody publishes
        deliver(2)
        running["label"] = labeller()
        running["publish"] = publisher()
        deliver(1)
        running["publish"].stop()  # stopped in the middle of its work
        running["publish"] = publisher()
        running["publish"].processAllAvailable()
        running["label"].processAllAvailable()
    finally:
        for query in running.values():
            query.stop()
    assert labelled(spark, out) == expected(sent)


class RecordedTopic(DataSource):
    """Stands for a broker's source: the same columns, and its options as payload."""

    @classmethod
    def name(cls):
        return "recorded_topic"

    def schema(self):
        return ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int")

    def simpleStreamReader(self, schema):
        options = self.options

        class Reader(SimpleDataSourceStreamReader):
            def initialOffset(self):
                return {"at": 0}

            def read(self, start):
                text = f"good {options['subscribe']}. {options['kafka.bootstrap.servers']}"
                rows = [(None, text.encode(), options["subscribe"], 0, 0, T0, 0)] if start["at"] == 0 else []
                return iter(rows), {"at": 1}

            def readBetweenOffsets(self, start, end):
                return self.read(start)[0]

        return Reader()


def test_topic_reader_passes_its_options_and_columns(spark, scratch):
    spark.dataSource.register(RecordedTopic)
    records = feed_streams.read_topic(spark, "tracked", fmt="recorded_topic", **{"kafka.bootstrap.servers": "host:1"})
    assert records.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    lexicon = lexicon_map(spark.createDataFrame([("good", 60)], "word string, weight int"))
    for rows, name in ((feed_streams.labelled_record_sentences(records, lexicon), "records"),
                       (feed_streams.labelled_topic_sentences(records, lexicon), "messages")):
        query = feed_streams.start_file_sink(rows, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", trigger="0 seconds")
        query.processAllAvailable()
        query.stop()
        got = spark.read.parquet(f"{scratch}/{name}").select("sentence", "label").collect()
        assert sorted(map(tuple, got)) == [("good tracked.", "Positive"), ("host:1", "Neutral")]

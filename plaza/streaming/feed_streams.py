"""Feed streams: publishing tracked posts, de-duplication, hourly counts and
sentence sentiment of topic records.

Each job comes in two forms. ``start_*`` takes a streaming DataFrame and
output folders and returns the running query (pass ``trigger="10 seconds"``
for a continuous one). ``publish_tracked_posts``, ``label_published_posts`` and
``label_topic_sentences`` do so for a tables folder and keep running as files
arrive. The plain function runs the job over a stored
table with an ``availableNow`` trigger into a new folder under the shared
work folder and returns the stored result.

Late posts count however late they are: the hourly aggregations keep their
windows open (their state is bounded by hours x terms), and the post-id
de-duplication keeps every id it has seen in the state store
(:func:`plaza.session.build_session` selects the RocksDB provider, which
keeps that state on executor disk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaza.functions import sentiment
from plaza.functions.text import tokens
from plaza.plans.feed import POST_COLUMNS, hour_start, split_into_sentences
from plaza.session import scratch_path
from plaza.sources.schemas import RECORDS
from plaza.sources.tables import ensure_folder, read_table, read_table_stream
from plaza.sources.topic import decoded_messages, quarantine_messages
from plaza.streaming.sinks import (DEFAULT_INTERVAL, batch_folder, read_complete_table, run_to_end, start_batch_sink,
                                   start_complete_table, start_console_sink, start_file_sink, start_topic_sink)


def lowered_terms(terms: DataFrame) -> Column:
    """The tracked terms, a short fixed list, lower-cased as a literal array."""
    values = sorted({row["term"].lower() for row in terms.select("term").collect()})
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


# --- publishing tracked posts ------------------------------------------------

def tracked_posts(posts: DataFrame, terms: Column, languages=("en",)) -> DataFrame:
    """Records of the posts in a wanted language whose tokens include a tracked
    term: ``value``, the UTF-8 text, and nothing else. Copies are published again."""
    wanted = F.col("lang").isin(*languages) & F.col("text").isNotNull()
    hit = F.arrays_overlap(tokens(F.col("text")), terms)
    return (posts.where(wanted & F.coalesce(hit, F.lit(False)))
            .select(F.encode(F.col("text"), "UTF-8").alias("value")))


def start_ingest(posts: DataFrame, terms: Column, out: str, checkpoint: str,
                 languages=("en",), fmt: str = "parquet", trigger: str | None = DEFAULT_INTERVAL,
                 options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish tracked posts, every ten seconds unless told otherwise; without a
    trigger, those there are, once. ``fmt="kafka"`` publishes to a topic (give
    ``kafka.bootstrap.servers`` and ``topic`` in options), others to the folder ``out``."""
    records = tracked_posts(posts, terms, languages)
    if fmt == "kafka":
        return start_topic_sink(records, checkpoint, trigger=trigger, options=options)
    return start_file_sink(records, out, checkpoint, fmt=fmt, trigger=trigger, options=options)


def publish_tracked_posts(spark: SparkSession, tables_dir: str, out: str, trigger: str | None = DEFAULT_INTERVAL,
                          languages=("en",), topic: str | None = None, servers: str | None = None) -> StreamingQuery:
    """Publish tracked posts of the feed, and new ones as their files arrive.

    Records go to the folder ``out/records``, or to ``topic`` of the broker at
    ``servers``. The checkpoint is ``out/checkpoint``.
    """
    terms = lowered_terms(read_table(spark, tables_dir, "tracked_terms"))
    posts = read_table_stream(spark, tables_dir, "posts")
    to_topic = {"fmt": "kafka", "options": topic_options(topic, servers)} if topic else {}
    return start_ingest(posts, terms, f"{out}/records", f"{out}/checkpoint", languages, trigger=trigger, **to_topic)


def ingest_tracked_posts(spark: SparkSession, tables_dir: str, languages=("en",)) -> DataFrame:
    """Publish the tracked posts of the stored feed; return every published record."""
    base = scratch_path(spark, "ingest-tracked-posts")
    run_to_end(publish_tracked_posts(spark, tables_dir, base, trigger=None, languages=languages))
    return spark.read.schema(RECORDS).parquet(f"{base}/records")


# --- de-duplication ----------------------------------------------------------

def unique_post_stream(posts: DataFrame) -> DataFrame:
    """Each post_id once, however late a redelivery arrives."""
    return posts.select(*POST_COLUMNS).dropDuplicates(["post_id"])


def start_dedupe_posts(posts: DataFrame, out: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    return start_file_sink(unique_post_stream(posts), out, checkpoint, trigger=trigger)


def dedupe_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed stored once per post, through the streaming de-duplicator."""
    base = scratch_path(spark, "dedupe-posts")
    posts = read_table_stream(spark, tables_dir, "posts")
    run_to_end(start_dedupe_posts(posts, f"{base}/posts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/posts").select(*POST_COLUMNS)


# --- hourly counts -----------------------------------------------------------

def hourly_post_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts per UTC hour of creation."""
    return unique_post_stream(posts).groupBy(hour_start()).agg(F.count("*").alias("posts"))


def hourly_author_counts(posts: DataFrame) -> DataFrame:
    """Distinct authors per UTC hour of creation."""
    return (posts.select(hour_start(), "author_id").dropDuplicates(["window_start", "author_id"])
            .groupBy("window_start").agg(F.count("*").alias("authors")))


def start_posts_per_hour(posts: DataFrame, out: str, checkpoint: str,
                         trigger: str | None = None) -> list[StreamingQuery]:
    """Two queries: distinct posts and distinct authors per hour (joined on read)."""
    return [start_complete_table(hourly_post_counts(posts), f"{out}/posts", f"{checkpoint}/posts", trigger),
            start_complete_table(hourly_author_counts(posts), f"{out}/authors", f"{checkpoint}/authors", trigger)]


def read_posts_per_hour(spark: SparkSession, out: str) -> DataFrame:
    posts = read_complete_table(spark, f"{out}/posts")
    authors = read_complete_table(spark, f"{out}/authors")
    return posts.join(authors, "window_start", "full").select(
        "window_start", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"))


def posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct posts and authors of the feed, computed as a stream."""
    base = scratch_path(spark, "posts-per-hour")
    for q in start_posts_per_hour(read_table_stream(spark, tables_dir, "posts"),
                                  f"{base}/out", f"{base}/checkpoint"):
        run_to_end(q)
    return read_posts_per_hour(spark, f"{base}/out")


def approx_distinct_authors(posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct authors per hour, with bounded state.

    The sketch keeps exact coupon lists while a window has few authors and
    2^lg_k registers (about 0.8% standard error at 14) beyond that.
    """
    return (posts.groupBy(hour_start()).agg(F.hll_sketch_agg("author_id", lg_k).alias("s"))
            .select("window_start", F.hll_sketch_estimate("s").alias("est_authors")))


def approx_distinct_authors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per hour of the feed, computed as a stream."""
    base = scratch_path(spark, "authors-hourly")
    q = start_complete_table(approx_distinct_authors(read_table_stream(spark, tables_dir, "posts")),
                             f"{base}/out", f"{base}/checkpoint")
    run_to_end(q)
    return read_complete_table(spark, f"{base}/out")


def _term_mentions(posts: DataFrame, terms: Column, *columns: str) -> DataFrame:
    """Each post once for each term it mentions. Copies are dropped after the
    text has been read, so only ids, times and terms are kept in the state."""
    mentioned = F.array_intersect(F.array_distinct(tokens(F.col("text"))), terms)
    return (posts.select("post_id", "created_at", *columns, F.explode(mentioned).alias("term"))
            .dropDuplicates(["post_id", "term"]))


def hourly_term_counts(posts: DataFrame, terms: Column) -> DataFrame:
    """Distinct posts per (hour, lower-cased term) mentioning the term."""
    mentions = _term_mentions(posts, terms)
    return mentions.groupBy(hour_start(), "term").agg(F.count("*").alias("posts"))


def tracked_term_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly posts per tracked term, computed as a stream, late posts included."""
    base = scratch_path(spark, "term-counts")
    terms = lowered_terms(read_table(spark, tables_dir, "tracked_terms"))
    q = start_complete_table(hourly_term_counts(read_table_stream(spark, tables_dir, "posts"), terms),
                             f"{base}/out", f"{base}/checkpoint")
    run_to_end(q)
    return read_complete_table(spark, f"{base}/out")


def hourly_term_sentiment(posts: DataFrame, terms: Column, lexicon: Column) -> DataFrame:
    """Positive, negative and neutral mentioning posts per (hour, term)."""
    scored = sentiment.with_map_polarity(posts.where(F.col("text").isNotNull()), "text", lexicon)
    p = F.col("polarity")
    return (_term_mentions(scored, terms, "polarity").groupBy(hour_start(), "term")
            .agg(F.count_if(p > 0).alias("positive"), F.count_if(p < 0).alias("negative"),
                 F.count_if(p == 0).alias("neutral")))


def sentiment_by_term_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sentiment counts per tracked term, computed as a stream."""
    base = scratch_path(spark, "term-sentiment")
    terms = lowered_terms(read_table(spark, tables_dir, "tracked_terms"))
    lexicon = sentiment.lexicon_map(read_table(spark, tables_dir, "lexicon"))
    q = start_complete_table(
        hourly_term_sentiment(read_table_stream(spark, tables_dir, "posts"), terms, lexicon),
        f"{base}/out", f"{base}/checkpoint")
    run_to_end(q)
    return read_complete_table(spark, f"{base}/out")


# --- sentence sentiment of topic records -------------------------------------

SENTENCE_COLUMNS = ["partition", "offset", "sentence_index", "sentence", "polarity", "label"]


def labelled_topic_sentences(messages: DataFrame, lexicon: Column) -> DataFrame:
    """Sentences of every decodable record with polarity and label."""
    rows = split_into_sentences(decoded_messages(messages), ["partition", "offset"])
    scored = sentiment.with_map_polarity(rows, "sentence", lexicon)
    return scored.withColumn("label", sentiment.label_of(F.col("polarity"))).select(*SENTENCE_COLUMNS)


def start_sentence_sentiment(messages: DataFrame, lexicon: Column, out: str, checkpoint: str,
                             trigger: str | None = None) -> StreamingQuery:
    """Label sentences into ``out/sentences`` and set undecodable records aside
    in ``out/quarantine``; each micro-batch owns one folder in each."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            labelled_topic_sentences(batch, lexicon).write.mode("overwrite").parquet(
                batch_folder(f"{out}/sentences", batch_id))
            quarantine_messages(batch).write.mode("overwrite").parquet(
                batch_folder(f"{out}/quarantine", batch_id))
        finally:
            batch.unpersist()

    return start_batch_sink(messages, handler, checkpoint, trigger=trigger)


def topic_options(topic: str, servers: str | None) -> dict[str, str]:
    """Options of a topic sink."""
    return {"topic": topic, "kafka.bootstrap.servers": servers or ""}


def read_topic(spark: SparkSession, topic: str, fmt: str = "kafka", **options: str) -> DataFrame:
    """Subscribe to a topic; the rows have the topic-record columns
    (key, value, topic, partition, offset, timestamp, timestampType).

    ``options`` are passed to the source, e.g. ``kafka.bootstrap.servers``.
    """
    return spark.readStream.format(fmt).option("subscribe", topic).options(**options).load()


def start_sentence_console(messages: DataFrame, lexicon: Column, trigger: str | None = "60 seconds",
                           checkpoint: str | None = None) -> StreamingQuery:
    """Print each labelled sentence of the topic to the console as it arrives."""
    return start_console_sink(labelled_topic_sentences(messages, lexicon).select("sentence", "label"), checkpoint, trigger)


def label_topic_sentences(spark: SparkSession, tables_dir: str, out: str, trigger: str | None = DEFAULT_INTERVAL,
                          topic: str | None = None, servers: str | None = None) -> StreamingQuery:
    """Label the sentences of topic records into ``out/sentences``, and new ones as they arrive.

    Records come from the table ``topic_messages``, or from ``topic`` of the
    broker at ``servers``.
    """
    lexicon = sentiment.lexicon_map(read_table(spark, tables_dir, "lexicon"))
    messages = (read_topic(spark, topic, **{"kafka.bootstrap.servers": servers or ""}) if topic
                else read_table_stream(spark, tables_dir, "topic_messages"))
    return start_sentence_sentiment(messages, lexicon, out, f"{out}/checkpoint", trigger)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def sentence_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled sentences of every topic record, computed as a stream."""
    base = scratch_path(spark, "sentence-sentiment")
    run_to_end(label_topic_sentences(spark, tables_dir, base, trigger=None))
    return read_batches(spark, f"{base}/sentences", SENTENCE_COLUMNS)


# --- publisher and labeller together -----------------------------------------

def labelled_record_sentences(records: DataFrame, lexicon: Column) -> DataFrame:
    """``(sentence, polarity, label)`` for every sentence of value-only records."""
    rows = split_into_sentences(decoded_messages(records), [])
    scored = sentiment.with_map_polarity(rows, "sentence", lexicon)
    return scored.select("sentence", "polarity", sentiment.label_of(F.col("polarity")).alias("label"))


def label_published_posts(spark: SparkSession, tables_dir: str, out: str, trigger: str | None = DEFAULT_INTERVAL,
                          published: str | None = None, topic: str | None = None, servers: str | None = None,
                          show: bool = False) -> StreamingQuery:
    """Label the sentences of the records that :func:`publish_tracked_posts` publishes.

    Records are read from the folder that the publisher has as ``out`` (here
    ``published``, by default the same ``out``), or from ``topic`` of the broker at
    ``servers``. Sentences are appended to ``out/sentences``, or printed with
    ``show``. Only whole batches of the publisher are read, each once; the
    labeller may start first and keeps its own ``out/labeller-checkpoint``.
    """
    lexicon = sentiment.lexicon_map(read_table(spark, tables_dir, "lexicon"))
    if topic:
        records = read_topic(spark, topic, **{"kafka.bootstrap.servers": servers or "", "startingOffsets": "earliest"})
    else:
        folder = f"{published or out}/records"
        ensure_folder(spark, folder)
        records = spark.readStream.schema(RECORDS).parquet(folder)
    labelled, checkpoint = labelled_record_sentences(records, lexicon), f"{out}/labeller-checkpoint"
    if show:
        return start_console_sink(labelled, checkpoint, trigger)
    return start_file_sink(labelled, f"{out}/sentences", checkpoint, trigger=trigger)


def publish_and_label(spark: SparkSession, tables_dir: str, out: str, trigger: str | None = DEFAULT_INTERVAL,
                      **options) -> list[StreamingQuery]:
    """Start the publisher and the labeller on one ``out`` folder.

    ``options`` may name a ``topic`` and its ``servers`` for the records in
    between, and ``show`` for the labeller.
    """
    broker = {name: options[name] for name in ("topic", "servers") if name in options}
    return [publish_tracked_posts(spark, tables_dir, out, trigger, **broker),
            label_published_posts(spark, tables_dir, out, trigger, **options)]


def live_tracked_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled sentences of all tracked posts, published and read back as two streams.

    Both run side by side until the stored feed is published and every
    published record is labelled.
    """
    base = scratch_path(spark, "live-sentiment")
    publisher, labeller = publish_and_label(spark, tables_dir, base, trigger="0 seconds")
    try:
        publisher.processAllAvailable()
        labeller.processAllAvailable()
    finally:
        publisher.stop()
        labeller.stop()
    return spark.read.schema("sentence string, polarity double, label string").parquet(f"{base}/sentences")

"""Post-feed and topic reports in batch: sentence sentiment, language and
hashtag statistics, label agreement and topic monitoring.

Posts arrive more than once with identical rows, so every report first keeps
one row per post_id (a keyed aggregation, spread by id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaza.functions import sentiment
from plaza.functions.text import hashtags, sentences
from plaza.operators.ordered import max_before
from plaza.operators.ranking import top_k_per_group
from plaza.session import RoundTables
from plaza.sources.tables import read_table
from plaza.sources.topic import payload_is_valid, quarantine_messages

POST_COLUMNS = ["post_id", "created_at", "author_id", "lang", "text"]


def unique_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per post_id with the given columns (all by default).

    Copies of a post are identical rows, so a whole-row ``distinct`` keeps one
    per post_id. It plans as a hash aggregation over only the needed
    columns, where keeping the first value per id would sort the feed.
    """
    wanted = ["post_id", *[c for c in (columns or POST_COLUMNS) if c != "post_id"]]
    return posts.select(*wanted).distinct()


def _posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return unique_posts(read_table(spark, tables_dir, "posts"), list(columns))


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def hour_start(ts_col: str = "created_at"):
    """Start of the UTC hour holding the timestamp.

    Window boundaries count from the epoch, so they are UTC hours whatever
    the session time zone (truncating in the session zone would shift them
    in zones with a half-hour offset).
    """
    return F.window(F.col(ts_col), "1 hour").start.alias("window_start")


# --- sentences ---------------------------------------------------------------

def split_into_sentences(df: DataFrame, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """One row per sentence: the key columns, ``sentence_index`` and ``sentence``."""
    return df.select(*key_cols, F.posexplode(sentences(F.col(text_col))).alias("sentence_index", "sentence")) \
             .withColumn("sentence_index", F.col("sentence_index").cast("bigint"))


def label_sentences(sentence_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add lexicon ``polarity`` and the ``label`` of its sign to sentence rows."""
    scored = sentiment.with_map_polarity(sentence_rows, "sentence", sentiment.lexicon_map(lexicon))
    return scored.withColumn("label", sentiment.label_of(F.col("polarity")))


def sentence_sentiment_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence of every stored post, with polarity and label."""
    posts = _posts(spark, tables_dir, "text").where(F.col("text").isNotNull())
    rows = split_into_sentences(posts, ["post_id"])
    return label_sentences(rows, _lexicon(spark, tables_dir)).select(
        "post_id", "sentence_index", "sentence", "polarity", "label")


def _post_polarity(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    # Copies are identical, so they are scored first and the text stays out of the shuffle.
    posts = read_table(spark, tables_dir, "posts").where(F.col("text").isNotNull())
    scored = sentiment.with_map_polarity(posts, "text", sentiment.lexicon_map(_lexicon(spark, tables_dir)))
    return scored.select("post_id", *columns, "polarity").distinct()


# --- languages, authors ------------------------------------------------------

def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per language tag (null its own group) and their share."""
    posts = _posts(spark, tables_dir, "lang")
    counts = posts.groupBy("lang").agg(F.count("*").alias("posts"))
    total = posts.agg(F.count("*")).scalar()
    return counts.select("lang", "posts", (F.col("posts") / total).alias("share"))


def sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral posts per language tag."""
    p = F.col("polarity")
    return _post_polarity(spark, tables_dir, "lang").groupBy("lang").agg(
        F.count_if(p > 0).alias("positive"), F.count_if(p < 0).alias("negative"),
        F.count_if(p == 0).alias("neutral"))


def author_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts with text, mean polarity, share of positive posts."""
    p = F.col("polarity")
    return _post_polarity(spark, tables_dir, "author_id").groupBy("author_id").agg(
        # An exact decimal sum makes the mean independent of row order and partitioning.
        F.count("*").alias("posts"), F.avg(p.cast("decimal(38,18)")).cast("double").alias("avg_polarity"),
        F.avg(F.when(p > 0, 1.0).otherwise(0.0)).alias("positive_share"))


# --- hashtags ----------------------------------------------------------------

def _post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = read_table(spark, tables_dir, "posts")
    return posts.select("post_id", "created_at", F.explode(hashtags(F.col("text"))).alias("hashtag")).distinct()


def top_hashtags_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hashtags used by most posts in each UTC hour."""
    counts = (_post_hashtags(spark, tables_dir)
              .groupBy(hour_start(), "hashtag").agg(F.count("*").alias("posts")))
    ranked = top_k_per_group(counts, ["window_start"], [F.desc("posts"), F.asc("hashtag")], k)
    return ranked.select("window_start", "rank", "hashtag", "posts")


def approx_heavy_hashtags(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Hashtags used by at least ``share`` of all (post, hashtag) uses.

    Counts are exact: a keyed aggregation with map-side combining is cheaper
    than any sketch merge here and its error is zero. The total is a scalar
    subquery, planned as its own job and inlined as a value.
    """
    counts = _post_hashtags(spark, tables_dir).groupBy("hashtag").agg(F.count("*").alias("est_posts"))
    total = counts.agg(F.sum("est_posts")).scalar()
    return counts.where(F.col("est_posts") >= F.lit(share) * total)


# --- labels ------------------------------------------------------------------

def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per annotator: labels given, and how many are contradicted on the same post."""
    labels = read_table(spark, tables_dir, "post_labels")
    kinds = labels.groupBy("post_id").agg(F.count_distinct("label").alias("kinds"))
    return (labels.join(kinds, "post_id").groupBy("annotator_id")
            .agg(F.count("*").alias("labels"), F.count_if(F.col("kinds") > 1).alias("contested")))


def majority_labels(labels: DataFrame) -> DataFrame:
    """``(post_id, label)``: each post's most frequent label; tied posts left out.

    A post has at most a handful of distinct labels, so the per-post window
    holds a few rows.
    """
    counts = labels.groupBy("post_id", "label").agg(F.count("*").alias("n"))
    per_post = Window.partitionBy("post_id")
    tops = (counts.withColumn("top", F.max("n").over(per_post))
            .where(F.col("n") == F.col("top"))
            .withColumn("ties", F.count("*").over(per_post)))
    return tops.where(F.col("ties") == 1).select("post_id", "label")


def lexicon_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of majority human labels against lexicon polarity."""
    human = majority_labels(read_table(spark, tables_dir, "post_labels"))
    posts = _post_polarity(spark, tables_dir).select("post_id", "polarity")
    predicted = sentiment.label_of(F.col("polarity"), "positive", "negative", "neutral")
    return (human.join(posts, "post_id").select("label", predicted.alias("predicted"), "post_id")
            .groupBy("label", "predicted").agg(F.count_distinct("post_id").alias("posts")))


# --- topic records -----------------------------------------------------------

def topic_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records with a null or invalid UTF-8 payload, with the reason."""
    return quarantine_messages(read_table(spark, tables_dir, "topic_messages"))


def run_topic_message_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the quarantined records to their own folder."""
    topic_message_quarantine(spark, tables_dir).write.mode("errorifexists").parquet(out_dir)


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (topic, partition): records, offset and time ranges, undecodable records."""
    m = read_table(spark, tables_dir, "topic_messages")
    bad = ~F.coalesce(payload_is_valid(F.col("value")), F.lit(False))
    return m.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"), F.count_if(bad).alias("undecodable"))


def repeated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts delivered more than once, with the number of copies."""
    return (read_table(spark, tables_dir, "posts").groupBy("post_id")
            .agg(F.count("*").alias("copies")).where(F.col("copies") > 1))


def topic_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose payload repeats the record just before them in the
    same partition: a producer that sent a message twice.

    The previous record is found by an equi-join on (topic, partition,
    offset - 1), so no partition is ever gathered into one task.
    """
    m = read_table(spark, tables_dir, "topic_messages").select("topic", "partition", "offset", "value")
    prev = m.select("topic", "partition", (F.col("offset") + 1).alias("offset"), F.col("value").alias("prev"))
    return (m.join(prev, ["topic", "partition", "offset"])
            .where(F.col("value").isNotNull() & (F.col("value") == F.col("prev")))
            .select("topic", "partition", "offset"))


# --- late posts --------------------------------------------------------------

def watermark_losses(spark: SparkSession, tables_dir: str,
                     delays: tuple[int, ...] = (0, 1, 10, 60, 360, 1440, 2880)) -> DataFrame:
    """What a stream would lose at each candidate watermark delay, in minutes.

    A delivery is late by how far its post's creation lies behind the newest
    creation time that arrived strictly before it. That running maximum spans the
    whole feed; it is taken in ranges of the arrival time. A post is lost if all
    its deliveries are too late. One pass over the deliveries serves all delays.
    """
    tables = RoundTables(spark, "late-posts")
    created = (read_table(spark, tables_dir, "posts").groupBy("post_id").agg(F.min("created_at").alias("created_at")))
    deliveries = tables.keep(read_table(spark, tables_dir, "post_arrivals").join(created, "post_id"))
    newest = max_before(deliveries, "arrived_at", "created_at", "newest", tables)
    lag = F.greatest(F.unix_micros("newest") - F.unix_micros("created_at"), F.lit(0).cast("long"))
    # Without an earlier delivery the lag is 0.
    lagged = deliveries.join(newest, "arrived_at").select("post_id", F.coalesce(lag, F.lit(0).cast("long")).alias("lag"))
    limits = {minutes: minutes * 60_000_000 for minutes in delays}
    per_post = lagged.groupBy("post_id").agg(
        F.count("*").alias("n"), F.min("lag").alias("least"),
        *[F.count_if(F.col("lag") > limit).alias(f"late_{minutes}") for minutes, limit in limits.items()])
    totals = per_post.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("deliveries"),
        F.array(*[F.struct(F.lit(minutes).cast("long").alias("delay_minutes"),
                           F.coalesce(F.sum(f"late_{minutes}"), F.lit(0)).cast("long").alias("late_deliveries"),
                           F.count_if(F.col("least") > limit).alias("lost_posts"))
                  for minutes, limit in limits.items()]).alias("by_delay"))
    return (totals.select("deliveries", F.explode("by_delay").alias("d"))
            .select("d.delay_minutes", "deliveries", "d.late_deliveries", "d.lost_posts"))


# --- complaints --------------------------------------------------------------

def complaint_words_by_term(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Words that negative posts about a tracked term hold more often than its other posts.

    Of a term's N negative and M other posts, n and m hold a word; its excess is
    n/N - m/M. Within one term that is ordered like the whole number n*M - m*N, so
    no rounding decides a tie.
    """
    terms = read_table(spark, tables_dir, "tracked_terms").select(F.lower("term").alias("term")).distinct()
    lexicon = _lexicon(spark, tables_dir)
    words = F.array_distinct(sentiment.polarity_tokens(F.col("text"))).alias("words")
    # Few posts mention a term, so only those are scored and rid of copies.
    wanted = terms.agg(F.collect_set("term")).scalar()
    tracked = unique_posts(read_table(spark, tables_dir, "posts").where("text is not null")
                           .where(F.arrays_overlap(sentiment.polarity_tokens(F.col("text")), wanted)), ["text"])
    scored = (sentiment.with_map_polarity(tracked, "text", sentiment.lexicon_map(lexicon))
              .select("post_id", (F.col("polarity") < 0).alias("negative"), words))
    mentions = scored.select("negative", "words", F.explode(F.array_intersect("words", wanted)).alias("term"))
    negative, other = F.count_if("negative").cast("decimal(38,0)"), F.count_if(~F.col("negative")).cast("decimal(38,0)")
    posts = mentions.groupBy("term").agg(negative.alias("all_negative"), F.greatest(other, F.lit(1)).alias("all_other"))
    counts = (mentions.select("term", "negative", F.explode("words").alias("word"))
              .groupBy("term", "word").agg(negative.alias("n"), other.alias("m")))
    known = lexicon.select("word").unionByName(terms.select(F.col("term").alias("word")))
    lead = (F.col("n") * F.col("all_other") - F.col("m") * F.col("all_negative")).cast("decimal(38,0)")
    ahead = counts.join(known, "word", "left_anti").join(posts, "term").withColumn("lead", lead).where("lead > 0")
    ranked = top_k_per_group(ahead, ["term"], [F.desc("lead"), F.asc("word")], k)
    return ranked.select(
        "term", "rank", "word", F.col("n").cast("long").alias("negative_posts"), F.col("m").cast("long").alias("other_posts"),
        (F.col("lead").cast("double") / F.col("all_negative").cast("double") / F.col("all_other").cast("double")).alias("excess"))

"""Learned jobs: a post sentiment classifier, star-rating prediction and
business recommendations.

Hold-out sets are chosen by a seeded hash of the row, not by random numbers,
so a run is reproducible whatever the partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaza.functions.places import category_list
from plaza.functions.sentiment import NEGATIONS, polarity_tokens
from plaza.operators.ordered import global_rank
from plaza.operators.ranking import top_k_per_group
from plaza.plans.feed import majority_labels, unique_posts
from plaza.plans.reviews import details_one_row
from plaza.session import RoundTables
from plaza.sources.reviews import REVIEW_COLUMNS, rated_reviews, usable_rating
from plaza.sources.tables import read_table

# Sentiment classes in the order of their numeric codes.
SENTIMENTS = ["negative", "neutral", "positive"]


def held_out(cols: list[str], seed: int, buckets: int) -> Column:
    """True for about one row in ``buckets``, chosen by a seeded hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(buckets)) == 0


# --- sentiment classifier ----------------------------------------------------

def _label_code(label: Column) -> Column:
    code = F.lit(None).cast("double")
    for i, name in enumerate(SENTIMENTS):
        code = F.when(label == name, F.lit(float(i))).otherwise(code)
    return code


def _code_label(code: Column) -> Column:
    out = F.lit(None).cast("string")
    for i, name in enumerate(SENTIMENTS):
        out = F.when(code == float(i), F.lit(name)).otherwise(out)
    return out


def sentiment_features(posts: DataFrame) -> DataFrame:
    """Terms of the text: tokens ("n't" read as "not"), a token right after
    "not", "no" or "never" marked as negated (``not_good``)."""
    with_tokens = posts.withColumn("words", polarity_tokens(F.col("text")))
    after_negation = lambda i: F.coalesce(F.get(F.col("words"), i - 1).isin(*NEGATIONS), F.lit(False))
    return with_tokens.withColumn("terms", F.transform(
        "words", lambda t, i: F.when(after_negation(i), F.concat(F.lit("not_"), t)).otherwise(t)))


def sentiment_classifier(spark: SparkSession, tables_dir: str, seed: int = 7,
                         reg_param: float = 0.1) -> DataFrame:
    """Label every English post with a classifier learned from human labels.

    Training label: a post's most frequent human label (ties left out). A
    fifth of the labelled posts, chosen by a seeded hash of the post id, is
    withheld and flagged ``held_out``; the model learns from the rest, from
    the text alone: hashed presence of terms (negation-marked tokens) and a
    multinomial logistic regression. Without a label to learn from, every post
    is neutral.
    """
    posts = unique_posts(read_table(spark, tables_dir, "posts"), ["lang", "text"]).where(F.col("text").isNotNull())
    labels = majority_labels(read_table(spark, tables_dir, "post_labels"))
    labelled = (posts.join(labels, "post_id")
                .withColumn("held_out", held_out(["post_id"], seed, 5))
                .withColumn("y", _label_code(F.col("label"))))
    english = posts.where(F.col("lang") == "en")
    if labelled.where(~F.col("held_out")).isEmpty():
        return english.join(labelled.where("held_out").select("post_id", "held_out"), "post_id", "left").select(
            "post_id", F.lit("neutral").alias("label"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(labelCol="y", featuresCol="features", family="multinomial",
                           regParam=reg_param, elasticNetParam=0.0, maxIter=50),
    ])
    model = pipeline.fit(sentiment_features(labelled.where(~F.col("held_out"))))
    flagged = english.join(labelled.where(F.col("held_out")).select("post_id", "held_out"),
                           "post_id", "left")
    scored = model.transform(sentiment_features(flagged))
    return scored.select("post_id", _code_label(F.col("prediction")).alias("label"),
                         F.coalesce("held_out", F.lit(False)).alias("held_out"))


# --- star ratings ------------------------------------------------------------

def fit_rating_biases(train: DataFrame, reg: float = 5.0, rounds: int = 3):
    """Global mean plus regularised business and reviewer biases.

    Alternating least squares on the two bias terms, each round two keyed
    aggregations; returns ``(mean, business_bias, user_bias)`` with the mean
    as a one-row DataFrame. Each round's biases are read back from a table, so
    that joins to them can be split where a business is popular.
    """
    tables = RoundTables(train.sparkSession, "rating-biases")
    mean = train.agg(F.avg("stars").alias("mu"))
    mu = mean.scalar()
    user_bias = train.select("user_id").distinct().select("user_id", F.lit(0.0).alias("bu"))
    business_bias = None
    for _ in range(rounds):
        business_bias = tables.keep(
            train.join(user_bias, "user_id", "left").groupBy("business_id")
            .agg((F.sum(F.col("stars") - mu - F.coalesce("bu", F.lit(0.0))) / (F.count("*") + reg)).alias("bb")))
        user_bias = tables.keep(
            train.join(business_bias, "business_id", "left").groupBy("user_id")
            .agg((F.sum(F.col("stars") - mu - F.coalesce("bb", F.lit(0.0))) / (F.count("*") + reg)).alias("bu")))
    return mean, business_bias, user_bias


def predict_stars(rows: DataFrame, mean: DataFrame, business_bias: DataFrame,
                  user_bias: DataFrame) -> DataFrame:
    """Add ``predicted``: mean + business bias + reviewer bias, within 1 to 5."""
    raw = mean.scalar() + F.coalesce("bb", F.lit(0.0)) + F.coalesce("bu", F.lit(0.0))
    return (rows.join(business_bias, "business_id", "left").join(user_bias, "user_id", "left")
            .withColumn("predicted", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw)))
            .drop("bb", "bu"))


def star_rating_prediction(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """Predicted stars for a withheld tenth of the distinct rated review rows.

    The model (mean, business and reviewer biases) learns from the other
    nine tenths only.
    """
    # The rows feed every round of the fit and the held-out predictions: computed once.
    rows = RoundTables(spark, "rated-reviews").keep(
        rated_reviews(read_table(spark, tables_dir, "reviews")).distinct()
        .withColumn("held_out", held_out(REVIEW_COLUMNS, seed, 10)))
    mean, bb, bu = fit_rating_biases(rows.where(~F.col("held_out")).drop("held_out"))
    test = rows.where(F.col("held_out")).select(*REVIEW_COLUMNS)
    return predict_stars(test, mean, bb, bu).select(*REVIEW_COLUMNS, "predicted")


# --- recommendations ---------------------------------------------------------

# Places of a category's ranking that are joined as one small table. Only reviewers
# who reviewed more of a category than this need the places below.
TOP_PLACES = 256

# The category that holds every business; no business names an empty category.
ANY_CATEGORY = ""


def _numbered_reviews(reviews: DataFrame, details: DataFrame, tables: RoundTables):
    """Distinct review rows ``(user_id, business_id, stars)`` with numbers for ids, in
    buckets of the reviewer, and the ``(name, number)`` tables of reviewers and businesses.

    Numbers follow the order of the ids, so ties fall the same way by either.
    """
    named = tables.keep(reviews.select(*REVIEW_COLUMNS).distinct()
                        .select(F.col("user_id").alias("user"), F.col("business_id").alias("business"), "stars"))
    users = tables.keep(global_rank(named.select("user").distinct(), [F.asc("user")], "user_id", tables))
    ids = named.select("business").union(details.select(F.col("business_id").alias("business"))).distinct()
    businesses = tables.keep(global_rank(ids, [F.asc("business")], "business_id", tables))
    rows = named.join(users, "user").join(businesses, "business").select("user_id", "business_id", "stars")
    return tables.keep_by(rows, "user_id", named.count()), users, businesses


def _category_rankings(cats: DataFrame, business_bias: DataFrame, depth: int, tables: RoundTables) -> DataFrame:
    """``(category, place, business_id, bb)``: each category's best businesses down to
    ``depth``, and those of all businesses under ``ANY_CATEGORY``."""
    order = [F.desc("bb"), F.asc("business_id")]
    rated = cats.join(business_bias, "business_id", "left").withColumn("bb", F.coalesce("bb", F.lit(0.0)))
    everywhere = global_rank(rated.where(F.col("category") == ANY_CATEGORY), order, "place", tables)
    named = top_k_per_group(rated.where(F.col("category") != ANY_CATEGORY), ["category"], order, depth, "place")
    return tables.keep(named.unionByName(everywhere.where(F.col("place") <= depth)))


def business_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Up to k unreviewed businesses per reviewer, ranked by predicted stars.

    The model (mean, business and reviewer biases) learns from all distinct
    rated rows. Candidates come from all categories of the businesses that the
    reviewer reviewed; where these have no category, from all businesses. For a
    reviewer who reviewed r businesses of a category, that category's best
    k + r businesses are enough to leave k unreviewed ones, so each reviewer is
    joined to a number of candidates bounded by their own activity, never to a
    whole catalogue.

    Candidates are formed where the reviewer's rows lie. Of a reviewer with n
    reviewed businesses only the best k + n candidates can matter, so no more
    are shuffled to take out the reviewed ones.
    """
    tables = RoundTables(spark, "recommendations")
    details = details_one_row(read_table(spark, tables_dir, "businesses"))
    rows, users, businesses = _numbered_reviews(read_table(spark, tables_dir, "reviews"), details, tables)
    mean, bb, bu = fit_rating_biases(rows.where(usable_rating(F.col("stars"))))
    cats = tables.keep(
        details.withColumnRenamed("business_id", "business").join(businesses, "business")
        .select("business_id", F.explode(F.array_union(
            F.array(F.lit(ANY_CATEGORY)), F.coalesce(category_list(F.col("categories")), F.array().cast("array<string>"))))
            .alias("category")))

    # Any review row counts as reviewed, rated or not.
    reviewed = rows.select("user_id", "business_id").distinct()
    by_user = Window.partitionBy("user_id")
    affinity = (reviewed.withColumn("reviewed", F.count("*").over(by_user))
                .join(cats.where(F.col("category") != ANY_CATEGORY), "business_id", "left")
                .groupBy("user_id", F.coalesce("category", F.lit(ANY_CATEGORY)).alias("category"))
                .agg(F.count("*").alias("seen"), F.max("reviewed").alias("reviewed"))
                .withColumn("named", F.max("category").over(by_user) != ANY_CATEGORY)
                .where((F.col("category") != ANY_CATEGORY) | ~F.col("named")).drop("named")
                .join(bu.hint("merge"), "user_id", "left"))
    affinity = tables.keep_by(affinity, "user_id", rows.count())

    # No reviewer needs more of a category's ranking than this depth.
    depth = int(affinity.agg(F.max("seen")).first()[0] or 0) + k
    ranked = _category_rankings(cats, bb, depth, tables)
    top = tables.keep(ranked.where(F.col("place") <= TOP_PLACES).coalesce(1))
    last = F.col("seen") + k
    predicted = F.least(F.lit(5.0), F.greatest(
        F.lit(1.0), mean.scalar() + F.col("bb") + F.coalesce("bu", F.lit(0.0)))).alias("predicted")

    def candidates(wanted: DataFrame, first: int, final: Column, ranking: DataFrame) -> DataFrame:
        places = wanted.withColumn("place", F.explode(F.sequence(F.lit(first).cast("long"), final)))
        return (places.join(ranking, ["category", "place"])
                .groupBy("user_id", "business_id").agg(F.max(F.struct("reviewed", predicted)).alias("c"))
                .select("user_id", "business_id", "c.*"))

    order = [F.desc("predicted"), F.asc("business_id")]
    near = (candidates(affinity, 1, F.least(last, F.lit(TOP_PLACES)), top)
            .withColumn("n", F.row_number().over(by_user.orderBy(*order)))
            .where(F.col("n") <= F.col("reviewed") + k).drop("n"))
    far = candidates(affinity.where(last > TOP_PLACES), TOP_PLACES + 1, last, ranked)
    unseen = (near.unionByName(far).select("user_id", "business_id", "predicted").distinct()
              .join(reviewed, ["user_id", "business_id"], "left_anti"))
    best = top_k_per_group(unseen, ["user_id"], order, k)
    result = tables.keep(best.join(users, "user_id").join(businesses, "business_id")
                         .select(F.col("user").alias("user_id"), "rank", F.col("business").alias("business_id"), "predicted"))
    tables.release(keep_last=1)
    return result

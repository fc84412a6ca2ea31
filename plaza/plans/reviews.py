"""Business and review reports.

Review rows are only ever reduced per business (or per user) *before* they
meet business rows, so a business holding a large share of all reviews
becomes one pre-aggregated row long before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaza.functions.places import category_list, in_place, in_place_ignore_case, state_of
from plaza.operators.least_squares import left_effects
from plaza.operators.ranking import top_k, top_k_per_group
from plaza.session import RoundTables
from plaza.sources.reviews import (BUSINESS_COLUMNS, REVIEW_COLUMNS, complete_businesses,
                                   profile_fields, quarantine_businesses, quarantine_reviews,
                                   rated_reviews)
from plaza.sources.tables import read_table
from plaza.sources.text_files import tab_lines, text_field, write_csv, write_lines, write_sorted_lines


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rated_reviews(_reviews(spark, tables_dir))


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "businesses")


def _nulls_last_asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


# --- typed tables ------------------------------------------------------------

def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows with a usable rating (1 to 5 stars); repeats stay."""
    return _rated(spark, tables_dir)


def read_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business rows with address and categories present, unchanged."""
    return complete_businesses(_businesses(spark, tables_dir))


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows reduced to id, first name, last name and address."""
    return profile_fields(read_table(spark, tables_dir, "profiles"))


def run_read_reviews(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the review table and its quarantine side by side."""
    reviews = _reviews(spark, tables_dir)
    rated_reviews(reviews).write.mode("errorifexists").parquet(f"{out_dir}/reviews")
    quarantine_reviews(reviews).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def run_read_businesses(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the business table and its quarantine side by side."""
    businesses = _businesses(spark, tables_dir)
    complete_businesses(businesses).write.mode("errorifexists").parquet(f"{out_dir}/businesses")
    quarantine_businesses(businesses).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def run_read_profiles(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the four-field profile table."""
    read_profiles(spark, tables_dir).write.mode("errorifexists").parquet(f"{out_dir}/profiles")


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct whole review row (null stars equal null stars)."""
    return _reviews(spark, tables_dir).select(*REVIEW_COLUMNS).distinct()


def run_dedupe_reviews(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the de-duplicated review table."""
    dedupe_reviews(spark, tables_dir).write.mode("errorifexists").parquet(out_dir)


# --- data quality ------------------------------------------------------------

def business_details_one_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one (address, categories) per business id: the smallest pair,
    byte order, nulls last; independent of row order."""
    return details_one_row(_businesses(spark, tables_dir))


def details_one_row(businesses: DataFrame) -> DataFrame:
    key = F.struct(F.col("full_address").isNull().alias("a_null"), F.col("full_address").alias("a"),
                   F.col("categories").isNull().alias("c_null"), F.col("categories").alias("c"))
    return (businesses.groupBy("business_id").agg(F.min(key).alias("k"))
            .select("business_id", F.col("k.a").alias("full_address"),
                    F.col("k.c").alias("categories")))


def conflicting_business_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids with more than one distinct (address, categories) pair."""
    variants = (_businesses(spark, tables_dir)
                .groupBy("business_id", "full_address", "categories").agg(F.count("*").alias("n")))
    return (variants.groupBy("business_id")
            .agg(F.count("*").alias("variants"), F.sum("n").cast("bigint").alias("copies"))
            .where(F.col("variants") > 1))


def repeated_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids on more than one row, and how many distinct rows they have."""
    variants = _reviews(spark, tables_dir).groupBy(*REVIEW_COLUMNS).agg(F.count("*").alias("n"))
    return (variants.groupBy("review_id")
            .agg(F.sum("n").cast("bigint").alias("copies"), F.count("*").alias("variants"))
            .where(F.col("copies") > 1))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed business ids without a business row, with their review rows."""
    counts = _reviews(spark, tables_dir).groupBy("business_id").agg(F.count("*").alias("reviews"))
    known = _businesses(spark, tables_dir).select("business_id")
    return counts.join(known, "business_id", "left_anti")


# --- per-business and per-user statistics ------------------------------------

def _per_business(rated: DataFrame) -> DataFrame:
    """``(business_id, reviews, star_sum)`` from rated rows (partial aggregation first)."""
    return rated.groupBy("business_id").agg(F.count("*").alias("reviews"),
                                            F.sum("stars").alias("star_sum"))


def business_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: rated rows, distinct reviewers, mean, lowest and highest stars."""
    return _rated(spark, tables_dir).groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.countDistinct("user_id").alias("reviewers"),
        F.avg("stars").alias("avg_stars"), F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"))


def business_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows per (business, star value)."""
    return _rated(spark, tables_dir).groupBy("business_id", "stars").agg(F.count("*").alias("reviews"))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: rated rows, distinct businesses and mean stars given."""
    return _rated(spark, tables_dir).groupBy("user_id").agg(
        F.count("*").alias("reviews"), F.countDistinct("business_id").alias("businesses"),
        F.avg("stars").alias("avg_stars"))


def top_reviewers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k reviewers with most rated rows, ties to the smaller id."""
    counts = _rated(spark, tables_dir).groupBy("user_id").agg(F.count("*").alias("reviews"))
    return top_k(counts, [F.desc("reviews"), F.asc("user_id")], k)


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per business, all rows.

    Sketches are bounded partial aggregates (exact coupon lists for small
    businesses, 2^lg_k registers for large ones), so the hottest business
    costs no more to merge than its sketch size.
    """
    return (_reviews(spark, tables_dir).groupBy("business_id")
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("s"))
            .select("business_id", F.hll_sketch_estimate("s").alias("est_reviewers")))


def approx_star_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of stars per business."""
    q = _rated(spark, tables_dir).groupBy("business_id").agg(
        F.percentile_approx("stars", [0.5, 0.9], accuracy).alias("q"))
    return q.select("business_id", F.col("q")[0].alias("median_stars"),
                    F.col("q")[1].alias("p90_stars"))


def _business_aggregates_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    details = details_one_row(_businesses(spark, tables_dir))
    stats = _per_business(_rated(spark, tables_dir))
    return details.join(stats, "business_id", "left")


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: businesses listing it, their rated rows and mean stars."""
    rows = _business_aggregates_with_details(spark, tables_dir).select(
        "business_id", F.explode(F.array_distinct(category_list(F.col("categories")))).alias("category"),
        "reviews", "star_sum")
    return rows.groupBy("category").agg(
        F.count("*").alias("businesses"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("star_sum") / F.sum("reviews")).alias("avg_stars"))


def state_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state (from the end of the address): businesses, rated rows, mean stars."""
    rows = (_business_aggregates_with_details(spark, tables_dir)
            .select("business_id", state_of(F.col("full_address")).alias("state"), "reviews", "star_sum")
            .where(F.col("state").isNotNull()))
    return rows.groupBy("state").agg(
        F.count("*").alias("businesses"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.sum("star_sum") / F.sum("reviews")).alias("avg_stars"))


def top_businesses_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most reviewed businesses of each category (unreviewed count 0)."""
    rows = _business_aggregates_with_details(spark, tables_dir).select(
        "business_id", F.explode(F.array_distinct(category_list(F.col("categories")))).alias("category"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))
    ranked = top_k_per_group(rows, ["category"], [F.desc("reviews"), F.asc("business_id")], k)
    return ranked.select("category", "rank", "business_id", "reviews")


def _ids_in_place_ignore_case(spark: SparkSession, tables_dir: str, place: str) -> DataFrame:
    return (_businesses(spark, tables_dir)
            .where(in_place_ignore_case(F.col("full_address"), place))
            .select("business_id"))


def top_rated_in_place(spark: SparkSession, tables_dir: str, place: str = "Palo Alto",
                       k: int = 10, min_reviews: int = 1) -> DataFrame:
    """Best mean-rated businesses in a place with at least ``min_reviews`` rated rows."""
    stats = (_per_business(_rated(spark, tables_dir))
             .join(_ids_in_place_ignore_case(spark, tables_dir, place), "business_id", "left_semi")
             .where(F.col("reviews") >= min_reviews)
             .select("business_id", "reviews", (F.col("star_sum") / F.col("reviews")).alias("avg_stars")))
    return top_k(stats, [F.desc("avg_stars"), F.desc("reviews"), F.asc("business_id")], k)


# --- the ranked business reports ---------------------------------------------

def business_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars per business over rated rows: the intermediate result of the
    top-rated report, kept so later steps can reuse it."""
    return _rated(spark, tables_dir).groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))


def top_rated_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best mean-rated businesses, then one detail row each (null when none)."""
    best = top_k(business_averages(spark, tables_dir),
                 [F.desc("avg_stars"), F.asc("business_id")], k)
    # The k chosen ids (bounded by k) narrow the business rows before choosing details.
    chosen = _businesses(spark, tables_dir).join(F.broadcast(best.select("business_id")),
                                                 "business_id", "left_semi")
    details = details_one_row(chosen)
    return (F.broadcast(best).join(details, "business_id", "left")
            .select("business_id", "full_address", "categories", "avg_stars"))


def run_top_rated_businesses(spark: SparkSession, tables_dir: str, out_dir: str, k: int = 10) -> None:
    """Keep the averages, then write ``id<TAB>address+categories<TAB>average`` in id order."""
    business_averages(spark, tables_dir).write.mode("errorifexists").parquet(f"{out_dir}/averages")
    write_top_rated(top_rated_businesses(spark, tables_dir, k), f"{out_dir}/top")


def write_top_rated(result: DataFrame, path: str) -> None:
    """Lines ``id<TAB>address+categories<TAB>average`` into one file, in id order."""
    lines = result.select(tab_lines(F.col("business_id"),
                                    F.concat(text_field(F.col("full_address")), text_field(F.col("categories"))),
                                    F.col("avg_stars")).alias("value"), "business_id")
    write_sorted_lines(lines, [F.asc("business_id")], path)


def most_reviewed_businesses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Counts joined to every business row, identical rows removed, then cut to k."""
    counts = (_rated(spark, tables_dir).groupBy("business_id")
              .agg(F.count("*").alias("review_count")))
    joined = counts.join(_businesses(spark, tables_dir), "business_id").select(
        *BUSINESS_COLUMNS, "review_count").distinct()
    return top_k(joined, [F.desc("review_count"), F.asc("business_id"),
                          _nulls_last_asc("full_address"), _nulls_last_asc("categories")], k)


def write_most_reviewed(result: DataFrame, path: str) -> None:
    """Tab-separated lines into one file, highest count first."""
    lines = result.select(tab_lines(*[F.col(c) for c in [*BUSINESS_COLUMNS, "review_count"]]).alias("value"),
                          "review_count", "business_id")
    write_sorted_lines(lines, [F.desc("review_count"), F.asc("business_id"), F.asc("value")], path)


def most_reviewed_businesses_distinct(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Distinct rated rows counted per business, cut to k ids, then joined to
    the distinct business rows (fewer or more than k rows may result)."""
    counts = (_rated(spark, tables_dir).distinct().groupBy("business_id")
              .agg(F.count("*").alias("review_count")))
    best = top_k(counts, [F.desc("review_count"), F.asc("business_id")], k)
    rows = _businesses(spark, tables_dir).select(*BUSINESS_COLUMNS).distinct()
    return (F.broadcast(best).join(rows, "business_id")
            .select(*BUSINESS_COLUMNS, "review_count"))


def write_most_reviewed_distinct(result: DataFrame, path: str) -> None:
    """One header-less CSV file sorted by count descending."""
    write_csv(result, path, single_file=True,
              order=[F.desc("review_count"), F.asc("business_id")])


def ratings_in_place(spark: SparkSession, tables_dir: str, place: str = "Palo Alto") -> DataFrame:
    """Every rated review of a business in the place (case-insensitive match)."""
    return (_rated(spark, tables_dir)
            .join(_ids_in_place_ignore_case(spark, tables_dir, place), "business_id", "left_semi")
            .select("user_id", "stars"))


def write_ratings_lines(result: DataFrame, path: str) -> None:
    """Lines ``user<TAB>stars``."""
    write_lines(result.select(tab_lines(F.col("user_id"), F.col("stars")).alias("value")), path)


def _user_avg_in_place(rated: DataFrame, businesses: DataFrame, place: str) -> DataFrame:
    # A business counts once for each of its matching rows.
    matching = (businesses.where(in_place(F.col("full_address"), place))
                .groupBy("business_id").agg(F.count("*").alias("copies")))
    return (rated.join(matching, "business_id").groupBy("user_id")
            .agg((F.sum(F.col("stars") * F.col("copies")) / F.sum("copies")).alias("avg_stars")))


def user_avg_rating_in_place(spark: SparkSession, tables_dir: str, place: str = "Palo Alto") -> DataFrame:
    """Mean stars per user over matching business rows; a repeated business
    row weighs its reviews once per copy (case-sensitive place match)."""
    return _user_avg_in_place(_rated(spark, tables_dir), _businesses(spark, tables_dir), place)


def user_avg_rating_in_place_distinct(spark: SparkSession, tables_dir: str,
                                      place: str = "Palo Alto") -> DataFrame:
    """As :func:`user_avg_rating_in_place` after identical business rows are removed."""
    rows = _businesses(spark, tables_dir).select(*BUSINESS_COLUMNS).distinct()
    return _user_avg_in_place(_rated(spark, tables_dir), rows, place)


def write_user_avg_lines(result: DataFrame, path: str) -> None:
    """Lines ``user<TAB>average`` into one file."""
    lines = result.select(tab_lines(F.col("user_id"), F.col("avg_stars")).alias("value"), "user_id")
    write_sorted_lines(lines, [F.asc("user_id")], path)


def write_user_avg_csv(result: DataFrame, path: str) -> None:
    """Header-less CSV ``user,average``."""
    write_csv(result.select("user_id", "avg_stars"), path)


def review_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows set aside by :func:`read_reviews`, with the reason."""
    return quarantine_reviews(_reviews(spark, tables_dir))


def business_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business rows set aside by :func:`read_businesses`, with the reason."""
    return quarantine_businesses(_businesses(spark, tables_dir))


def review_activity_by_business_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per business and UTC hour of submission, to see busy times and
    bursts. An edited review counts at its first time; untimed ones are left out."""
    times = (read_table(spark, tables_dir, "review_times").where("reviewed_at is not null")
             .groupBy("review_id").agg(F.min("reviewed_at").alias("reviewed_at")))
    return (_reviews(spark, tables_dir).select("business_id", "review_id").distinct().join(times, "review_id")
            .groupBy("business_id", F.window("reviewed_at", "1 hour").start.alias("window_start"))
            .agg(F.count("*").alias("reviews")))


# --- ratings over time and among reviewers -----------------------------------

def business_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of each business and day beside all its earlier ones.

    A review counts at the first time known for it; reviews without one are left
    out. Rows are first added up per business and day, so the history of the most
    reviewed business is one row for each day.
    """
    # One exchange by review id serves both the removal of repeats and the join.
    rated = _rated(spark, tables_dir).repartition("review_id").distinct()
    times = (read_table(spark, tables_dir, "review_times").where("reviewed_at is not null")
             .groupBy("review_id").agg(F.min("reviewed_at").alias("at")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("at") / 86_400_000_000).cast("int"))
    daily = (rated.join(times, "review_id").groupBy("business_id", day.alias("day"))
             .agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars")))
    earlier = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (daily.withColumn("earlier_reviews", F.coalesce(F.sum("reviews").over(earlier), F.lit(0).cast("long")))
            .withColumn("earlier_stars", F.sum("stars").over(earlier))
            .select("business_id", "day", "reviews", (F.col("stars") / F.col("reviews")).alias("avg_stars"),
                    "earlier_reviews", F.try_divide("earlier_stars", "earlier_reviews").alias("earlier_avg_stars")))


def adjusted_business_ratings(spark: SparkSession, tables_dir: str, penalty: float = 5.0) -> DataFrame:
    """Mean stars of each business, plain and with its reviewers' strictness taken out.

    Distinct rated rows are explained by their overall mean, an effect of the
    business and one of the reviewer, both drawn towards zero by ``penalty``.
    ``adjusted_stars`` is the mean plus the effect of the business.
    """
    tables = RoundTables(spark, "distinct-ratings")
    rated = tables.keep(_rated(spark, tables_dir).distinct())
    mean = rated.agg(F.avg("stars")).first()[0] or 0.0
    effects = left_effects(rated.withColumn("off", F.col("stars") - mean), "business_id", "user_id", "off", penalty)
    tables.release(keep_last=0)
    return effects.select("business_id", F.col("rows").alias("reviews"),
                          (F.col("total") / F.col("rows") + mean).alias("avg_stars"),
                          (F.col("effect") + mean).alias("adjusted_stars"))

"""Readers for the plain-text layouts of the inputs, and an import job that
stores them as the Parquet tables the jobs read.

Layouts (no header, no quoting):

- adjacency: ``user<TAB>f1,f2,...``; a line without a tab has no list;
- users: ``id,first,last,address,city,state,zipcode,country,username,birth``
  (fields after the last present one are null, extra fields are ignored);
- businesses: ``id::address::categories``;
- reviews: ``id::user::business::stars``.

One policy for all readers: a line whose id is not a number (or, for
businesses and reviews, that has too few fields, or a rating that is not a
number) is malformed. ``on_malformed="drop"`` leaves it out;
``on_malformed="fail"`` stops the job at the first such line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.sources.schemas import BUSINESSES, FRIEND_LISTS, PROFILES, REVIEWS


def _apply_policy(df: DataFrame, malformed: Column, on_malformed: str, what: str) -> DataFrame:
    if on_malformed == "drop":
        return df.where(~malformed)
    if on_malformed == "fail":
        return df.where(~F.when(malformed, F.raise_error(F.lit(f"malformed {what} line"))).otherwise(F.lit(False)))
    raise ValueError("on_malformed must be 'drop' or 'fail'")


def _fields(sep: str, limit: int = -1) -> Column:
    return F.split(F.col("value"), sep, limit)


def read_adjacency_text(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """``user<TAB>f1,f2,...`` lines as ``(user_id bigint, friends string)``."""
    parts = _fields("\t", 2)
    user = F.trim(F.get(parts, 0)).try_cast("bigint")
    rows = spark.read.text(path).select(user.alias("user_id"), F.get(parts, 1).alias("friends"))
    return _apply_policy(rows, F.col("user_id").isNull(), on_malformed, "adjacency").select(
        *[F.col(f.name).cast(f.dataType) for f in FRIEND_LISTS.fields])


def read_users_text(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """Comma-separated user lines as the profile table."""
    parts = _fields(",")
    cols = [F.get(parts, 0).try_cast("bigint").alias("user_id")]
    cols += [F.get(parts, i).alias(f.name) for i, f in enumerate(PROFILES.fields) if i > 0]
    rows = spark.read.text(path).select(*cols)
    return _apply_policy(rows, F.col("user_id").isNull(), on_malformed, "user")


def read_businesses_text(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """``id::address::categories`` lines as the business table."""
    parts = _fields("::")
    rows = spark.read.text(path).select(
        *[F.get(parts, i).alias(f.name) for i, f in enumerate(BUSINESSES.fields)], F.size(parts).alias("_n"))
    bad = (F.col("_n") < 3) | F.col("business_id").isNull() | (F.col("business_id") == "")
    return _apply_policy(rows, bad, on_malformed, "business").drop("_n")


def read_reviews_text(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """``id::user::business::stars`` lines as the review table."""
    parts = _fields("::")
    rows = spark.read.text(path).select(
        F.get(parts, 0).alias("review_id"), F.get(parts, 1).alias("user_id"),
        F.get(parts, 2).alias("business_id"), F.trim(F.get(parts, 3)).alias("_stars"),
        F.size(parts).alias("_n"))
    stars = F.col("_stars").try_cast("double")
    bad = (F.col("_n") < 4) | (F.coalesce(F.col("_stars"), F.lit("")) != "") & stars.isNull()
    return (_apply_policy(rows, bad, on_malformed, "review")
            .select("review_id", "user_id", "business_id", stars.alias("stars"))
            .select(*[F.col(f.name).cast(f.dataType) for f in REVIEWS.fields]))


def import_text_tables(spark: SparkSession, out_dir: str, adjacency: str | None = None,
                       users: str | None = None, businesses: str | None = None,
                       reviews: str | None = None, on_malformed: str = "drop") -> list[str]:
    """Store the given text inputs as ``<out_dir>/<table>.parquet``; returns the tables written."""
    readers = {"friend_lists": (read_adjacency_text, adjacency), "profiles": (read_users_text, users),
               "businesses": (read_businesses_text, businesses), "reviews": (read_reviews_text, reviews)}
    written = []
    for table, (reader, path) in readers.items():
        if path is not None:
            reader(spark, path, on_malformed).write.mode("errorifexists").parquet(f"{out_dir}/{table}.parquet")
            written.append(table)
    return written

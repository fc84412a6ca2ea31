"""Review, business and profile rows: typed tables and quarantines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars"]
BUSINESS_COLUMNS = ["business_id", "full_address", "categories"]
PROFILE_COLUMNS = ["user_id", "first_name", "last_name", "address"]


def usable_rating(stars: Column) -> Column:
    """A rating is usable when present and within 1 to 5 stars."""
    return stars.isNotNull() & stars.between(1.0, 5.0)


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with a usable rating; repeats stay."""
    return reviews.select(*REVIEW_COLUMNS).where(usable_rating(F.col("stars")))


def quarantine_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows without a usable rating, with the reason."""
    reason = (F.when(F.col("stars").isNull(), F.lit("no_rating"))
              .otherwise(F.lit("rating_out_of_range")))
    return (reviews.select(*REVIEW_COLUMNS)
            .where(~F.coalesce(usable_rating(F.col("stars")), F.lit(False)))
            .withColumn("reason", reason))


def complete_businesses(businesses: DataFrame) -> DataFrame:
    """Business rows whose address and categories are both present."""
    return (businesses.select(*BUSINESS_COLUMNS)
            .where(F.col("full_address").isNotNull() & F.col("categories").isNotNull()))


def quarantine_businesses(businesses: DataFrame) -> DataFrame:
    """Business rows with a missing field, with the reason."""
    reason = (F.when(F.col("full_address").isNull(), F.lit("no_address"))
              .otherwise(F.lit("no_categories")))
    return (businesses.select(*BUSINESS_COLUMNS)
            .where(F.col("full_address").isNull() | F.col("categories").isNull())
            .withColumn("reason", reason))


def profile_fields(profiles: DataFrame) -> DataFrame:
    """The id and the three text fields the reports use; other fields dropped."""
    return profiles.select(*PROFILE_COLUMNS)

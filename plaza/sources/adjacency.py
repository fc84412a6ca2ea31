"""Friend-list lines: validation, clean lists, listings and quarantine.

A line is ``(user_id, friends)`` where ``friends`` is comma-separated decimal
ids. A *valid token* is a non-empty run of ASCII digits that fits a bigint;
empty tokens (trailing or doubled commas) are skipped silently, other tokens
are malformed. A user may own many lines; they are merged. All work is
row-local or keyed by (user, friend), so a user whose list is split over
thousands of lines spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# \z, not $: a final line break makes a token malformed.
DIGITS = r"\A[0-9]+\z"


def _tokens(friends: Column) -> Column:
    return F.split(friends, ",")


def _is_valid_token(tok: Column) -> Column:
    return tok.rlike(DIGITS) & tok.try_cast("bigint").isNotNull()


def _is_bad_token(tok: Column) -> Column:
    return (tok != F.lit("")) & ~_is_valid_token(tok)


def listings(lines: DataFrame) -> DataFrame:
    """Distinct ``(user_id, friend_id)`` for every valid token on a user's lines.

    Self-listings are kept; callers drop them where a rule asks for v != u.
    """
    tok = lines.where(F.col("friends").isNotNull()).select(
        "user_id", F.explode(_tokens(F.col("friends"))).alias("tok"))
    return (tok.where(_is_valid_token(F.col("tok")))
            .select("user_id", F.col("tok").try_cast("bigint").alias("friend_id"))
            .distinct())


def line_owners(lines: DataFrame) -> DataFrame:
    """Distinct ids that own at least one line, whatever its content."""
    return lines.select("user_id").distinct()


def graph_nodes(lines: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Ids that own a line or appear as a valid token on some line."""
    listed = listings(lines) if listed is None else listed
    return (line_owners(lines)
            .unionByName(listed.select(F.col("friend_id").alias("user_id")))
            .distinct())


def clean_friend_lists(lines: DataFrame) -> DataFrame:
    """One row per user with a non-null line: sorted distinct valid friend ids.

    The list may be empty and may contain the user. Pairs are de-duplicated
    on (user, friend) before grouping, so repeated tokens never reach the
    per-user collect.
    """
    owners = lines.where(F.col("friends").isNotNull()).select("user_id").distinct()
    collected = listings(lines).groupBy("user_id").agg(
        F.array_sort(F.collect_list("friend_id")).alias("friends"))
    return (owners.join(collected, "user_id", "left")
            .select("user_id", F.coalesce(
                "friends", F.array().cast("array<bigint>")).alias("friends")))


def quarantine_friend_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with a reason: ``no_list`` or ``bad_token``.

    Empty tokens, self-listings and repeats are not malformed.
    """
    bad = F.exists(_tokens(F.col("friends")), _is_bad_token)
    reason = (F.when(F.col("friends").isNull(), F.lit("no_list"))
              .when(bad, F.lit("bad_token")))
    return (lines.select("user_id", "friends", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def drop_counts(lines: DataFrame) -> DataFrame:
    """One row: lines without a list, lines with a bad token, bad tokens."""
    toks = _tokens(F.col("friends"))
    return lines.agg(
        F.count_if(F.col("friends").isNull()).alias("lines_without_list"),
        F.count_if(F.coalesce(F.exists(toks, _is_bad_token), F.lit(False)))
         .alias("lines_with_bad_tokens"),
        F.coalesce(F.sum(F.size(F.filter(toks, _is_bad_token))), F.lit(0))
         .cast("bigint").alias("bad_tokens"),
    )

"""Mutual-friend counts kept up to date as new friend lines arrive.

A stored state has two tables: ``friends``, one row for each listing
(``user_id``, ``friend_id``), and ``pair_counts``, the number of common friends
of every pair that list each other. A delivery of new lines only adds listings,
so a stored count can only grow, by the common friends that the new listings
bring. Those are found from the new listings alone; stored pairs that none of
them touches keep their count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.operators import graph
from plaza.session import RoundTables, scratch_path
from plaza.sources import adjacency
from plaza.sources.tables import read_table


def store_pair_counts(lines: DataFrame, path: str) -> None:
    """Count all pairs of ``lines`` once and write the state to the new folder ``path``."""
    spark = lines.sparkSession
    adjacency.listings(lines).write.parquet(f"{path}/friends")
    listed = spark.read.parquet(f"{path}/friends")
    graph.common_member_counts(graph.two_way_edges(listed), listed).write.parquet(f"{path}/pair_counts")


def _gained_friends(fresh: DataFrame, listed: DataFrame, pairs: DataFrame, tables: RoundTables) -> DataFrame:
    """``(user_a, user_b, gained)``: common friends that stored pairs gain.

    ``listed`` has all listings with a flag ``fresh``. A new listing (u, w) makes
    w a common friend of u and of every friend v of u that lists w. These v are
    the friends of u and also among the users who list w: the shorter of the two
    lists is read and each v is checked against the other. A popular u or w
    costs nothing then, unless both are popular.
    """
    friends = graph.neighbors(pairs)
    touched_u, touched_w = fresh.select("user_id").distinct(), fresh.select("friend_id").distinct()
    friend_count = tables.keep(friends.join(touched_u, "user_id", "left_semi").groupBy("user_id")
                               .agg(F.count("*").alias("friends")))
    lister_count = tables.keep(listed.join(touched_w, "friend_id", "left_semi").groupBy("friend_id")
                               .agg(F.count("*").alias("listers")))
    # A user without friends in the stored pairs has no count that could grow.
    sized = tables.keep(fresh.join(friend_count, "user_id").join(lister_count, "friend_id")
                        .select(F.col("user_id").alias("u"), F.col("friend_id").alias("w"),
                                (F.col("friends") <= F.col("listers")).alias("by_friends")))
    of_u = friends.select(F.col("user_id").alias("u"), F.col("friend_id").alias("v"))
    of_w = listed.select(F.col("friend_id").alias("w"), F.col("user_id").alias("v"), "fresh")
    by_friends = sized.where("by_friends").join(of_u, "u").join(of_w, ["v", "w"]).select("u", "v", "w", "fresh")
    by_listers = (sized.where("not by_friends").join(of_w, "w").join(of_u, ["u", "v"], "left_semi")
                  .select("u", "v", "w", "fresh"))
    # Where v's listing is new too, both listings lead here: one of them counts.
    return (by_friends.unionByName(by_listers).where("not fresh or u < v")
            .groupBy(F.least("u", "v").alias("user_a"), F.greatest("u", "v").alias("user_b"))
            .agg(F.count("*").alias("gained")))


def apply_friend_lines(spark: SparkSession, stored: str, lines: DataFrame, updated: str) -> DataFrame:
    """Add ``lines`` to the state in ``stored`` and write the new state to ``updated``.

    Returns ``(user_a, user_b, old_count, new_count)`` for the pairs that became
    friends (``old_count`` is null) or share more friends than before. The stored
    folder is only read; ``updated`` must not exist.
    """
    tables = RoundTables(spark, "friend-updates")
    before = spark.read.parquet(f"{stored}/friends")
    pairs = spark.read.parquet(f"{stored}/pair_counts")
    fresh = tables.keep(adjacency.listings(lines).join(before, ["user_id", "friend_id"], "left_anti"))
    before.unionByName(fresh).write.parquet(f"{updated}/friends")
    listed = before.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))

    # Pairs become friends where a new listing is returned, by a new or an old one.
    back = listed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    new_pairs = tables.keep(
        fresh.where("user_id != friend_id").join(back, ["user_id", "friend_id"], "left_semi")
        .select(F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b"))
        .distinct())
    added = graph.common_member_counts(new_pairs, listed.select("user_id", "friend_id"), "new_count").select(
        "user_a", "user_b", F.lit(None).cast("long").alias("old_count"), "new_count")
    gained = tables.keep(_gained_friends(fresh, listed, pairs, tables))
    grown = (pairs.join(gained, ["user_a", "user_b"])
             .select("user_a", "user_b", F.col("mutual_count").alias("old_count"),
                     (F.col("mutual_count") + F.col("gained")).alias("new_count")))
    changes = tables.keep(added.unionByName(grown))

    latest = changes.select("user_a", "user_b", F.col("new_count").alias("mutual_count"))
    (pairs.join(changes, ["user_a", "user_b"], "left_anti").unionByName(latest)
     .write.parquet(f"{updated}/pair_counts"))
    tables.release(keep_last=1)
    return changes


def mutual_count_changes(spark: SparkSession, tables_dir: str, stored: str | None = None,
                         updated: str | None = None) -> DataFrame:
    """Apply ``friend_list_updates`` to the stored graph and report what changed.

    ``stored`` names the state that an earlier run wrote to its ``updated``
    folder; without it the state is counted from ``friend_lists`` first. The new
    state goes to ``updated``, or to a new folder under the work folder.
    """
    if stored is None:
        stored = scratch_path(spark, "friend-state")
        store_pair_counts(read_table(spark, tables_dir, "friend_lists"), stored)
    return apply_friend_lines(spark, stored, read_table(spark, tables_dir, "friend_list_updates"),
                              updated or scratch_path(spark, "friend-state"))

"""People to suggest: users who share friends with someone but are no friends yet.

Pairing all friends of a popular user would grow with the square of its
popularity. Pairs are therefore formed only around users with fewer friends than
the square root of all friendships, which keeps their number below that of the
friendships times this root. The few users above it, here called stars, are
handled by the *sets* of stars that users have: everybody whose only star is the
same celebrity has the same set, so a third of all users can be one set. The cost
of that step grows with the number of pairs of different sets that overlap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaza.operators import graph
from plaza.operators.ordered import global_rank
from plaza.operators.ranking import top_k_per_group
from plaza.session import RoundTables
from plaza.sources import adjacency
from plaza.sources.tables import read_table

# What joins a user to a candidate, the strongest last: a shared friend with many or with few friends, or a listing.
POPULAR, NEAR, LINKED = 0, 1, 2
# Pairs that one task counts.
PAIRS_PER_TASK = 1_000_000


def _star_sets(starred: DataFrame, tables: RoundTables) -> tuple[DataFrame, DataFrame]:
    """``(user_id, set_id)`` of all users with stars, and ``(set_id, other_set, stars)`` of the sets that overlap."""
    # A set is known by its size and two hashes over its members, and named by its smallest user.
    sets = tables.keep(starred.groupBy("user_id").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64(F.lit(1), "friend_id")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "friend_id")).alias("h2")))
    named = tables.keep(sets.groupBy("n", "h1", "h2").agg(F.min("user_id").alias("set_id")))
    users = tables.keep(sets.join(named, ["n", "h1", "h2"]).select("user_id", "set_id"))
    members = tables.keep(starred.join(named.select(F.col("set_id").alias("user_id")), "user_id", "left_semi")
                          .select(F.col("user_id").alias("set_id"), "friend_id"))
    overlaps = tables.keep(members.join(members.withColumnRenamed("set_id", "other_set"), "friend_id")
                           .groupBy("set_id", "other_set").agg(F.count("*").alias("stars")))
    return users, overlaps


def _pairs(circles: DataFrame, linked: DataFrame, users: DataFrame, tasks: int) -> DataFrame:
    """``(user_id, set_id, candidate_id, shared, tie)`` for all who share a friend that is no star, or are linked.

    Whole circles travel to each of their members and are counted there, so that no single pair is shuffled.
    """
    around = circles.select(F.explode("members").alias("user_id"), "members", F.lit(1).alias("shared"), "tie")
    listed = graph.neighbors(linked).select("user_id", F.array("friend_id").alias("members"), F.lit(0).alias("shared"),
                                            F.lit(LINKED).alias("tie"))
    return (around.unionByName(listed).repartition(tasks, "user_id").join(users, "user_id", "left")
            .select("user_id", "set_id", F.explode("members").alias("candidate_id"), "shared", "tie")
            .where("user_id != candidate_id").groupBy("user_id", "set_id", "candidate_id")
            .agg(F.sum("shared").alias("shared"), F.max("tie").alias("tie")))


def _around_stars(users: DataFrame, overlaps: DataFrame, excluded: DataFrame, k: int, tables: RoundTables) -> DataFrame:
    """``(user_id, candidate_id, mutual_count)``: for each user at least the k best
    of those who share stars and are not ``excluded``, which holds only such pairs."""
    # Of a ranking that holds everybody, a user needs k places more than it has exclusions there (itself is one).
    passed_over = tables.keep(excluded.groupBy("user_id").agg(F.count("*").alias("x")))
    users = tables.keep(users.join(passed_over, "user_id", "left")
                        .select("user_id", "set_id", (F.coalesce("x", F.lit(0)) + k + 1).alias("needed")))
    depth = tables.keep(users.groupBy("set_id").agg(F.max("needed").alias("depth")))
    # Places within a set come from one order over all sets: a third of all users may share a set.
    placed = tables.keep(global_rank(users.select("set_id", "user_id"), [F.asc("set_id"), F.asc("user_id")], "n", tables))
    begins = tables.keep(placed.groupBy("set_id").agg(F.min("n").alias("begin")))
    members_in_order = tables.keep(placed.join(begins, "set_id").select(
        F.col("set_id").alias("other_set"), F.col("user_id").alias("candidate_id"), (F.col("n") - F.col("begin") + 1).alias("at")))
    best_first = Window.partitionBy("set_id").orderBy(F.desc("mutual_count"), "candidate_id")
    ranking = tables.keep(overlaps.join(depth, "set_id").join(members_in_order, "other_set").where("at <= depth")
                          .withColumnRenamed("stars", "mutual_count")
                          .withColumn("place", F.row_number().over(best_first)).where("place <= depth")
                          .select("set_id", "candidate_id", "mutual_count", "place"))
    return (users.join(ranking, "set_id").where("place <= needed and user_id != candidate_id")
            .join(excluded, ["user_id", "candidate_id"], "left_anti").select("user_id", "candidate_id", "mutual_count"))


def friend_recommendations_bounded(spark: SparkSession, tables_dir: str, degree_bound: int = 50, k: int = 10) -> DataFrame:
    """Up to k people for each user by the exact number of shared friends, twice.

    ``reach`` is ``near`` where some shared friend has fewer than ``degree_bound``
    friends, else ``popular``; each list has its own ranks. The bound removes
    nobody and changes no count.
    """
    tables = RoundTables(spark, "friend-suggestions")
    listed = tables.keep(adjacency.listings(read_table(spark, tables_dir, "friend_lists")))
    friends = tables.keep(graph.neighbors(graph.two_way_edges(listed)))
    degrees = tables.keep(graph.member_counts(friends).withColumnRenamed("user_id", "friend_id"))
    star = max(degree_bound, math.isqrt(friends.count()))
    pairs = degrees.where(F.col("n") < star).agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    sized = friends.join(degrees, "friend_id")
    users, overlaps = _star_sets(tables.keep(sized.where(F.col("n") >= star).select("user_id", "friend_id")), tables)
    circles = (sized.where(F.col("n") < star).groupBy("friend_id").agg(F.collect_list("user_id").alias("members"))
               .select("members", F.when(F.size("members") < degree_bound, NEAR).otherwise(POPULAR).alias("tie")))

    # Users without stars need only their best; for the others all pairs are kept, as shared stars still count.
    best_first = Window.partitionBy("user_id", "tie").orderBy(F.desc("shared"), "candidate_id")
    found = tables.keep(_pairs(circles, graph.undirected_edges(listed), users, pairs // PAIRS_PER_TASK + 1)
                        .withColumn("place", F.row_number().over(best_first))
                        .where((F.col("place") <= k) & (F.col("tie") != LINKED) | F.col("set_id").isNotNull()).drop("place"))
    both = tables.keep(found.where("set_id is not null")
                       .join(users.select(F.col("user_id").alias("candidate_id"), F.col("set_id").alias("other_set")), "candidate_id", "left")
                       .join(overlaps, ["set_id", "other_set"], "left"))
    around_stars = _around_stars(users, overlaps, both.where("stars is not null").select("user_id", "candidate_id"), k, tables)
    columns = ["user_id", "candidate_id", "mutual_count", "tie"]
    counted = (found.where("set_id is null").withColumnRenamed("shared", "mutual_count").select(columns)
               .unionByName(both.where(F.col("tie") != LINKED).withColumn("mutual_count", F.col("shared") + F.coalesce("stars", F.lit(0)))
                            .select(columns))
               .unionByName(around_stars.withColumn("tie", F.lit(POPULAR))))
    reach = F.when(F.col("tie") == NEAR, "near").otherwise("popular")
    ranked = top_k_per_group(counted.withColumn("reach", reach), ["user_id", "reach"], [F.desc("mutual_count"), F.asc("candidate_id")], k)
    result = tables.keep(ranked.select("user_id", "reach", "rank", "candidate_id", "mutual_count"))
    tables.release(keep_last=1)
    return result

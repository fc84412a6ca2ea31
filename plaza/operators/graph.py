"""Friend-graph building blocks over listing edges.

Inputs are *listings*: distinct ``(user_id, friend_id)`` rows meaning "user
lists friend" (see :func:`plaza.sources.adjacency.listings`). Everything is
expressed as joins and aggregations keyed by ids or id pairs.

Common-friend counting avoids shipping whole friend lists: for a pair (a, b)
the end with fewer members is the *pivot*; its members are joined to the pair
and each is checked against the other end's members by a semi-join on the
composite key (other, w). Work per pair is min(|S(a)|, |S(b)|); summed over
the pairs of a graph with m edges that is O(m^1.5) (Chiba and Nishizeki,
"Arboricity and Subgraph Listing Algorithms", 1985), whatever the degree
skew. A user with millions of friends pivots only for pairs with an even
larger user, and no group of members is ever paired with itself.

For all pairs that list each other at once, each triangle of linked users is
looked up a single time instead, from its user with fewest links (see
:func:`_triangle_hits`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaza.session import RoundTables


def two_way_edges(listed: DataFrame) -> DataFrame:
    """Pairs ``user_a < user_b`` where each lists the other.

    One aggregation on the unordered pair: a pair seen from both sides is
    two-way (listings are distinct, self-listings excluded).
    """
    return (listed.where(F.col("user_id") != F.col("friend_id"))
            .groupBy(F.least("user_id", "friend_id").alias("user_a"),
                     F.greatest("user_id", "friend_id").alias("user_b"))
            .agg(F.count("*").alias("sides"))
            .where(F.col("sides") == 2)
            .select("user_a", "user_b"))


def one_way_listings(listed: DataFrame) -> DataFrame:
    """Listings ``user_id -> friend_id`` (distinct ids) that are not returned."""
    directed = listed.where(F.col("user_id") != F.col("friend_id"))
    back = directed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return directed.join(back, ["user_id", "friend_id"], "left_anti")


def neighbors(edges: DataFrame) -> DataFrame:
    """Both directions of undirected ``(user_a, user_b)`` edges as ``(user_id, friend_id)``."""
    return (edges.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
            .unionByName(edges.select(F.col("user_b").alias("user_id"),
                                      F.col("user_a").alias("friend_id"))))


def undirected_edges(listed: DataFrame) -> DataFrame:
    """``(user_a < user_b)`` for every pair where either side lists the other."""
    return (listed.where(F.col("user_id") != F.col("friend_id"))
            .select(F.least("user_id", "friend_id").alias("user_a"),
                    F.greatest("user_id", "friend_id").alias("user_b"))
            .distinct())


def member_counts(members: DataFrame, name: str = "n") -> DataFrame:
    """``(user_id, n)``: number of members per user (partial aggregation first)."""
    return members.groupBy("user_id").agg(F.count("*").alias(name))


def _pivoted(pairs: DataFrame, members: DataFrame) -> DataFrame:
    # Read back from a table, so that the join can be split where a user is popular.
    counts = RoundTables(members.sparkSession, "degrees").keep(member_counts(members))
    a = counts.select(F.col("user_id").alias("user_a"), F.col("n").alias("n_a"))
    b = counts.select(F.col("user_id").alias("user_b"), F.col("n").alias("n_b"))
    n_a = F.coalesce("n_a", F.lit(0))
    n_b = F.coalesce("n_b", F.lit(0))
    a_is_pivot = (n_a < n_b) | ((n_a == n_b) & (F.col("user_a") <= F.col("user_b")))
    return (pairs.join(a, "user_a", "left").join(b, "user_b", "left")
            .select("user_a", "user_b",
                    F.when(a_is_pivot, F.col("user_a")).otherwise(F.col("user_b")).alias("pivot"),
                    F.when(a_is_pivot, F.col("user_b")).otherwise(F.col("user_a")).alias("other")))


def _linked_users(members: DataFrame, tables: RoundTables) -> tuple[DataFrame, DataFrame]:
    """Two users of whom one lists the other, once as ``(user_a < user_b, a_lists, b_lists)``,
    once from the one with fewer links: ``(low, high, low_lists, high_lists, low_self, high_self)``."""
    forward = F.col("user_id") < F.col("friend_id")
    links = tables.keep(members.where(F.col("user_id") != F.col("friend_id"))
                        .groupBy(F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b"))
                        .agg(F.bool_or(forward).alias("a_lists"), F.bool_or(~forward).alias("b_lists")))
    selfish = members.where(F.col("user_id") == F.col("friend_id")).select("user_id", F.lit(0).alias("link"), F.lit(True).alias("self"))
    users = tables.keep(neighbors(links).select("user_id", F.lit(1).alias("link"), F.lit(False).alias("self")).unionByName(selfish)
                        .groupBy("user_id").agg(F.sum("link").alias("n"), F.bool_or("self").alias("self")))
    a, b = (users.select(*[F.col(c).alias(f"{c}_{end}") for c in ("user_id", "n", "self")])
            .withColumnRenamed(f"user_id_{end}", f"user_{end}") for end in "ab")
    a_is_low = F.struct("n_a", "user_a") < F.struct("n_b", "user_b")

    def ends(of_a: str, of_b: str, name: str):
        return (F.when(a_is_low, F.col(of_a)).otherwise(F.col(of_b)).alias(f"low{name}"),
                F.when(a_is_low, F.col(of_b)).otherwise(F.col(of_a)).alias(f"high{name}"))

    upward = links.join(a, "user_a").join(b, "user_b").select(
        *ends("user_a", "user_b", ""), *ends("a_lists", "b_lists", "_lists"), *ends("self_a", "self_b", "_self"))
    return links, tables.keep(upward)


def _triangle_hits(members: DataFrame) -> DataFrame:
    """:func:`common_member_hits` of all pairs that list each other.

    Such a pair and a common member are three linked users. Each three are formed
    once, around the one with fewest links, which has at most the root of twice
    all links to users above it.
    """
    links, upward = _linked_users(members, RoundTables(members.sparkSession, "links"))
    to_x, to_y = (upward.select("low", F.col("high").alias(c), F.col("low_lists").alias(f"low_lists_{c}"),
                                F.col("high_lists").alias(f"{c}_lists_low")) for c in "xy")
    # Who can be common to the other two, as far as the links of ``low`` tell.
    wedges = (to_x.join(to_y, "low").where("x < y")
              .select("low", "x", "y", F.expr("low_lists_x and x_lists_low and low_lists_y").alias("y_common"),
                      F.expr("low_lists_y and y_lists_low and low_lists_x").alias("x_common"),
                      F.expr("x_lists_low and y_lists_low").alias("low_common"))
              .where("x_common or y_common or low_common"))
    closing = links.select(F.col("user_a").alias("x"), F.col("user_b").alias("y"),
                           F.col("a_lists").alias("x_lists_y"), F.col("b_lists").alias("y_lists_x"))

    def hit(found: str, one: str, other: str, w: str):
        return F.when(F.expr(found), F.struct(F.least(one, other).alias("user_a"), F.greatest(one, other).alias("user_b"), F.col(w).alias("w")))

    among_three = wedges.join(closing, ["x", "y"]).select(F.explode(F.array(
        hit("y_common and x_lists_y", "low", "x", "y"), hit("x_common and y_lists_x", "low", "y", "x"),
        hit("low_common and x_lists_y and y_lists_x", "x", "y", "low"))).alias("hit"))
    # Who lists itself is a common member of every pair it is in.
    selfish = upward.where("low_lists and high_lists and (low_self or high_self)").select(F.explode(F.array(
        hit("low_self", "low", "high", "low"), hit("high_self", "low", "high", "high"))).alias("hit"))
    return among_three.unionByName(selfish).where("hit is not null").select("hit.*")


def common_member_hits(pairs: DataFrame, members: DataFrame, all_pairs: bool = False) -> DataFrame:
    """``(user_a, user_b, w)`` for every w that is a member of both ends.

    With ``all_pairs``, ``pairs`` must be the :func:`two_way_edges` of ``members``,
    which costs less than looking at each pair by itself.
    """
    if all_pairs:
        return _triangle_hits(members)
    pivoted = _pivoted(pairs, members)
    expanded = pivoted.join(
        members.select(F.col("user_id").alias("pivot"), F.col("friend_id").alias("w")), "pivot")
    check = members.select(F.col("user_id").alias("other"), F.col("friend_id").alias("w"))
    return (expanded.join(check, ["other", "w"], "left_semi")
            .select("user_a", "user_b", "w"))


def common_member_counts(pairs: DataFrame, members: DataFrame,
                         out_col: str = "mutual_count", hits: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, count)`` for every pair, zero included.

    ``pairs`` must be distinct. Zeros come from a union with the pairs and a
    single aggregation, not from an extra outer join. ``hits`` are the
    :func:`common_member_hits` of these pairs, where a job has them already.
    """
    hits = common_member_hits(pairs, members) if hits is None else hits
    hits = hits.select("user_a", "user_b", F.lit(1).alias("_hit"))
    base = pairs.select("user_a", "user_b", F.lit(0).alias("_hit"))
    return (base.unionByName(hits).groupBy("user_a", "user_b")
            .agg(F.sum("_hit").cast("bigint").alias(out_col)))


def common_member_lists(pairs: DataFrame, members: DataFrame,
                        out_col: str = "mutual_friends", hits: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, sorted list of common members)``; empty lists kept.

    ``hits`` as in :func:`common_member_counts`.
    """
    hits = common_member_hits(pairs, members) if hits is None else hits
    base = pairs.select("user_a", "user_b", F.lit(None).cast("bigint").alias("w"))
    return (base.unionByName(hits).groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list("w")).alias(out_col)))


def friend_pairs(listed: DataFrame, order: str = "numeric") -> DataFrame:
    """One row per listing with its two ids in canonical order.

    ``order="numeric"`` puts the smaller id first; ``order="text"`` the id
    whose decimal text sorts first ("10" before "2").
    """
    if order == "numeric":
        first = F.col("user_id") <= F.col("friend_id")
    elif order == "text":
        first = F.col("user_id").cast("string") <= F.col("friend_id").cast("string")
    else:
        raise ValueError("order must be 'numeric' or 'text'")
    return listed.select(F.when(first, F.col("user_id")).otherwise(F.col("friend_id")).alias("user_a"),
                         F.when(first, F.col("friend_id")).otherwise(F.col("user_id")).alias("user_b"))


def select_pairs(pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``pairs`` whose (user_a, user_b) is in ``wanted`` (a semi-join)."""
    return pairs.join(wanted.select("user_a", "user_b"), ["user_a", "user_b"], "left_semi")

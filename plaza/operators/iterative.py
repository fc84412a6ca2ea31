"""Iterative graph algorithms as repeated DataFrame rounds.

The Python loop only decides when to stop: each round is a Catalyst plan of
joins and aggregations keyed by user id, and the only values that reach the
driver are per-round scalars (a change count, a checksum). Each round is
written as a Parquet table under the session's shared work folder and read
back (:class:`plaza.session.RoundTables`), which cuts the lineage, so a lost
executor costs at most one round; the folders are removed when the job's
result is final.

Aggregates per node are written and read back before edges are joined to them.
A join to an aggregate on its own key cannot be split by adaptive execution, a
join to a table can, so a node that holds most edges does not end in one task.

Edges are ``(user_id, friend_id)`` rows holding both directions of every
undirected edge; nodes are ``(user_id)`` rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaza.session import RoundTables

# PageRank compares its ranks with those of the round before this often.
COMPARE_EVERY = 5


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"),
                    F.coalesce(F.bit_xor(F.xxhash64("user_id", "friend_id")), F.lit(0)).alias("h")).first()
    return row["n"], row["h"]


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both directions of ``(a, b)`` rows, self-loops dropped, distinct."""
    a = pairs.where(F.col("a") != F.col("b"))
    return (a.select(F.col("a").alias("user_id"), F.col("b").alias("friend_id"))
            .unionByName(a.select(F.col("b").alias("user_id"), F.col("a").alias("friend_id")))
            .distinct())


def _large_star(edges: DataFrame, rounds: RoundTables) -> DataFrame:
    """Link every larger neighbour of u to the smallest id around u."""
    low = rounds.keep(edges.groupBy("user_id").agg(F.least(F.min("friend_id"), F.first("user_id")).alias("m")))
    return _symmetric(edges.where(F.col("friend_id") > F.col("user_id")).join(low, "user_id")
                      .select(F.col("friend_id").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame, rounds: RoundTables) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("friend_id") < F.col("user_id"))
    low = rounds.keep(smaller.groupBy("user_id").agg(F.min("friend_id").alias("m")))
    linked = smaller.join(low, "user_id")
    return _symmetric(linked.select(F.col("friend_id").alias("a"), F.col("m").alias("b"))
                      .unionByName(low.select(F.col("user_id").alias("a"), F.col("m").alias("b"))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user_id, component_id)``: the smallest id of each node's component.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until the edge set stops
    changing, which takes O(log^2 n) rounds. Each round is a min-aggregation
    per node and a join on the node id; no node's neighbour list is ever
    collected.
    """
    rounds = RoundTables(edges.sparkSession, "components")
    current = rounds.keep(edges.select("user_id", "friend_id").distinct())
    before = _checksum(current)
    while True:
        current = rounds.keep(_large_star(current, rounds))
        current = rounds.keep(_small_star(current, rounds))
        after = _checksum(current)
        rounds.release(keep_last=1)
        if after == before:
            break
        before = after
    roots = current.groupBy("user_id").agg(
        F.least(F.min("friend_id"), F.first("user_id")).alias("component_id"))
    result = rounds.keep(nodes.select("user_id").distinct().join(roots, "user_id", "left")
                         .select("user_id", F.coalesce("component_id", "user_id").alias("component_id")))
    rounds.release(keep_last=1)
    return result


def bfs_hops(edges: DataFrame, source: int, max_hops: int | None = None) -> DataFrame:
    """``(user_id, hops)`` for every node reachable from ``source``.

    Each round joins the new frontier (written as a table) to the edges and
    keeps ids not reached before; the distances of all rounds are unioned.
    """
    spark = edges.sparkSession
    rounds = RoundTables(spark, "hops")
    adjacency = rounds.keep(edges.select("user_id", "friend_id"))
    visited = spark.createDataFrame([(int(source), 0)], "user_id bigint, hops bigint")
    frontier = visited.select("user_id")
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        reached = rounds.keep(
            frontier.join(adjacency, "user_id")
            .select(F.col("friend_id").alias("user_id")).distinct()
            .join(visited.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.lit(hop).cast("bigint").alias("hops")))
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached)
        frontier = reached.select("user_id")
    result = rounds.keep(visited)
    rounds.release(keep_last=1)
    return result


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85,
             tol: float = 1e-6) -> DataFrame:
    """``(user_id, rank)``: PageRank over directed ``links`` (user_id -> friend_id).

    Rank of nodes without out-links is spread evenly over all nodes; that
    mass is a scalar subquery of the round's plan. Every round writes its ranks
    as a table. Every few rounds they are compared with the round before; the
    loop stops when no rank changed by more than ``tol`` relative to itself in
    that round. The change shrinks by ``damping`` per round, so
    the error left is about ``tol * damping / (1 - damping)``.
    """
    spark = nodes.sparkSession
    inputs = RoundTables(spark, "pagerank-inputs")
    rounds = RoundTables(spark, "pagerank")
    nodes = inputs.keep(nodes.select("user_id").distinct())
    n = nodes.count()
    out = inputs.keep(links.groupBy("user_id").agg(F.count("*").alias("out")))
    # In buckets of the giving user, so that a round shuffles ranks and their shares, but not the links.
    weighted = inputs.keep_by(links.join(out, "user_id").select("user_id", "friend_id", (1.0 / F.col("out")).alias("w")),
                              "user_id", out.agg(F.sum("out")).first()[0] or 0)
    # Nodes without out-links, found once; each round only sums their rank.
    sinks = inputs.keep(nodes.join(weighted.select("user_id").distinct(), "user_id", "left_anti"))
    ranks = nodes.select("user_id", F.lit(1.0 / n).alias("rank"))
    for round_no in itertools.count(1):
        dangling = F.coalesce(
            ranks.join(sinks, "user_id", "left_semi").agg(F.sum("rank")).scalar(), F.lit(0.0))
        contrib = (weighted.join(ranks.hint("merge"), "user_id")
                   .groupBy(F.col("friend_id").alias("user_id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
        new = (nodes.join(contrib, "user_id", "left")
               .select("user_id", (base + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        before, ranks = ranks, rounds.keep(new)
        change = tol
        if round_no % COMPARE_EVERY == 0:
            change = (ranks.join(before.withColumnRenamed("rank", "old"), "user_id")
                      .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0])
        rounds.release(keep_last=1)
        if change is None or change < tol:
            break
    inputs.release(keep_last=0)
    return ranks


def label_propagation(nodes: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """``(user_id, community_id)`` after synchronous label propagation rounds.

    Each node with neighbours takes the label most of them hold, ties to the
    smallest label. Counting is a (node, label) aggregation with map-side
    combining, so a node with millions of neighbours is never gathered.
    """
    tables = RoundTables(nodes.sparkSession, "label-propagation")
    labels = tables.keep(nodes.select("user_id", F.col("user_id").alias("label")).distinct())
    for _ in range(rounds):
        seen = (edges.join(labels.select(F.col("user_id").alias("friend_id"), "label"), "friend_id")
                .groupBy("user_id", "label").agg(F.count("*").alias("n")))
        best = seen.groupBy("user_id").agg(
            F.max_by("label", F.struct(F.col("n"), (-F.col("label")).alias("neg"))).alias("new_label"))
        labels = tables.keep(labels.join(best, "user_id", "left").select(
            "user_id", F.coalesce("new_label", "label").alias("label")))
        tables.release(keep_last=1)
    return labels.select("user_id", F.col("label").alias("community_id"))


def _h_index(values: DataFrame) -> DataFrame:
    """``(user_id, h)``: largest h with at least h of the user's values >= h.

    Values are first counted per (user, value); a user's distinct values
    are few (bounded by the largest core number), so the running count per
    user runs over a short list.
    """
    from pyspark.sql import Window
    counts = values.groupBy("user_id", "v").agg(F.count("*").alias("n"))
    running = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("v"))
                              .rowsBetween(Window.unboundedPreceding, 0))
    return (counts.withColumn("at_least", running)
            .groupBy("user_id").agg(F.max(F.least("v", "at_least")).alias("h")))


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user_id, core)``: k-core number of every node (0 without edges).

    Distributed h-index iteration (Montresor, De Pellegrini and Miorandi,
    "Distributed k-Core Decomposition", 2013): every estimate starts at the
    degree and becomes the h-index of the neighbours' estimates, capped by
    its own, until no estimate changes. A round recomputes only nodes with a
    neighbour that fell below their own estimate in the round before, so late
    rounds touch a small frontier of the graph. Estimates are merged with the
    edges where these are: sent to every task, they would pass the driver each round.
    """
    inputs = RoundTables(edges.sparkSession, "cores-input")
    rounds = RoundTables(edges.sparkSession, "cores")
    edges = inputs.keep(edges.select("user_id", "friend_id"))
    edges = inputs.keep_by(edges, "user_id", edges.count())
    est = rounds.keep(edges.groupBy("user_id").agg(F.count("*").alias("core")))
    affected = est
    while True:
        capped = (edges.join(affected.hint("merge"), "user_id")
                  .join(est.select(F.col("user_id").alias("friend_id"), F.col("core").alias("v")).hint("merge"), "friend_id")
                  .select("user_id", F.least("v", "core").alias("v")))
        # The old estimate rides along, so the next frontier is a scan of
        # this round's table, not another join.
        new = rounds.keep(est.join(_h_index(capped).hint("merge"), "user_id", "left").select(
            "user_id", F.least("core", F.coalesce("h", F.col("core"))).alias("core"),
            F.col("core").alias("old")))
        changed = new.where(F.col("core") != F.col("old")).select("user_id", "core")
        est = new.select("user_id", "core")
        lowest = (edges.join(changed.hint("merge"), "user_id").groupBy(F.col("friend_id").alias("user_id"))
                  .agg(F.min("core").alias("lowest")))
        affected = rounds.keep(est.join(lowest.hint("merge"), "user_id").where("lowest < core").select("user_id", "core"))
        rounds.release(keep_last=2)
        if affected.isEmpty():
            break
    result = rounds.keep(nodes.select("user_id").distinct().join(est.hint("merge"), "user_id", "left")
                         .select("user_id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core")))
    rounds.release(keep_last=1)
    inputs.release(keep_last=0)
    return result


def two_hop_reach_estimate(edges: DataFrame, lg_k: int = 12) -> DataFrame:
    """``(user_id, est_reach)``: distinct users within two hops, minus the user.

    Each node's closed neighbourhood becomes one HyperLogLog sketch; a user's
    reach is the union of its neighbours' sketches. Sketches stay small for
    small neighbourhoods and are capped at 2^lg_k registers for large ones.
    """
    closed = edges.select(F.col("friend_id").alias("v"), F.col("user_id").alias("w")).unionByName(
        edges.select(F.col("user_id").alias("v"), F.col("user_id").alias("w")).distinct())
    sketches = RoundTables(edges.sparkSession, "sketches").keep(
        closed.groupBy("v").agg(F.hll_sketch_agg("w", lg_k).alias("s")))
    reach = (edges.join(sketches, edges.friend_id == sketches.v)
             .groupBy("user_id").agg(F.hll_union_agg("s").alias("s")))
    return reach.select("user_id", (F.hll_sketch_estimate("s") - 1).cast("bigint").alias("est_reach"))

"""Friend-graph reports: parsing, mutual friends, rankings and degrees.

Notation used in the docstrings: F(u) is the set of valid friend ids over all
of u's lines; N(u) the users v != u with v in F(u) and u in F(v) (two-way
friends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.operators import graph
from plaza.operators.ranking import top_k, top_k_per_group
from plaza.session import RoundTables, scratch_path
from plaza.sources import adjacency
from plaza.sources.reviews import profile_fields
from plaza.sources.tables import read_table, table_path
from plaza.sources.text_files import (list_text, pair_key, read_key_values, tab_lines,
                                      write_csv, write_lines, write_sorted_lines)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lists")


# --- parsing -----------------------------------------------------------------

def read_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean, sorted, distinct friend list per user with a non-null line."""
    return adjacency.clean_friend_lists(_lines(spark, tables_dir))


def friend_list_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed adjacency lines with the reason (``no_list`` or ``bad_token``)."""
    return adjacency.quarantine_friend_lines(_lines(spark, tables_dir))


def run_read_friend_lists(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the clean table, the quarantine beside it, and the drop counts.

    Returns the one-row drop counts.
    """
    lines = _lines(spark, tables_dir)
    adjacency.clean_friend_lists(lines).write.mode("errorifexists").parquet(f"{out_dir}/friend_lists")
    adjacency.quarantine_friend_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    counts = adjacency.drop_counts(lines)
    counts.write.mode("errorifexists").json(f"{out_dir}/drop_counts")
    return spark.read.json(f"{out_dir}/drop_counts")


# --- mutual friends ----------------------------------------------------------

def requested_pairs(spark: SparkSession, pairs) -> DataFrame:
    """Pairs of ids, in either order, as distinct ``user_a < user_b`` rows."""
    rows = [(int(a), int(b)) for a, b in pairs if int(a) != int(b)]
    return spark.createDataFrame(rows, "x bigint, y bigint").select(
        F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b")).distinct()


def mutual_friends_for_pairs(spark: SparkSession, tables_dir: str, pairs=None) -> DataFrame:
    """Common friends F(a) and F(b) of requested two-way pairs (all when None).

    ``user_a`` is the numerically smaller id; lists are ascending and an
    empty list keeps its row. Requested pairs are applied before intersecting.
    """
    listed = adjacency.listings(_lines(spark, tables_dir))
    two_way = graph.two_way_edges(listed)
    if pairs is not None:
        two_way = two_way.join(requested_pairs(spark, pairs), ["user_a", "user_b"], "left_semi")
    return graph.common_member_lists(two_way, listed)


def write_mutual_friend_lines(result: DataFrame, path: str) -> None:
    """Lines ``a,b<TAB>f1,f2,...``; the tab stays for an empty list. Fails if the folder exists."""
    write_lines(result.select(F.concat(pair_key(F.col("user_a"), F.col("user_b")), F.lit("\t"),
                                       list_text(F.col("mutual_friends"))).alias("value")),
                path, mode="errorifexists")


def run_mutual_friends_for_pairs(spark: SparkSession, tables_dir: str, out_dir: str,
                                 pairs=None) -> DataFrame:
    """Write ``a,b<TAB>f1,f2,...`` lines to ``out_dir/lines`` (failing if the
    folder exists) and the counts of dropped lines and tokens to
    ``out_dir/drop_counts``; returns the one-row drop counts."""
    write_mutual_friend_lines(mutual_friends_for_pairs(spark, tables_dir, pairs), f"{out_dir}/lines")
    adjacency.drop_counts(_lines(spark, tables_dir)).write.mode("errorifexists").json(f"{out_dir}/drop_counts")
    return spark.read.json(f"{out_dir}/drop_counts")


def two_way_mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|F(a) and F(b)| for every two-way pair a < b, zero included."""
    listed = adjacency.listings(_lines(spark, tables_dir))
    return graph.common_member_counts(graph.two_way_edges(listed), listed)


def _ordered(x: str, y: str, order: str):
    if order == "text":
        first = F.col(x).cast("string") <= F.col(y).cast("string")
    elif order == "numeric":
        first = F.col(x) <= F.col(y)
    else:
        raise ValueError("order must be 'text' or 'numeric'")
    return (F.when(first, F.col(x)).otherwise(F.col(y)),
            F.when(first, F.col(y)).otherwise(F.col(x)))


def listing_pair_counts(lines: DataFrame, one_way: str = "own_list", order: str = "text") -> DataFrame:
    """Pair counts of the counting variant, zero counts included.

    Every listing forms a pair. A two-way pair counts |F(u) and F(v)|. With
    ``one_way="own_list"`` a one-way listing or a self-listing counts the
    lister's whole list |F(u)|; with ``one_way="drop"`` such pairs are left
    out, which gives true mutual-friend counts. ``user_a`` is the id whose
    decimal text sorts first (``order="text"``) or the smaller id
    (``order="numeric"``).
    """
    if one_way not in ("own_list", "drop"):
        raise ValueError("one_way must be 'own_list' or 'drop'")
    # Every part below reads the listings, so they are written once.
    listed = RoundTables(lines.sparkSession, "listings").keep(adjacency.listings(lines))
    friends = graph.two_way_edges(listed)
    two_way = graph.common_member_counts(friends, listed, hits=graph.common_member_hits(friends, listed, all_pairs=True))
    pairs = two_way.select(F.col("user_a").alias("x"), F.col("user_b").alias("y"), "mutual_count")
    if one_way == "own_list":
        # Read back from a table, as in the graph operators: popular users can be split.
        sizes = RoundTables(lines.sparkSession, "list-sizes").keep(graph.member_counts(listed, "list_size"))
        one_sided = graph.one_way_listings(listed).select(
            F.col("user_id").alias("x"), F.col("friend_id").alias("y"), "user_id")
        selfish = listed.where(F.col("user_id") == F.col("friend_id")).select(
            F.col("user_id").alias("x"), F.col("user_id").alias("y"), "user_id")
        by_lister = (one_sided.unionByName(selfish).join(sizes, "user_id")
                     .select("x", "y", F.col("list_size").alias("mutual_count")))
        pairs = pairs.unionByName(by_lister)
    a, b = _ordered("x", "y", order)
    return pairs.select(a.alias("user_a"), b.alias("user_b"), "mutual_count")


def mutual_friend_counts(spark: SparkSession, tables_dir: str, one_way: str = "own_list",
                         order: str = "text") -> DataFrame:
    """Counting variant, rows with a count above zero, ids in text order by default."""
    return (listing_pair_counts(_lines(spark, tables_dir), one_way, order)
            .where(F.col("mutual_count") > 0))


def write_pair_count_lines(counts: DataFrame, path: str) -> None:
    """Lines ``a,b<TAB>count``; fails if the folder exists."""
    write_lines(counts.select(tab_lines(pair_key(F.col("user_a"), F.col("user_b")),
                                        F.col("mutual_count")).alias("value")), path)


def write_pair_count_csv(counts: DataFrame, path: str) -> None:
    """Header-less CSV ``a,b,count``."""
    write_csv(counts.select("user_a", "user_b", "mutual_count"), path)


def run_mutual_friend_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the counting variant as ``a,b<TAB>count`` lines (``out_dir/lines``)
    and as header-less CSV ``a,b,count`` (``out_dir/csv``)."""
    counts = mutual_friend_counts(spark, tables_dir)
    write_pair_count_lines(counts, f"{out_dir}/lines")
    write_pair_count_csv(counts, f"{out_dir}/csv")


def reload_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts written as ``a,b<TAB>count`` lines and loaded back.

    The lines go to a new folder under the shared work folder, as a chained
    job would leave them for the next step.
    """
    path = scratch_path(spark, "pair-counts")
    write_pair_count_lines(mutual_friend_counts(spark, tables_dir), path)
    kv = read_key_values(spark, path)
    key = F.split(F.col("key"), ",", 2)
    return kv.select(F.get(key, 0).cast("bigint").alias("user_a"),
                     F.get(key, 1).cast("bigint").alias("user_b"),
                     F.col("value").cast("bigint").alias("mutual_count"))


def top_friend_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k two-way pairs with most common friends (ties by ids ascending)."""
    counts = two_way_mutual_friend_counts(spark, tables_dir)
    return top_k(counts, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")], k)


def write_top_friend_pairs(result: DataFrame, path: str) -> None:
    """Lines ``a,b<TAB>count`` in rank order, one file."""
    lines = result.select(tab_lines(pair_key(F.col("user_a"), F.col("user_b")),
                                    F.col("mutual_count")).alias("value"),
                          "mutual_count", "user_a", "user_b")
    write_sorted_lines(lines, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")], path)


PROFILE_PAIR_COLUMNS = ["mutual_count", "first_name_a", "last_name_a", "address_a",
                        "first_name_b", "last_name_b", "address_b"]


def _top_pair_profiles(spark: SparkSession, tables_dir: str, k: int, min_count: int,
                       one_way: str = "own_list") -> DataFrame:
    counts = listing_pair_counts(_lines(spark, tables_dir), one_way)
    if min_count > 0:
        counts = counts.where(F.col("mutual_count") >= min_count)
    ranked = top_k(counts, [F.desc("mutual_count"), F.least("user_a", "user_b"),
                            F.greatest("user_a", "user_b")], k)
    # k rows at most: broadcasting them to the profile scan is bounded by k.
    top = F.broadcast(ranked)
    people = profile_fields(read_table(spark, tables_dir, "profiles"))

    def side(suffix):
        return people.select(*[F.col(c).alias(f"{c}_{suffix}" if c != "user_id" else f"user_{suffix}")
                               for c in people.columns])

    return (top.join(side("a"), "user_a").join(side("b"), "user_b")
            .select(*PROFILE_PAIR_COLUMNS, "user_a", "user_b"))


def top_friend_pair_profiles(spark: SparkSession, tables_dir: str, k: int = 10,
                             one_way: str = "own_list") -> DataFrame:
    """Top k pairs of the counting variant (zeros eligible), then both profiles.

    ``one_way="drop"`` ranks only pairs that list each other.
    """
    return _top_pair_profiles(spark, tables_dir, k, 0, one_way).select(*PROFILE_PAIR_COLUMNS)


def top_friend_pair_profiles_nonzero(spark: SparkSession, tables_dir: str, k: int = 10,
                                     one_way: str = "own_list") -> DataFrame:
    """As :func:`top_friend_pair_profiles`, pairs without a common friend removed first."""
    return _top_pair_profiles(spark, tables_dir, k, 1, one_way).select(*PROFILE_PAIR_COLUMNS)


def write_profile_pairs_tsv(result: DataFrame, path: str) -> None:
    """Tab-separated lines into one file, highest count first."""
    lines = result.select(tab_lines(*[F.col(c) for c in PROFILE_PAIR_COLUMNS]).alias("value"),
                          "mutual_count")
    write_sorted_lines(lines, [F.desc("mutual_count"), F.asc("value")], path)


def write_profile_pairs_csv(result: DataFrame, path: str) -> None:
    """One header-less CSV file, highest count first."""
    write_csv(result.select(*PROFILE_PAIR_COLUMNS), path, single_file=True,
              order=[F.desc("mutual_count")])


# --- degrees and structure ---------------------------------------------------

def _degree_rows(lines: DataFrame) -> DataFrame:
    """Per node: listed, listed_by, two_way in one aggregation over a union."""
    listed = adjacency.listings(lines)
    directed = listed.where(F.col("user_id") != F.col("friend_id"))
    two_way = graph.neighbors(graph.two_way_edges(listed))
    zero, one = F.lit(0), F.lit(1)
    rows = (adjacency.line_owners(lines).select("user_id", zero.alias("l"), zero.alias("lb"), zero.alias("tw"))
            .unionByName(directed.select("user_id", one.alias("l"), zero.alias("lb"), zero.alias("tw")))
            .unionByName(directed.select(F.col("friend_id").alias("user_id"), zero.alias("l"),
                                         one.alias("lb"), zero.alias("tw")))
            .unionByName(two_way.select("user_id", zero.alias("l"), zero.alias("lb"), one.alias("tw"))))
    return rows.groupBy("user_id").agg(F.sum("l").cast("bigint").alias("listed"),
                                       F.sum("lb").cast("bigint").alias("listed_by"),
                                       F.sum("tw").cast("bigint").alias("two_way"))


def friend_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph node: friends listed, users listing it, two-way friendships."""
    return _degree_rows(_lines(spark, tables_dir))


def _owner_two_way(lines: DataFrame) -> DataFrame:
    """``(user_id, two_way)`` for every distinct line owner, 0 included."""
    owners = adjacency.line_owners(lines).select("user_id", F.lit(0).alias("tw"))
    nbrs = graph.neighbors(graph.two_way_edges(adjacency.listings(lines)))
    return (owners.unionByName(nbrs.select("user_id", F.lit(1).alias("tw")))
            .groupBy("user_id").agg(F.sum("tw").cast("bigint").alias("two_way")))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of line owners per count of two-way friendships."""
    return (_owner_two_way(_lines(spark, tables_dir)).groupBy("two_way")
            .agg(F.count("*").alias("users")))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str,
                            probabilities=(0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of |F(u) minus u| over line owners.

    ``percentile_approx`` merges fixed-size summaries, so the cost does not
    depend on skew; rank error is at most n / accuracy.
    """
    lines = _lines(spark, tables_dir)
    listed = adjacency.listings(lines).where(F.col("user_id") != F.col("friend_id"))
    deg = (adjacency.line_owners(lines).select("user_id", F.lit(0).alias("d"))
           .unionByName(listed.select("user_id", F.lit(1).alias("d")))
           .groupBy("user_id").agg(F.sum("d").alias("d")))
    probs = [float(p) for p in probabilities]
    q = deg.agg(F.percentile_approx("d", probs, accuracy).alias("q"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"),
                          F.col("q").alias("friend_count"))
    return (q.select(F.explode(zipped).alias("z"))
            .select(F.col("z.quantile").alias("quantile"),
                    F.col("z.friend_count").cast("bigint").alias("friend_count")))


def one_way_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that are not returned (friend ids without a line included)."""
    return graph.one_way_listings(adjacency.listings(_lines(spark, tables_dir)))


def friends_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph nodes with no profile row, with how many users list them."""
    degrees = _degree_rows(_lines(spark, tables_dir)).select("user_id", "listed_by")
    profiles = read_table(spark, tables_dir, "profiles").select("user_id")
    return degrees.join(profiles, "user_id", "left_anti")


def friend_count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled users and their mean two-way friend count per (trimmed, upper-cased) city."""
    city = F.upper(F.regexp_replace(F.col("city"), r"^\s+|\s+$", ""))
    people = (read_table(spark, tables_dir, "profiles")
              .select("user_id", city.alias("city"))
              .where(F.col("city").isNotNull() & (F.col("city") != ""))
              .distinct())
    lines = _lines(spark, tables_dir)
    nbrs = graph.neighbors(graph.two_way_edges(adjacency.listings(lines)))
    two_way = graph.member_counts(nbrs, "two_way")
    return (people.join(two_way, "user_id", "left")
            .groupBy("city").agg(F.count("*").alias("users"),
                                 F.avg(F.coalesce("two_way", F.lit(0))).alias("avg_two_way")))


def symmetrized_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node with the sorted ids it lists or is listed by (never itself)."""
    lines = _lines(spark, tables_dir)
    links = graph.neighbors(graph.undirected_edges(adjacency.listings(lines)))
    isolated = (adjacency.graph_nodes(lines)
                .select("user_id", F.lit(None).cast("bigint").alias("friend_id")))
    return (links.unionByName(isolated).groupBy("user_id")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("friends")))


def write_adjacency_lines(result: DataFrame, path: str) -> None:
    """Lines ``user<TAB>f1,f2,...``; fails if the folder exists."""
    write_lines(result.select(F.concat(F.col("user_id").cast("string"), F.lit("\t"),
                                       list_text(F.col("friends"))).alias("value")), path)


# --- two-way neighbourhoods --------------------------------------------------

def _two_way(lines: DataFrame):
    """Two-way edges and both their directions. The edges feed several
    branches of a job (pairs, members, degrees), so they are written once."""
    edges = RoundTables(lines.sparkSession, "two-way").keep(graph.two_way_edges(adjacency.listings(lines)))
    nbrs = graph.neighbors(edges)
    return edges, nbrs


def _edge_common_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges, nbrs = _two_way(lines)
    return graph.common_member_counts(edges, nbrs), nbrs


def closest_friends(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per user, the k two-way friends sharing most two-way friends with them."""
    counts, _ = _edge_common_counts(_lines(spark, tables_dir))
    both = (counts.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"), "mutual_count")
            .unionByName(counts.select(F.col("user_b").alias("user_id"),
                                       F.col("user_a").alias("friend_id"), "mutual_count")))
    return top_k_per_group(both, ["user_id"], [F.desc("mutual_count"), F.asc("friend_id")], k)


def jaccard_friend_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard overlap of N(a) and N(b) for every two-way pair, a and b left out."""
    counts, nbrs = _edge_common_counts(_lines(spark, tables_dir))
    deg = RoundTables(spark, "degrees").keep(graph.member_counts(nbrs))
    union = F.col("n_a") + F.col("n_b") - F.col("mutual_count") - 2
    return (counts.join(deg.select(F.col("user_id").alias("user_a"), F.col("n").alias("n_a")), "user_a")
            .join(deg.select(F.col("user_id").alias("user_b"), F.col("n").alias("n_b")), "user_b")
            .select("user_a", "user_b",
                    F.when(union > 0, F.col("mutual_count") / union).otherwise(F.lit(0.0))
                    .alias("jaccard")))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of two-way friendship: the sum of per-edge common counts over 3."""
    counts, _ = _edge_common_counts(_lines(spark, tables_dir))
    return counts.agg((F.coalesce(F.sum("mutual_count"), F.lit(0)) / 3)
                      .cast("bigint").alias("triangles"))


def user_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with two-way friends: degree, triangles and local clustering."""
    counts, _ = _edge_common_counts(_lines(spark, tables_dir))
    ends = (counts.select(F.col("user_a").alias("user_id"), "mutual_count")
            .unionByName(counts.select(F.col("user_b").alias("user_id"), "mutual_count")))
    per_user = ends.groupBy("user_id").agg(F.count("*").alias("degree"),
                                           (F.sum("mutual_count") / 2).cast("bigint").alias("triangles"))
    d = F.col("degree")
    return per_user.select("user_id", "degree", "triangles",
                           F.when(d >= 2, 2.0 * F.col("triangles") / (d * (d - 1))).alias("clustering"))


# --- iterative structure -----------------------------------------------------

def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component label (smallest id) of every node, any listing being a link."""
    from plaza.operators.iterative import connected_components as components
    lines = _lines(spark, tables_dir)
    listed = adjacency.listings(lines)
    links = graph.neighbors(graph.undirected_edges(listed))
    return components(adjacency.graph_nodes(lines, listed), links)


def friend_hops_from_user(spark: SparkSession, tables_dir: str, source: int = 1) -> DataFrame:
    """Breadth-first distance in two-way friendships from ``source``."""
    from plaza.operators.iterative import bfs_hops
    _, nbrs = _two_way(_lines(spark, tables_dir))
    return bfs_hops(nbrs, source)


def user_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank over the directed listings (self-listings ignored)."""
    from plaza.operators.iterative import pagerank
    lines = _lines(spark, tables_dir)
    listed = adjacency.listings(lines)
    links = listed.where(F.col("user_id") != F.col("friend_id"))
    return pagerank(adjacency.graph_nodes(lines, listed), links, damping)


def label_propagation_communities(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    """Communities after synchronous label propagation over two-way friendships."""
    from plaza.operators.iterative import label_propagation
    lines = _lines(spark, tables_dir)
    _, nbrs = _two_way(lines)
    return label_propagation(adjacency.line_owners(lines), nbrs, rounds)


def k_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every line owner in the two-way friendship graph."""
    from plaza.operators.iterative import core_numbers
    lines = _lines(spark, tables_dir)
    _, nbrs = _two_way(lines)
    return core_numbers(adjacency.line_owners(lines), nbrs)


def approx_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users within two two-way hops, per user with friends."""
    from plaza.operators.iterative import two_hop_reach_estimate
    _, nbrs = _two_way(_lines(spark, tables_dir))
    return two_hop_reach_estimate(nbrs)


def friend_list_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row auditing a read of the adjacency lines: lines without a list,
    lines with a malformed token, and malformed tokens."""
    return adjacency.drop_counts(_lines(spark, tables_dir))


def shared_friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-way circles that at least two users have in common to the last
    friend, a sign of duplicate or made-up accounts.

    Lines that arrived later (``friend_list_updates``) add to the stored ones.
    A circle is known by its size and two seeded hashes over its members, so no
    list is gathered and popular users cost no more than a sum.
    """
    lines = _lines(spark, tables_dir).unionByName(read_table(spark, tables_dir, "friend_list_updates"))
    nbrs = graph.neighbors(graph.two_way_edges(adjacency.listings(lines)))
    circles = nbrs.groupBy("user_id").agg(
        F.count("*").alias("friends"), F.bit_xor(F.xxhash64(F.lit(1), "friend_id")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "friend_id")).alias("h2"))
    return (circles.groupBy("friends", "h1", "h2")
            .agg(F.min("user_id").alias("first_user_id"), F.count("*").alias("users")).where("users > 1")
            .select("first_user_id", "users", "friends"))


# --- announcements and erasure -----------------------------------------------

def widest_reach_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Up to k users, each the one whose audience adds most people to those before.

    A user's audience is the user and its two-way friends; ties go to the smaller
    id. Each round takes the people reached out of all audiences, so later rounds
    read less; one row a round reaches the driver.
    """
    lines = _lines(spark, tables_dir)
    rounds = RoundTables(spark, "audiences")
    _, friends = _two_way(lines)
    left = rounds.keep(friends.unionByName(adjacency.line_owners(lines).select("user_id", F.col("user_id").alias("friend_id"))))
    chosen, reached = [], 0
    while len(chosen) < k:
        best = top_k(graph.member_counts(left), [F.desc("n"), F.asc("user_id")], 1).first()
        if best is None:
            break
        reached += best["n"]
        chosen.append((len(chosen) + 1, best["user_id"], best["n"], reached))
        added = left.where(F.col("user_id") == best["user_id"]).select("friend_id")
        left = rounds.keep(left.join(added, "friend_id", "left_anti"))
        rounds.release(keep_last=1)
    rounds.release(keep_last=0)
    return spark.createDataFrame(chosen, "rank long, user_id long, added long, reached long")


def without_users(lines: DataFrame, user_ids: list[int]) -> DataFrame:
    """Friend lines without those of the given users, and without their ids in other lines.

    What is left of a line keeps its order and its malformed, repeated and empty
    pieces; a line with nothing left holds an empty string.
    """
    def named(piece):
        return piece.rlike(adjacency.DIGITS) & F.coalesce(piece.try_cast("bigint").isin(user_ids), F.lit(False))

    rest = F.array_join(F.filter(F.split("friends", ","), lambda piece: ~named(piece)), ",")
    return lines.where(~F.col("user_id").isin(user_ids)).withColumn("friends", rest)


def erase_users(spark: SparkSession, tables_dir: str, user_ids=(1, 2), out: str | None = None) -> DataFrame:
    """Write the tables of the friend network anew without the given users.

    ``friend_lists``, ``friend_list_updates`` and ``profiles`` go to the folder ``out``
    (by default a new one under the work folder); the old ones are not touched.
    Returns the friend lines that are left as ``(source, user_id, friends)``.
    """
    out, user_ids = out or scratch_path(spark, "erased"), [int(i) for i in user_ids]
    left = []
    for name in ("friend_lists", "friend_list_updates"):
        without_users(read_table(spark, tables_dir, name), user_ids).write.parquet(table_path(out, name))
        left.append(read_table(spark, out, name).select(F.lit(name).alias("source"), "user_id", "friends"))
    profiles = read_table(spark, tables_dir, "profiles")
    profiles.where(~F.col("user_id").isin(user_ids)).write.parquet(table_path(out, "profiles"))
    return left[0].unionByName(left[1])

"""Exact top-k inner products by the three-phase uniform threshold algorithm.

The components of all vectors are split into ``LISTS`` ranges. Each range gives
every candidate a partial score, and no task sees more than one range (Cao and
Wang, "Efficient top-K query calculation in distributed networks", 2004):

1. Every list names its k best partial scores for each query. The exact scores
   of these candidates give a k-th best score t, which the result must reach.
2. A total of t needs a partial score of at least t / LISTS in some list, so
   every list reports the candidates that reach this cutoff.
3. The reported candidates' scores are resolved on the whole vectors.

Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaza.llm.vectors import distinct_vectors, inner_product, matrix, nearest_ids, usable_vectors
from plaza.session import RoundTables

LISTS = 2
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
_ENTRIES = "query long, node long, partial long"


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floats are used while they are exact."""
    if not len(queries) or not len(candidates):
        return np.zeros((len(queries), len(candidates)), np.int64)
    bound = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def _entries(query: np.ndarray, node: np.ndarray, score: np.ndarray, row: np.ndarray, column: np.ndarray) -> pa.Table:
    return pa.table({"query": query[row], "node": node[column], "partial": score[row, column]})


def _best_of_list(k: int):
    def run(key: tuple, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        query, node = queries["query"].to_numpy(), candidates["node"].to_numpy()
        score = _products(matrix(queries["part"], np.int64), matrix(candidates["part"], np.int64))
        keep = min(k + 1, len(node))  # one may be the query itself
        top = np.argpartition(-score, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(query), 0), np.int64)
        found = _entries(query, node, score, np.repeat(np.arange(len(query)), keep), top.ravel())
        return found.append_column("list", pa.array(np.full(len(found), key[0].as_py(), np.int32)))
    return run


def _entries_above_cutoff(candidates: pa.Table, queries: pa.Table) -> pa.Table:
    query, node = queries["query"].to_numpy(), candidates["node"].to_numpy()
    score = _products(matrix(queries["part"], np.int64), matrix(candidates["part"], np.int64))
    return _entries(query, node, score, *np.nonzero(score >= queries["cutoff"].to_numpy()[:, None]))


def _resolved(candidates: pa.Table, queries: pa.Table) -> pa.Table:
    query, node = queries["query"].to_numpy(), candidates["node"].to_numpy()
    score = _products(matrix(queries["part"], np.int64), matrix(candidates["part"], np.int64))
    order = np.argsort(node)
    wanted = queries["wanted"].combine_chunks()
    row = np.repeat(np.arange(len(query)), np.diff(wanted.offsets.to_numpy()))
    return _entries(query, node, score, row, order[np.searchsorted(node, wanted.flatten().to_numpy(), sorter=order)])


def exact_top_k(rows: DataFrame, is_query: str, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for every query row.

    Components become ``floor(scale * x)``; scores are their integer inner
    products and must fit a long. ``is_query`` is an SQL condition on ``id``.
    Rows without a usable vector take no part. Ties go to smaller ids; with k
    or fewer other rows all of them are returned.
    """
    tables = RoundTables(rows.sparkSession, "exact-top-k")
    whole = usable_vectors(rows, key, vector).select(
        "id", F.transform("v", lambda x: F.floor(scale * x)).alias("v"))
    nodes = tables.keep(distinct_vectors(whole, k + 1))
    asked = tables.keep(whole.where(is_query).select(F.col("id").alias("query_id"), "v").distinct()
                        .join(nodes.select("node", "v"), "v").select("query_id", "node"))
    queries = tables.keep(nodes.join(asked.select("node").distinct(), "node", "left_semi")
                          .select(F.col("node").alias("query"), "v"))
    blocks, query_blocks = nodes.count() // CANDIDATE_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block")
    query_block = F.pmod(F.xxhash64("query"), F.lit(query_blocks)).alias("query_block")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    every_query_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block")

    # The ranges of components: list number and part of the vector.
    size = F.ceil(F.size("v") / LISTS).cast("int")
    parts = F.posexplode(F.filter(F.transform(F.sequence(F.lit(0), F.lit(LISTS - 1)), lambda i: F.slice(
        "v", i * size + 1, size)), lambda part: F.size(part) > 0)).alias("list", "part")
    keys = ["list", "block", "query_block"]
    listed = tables.keep(nodes.select("node", block, parts))
    candidates = listed.select("*", every_query_block).groupBy(*keys)
    lists = queries.select("query", "v", query_block).select("query", "v", "query_block", parts)

    # Phase 1: the best of every list, resolved, give the k-th score to reach.
    best = (candidates.cogroup(lists.drop("v").select("*", every_block).groupBy(*keys))
            .applyInArrow(_best_of_list(k), f"{_ENTRIES}, list int"))
    first = Window.partitionBy("query", "list").orderBy(F.desc("partial"), "node")
    named = (best.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
             .where("node != query").select("query", "node").distinct())
    scored = (named.join(nodes.select("node", F.col("v").alias("w")), "node").join(queries, "query")
              .select("query", inner_product("v", "w", "long").alias("score")))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    reach = tables.keep(scored.withColumn("n", F.row_number().over(by_score)).where(F.col("n") == k)
                        .select("query", F.col("score").alias("reach")))
    # Phase 2: the cutoff goes to all lists with the queries. Vectors of one component have one list.
    cutoff = F.coalesce(F.ceil(F.col("reach") / F.least(F.size("v"), F.lit(LISTS))), F.lit(-(1 << 63))).alias("cutoff")
    reported = (candidates.cogroup(lists.join(reach, "query", "left")
                                   .select("query", "query_block", "list", "part", cutoff, every_block).groupBy(*keys))
                .applyInArrow(_entries_above_cutoff, _ENTRIES))
    # Phase 3: each reported candidate is scored once, on whole vectors.
    wanted = (reported.select("query", "node").distinct().groupBy("query", block)
              .agg(F.collect_list("node").alias("wanted")))
    pairs = ["block", "query_block"]
    totals = (nodes.select("node", F.col("v").alias("part"), block, every_query_block).groupBy(*pairs)
              .cogroup(wanted.join(queries, "query").select("query", F.col("v").alias("part"), "wanted", "block", query_block)
                       .groupBy(*pairs))
              .applyInArrow(_resolved, _ENTRIES))
    final = Window.partitionBy("query").orderBy(F.desc("partial"), "node")
    found = (totals.withColumn("n", F.row_number().over(final)).where(F.col("n") <= k + 1)
             .join(nodes.select("node", "ids"), "node")
             .select("query", "ids", F.col("partial").alias("score")))
    return nearest_ids(asked, found, k)

"""Hard negatives for contrastive training, found through bounds along anchor trees.

An anchor's positives are its best rows of the same label. A hard negative has
another label and a score just below a positive's. To find these without scoring
every row, anchors are joined by a spanning tree of short edges. A row's score with
an anchor differs from that with the anchor's parent by at most the length of the
edge times the length of the row's vector (Cauchy-Schwarz). From the root down,
each anchor gets bounds for all rows from its parent's scores or bounds, and
rescores only the rows whose bounds reach into its positives' windows.

Anchors and rows meet in blocks of bounded size. Scores are whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaza.llm.vectors import matrix
from plaza.operators.ordered import global_rank
from plaza.session import RoundTables

ROW_BLOCK = 8192
ANCHOR_BLOCK = 1024
# Rows that are bounded at a time for all anchors of a block.
CHUNK = 2048

_PAIRS = "anchor_id long, other_id long, score long"


def labelled_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, v: array<long>) of the rows that take part, one for each id.

    Left out are rows with a null id, label or vector, an empty vector, and null or
    non-finite components. Of rows that share an id the smallest (label, vector) counts.
    """
    x = F.col("x")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = (rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("x"))
              .where("id is not null and label is not null and size(x) > 0").where(~bad))
    return (usable.groupBy("id").agg(F.min(F.struct("label", "x")).alias("r"))
            .select("id", "r.label", F.transform("r.x", lambda c: F.floor(scale * c)).alias("v")))


def products(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whole-number inner products; floats are used while they are exact."""
    if not rows.size or not other.size:
        return np.zeros((len(rows), *other.shape[1:]), np.int64)
    if float(np.abs(rows).max()) * float(np.abs(other).max()) * rows.shape[1] < 2 ** 53:
        return (rows.astype(np.float64) @ other.astype(np.float64)).astype(np.int64)
    return rows @ other


def _in_id_order(table: pa.Table) -> pa.Table:
    return table.sort_by("id")


def _best_of_label(k: int) -> Callable:
    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """The k best rows of each anchor, ties to smaller ids."""
        rows = _in_id_order(rows)
        ids, vectors = rows["id"].to_numpy(), matrix(rows["v"], np.int64)
        found = []
        for anchor, v in zip(anchors["id"].to_numpy(), matrix(anchors["v"], np.int64), strict=True):
            score = products(vectors, v)
            other = np.flatnonzero(ids != anchor)
            if len(other) > k:  # ties at the k-th score stay until they are sorted by id
                reach = np.partition(score[other], len(other) - k)[len(other) - k]
                other = other[score[other] >= reach]
            best = other[np.argsort(-score[other], kind="stable")[:k]]
            found.append((np.full(len(best), anchor), ids[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["anchor_id", "other_id", "score"], columns, strict=True)))
    return run


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, length): anchors from the root on, each after its parent, by Prim's algorithm."""
    n, x = len(vectors), vectors.astype(np.float64)
    order, parent, length = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    near, nearest = np.full(n, np.inf), np.full(n, -1)
    at = 0
    for step in range(n):
        order[step], near[at] = at, -np.inf
        apart = np.sqrt(((x - x[at]) ** 2).sum(axis=1))
        closer = apart < near
        near[closer], nearest[closer] = apart[closer], at
        if step + 1 < n:
            at = int(np.argmin(np.where(np.isneginf(near), np.inf, near)))
            parent[at], length[at] = nearest[at], near[at]
    return order, parent, length


def _planted(anchors: pa.Table) -> pa.Table:
    """Anchors of a block in tree order, with their parent's place in it."""
    order, parent, length = spanning_tree(matrix(anchors["v"], np.int64))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    above = np.where(parent[order] < 0, -1, place[parent[order]])
    return (anchors.take(order).append_column("place", pa.array(np.arange(len(order))))
            .append_column("parent", pa.array(above)).append_column("edge", pa.array(length[order])))


def _negatives_in_windows(k: int, share: int) -> Callable:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows, anchors = _in_id_order(rows), anchors.sort_by("place")
        all_ids, all_vectors, all_labels = rows["id"].to_numpy(), matrix(rows["v"], np.int64), rows["label"].to_numpy()
        vectors, labels, names = matrix(anchors["v"], np.int64), anchors["label"].to_numpy(), anchors["id"].to_numpy()
        parent, edge = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
        positives = anchors["positives"].to_pylist()
        found = []
        for begin in range(0, len(all_ids), CHUNK):
            part = slice(begin, begin + CHUNK)
            ids, x, label = all_ids[part], all_vectors[part], all_labels[part]
            size = np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
            low, high = np.empty((len(names), len(ids))), np.empty((len(names), len(ids)))
            for a in range(len(names)):
                if parent[a] < 0:
                    low[a], high[a] = -np.inf, np.inf
                else:
                    # The rounding of square roots is far smaller than the added slack.
                    apart = edge[a] * size * (1 + 1e-9) + 1e-6
                    low[a], high[a] = low[parent[a]] - apart, high[parent[a]] + apart
                # A window below zero is empty: share percent of it lies above it.
                windows = [p for p in positives[a] if p["score"] >= 0]
                if not windows and parent[a] >= 0:
                    continue
                top = max((p["score"] for p in windows), default=0)
                bottom = min((p["score"] for p in windows), default=0) * share / 100
                wanted = np.ones(len(ids), bool) if parent[a] < 0 else (high[a] >= bottom) & (low[a] <= top) & (label != labels[a])
                rescored = np.flatnonzero(wanted)
                score = products(x[rescored], vectors[a])
                low[a, rescored] = high[a, rescored] = score
                other = label[rescored] != labels[a]
                rescored, score = rescored[other], score[other]
                inside = (score <= top) & (100 * score >= share * min((p["score"] for p in windows), default=0))
                rescored, score = rescored[inside], score[inside]
                best_first = np.argsort(-score, kind="stable")
                rescored, score = rescored[best_first], score[best_first]
                for p in windows:
                    start = int(np.searchsorted(-score, -p["score"]))
                    chosen = slice(start, start + k)
                    near = 100 * score[chosen] >= share * p["score"]
                    found.append([np.full(near.sum(), v) for v in (names[a], p["id"], p["score"])]
                                 + [ids[rescored[chosen]][near], score[chosen][near]])
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                                 [c.astype(np.int64) for c in columns], strict=True)))
    return run


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, share: int = 80, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become ``floor(scale * x)``; scores are their integer inner products
    and must fit a long, a hundredfold too. Anchors are the rows that meet the SQL
    condition ``is_anchor`` on ``id``. Each has its ``positives`` best other rows of
    the same label (all, if fewer), and each of these up to ``negatives`` rows of other
    labels that score no more than it and at least ``share`` percent of it, best
    first. Ties go to smaller ids. Vectors must be equally long.
    """
    tables = RoundTables(rows.sparkSession, "hard-negatives")
    nodes = tables.keep(labelled_vectors(rows, key, vector, label, scale))
    blocks = nodes.count() // ROW_BLOCK + 1
    nodes = nodes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    # Anchors of one label stand together: they are closer to each other.
    anchors = tables.keep(global_rank(nodes.where(is_anchor).drop("block"), [F.asc("label"), F.asc("id")], "n", tables)
                          .withColumn("anchor_block", F.floor((F.col("n") - 1) / ANCHOR_BLOCK)).drop("n"))
    anchor_blocks = anchors.agg(F.max("anchor_block")).first()[0]
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    every_anchor_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_blocks or 0).cast("long"))).alias("anchor_block")

    keys = ["label", "block", "anchor_block"]
    labels = tables.keep(anchors.select("label", "anchor_block").distinct())
    same = (nodes.join(labels, "label").groupBy(*keys)
            .cogroup(anchors.select("*", every_block).groupBy(*keys)).applyInArrow(_best_of_label(positives), _PAIRS))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    best = (same.withColumn("n", F.row_number().over(first)).where(F.col("n") <= positives).groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")))
    # An anchor without a positive has no negatives.
    ready = anchors.join(best, "id")
    in_tree = T.StructType([*ready.schema.fields, T.StructField("place", T.LongType()), T.StructField("parent", T.LongType()),
                            T.StructField("edge", T.DoubleType())])
    trees = tables.keep(ready.groupBy("anchor_block").applyInArrow(_planted, in_tree))
    pairs = ["block", "anchor_block"]
    near = (nodes.select("*", every_anchor_block).groupBy(*pairs).cogroup(trees.select("*", every_block).groupBy(*pairs))
            .applyInArrow(_negatives_in_windows(negatives, share), "anchor_id long, positive_id long, positive_score long, "
                                                                   "negative_id long, negative_score long"))
    highest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    result = tables.keep(near.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= negatives)
                         .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
    tables.release(keep_last=1)
    return result

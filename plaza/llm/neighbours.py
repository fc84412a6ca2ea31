"""Approximate nearest neighbours by inner product, on a neighbour graph.

The graph holds ``NEAR`` close nodes for every node. It starts from cells that
random hyperplanes cut, compared in full within each cell; crowded cells are
halved by further hyperplanes. It is refined by NN-descent (Dong, Moses and Li,
2011) until hardly any list changes: every node introduces its neighbours, in
both directions, to each other, and they keep whom they find closer than their
present ones. A query walks the graph greedily: it asks the best nodes found so
far for their neighbours, until it has asked them all.

Vectors travel as one byte for each component. Only the last candidates are
scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaza.llm.inputs import bounded_sample
from plaza.llm.vectors import distinct_vectors, inner_product, matrix, nearest_ids, usable_vectors
from plaza.session import RoundTables

NEAR = 32
CELL_NODES = 1536
SAMPLE = 4000
INTRODUCED = 16
GUESTS = 40
# NN-descent ends when a round changes at most this share of all neighbours.
SETTLED = 0.001
SEED = 11
_LISTS = "node long, near array<long>, score array<double>"


def byte_vector(v: Column) -> Column:
    """``struct<code: binary, scale: double>``: components in steps of ``scale``."""

    def encode(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in vectors:
            x = matrix(column)
            scale = np.abs(x).max(axis=1) / 127 if len(x) else np.zeros(0)
            codes = np.rint(x / scale[:, None]).astype(np.int8)
            yield pa.StructArray.from_arrays(
                [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale)], ["code", "scale"])

    return F.arrow_udf(encode, "struct<code: binary, scale: double>")(v)


def _codes(column: pa.Array) -> np.ndarray:
    """Byte vectors of one length as rows of floats, which multiply exactly."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.int8).reshape(len(column), -1 if joined else 0).astype(np.float32)


def _lists(node, near: list, score: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(node, pa.int64()), pa.array(near, pa.list_(pa.int64())), pa.array(score, pa.list_(pa.float64()))],
        ["node", "near", "score"])


def _best_of_rows(row: np.ndarray, near: np.ndarray, score: np.ndarray, rows: int, keep: int):
    """The ``keep`` best distinct entries of each row, best first: (bounds, near, score)."""
    order = np.lexsort((near, row))
    row, near, score = row[order], near[order], score[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (near[1:] != near[:-1])
    row, near, score = row[new], near[new], score[new]
    order = np.lexsort((near, -score, row))
    row, near, score = row[order], near[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < keep
    return np.searchsorted(row[kept], np.arange(rows + 1)), near[kept], score[kept]


def _merged(keep: int):
    """Join the neighbour lists that were gathered for each node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered = batch.column("lists")
            lists = gathered.flatten()
            near, score = lists.field("near"), lists.field("score")
            outer = np.repeat(np.arange(len(gathered)), np.diff(gathered.offsets.to_numpy()))
            row = np.repeat(outer, np.diff(near.offsets.to_numpy()))
            bounds, near, score = _best_of_rows(row, near.flatten().to_numpy(), score.flatten().to_numpy(),
                                                len(gathered), keep)
            bounds = pa.array(bounds.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(bounds, pa.array(near)),
                 pa.ListArray.from_arrays(bounds, pa.array(score))], ["node", "near", "score"])
    return run


def _merge(lists: DataFrame, keep: int = NEAR) -> DataFrame:
    return (lists.groupBy("node").agg(F.collect_list(F.struct("near", "score")).alias("lists"))
            .mapInArrow(_merged(keep), _LISTS))


def _cells(directions: np.ndarray, middles: np.ndarray, further: np.ndarray):
    """Every node once for each tree, with the side of each hyperplane as its cell
    and its places along the directions ``further``."""
    trees, _, bits = directions.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("v"))
            for tree in range(trees):
                cell = (x @ directions[tree] > middles[tree]) @ (1 << np.arange(bits, dtype=np.int64))
                along = pa.array(list(x @ further[tree]), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), tree, np.int32)), pa.array(cell.astype(np.int64)), batch.column("node"), along],
                    ["tree", "cell", "node", "along"])
    return run


def _halved(cells: DataFrame, levels: int, tables: RoundTables) -> DataFrame:
    """(tree, cell, node) with crowded cells halved at their own middles, up to ``levels`` times."""
    done = []
    for level in range(levels):
        along = F.get("along", F.lit(level))
        crowded = tables.keep(cells.groupBy("tree", "cell").agg(F.count("*").alias("n"), F.percentile_approx(along, 0.5).alias("middle"))
                              .where(F.col("n") > 2 * CELL_NODES).drop("n"))
        if crowded.isEmpty():
            break
        done.append(cells.join(crowded, ["tree", "cell"], "left_anti"))
        # Halves get numbers of their own: the first plain cells lie below all of them.
        cells = tables.keep(cells.join(crowded, ["tree", "cell"]).select(
            "tree", F.xxhash64("cell", F.lit(level), along > F.col("middle")).alias("cell"), "node", "along"))
    for part in done:
        cells = cells.unionByName(part)
    return cells.drop("along")


def _compare_cell(group: pa.Table) -> pa.Table:
    node, x, scale = group["node"].to_numpy(), _codes(group["code"]), group["scale"].to_numpy()
    keep = min(NEAR, len(node) - 1)
    near, scores = [], []
    for part in range(0, len(node), 512):
        score = (x[part:part + 512] @ x.T) * (scale[part:part + 512, None] * scale)
        score[np.arange(len(score)), part + np.arange(len(score))] = -np.inf
        top = np.argpartition(-score, max(keep - 1, 0), axis=1)[:, :keep]
        near.extend(node[top])
        scores.extend(np.take_along_axis(score, top, axis=1))
    return pa.Table.from_batches([_lists(node, near, scores)])


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Guests of one node learn of the other guests that beat their worst neighbour."""
    for batch in batches:
        guests = batch.column("guests")
        bounds, flat = guests.offsets.to_numpy(), guests.flatten()
        flat_node, scale = flat.field("member").to_numpy(), flat.field("scale").to_numpy()
        x, worst = _codes(flat.field("code")), flat.field("worst").to_numpy()
        start = bounds[0]
        node, near, scores = [], [], []
        for lo, hi in zip(bounds[:-1] - start, bounds[1:] - start, strict=True):
            score = (x[lo:hi] @ x[lo:hi].T) * (scale[lo:hi, None] * scale[lo:hi])
            np.fill_diagonal(score, -np.inf)
            closer = score > worst[lo:hi, None]
            for g in np.flatnonzero(closer.any(axis=1)):
                met = np.flatnonzero(closer[g])
                node.append(flat_node[lo + g])
                near.append(flat_node[lo + met])
                scores.append(score[g, met])
        yield _lists(node, near, scores)


def neighbour_graph(nodes: DataFrame, tables: RoundTables, trees: int = 16) -> DataFrame:
    """(node, near, score): close nodes of every node, closest first.

    ``nodes`` has node, v, code and scale. A node alone in the table has no row.
    """
    count = nodes.count()
    sample = np.array([r["v"] for r in bounded_sample(nodes.select("node", "v"), "node", SAMPLE).collect()])
    bits = max(0, int(np.ceil(np.log2(max(count, 1) / CELL_NODES))))
    dimensions = sample.shape[1] if len(sample) else 0
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(trees if bits else 1, dimensions, bits))
    further = rng.normal(size=(len(directions), dimensions, bits + 1))
    middles = np.array([np.median(sample @ d, axis=0) for d in directions]) if len(sample) else np.zeros((len(directions), bits))
    cells = _halved(tables.keep(nodes.select("node", "v").mapInArrow(
        _cells(directions, middles, further), "tree int, cell long, node long, along array<double>")), bits + 1, tables)
    # Only vectors that no hyperplane parts are still crowded; they are split at random.
    split = cells.groupBy("tree", "cell").agg(F.ceil(F.count("*") / (2 * CELL_NODES)).alias("split"))
    graph = tables.keep(_merge(cells.join(split, ["tree", "cell"]).join(nodes.select("node", "code", "scale"), "node")
                               .groupBy("tree", "cell", F.pmod(F.xxhash64("node"), "split").alias("part"))
                               .applyInArrow(_compare_cell, _LISTS).where("size(near) > 0")))
    changed = count * NEAR
    while changed > SETTLED * count * NEAR:
        close = graph.select("node", F.explode(F.arrays_zip(
            F.slice("near", 1, INTRODUCED).alias("near"), F.slice("score", 1, INTRODUCED).alias("score"))).alias("e"))
        meetings = (close.select(F.col("node").alias("host"), F.col("e.near").alias("member"), "e.score")
                    .unionByName(close.select(F.col("e.near").alias("host"), F.col("node").alias("member"), "e.score"))
                    .groupBy("host", "member").agg(F.max("score").alias("score")))
        by_score = Window.partitionBy("host").orderBy(F.desc("score"), "member")
        guests = meetings.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= GUESTS)
        # A guest keeps whom it finds closer than the last of its full list.
        known = (graph.join(nodes.select("node", "code", "scale"), "node")
                 .select(F.col("node").alias("member"), "code", "scale", F.when(
                     F.size("score") >= NEAR, F.element_at("score", -1)).otherwise(F.lit(float("-inf"))).alias("worst")))
        introduced = (guests.select("host", "member").join(known, "member").groupBy("host")
                      .agg(F.collect_list(F.struct("member", "code", "scale", "worst")).alias("guests"))
                      .mapInArrow(_introduce, _LISTS))
        before, graph = graph, tables.keep(_merge(graph.unionByName(introduced)))
        changed = (graph.join(before.select("node", F.col("near").alias("known")), "node", "left")
                   .agg(F.sum(F.size(F.array_except("near", F.coalesce("known", F.array().cast("array<long>")))))).first()[0]) or 0
    return graph


def _advance(beam: int, asked: int):
    """Score newly found nodes and choose whom to ask next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, own_scale = _codes(batch.column("code")), batch.column("scale").to_numpy()
            out: list[tuple] = []
            for i in range(batch.num_rows):
                near = np.array(batch.column("near")[i].as_py(), np.int64)
                score = np.array(batch.column("score")[i].as_py())
                done = set(batch.column("done")[i].as_py())
                found = batch.column("found")[i].values
                if found is not None and len(found):
                    met = found.field("node").to_numpy()
                    fresh = ~np.isin(met, near) & (met != batch.column("node")[i].as_py())
                    value = _codes(found.field("code")) @ own[i] * (own_scale[i] * found.field("scale").to_numpy())
                    near, score = np.append(near, met[fresh]), np.append(score, value[fresh])
                order = np.lexsort((near, -score))[:beam]
                near, score = near[order], score[order]
                ask = [n for n in near.tolist() if n not in done][:asked]
                out.append((near, score, [*done, *ask], ask))
            near, score, done, ask = zip(*out, strict=True) if out else ((),) * 4
            longs, doubles = pa.list_(pa.int64()), pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("node", "code", "scale")], pa.array(near, longs), pa.array(score, doubles),
                 pa.array(done, longs), pa.array(ask, longs)],
                ["node", "code", "scale", "near", "score", "done", "ask"])
    return run


def greedy_search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, tables: RoundTables,
                  beam: int = 240, asked: int = 48) -> DataFrame:
    """(node, near, score): the best nodes found for each node of ``queries``.

    A query starts at its own place in the graph. In every step the ``asked``
    best nodes that were not asked yet name their neighbours. The search ends
    when all of the ``beam`` best nodes were asked.
    """
    state_type = ("node long, code binary, scale double, near array<long>, score array<double>, "
                  "done array<long>, ask array<long>")
    codes = nodes.select("node", "code", "scale")
    nothing = F.array().cast("array<struct<node: long, code: binary, scale: double>>")
    state = (queries.select("node").join(codes, "node").join(graph, "node")
             .withColumn("done", F.array().cast("array<long>")).withColumn("found", nothing))
    state = tables.keep(state.mapInArrow(_advance(beam, asked), state_type))
    finished = state.where("size(ask) = 0")
    while not (state := state.where("size(ask) > 0")).isEmpty():
        found = (state.select(F.col("node").alias("query"), F.explode("ask").alias("node"))
                 .join(graph.select("node", "near"), "node").select("query", F.explode("near").alias("node")).distinct()
                 .join(codes, "node").groupBy("query").agg(F.collect_list(F.struct("node", "code", "scale")).alias("found")))
        state = tables.keep(state.drop("ask").join(found, state.node == found.query, "left").drop("query")
                            .mapInArrow(_advance(beam, asked), state_type))
        finished = finished.unionByName(state.where("size(ask) = 0"))
    return finished.select("node", "near", "score")


def nearest_neighbours(rows: DataFrame, is_query: str, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` nearest rows of each query row.

    Nearest is the largest inner product, given in double precision on the
    original vectors. ``is_query`` is an SQL condition on ``id``. Rows without a
    usable vector or with a zero vector take no part. Equal vectors are one node
    of the graph; ties go to smaller ids.
    """
    tables = RoundTables(rows.sparkSession, "neighbours")
    usable = usable_vectors(rows, key, vector, nonzero=True)
    nodes = tables.keep(distinct_vectors(usable, k + 1).withColumn("b", byte_vector(F.col("v")))
                        .select("node", "v", "ids", "b.code", "b.scale"))
    asked = tables.keep(usable.where(is_query).select(F.col("id").alias("query_id"), "v").distinct()
                        .join(nodes.select("node", "v"), "v").select("query_id", "node"))
    graph = neighbour_graph(nodes, tables)
    queries = asked.select("node").distinct()
    best = greedy_search(graph, nodes, queries, tables).select(
        F.col("node").alias("query"), F.explode(F.slice("near", 1, 2 * k)).alias("node"))
    # The query's own vector stands for its copies.
    pairs = best.unionByName(queries.select(F.col("node").alias("query"), "node"))
    scored = (pairs.join(nodes.select("node", "ids", F.col("v").alias("w")), "node")
              .join(nodes.select(F.col("node").alias("query"), "v"), "query")
              .select("query", "ids", inner_product("v", "w", "double").alias("score")))
    return nearest_ids(asked, scored, k)

"""Vector searches against all pairs, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np

from plaza.llm import exact_topk, neighbours
from plaza.session import RoundTables
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, score string, node long"


def vectors():
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    same = rows[20][1]
    rows += [(1000 + i, same) for i in range(60)]  # a popular vector
    return rows + [(2000, None), (2020, []), (2040, [1.0, None] * 4), (2060, [math.nan] * 8), (2080, [math.inf] * 8),
                   (2100, [0.0] * 8), (2120, [1.0]), (None, same), rows[0], rows[0]]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


def usable(spark, rows, zero):
    """Rows as stored (float precision) that take part."""
    return {r.vec_id: r.embedding for r in table(spark, rows).collect()
            if r.vec_id is not None and r.embedding and len(r.embedding) == 8
            and all(x is not None and math.isfinite(x) for x in r.embedding) and (zero or any(r.embedding))}


def best(rows, query, k, score):
    ranked = sorted((-score(rows[query], v), i) for i, v in rows.items() if i != query)[:k]
    return [(query, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]


def test_exact_search_equals_all_pairs(spark):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in usable(spark, vectors(), zero=True).items()}
    got = exact_topk.exact_top_k(table(spark, vectors()), "id % 20 = 0", k=5).collect()
    expected = [r for q in whole if q % 20 == 0
                for r in best(whole, q, 5, lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)))]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_exact_search_on_vectors_of_one_component(spark):
    rows = [(0, [1.0]), (1, [-2.0]), (2, [-3.0]), (3, [-4.0])]
    got = exact_topk.exact_top_k(table(spark, rows), "id = 0", k=2, scale=1).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, -2), (0, 2, 2, -3)]


def test_graph_search_finds_nearly_all(spark):
    rows = usable(spark, vectors(), zero=False)
    got = neighbours.nearest_neighbours(table(spark, vectors()), "id % 20 = 0", k=5).collect()
    expected = [r for q in rows if q % 20 == 0
                for r in best(rows, q, 5, lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)))]
    found = {(r.query_id, r.vec_id) for r in got}
    assert len(got) == len(found) == len(expected)
    assert len(found & {(q, i) for q, _, i, _ in expected}) >= 0.9 * len(expected)


def test_graph_settles_in_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_NODES", 40)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 16))
    x[::2] = x[0] + 0.3 * x[::2]  # half of the vectors are close to each other
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "node long, v array<double>")
    tables = RoundTables(spark, "test")
    nodes = tables.keep(rows.withColumn("b", neighbours.byte_vector(F.col("v"))).select("node", "v", "b.code", "b.scale"))
    graph = {r.node: r.near for r in neighbours.neighbour_graph(nodes, tables, trees=2).collect()}
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    nearest = np.argsort(-score, axis=1)[:, :10]
    assert sum(len(set(graph.get(i, [])) & set(row.tolist())) for i, row in enumerate(nearest)) >= 0.95 * nearest.size


def test_few_or_no_vectors(spark):
    for search in (exact_topk.exact_top_k, neighbours.nearest_neighbours):
        assert search(table(spark, []), "id % 20 = 0").count() == 0
        two = [(0, [1.0, 2.0]), (1, [2.0, 1.0])]
        assert [(r.query_id, r.rank, r.vec_id) for r in search(table(spark, two), "id % 20 = 0").collect()] == [(0, 1, 1)]

"""Clean and de-duplicated vectors for the nearest-neighbour operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str, nonzero: bool = False) -> DataFrame:
    """(id, v: array<double>) of the rows whose vectors can be compared.

    Left out are null ids, null and empty vectors, vectors with a null or
    non-finite component, with ``nonzero`` also zero vectors, and vectors of
    another length than most have (the longer one on a tie).
    """
    v = F.col("v")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
              .where("id is not null and size(v) > 0").where(~bad))
    if nonzero:
        usable = usable.where(F.exists(v, lambda x: x != 0))
    common = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return usable.where(F.size("v") == (common["n"] if common else 0))


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """(node, v, ids): equal vectors as one row with its ``copies`` smallest ids.

    ``node`` is the smallest. A search for k results needs k + 1 of the ids,
    as ties go to smaller ids and a row is no result of its own.
    """
    first = Window.partitionBy("v").orderBy("id")
    return (rows.distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= copies)
            .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
            .select(F.element_at("ids", 1).alias("node"), "v", "ids"))


def nearest_ids(asked: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows for every query.

    ``asked`` has (query_id, node) with the node of the query's own vector,
    ``found`` (query, ids, score) with the k + 1 best nodes of each such node at
    least. Ties go to smaller ids; a query is never its own result.
    """
    entry = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("s"), i.alias("id")))
    best = (found.groupBy("query").agg(F.flatten(F.collect_list(entry)).alias("all"))
            .select(F.col("query").alias("node"), F.slice(F.array_sort("all"), 1, k + 1).alias("best")))
    ranked = asked.join(best, "node").select("query_id", F.posexplode(F.slice(
        F.filter("best", lambda e: e["id"] != F.col("query_id")), 1, k)).alias("place", "e"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("e.id").alias("vec_id"),
                         (-F.col("e.s")).alias("score"))


def inner_product(a: str, b: str, kind: str) -> Column:
    """Inner product of two array columns whose components have type ``kind``."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast(kind), lambda total, x: total + x)


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """A list column of equally long vectors as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1 if len(column) else 0).astype(dtype, copy=False)

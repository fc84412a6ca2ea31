"""Resharding that moves the fewest bytes, planned as a minimum-cost flow.

Old shards are sources with their bytes, new shards are sinks with their
capacities; a byte that keeps its shard number costs nothing, any other costs
one. The cheapest flow says how many bytes go from where to where. The rows of
each old shard stand in a fixed order, cut into blocks of bounded size; the
flow cuts that order into stretches, one for each new shard.

Equal texts stand beside each other and stay together. Only a text whose copies
alone take more of a shard than the permitted imbalance is spread, so that it can
neither fill a task nor unbalance a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaza.session import RoundTables, scratch_path

BLOCK_BYTES = 16 << 20
# Blocks of an old shard; bounds the tables of block sizes that are broadcast.
MAX_BLOCKS = 100_000


@dataclass(frozen=True)
class Stretch:
    """Bytes [first, last) of an old shard, in row order, that go to a new one."""

    old: int
    first: int
    last: int
    new: int


def minimum_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units sent from each source to each sink at the lowest total cost.

    Successive cheapest augmenting paths (Bellman-Ford) over the graph of
    shards. ``capacity`` must hold the whole supply.
    """
    sources, sinks = len(supply), len(capacity)
    flow = [[0] * sinks for _ in supply]
    left, room = list(supply), list(capacity)
    if sum(left) > sum(room):
        raise ValueError("the new shards cannot hold the old ones")
    while any(left):
        distance = [0 if left[i] else float("inf") for i in range(sources)] + [float("inf")] * sinks
        before = [-1] * (sources + sinks)
        changed = True
        while changed:
            changed = False
            for i in range(sources):
                for j in range(sinks):
                    if distance[i] + cost[i][j] < distance[sources + j]:
                        distance[sources + j], before[sources + j], changed = distance[i] + cost[i][j], i, True
                    if flow[i][j] and distance[sources + j] - cost[i][j] < distance[i]:
                        distance[i], before[i], changed = distance[sources + j] - cost[i][j], sources + j, True
        end = min((j for j in range(sinks) if room[j]), key=lambda j: distance[sources + j])
        path, at = [], sources + end
        while before[at] >= 0:
            path.append((before[at], at))
            at = before[at]
        sent = min([left[at], room[end], *[flow[b][a - sources] for a, b in path if a >= sources]])
        for a, b in path:
            if a < sources:
                flow[a][b - sources] += sent
            else:
                flow[b][a - sources] -= sent
        left[at] -= sent
        room[end] -= sent
    return flow


def plan_stretches(sizes: dict[int, int], shards: int) -> list[Stretch]:
    """Equal capacities for ``shards`` new shards, filled by the cheapest flow."""
    old = sorted(sizes)
    total = sum(sizes.values())
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = minimum_cost_flow([sizes[i] for i in old], capacity, [[int(i != j) for j in range(shards)] for i in old])
    stretches = []
    for i, sent in zip(old, flow, strict=True):
        at = 0
        for j in sorted(range(shards), key=lambda j: (j != i, j)):
            if sent[j]:
                stretches.append(Stretch(i, at, at + sent[j], j))
                at += sent[j]
    return stretches


def _stretch_target(stretches: list[Stretch], last_byte: Column) -> Column:
    target = F.lit(None).cast("int")
    for s in stretches:
        target = F.when((F.col("old_shard") == s.old) & (last_byte > s.first) & (last_byte <= s.last),
                        F.lit(s.new)).otherwise(target)
    return target


def reshard(docs: DataFrame, old_shard: Column, shards: int = 8, doc_id: str = "doc_id", text: str = "text",
            imbalance: float = 0.05) -> DataFrame:
    """Move ``docs`` from the shards of ``old_shard`` to ``shards`` equal ones.

    Rows of every shard that gives or takes rows are written as one folder per
    new shard under the work folder; other shards keep their files. Returns all
    rows with ``old_shard``, ``shard``, ``size`` (bytes of the text plus one) and
    ``slot`` (place in the shard, from 0 without gaps). These columns are replaced
    if ``docs`` has them. A null text has size one; a null old shard counts as 0.
    ``imbalance`` is the share of a shard's bytes by which shards may differ. Rows
    that are equal in id and text have no fixed order among their slots.
    """
    tables = RoundTables(docs.sparkSession, "resharding")
    hashed = F.xxhash64(F.col(text))
    sized = (docs.drop("old_shard", "shard", "size", "slot")
             .withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1)
             .withColumn("old_shard", F.coalesce(old_shard, F.lit(0)).cast("int")))
    sizes = {r[0]: r[1] for r in sized.groupBy("old_shard").agg(F.sum("size")).collect()}
    total = sum(sizes.values())
    # At most shards / imbalance texts can be this large.
    popular = [r[0] for r in sized.groupBy(hashed.alias("h")).agg(F.sum("size").alias("n"))
               .where(F.col("n") > imbalance * total / shards).select("h").collect()]
    block_bytes = max(BLOCK_BYTES, total // MAX_BLOCKS)
    order = F.when(hashed.isin(popular), F.xxhash64(F.col(doc_id), F.lit(1))).otherwise(hashed) if popular else hashed
    blocks = total // block_bytes + 1
    placed = sized.withColumn("__order", order).withColumn("__block", F.pmod(F.xxhash64("__order"), F.lit(blocks)))
    within = Window.partitionBy("old_shard").orderBy("__block")
    before = tables.keep(placed.groupBy("old_shard", "__block").agg(F.sum("size").alias("n"))
                         .select("old_shard", "__block", (F.sum("n").over(within) - F.col("n")).alias("__before")))

    stretches = plan_stretches(sizes, shards)
    touched = sorted({n for s in stretches if s.old != s.new for n in (s.old, s.new)})
    # Rows of equal order share the running sum, so they go to the same shard.
    block = Window.partitionBy("old_shard", "__block")
    target = (placed.withColumn("__last", F.sum("size").over(block.orderBy("__order")))
              .join(F.broadcast(before), ["old_shard", "__block"])
              .withColumn("shard", _stretch_target(stretches, F.col("__before") + F.col("__last"))))
    ranked = target.withColumn("__rank", F.row_number().over(
        Window.partitionBy("old_shard", "__block").orderBy("__order", doc_id))).drop("__last", "__before", "__order")
    kept = sorted({s.new for s in stretches} - set(touched))
    if touched:
        path = scratch_path(docs.sparkSession, "shards")
        ranked.where(F.col("shard").isin(touched)).write.partitionBy("shard").parquet(path)
        written = docs.sparkSession.read.parquet(path)
        ranked = written.unionByName(ranked.where(F.col("shard").isin(kept))) if kept else written
    # A block that is cut between shards starts each part's ranks anew.
    parts = tables.keep(ranked.groupBy("shard", "old_shard", "__block")
                        .agg(F.count("*").alias("n"), F.min("__rank").alias("__low")))
    filled = Window.partitionBy("shard").orderBy("old_shard", "__block")
    starts = parts.select("shard", "old_shard", "__block",
                          (F.sum("n").over(filled) - F.col("n") - F.col("__low")).alias("__shift"))
    return (ranked.join(F.broadcast(starts), ["shard", "old_shard", "__block"])
            .withColumn("slot", F.col("__rank") + F.col("__shift")).drop("__rank", "__shift", "__block"))

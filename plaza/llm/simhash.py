"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint holds one bit for each bit position that is set in more than
half of the hashes of a text's word shingles. Two fingerprints are linked if
they differ in at most ``RADIUS`` bits.

Links are found with covering masks (Pagh, "Locality-sensitive hashing without
false negatives", 2016): every bit position gets a vector of ``RADIUS + 1``
bits, and each non-zero vector v makes one table that keeps the positions with
an odd inner product with v. Any ``RADIUS`` differing positions are all dropped
by some table, so a linked pair always shares a key there.

Equal fingerprints become one row first. A key shared by two fingerprints is
checked at once. Fingerprints of more crowded keys meet at common neighbours:
two fingerprints are within two bits exactly if some 64-bit value is within
one bit of both, and no value has more than 65 such fingerprints. So no pairs
are formed within a crowded key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plaza.llm.byte_text import LOWER
from plaza.operators.iterative import connected_components
from plaza.session import RoundTables

RADIUS = 2
BITS = 64
SHINGLE_WORDS = 3
_LOWER = bytes(LOWER)


def covering_masks() -> list[int]:
    """The seven bit masks of the tables for two differing bits."""
    vectors = [1 + position % 7 for position in range(BITS)]
    return [sum(1 << position for position in range(BITS) if bin(vectors[position] & v).count("1") % 2)
            for v in range(1, 1 << RADIUS + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as an unsigned number; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(len(words) - shingle_words + 1, 1)
    view = memoryview(joined)
    hashes = np.array([xxh64_intdigest(view[a:b], 42) for a, b in
                       zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, last, 1 << 15):
        bits = np.unpackbits(hashes[part:part + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column) -> Column:
    """SimHash of whole texts as a long; null counts as empty."""

    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            values = [text_fingerprint(t) if t else 0 for t in column.cast(pa.large_binary()).to_pylist()]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(simhash, "long")(text)


def fingerprint_links(nodes: DataFrame, tables: RoundTables) -> DataFrame:
    """Links (a, b) between ``nodes`` (node, fp: distinct) that reach every
    fingerprint within ``RADIUS`` bits of another; transitively, not pair by pair."""
    member = F.struct("fp", "node")
    keyed = nodes.select(member.alias("m"), F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(_signed(mask))) for mask in covering_masks()])).alias("table", "key"))
    shared = tables.keep(keyed.groupBy("table", "key")
                         .agg(F.count("*").alias("n"), F.min("m").alias("low"), F.max("m").alias("high"))
                         .where("n > 1"))
    pairs = (shared.where("n = 2")
             .where(F.bit_count(F.col("low.fp").bitwiseXOR(F.col("high.fp"))) <= RADIUS)
             .select(F.col("low.node").alias("a"), F.col("high.node").alias("b")))
    crowded = keyed.join(shared.where("n > 2").select("table", "key"), ["table", "key"], "left_semi").select("m.*").distinct()
    around = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(BITS)])
    meetings = (crowded.select("node", F.explode(around).alias("point")).groupBy("point")
                .agg(F.collect_list("node").alias("met")).where(F.size("met") > 1))
    met = meetings.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b")
    return pairs.unionByName(met).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that is reached over links, the row's own
    included. Texts without words have fingerprint 0 and are linked like any
    other. A row without an id keeps its fingerprint, joins no component of its
    own and takes that of its fingerprint, if a row with an id shares it. Rows
    with equal ids stay separate rows; links lead through all of them.
    """
    tables = RoundTables(docs.sparkSession, "simhash")
    marked = tables.keep(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                     fingerprint(F.col(text).cast("string")).alias("fp")))
    nodes = tables.keep(marked.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")))
    links = fingerprint_links(nodes, tables)
    # The same id can stand for several fingerprints when ids repeat.
    both = links.select(F.col("a").alias("user_id"), F.col("b").alias("friend_id")).unionByName(
        links.select(F.col("b").alias("user_id"), F.col("a").alias("friend_id")))
    both = tables.keep(both.distinct())
    roots = connected_components(both.select("user_id").distinct(), both)
    placed = tables.keep(nodes.join(roots, nodes.node == roots.user_id, "left")
                         .select("fp", F.coalesce("component_id", "node").alias("component_id")))
    return (marked.join(placed, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))

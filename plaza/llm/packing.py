"""Packing of tokenised documents into sequences of fixed length.

Every document is its token ids and an end id. It is cut into full sequences
and a rest. The rests are packed by shortest-pack-first over the histogram of
their lengths (Krell, Kosec, Perez and Fitzgibbon, 2021): lengths are placed
longest first, each into the pack that is emptiest so far, and only the counts
of equal packs are kept. The histogram has at most one entry for each length,
so the plan is small however many documents there are. The rests are then
numbered within their length, and their number leads to their pack.
"""

from __future__ import annotations

import heapq
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaza.llm.tokenizer import loaded, ship_vocabulary
from plaza.session import RoundTables

SEQUENCE_TOKENS = 1024
END_ID = 0
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "task string, number long")


@dataclass(frozen=True)
class Packs:
    """``count`` equal packs that hold pieces of these lengths."""

    lengths: tuple[int, ...]
    count: int


def plan_packs(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Packs]:
    """Shortest-pack-first packing of ``{length: pieces}`` into packs of ``size``."""
    open_packs: list[tuple[int, int, tuple[int, ...], int]] = []
    order = 0

    def add(lengths: tuple[int, ...], count: int) -> None:
        nonlocal order
        if count:
            order += 1
            heapq.heappush(open_packs, (sum(lengths) - size, order, lengths, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and -open_packs[0][0] >= length:
                _, _, lengths, count = heapq.heappop(open_packs)
                # One piece each; then these packs wait their turn by what room is left.
                used = min(left, count)
                add((*lengths, length), used)
                add(lengths, count - used)
                left -= used
            else:
                room = size // length
                add((length,) * room, left // room)
                add((length,) * (left % room), 1 if left % room else 0)
                left = 0
    return [Packs(lengths, count) for _, _, lengths, count in sorted(open_packs, key=lambda p: p[1])]


def _tokenize(vocabulary: Broadcast, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        task, numbers = uuid.uuid4().hex, np.zeros(size + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.append(bpe.encode(text.as_py() or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append((doc_id.as_py(), start, len(piece), zlib.crc32(piece), len(ids),
                                 numbers[len(piece)]))
                    numbers[len(piece)] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, pa.int64()) for c in columns[:5]], pa.array([task] * len(rows), pa.string()),
                 pa.array(columns[5], pa.int64())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "number"])
    return run


class _Slots:
    """Ranks of each length to (sequence, offset), from the packing plan."""

    def __init__(self, packs: list[Packs]):
        taken: dict[int, int] = {}
        first, rows = 0, []
        for pack in packs:
            offset = 0
            for length in pack.lengths:
                rank = taken.get(length, 0)
                rows.append((length, rank, first - rank, offset))
                taken[length] = rank + pack.count
                offset += length
            first += pack.count
        rows.sort()
        self.sequences = first
        table = np.array(rows, np.int64).reshape(-1, 4)
        self.keys = (table[:, 0] << 48) + table[:, 1]
        self.shift, self.offset = table[:, 2], table[:, 3]

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (length << 48) + rank, "right") - 1
        return self.shift[at] + rank, self.offset[at]


def _place(slots: _Slots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = slots.place(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in kept], pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset. Null texts count as empty, so
    every row gives at least the end id. Pieces of one sequence follow each
    other without a gap from offset 0. Only doc_id and text are read; rows with
    equal or null ids are packed as documents of their own.
    """
    spark = docs.sparkSession
    tables = RoundTables(spark, "packing")
    vocabulary = ship_vocabulary(spark, vocabulary_path)
    pieces = tables.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                         .mapInArrow(_tokenize(vocabulary, size), PIECE_SCHEMA))
    counts = tables.keep(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _Slots(plan_packs(histogram, size))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = tables.keep(counts.select("length", "task", before.alias("before")))
    ranked = pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("number")).alias("rank"))
    return ranked.mapInArrow(_place(slots), "doc_id long, start long, length long, ids_crc32 long, "
                                            "doc_tokens long, sequence_id long, offset long")

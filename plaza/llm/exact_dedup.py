"""Exact duplicates by Grace hash partitioning.

Each task first folds the copies among its own texts, so that a text which a
third of all rows repeat leaves a task once. The texts that are left are written
as a spill table and partitioned by a hash of their digest. Buckets whose
different texts need too much memory are written and partitioned again, with
another hash, until each fits a hash table. That table (a Python dict, which
is one with open addressing) compares complete texts; a digest alone never makes
two texts equal.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaza.session import RoundTables

# Bytes of different texts that one hash table may hold.
TABLE_BYTES = 8 << 20
# Rows that become Python objects at a time.
ROWS = 512

_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")
# Rows of documents and rows of texts stand in one spill table; the latter have ``__text``.
_GROUPED = [T.StructField("__row", T.LongType()), T.StructField("__part", T.LongType())]
_FOLDED = [T.StructField("__text", T.BinaryType()), T.StructField("__digest", T.BinaryType()), T.StructField("__bytes", T.LongType()),
           T.StructField("__n", T.LongType())]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def one_spaced(text: bytes) -> bytes:
    """Each run of ASCII white space as one space."""
    text = text.translate(_TO_SPACE)
    return _SPACES.sub(b" ", text) if b"  " in text else text


def _smaller(a: tuple, b: tuple) -> tuple:
    """The (id, row) that comes first; rows without an id come last."""
    return min(a, b, key=lambda x: (x[0] is None, x[0], x[1]) if x[0] is not None else (True, 0, x[1]))


def _fold_copies(carried: list[str], doc_id: str, text: str, table_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = part = TaskContext.get().partitionId() << 40
        table: dict[bytes, list] = {}
        held, schema = 0, None

        def folded() -> pa.RecordBatch:
            entries = list(table.values())
            columns = {name: pa.nulls(len(entries), schema.field(name).type) for name in carried}
            columns[doc_id] = pa.array([e[2][0] for e in entries], schema.field(doc_id).type)
            return pa.RecordBatch.from_pydict({
                **columns, "__row": pa.array([e[2][1] for e in entries], pa.int64()), "__part": pa.array([e[0] for e in entries], pa.int64()),
                "__text": pa.array(list(table), pa.binary()), "__digest": pa.array([hashlib.sha256(t).digest() for t in table], pa.binary()),
                "__bytes": pa.array([len(t) for t in table], pa.int64()), "__n": pa.array([e[1] for e in entries], pa.int64())})

        for batch in _slices(batches):
            schema, parts, first = batch.schema, [], row
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            for i, raw in zip(batch.column(doc_id).to_pylist(), texts, strict=True):
                content = one_spaced(raw or b"")
                entry = table.get(content)
                if entry is None:
                    entry = table[content] = [part, 0, (i, row)]
                    part, held = part + 1, held + len(content)
                entry[1], entry[2] = entry[1] + 1, _smaller(entry[2], (i, row))
                parts.append(entry[0])
                row += 1
            size = len(parts)
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in carried}, "__row": pa.array(range(first, row), pa.int64()),
                "__part": pa.array(parts, pa.int64()), "__text": pa.nulls(size, pa.binary()), "__digest": pa.nulls(size, pa.binary()),
                "__bytes": pa.nulls(size, pa.int64()), "__n": pa.nulls(size, pa.int64())})
            if held > table_bytes:
                yield folded()
                table, held = {}, 0
        if table:
            yield folded()

    return run


def _match_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group of every part of a bucket: its first row, its size and its digest."""
    table: dict[bytes, int] = {}
    parts, groups, sizes, firsts, digests = [], [], [], [], []
    id_type = None
    for batch in _slices(batches):
        id_type = batch.schema.field("id").type
        for part, text, digest, n, i, row in zip(*(batch.column(c).to_pylist() for c in ("part", "text", "digest", "n", "id", "row")),
                                                 strict=True):
            group = table.setdefault(text, len(table))
            if group == len(sizes):
                sizes.append(0)
                firsts.append((i, row))
                digests.append(digest)
            sizes[group] += n
            firsts[group] = _smaller(firsts[group], (i, row))
            parts.append(part)
            groups.append(group)
    yield pa.RecordBatch.from_pydict({
        "__part": pa.array(parts, pa.int64()), "keep_id": pa.array([firsts[g][0] for g in groups], id_type),
        "__keep": pa.array([firsts[g][1] for g in groups], pa.int64()), "group_size": pa.array([sizes[g] for g in groups], pa.int64()),
        "__digest": pa.array([digests[g] for g in groups], pa.binary())})


def bucketed(texts: DataFrame, tables: RoundTables, table_bytes: int) -> DataFrame:
    """``texts`` (digest, bytes, ...) with ``level`` and ``bucket``, such that the
    different texts of a bucket fit ``table_bytes`` or are just one text."""
    level, fitting = 0, None
    while True:
        total = texts.agg(F.sum("bytes")).first()[0] or 0
        buckets = 2 * total // table_bytes + 1
        keyed = (texts.withColumn("level", F.lit(level))
                 .withColumn("bucket", F.pmod(F.xxhash64("digest", F.lit(level)), F.lit(buckets))))
        sizes = (keyed.groupBy("bucket", "digest").agg(F.max("bytes").alias("bytes")).groupBy("bucket")
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("texts")))
        large = tables.keep(sizes.where((F.col("bytes") > table_bytes) & (F.col("texts") > 1)).select("bucket"))
        done = large.isEmpty()
        fits = keyed if done else keyed.join(large, "bucket", "left_anti").select(keyed.columns)
        fitting = fits if fitting is None else fitting.unionByName(fits)
        if done:
            return fitting
        texts = tables.keep(keyed.join(large, "bucket", "left_semi").drop("bucket", "level"))
        level += 1


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = False,
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when they are identical after each run of white space became
    one space; null counts as empty. Added are ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` (true for one row of each group, one that has
    ``keep_id``) and ``text_sha256`` of the text so spaced; columns of these names
    are replaced. The other columns stay, the text itself only with ``with_text``.
    Rows without an id come last in their group.
    """
    tables = RoundTables(docs.sparkSession, "exact-dedup")
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    carried = [c for c in docs.columns if with_text or c != text]
    schema = T.StructType([*docs.select(carried).schema.fields, *_GROUPED, *_FOLDED])
    needed = docs.select(*dict.fromkeys([*carried, doc_id, text])).withColumn(text, F.col(text).cast("string"))
    spilled = tables.keep(needed.mapInArrow(_fold_copies(carried, doc_id, text, table_bytes), schema))
    texts = spilled.where("__text is not null").select(
        F.col(doc_id).alias("id"), F.col("__row").alias("row"), F.col("__part").alias("part"), F.col("__text").alias("text"),
        F.col("__digest").alias("digest"), F.col("__bytes").alias("bytes"), F.col("__n").alias("n"))
    id_type = docs.schema[doc_id].dataType.simpleString()
    groups = tables.keep(bucketed(texts, tables, table_bytes).groupBy("level", "bucket").applyInArrow(
        _match_texts, f"__part long, keep_id {id_type}, __keep long, group_size long, __digest binary"))
    return (spilled.where("__text is null").select(*carried, "__row", "__part").join(groups, "__part")
            .select(*carried, "keep_id", "group_size", (F.col("__row") == F.col("__keep")).alias("kept"),
                    F.lower(F.hex("__digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest id."""
    return exact_groups(docs, doc_id, text, with_text=True).where("kept").select(*docs.columns)

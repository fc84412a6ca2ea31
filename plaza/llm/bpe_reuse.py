"""BPE encoding that encodes text shared between documents once.

Texts are cut into content-defined chunks: a cut is made wherever a rolling
hash over the bytes before it ends in zeros, so equal passages get equal
chunks wherever they stand. Chunks that occur more than once are encoded
once. A document with such chunks is put together from their ids; around each
join the text between the nearest word starts, where any encoding splits, is
encoded again, so the ids are those of the whole text.

Which chunks are shared is told to the tasks by a bitmap of fixed size. When it
fills up on very large corpora, more chunks are looked up than needed; the
result stays the same.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from plaza.llm.byte_text import SpanHasher, text_runs
from plaza.llm.tokenizer import ByteBpe, loaded, ship_vocabulary
from plaza.session import RoundTables

WINDOW_BYTES = 32
CHUNK_BYTES = 1024
BITMAP_WORDS = 1 << 17

# A space or line break after visible ASCII: every encoding splits before it.
_WORD_START = re.compile(rb"[!-~](?=[ \n])")


def chunk_spans(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(row, start) of every chunk of a run of texts; one ends where the next starts."""
    starts, filled = offsets[:-1], np.diff(offsets) > 0
    if len(data) <= WINDOW_BYTES:
        return np.flatnonzero(filled), starts[filled]
    end = np.arange(WINDOW_BYTES, len(data))
    cut = end[(SpanHasher(data)(end - WINDOW_BYTES, end) & np.uint64(chunk_bytes - 1)) == 0]
    cut = cut[data[cut] & 0xC0 != 0x80]  # between characters
    row = np.searchsorted(offsets, cut, "right") - 1
    inside = cut - offsets[row] >= WINDOW_BYTES
    at = np.unique(np.concatenate([starts[filled], cut[inside]]))
    return np.searchsorted(offsets, at, "right") - 1, at


def _chunks(column: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """(row, chunks) of every text that is not empty."""
    for first, offsets, data in text_runs(column):
        row, start = chunk_spans(data, offsets, chunk_bytes)
        end = np.append(start[1:], len(data))
        raw = data.tobytes()
        for r, lo, hi in zip(*np.unique(row, return_index=True),
                             np.append(np.flatnonzero(np.diff(row)) + 1, len(row)), strict=True):
            yield first + int(r), [raw[a:b] for a, b in zip(start[lo:hi].tolist(), end[lo:hi].tolist(), strict=True)]


def _count_chunks(chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(xxh3_128_digest(c) for _, chunks in _chunks(batch.column(0), chunk_bytes) for c in chunks)
            yield pa.RecordBatch.from_pydict({"hash": list(seen), "n": list(seen.values())},
                                             pa.schema([("hash", pa.binary()), ("n", pa.int64())]))
    return run


class _SharedChunks:
    """Bitmap over the first bytes of chunk hashes."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def __contains__(self, digest: bytes) -> bool:
        bit = int.from_bytes(digest[:4], "big") % (64 * len(self.words))
        return bool(self.words[bit // 64] >> np.uint64(bit % 64) & np.uint64(1))


def _shared_bitmap(shared: DataFrame) -> _SharedChunks:
    bit = F.conv(F.substring(F.hex("hash"), 1, 8), 16, 10).cast("long") % (64 * BITMAP_WORDS)
    rows = (shared.select(bit.alias("bit"))
            .groupBy(F.floor(F.col("bit") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).collect())
    words = np.zeros(BITMAP_WORDS, np.int64)
    for r in rows:
        words[r["word"]] = r["bits"]
    return _SharedChunks(words.view(np.uint64))


class _Digests:
    """Result columns of one encoded text."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.names = bpe, [str(i) for i in range(len(bpe.token_bytes))]

    def __call__(self, ids: np.ndarray) -> tuple[int, str, str]:
        listed = ",".join(map(self.names.__getitem__, ids.tolist()))
        return (len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                hashlib.sha256(self.bpe.decode(ids)).hexdigest())


_PIECES = pa.list_(pa.struct([("hash", pa.binary()), ("text", pa.binary())]))
_ENCODED = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _encode_or_cut(vocabulary: Broadcast, shared: _SharedChunks, chunk_bytes: int):
    """Encode texts without shared chunks; cut the others into shared chunks and the text between."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        digests, task = _Digests(bpe), uuid.uuid4().hex
        for number, batch in enumerate(batches):
            done: list = [None] * batch.num_rows
            pieces: list = [None] * batch.num_rows
            for r, chunks in _chunks(batch.column("text"), chunk_bytes):
                marked = [h if (h := xxh3_128_digest(c)) in shared else None for c in chunks]
                if not any(marked):
                    done[r] = digests(bpe.encode(b"".join(chunks).decode()))
                    continue
                cut: list[dict] = []
                for h, c in zip(marked, chunks, strict=True):
                    if h is None and cut and cut[-1]["hash"] is None:
                        cut[-1]["text"] += c
                    else:
                        cut.append({"hash": h, "text": c})
                pieces[r] = cut
            empty = digests(np.zeros(0, np.uint32))
            rows = [d if d or p else empty for d, p in zip(done, pieces, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f"{task}-{number}-{r}" for r in range(batch.num_rows)], pa.string()),
                 *[pa.array([d and d[i] for d in rows], kind) for i, kind in
                   enumerate((pa.int64(), pa.string(), pa.string()))], pa.array(pieces, _PIECES)],
                ["doc_id", "row", "n_tokens", "ids_sha256", "decoded_sha256", "pieces"])
    return run


def _encode_chunks(vocabulary: Broadcast):
    """Ids of each chunk from its first to its last word start, and the text around."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        width = "<u2" if len(bpe.token_bytes) <= 1 << 16 else "<u4"
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = _WORD_START.search(text)
                if not found:
                    rows.append((text, None, b""))
                    continue
                first = last = found.end()
                for space in (b" ", b"\n"):
                    at = text.rfind(space)
                    while at > last and not 33 <= text[at - 1] <= 126:
                        at = text.rfind(space, 0, at)
                    last = max(last, at)
                ids = bpe.encode(text.decode())
                ends = np.cumsum(bpe.token_bytes[ids])
                lo, hi = np.searchsorted(ends, [first, last]) + 1
                if ends[lo - 1] != first or ends[hi - 1] != last:
                    rows.append((text, None, b""))  # no split where one must be: encode it in its place
                    continue
                rows.append((text[:first], ids[lo:hi].astype(width).tobytes(), text[last:]))
            heads, ids, tails = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), *[pa.array(c, pa.binary()) for c in (heads, ids, tails)]],
                ["hash", "head", "ids", "tail"])
    return run


def _join_chunks(vocabulary: Broadcast):
    """Ids of whole texts from the parts of their pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        digests = _Digests(bpe)
        width = "<u2" if len(bpe.token_bytes) <= 1 << 16 else "<u4"
        for batch in batches:
            rows = []
            for parts in batch.column("parts"):
                ids, open_text = [], []
                for part in parts.as_py():
                    open_text.append(part["head"])
                    if part["ids"] is not None:
                        ids.append(bpe.encode(b"".join(open_text).decode()))
                        ids.append(np.frombuffer(part["ids"], width).astype(np.uint32))
                        open_text = [part["tail"]]
                ids.append(bpe.encode(b"".join(open_text).decode()))
                rows.append(digests(np.concatenate(ids)))
            columns = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every row.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256 (UTF-8 of the ids decoded again). Null texts count as empty.
    ``chunk_bytes``, a power of two, is the mean length of a chunk. Rows are
    encoded one by one, also if their ids are null or repeat.
    """
    spark = docs.sparkSession
    tables = RoundTables(spark, "bpe-reuse")
    vocabulary = ship_vocabulary(spark, vocabulary_path)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = _shared_bitmap(docs.select("text").mapInArrow(_count_chunks(chunk_bytes), "hash binary, n long")
                            .groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"))
    rows = tables.keep(docs.mapInArrow(
        _encode_or_cut(vocabulary, shared, chunk_bytes),
        f"doc_id long, row string, {_ENCODED}, pieces array<struct<hash: binary, text: binary>>"))
    pieces = rows.where("pieces is not null").select("doc_id", "row", F.posexplode("pieces").alias("place", "piece")) \
        .select("doc_id", "row", "place", "piece.hash", "piece.text")
    encoded = tables.keep(pieces.where("hash is not null").select("hash", "text").dropDuplicates(["hash"])
                          .mapInArrow(_encode_chunks(vocabulary), "hash binary, head binary, ids binary, tail binary"))
    found = pieces.where("hash is not null").drop("text").join(encoded, "hash").drop("hash")
    between = pieces.where("hash is null").select(
        "doc_id", "row", "place", F.col("text").alias("head"), F.lit(None).cast("binary").alias("ids"),
        F.lit(None).cast("binary").alias("tail"))
    joined = (found.unionByName(between).groupBy("row")
              .agg(F.first("doc_id").alias("doc_id"),
                   F.array_sort(F.collect_list(F.struct("place", "head", "ids", "tail"))).alias("parts"))
              .select("doc_id", "parts").mapInArrow(_join_chunks(vocabulary), f"doc_id long, {_ENCODED}"))
    return rows.where("pieces is null").select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").unionByName(joined)

"""Documents drawn by how much their words resemble those of a target corpus.

Features are runs of one to three words, hashed by crc32 into buckets. A document
weighs as much as its buckets are commoner in the target than in the corpus, and
a sample is drawn by weight plus Gumbel noise (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).

No run of words is ever spelled out. The different words of a stretch of texts,
bounded by spaces, form an Aho-Corasick dictionary in which each carries the crc32
and the length of its bytes. The automaton emits these payloads in text order, and
the crc32 of neighbours is composed from theirs: appending n bytes is a linear
map of a checksum, kept as a table for every length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.llm.byte_text import BYTE_KIND, LOWER, WORD, text_runs
from plaza.operators.ordered import global_rank
from plaza.session import RoundTables

BUCKETS = 10_000
LONGEST_RUN = 3
# Texts that share a dictionary.
RUN_BYTES = 4 << 20

# ASCII lower-cased; every byte that is not part of a word becomes a space.
_WORDS_ONLY = bytes(int(LOWER[b]) if BYTE_KIND[b] == WORD else 32 for b in range(256))

# The checksum after one more zero byte, for each value of each of its four bytes.
_CHECKSUMS = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()


def _apply(table: np.ndarray, checksums: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """A linear map of checksums; ``at`` chooses among maps laid end to end."""
    out = table[at + (checksums & 255)]
    for byte in (1, 2, 3):
        out = out ^ table[at + 256 * byte + ((checksums >> np.uint32(8 * byte)) & 255)]
    return out


@lru_cache(maxsize=64)
def _doubled(power: int) -> np.ndarray:
    """The map for 2^power appended bytes."""
    if power:
        half = _doubled(power - 1)
        return _apply(half, half)
    # crc32 starts from all ones and is inverted at the end, which a zero byte's share is free of.
    zero_byte = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    return (_CHECKSUMS >> np.uint32(8)) ^ zero_byte[_CHECKSUMS & 255]


@lru_cache(maxsize=4096)
def appended(length: int) -> np.ndarray:
    """The map with which ``crc32(a + b) = map(crc32(a)) ^ crc32(b)`` for all b of ``length`` bytes."""
    table = _CHECKSUMS
    for power in range(length.bit_length()):
        if length >> power & 1:
            table = _apply(_doubled(power), table)
    return table


def word_payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word of the texts, in order: (text, crc32 of the word, crc32 with a
    space before it, place of its length in ``maps``), and ``maps`` themselves."""
    joined = b" " + b" ".join(t.translate(_WORDS_ONLY) for t in texts) + b" "
    words = list(set(joined.split()))
    if not words:
        nothing = np.zeros(0, np.uint32)
        return np.zeros(0, np.int64), nothing, nothing, np.zeros(0, np.int64), nothing
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        # One character for each byte; the spaces keep words from matching inside others.
        dictionary.add_word(f" {word.decode('latin-1')} ", i)
    dictionary.make_automaton()
    hits = np.fromiter(chain.from_iterable(dictionary.iter(joined.decode("latin-1"))), np.int64).reshape(-1, 2)
    lengths, length_at = np.unique([len(w) + 1 for w in words], return_inverse=True)
    maps = np.concatenate([appended(int(n)) for n in lengths])
    alone = np.array([crc32(w) for w in words], np.uint32)
    spaced = np.array([crc32(b" " + w) for w in words], np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    which = hits[:, 1]
    return np.searchsorted(ends, hits[:, 0] - 1, "right"), alone[which], spaced[which], 1024 * length_at[which], maps


def feature_buckets(texts: list[bytes], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of all single words, then of all pairs, then of all triples."""
    row, alone, spaced, length, maps = word_payloads(texts)
    checksum = alone
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            # Runs one word longer: each run so far, where the next word is of the same text.
            checksum = _apply(maps, checksum[:-1], length[size - 1:]) ^ spaced[size - 1:]
        same = row[size - 1:] == row[:len(row) - size + 1] if len(row) >= size else np.zeros(0, bool)
        if not len(same):
            return
        yield row[size - 1:][same], (checksum[same] % np.uint32(buckets)).astype(np.int64)


def _texts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    for first, offsets, data in text_runs(column, RUN_BYTES):
        raw = data.tobytes()
        yield first, [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all texts (one column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in _texts(batch.column(0)):
                for _, bucket in feature_buckets(part, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    counts = np.zeros(buckets, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target over corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """``struct<n_words, n_features, weight>`` of whole texts; null has no words."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            words, features, weight = (np.zeros(len(column), np.int64) for _ in range(3))
            for first, part in _texts(column):
                at = slice(first, first + len(part))
                for size, (row, bucket) in enumerate(feature_buckets(part, len(gains)), 1):
                    n = np.bincount(row, minlength=len(part))
                    words[at] += n if size == 1 else 0
                    features[at] += n
                    # Sums of whole numbers below 2^53 are exact.
                    weight[at] += np.bincount(row, gains[bucket], len(part)).astype(np.int64)
            yield pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weight)],
                                             ["n_words", "n_features", "weight"])

    return F.arrow_udf(score, "struct<n_words: long, n_features: long, weight: long>")(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, from a digest of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its weight, and the places of those drawn.

    ``target`` has the wanted kind of texts in its column ``text``. Added are
    ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise) and ``rank``:
    1, 2, 3, ... by score for the ``percent`` drawn of the texts that have
    ``min_words``, ties to smaller ids, and null for all others. Columns of these
    names are replaced, the text is dropped. A missing id counts as an empty one.
    """
    tables = RoundTables(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs.select(F.col(text).cast("string"))),
                         bucket_counts(target.select(F.col("text").cast("string"))))
    added = ["n_words", "n_features", "weight", "score", "rank"]
    carried = [c for c in docs.columns if c not in (text, *added)]
    weighed = docs.select(*carried, text_weight(F.col(text).cast("string"), gains).alias("__w"))
    scored = tables.keep(weighed.select(*carried, "__w.*", (F.col("__w.weight") + gumbel_noise(F.col(doc_id), seed)).alias("score")))
    enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(enough).count() // 100
    ranked = global_rank(scored.where(enough), [F.desc("score"), F.asc(doc_id)], "rank", tables)
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))))

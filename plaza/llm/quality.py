"""Text quality scores from random-indexing word vectors and a small network.

Random indexing (Kanerva, Kristoferson and Holst, 2000) gives every word a
fixed sparse random vector and adds up the vectors of the words found beside
it anywhere in the corpus. A document is the mean of its words' vectors. A
two-layer network maps it to a probability, which a temperature fitted on
withheld rows calibrates.

Two vocabularies stand side by side. Every word and mark run has an index vector of
its own, drawn from its 64-bit hash, and a context vector; contexts are kept in a
table of fixed size, where rare words may share a place (hash embeddings, Svenstrup
et al., 2017). The second vocabulary is small and tells the form of a text: short
words and marks by name, longer words by letter case, length and whether they repeat
the word before. So the vectors have a fixed size however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.llm.byte_text import SpanHasher, WORD, text_runs, tokens
from plaza.llm.inputs import bounded_sample
from plaza.llm.vectors import matrix

VOCABULARY = 1024
FORMS, SHORT_WORDS = 64, 512
DIMENSIONS = 64
SEED = 7
# Places for context vectors of whole words, and their length (a power of two).
PLACES, WORD_DIMENSIONS = 1 << 15, 32
# Entries of +1 or -1 in a word's index vector.
SIGNS = 4


@dataclass(frozen=True)
class WordVectors:
    """Vectors of the forms, and context vectors of whole words by place."""

    forms: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, input scaling, the two layers and the temperature."""

    words: WordVectors
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple
    temperature: float


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, form code, hash) of every word and mark run, in text order."""
    row, start, end, kind = tokens(data, offsets)
    h = SpanHasher(data)(start, end)
    upper = np.append(0, np.cumsum((data >= 65) & (data <= 90)))
    lower = np.append(0, np.cumsum((data >= 97) & (data <= 122)))
    capitals, smalls = upper[end] - upper[start], lower[end] - lower[start]
    case = np.where(capitals == 0, 0, np.where(smalls == 0, 2 - (capitals == 1), np.where(capitals == 1, 1, 3)))
    size = end - start
    word = kind == WORD
    form = case + 4 * np.minimum(size // 3, 5)
    repeated = np.zeros(len(h), bool)
    repeated[1:] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
    code = np.where(word & (size <= 4), FORMS + h % np.uint64(SHORT_WORDS), form)
    code = np.where(word & repeated, 24 + form, code)
    marks = FORMS + SHORT_WORDS + h % np.uint64(VOCABULARY - FORMS - SHORT_WORDS)
    return row, np.where(word, code, marks).astype(np.int64), h


def _index_entries(h: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(dimension, sign) of each entry of the words' index vectors."""
    for entry in range(SIGNS):
        bits = h >> np.uint64(8 * entry + 16)
        yield (bits % np.uint64(WORD_DIMENSIONS)).astype(np.int64), 1.0 - 2.0 * (bits >> np.uint64(7) & np.uint64(1)).astype(float)


def _word_contexts(row: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Index vectors one and two words away, added up by the place of each word."""
    place = (h % np.uint64(PLACES)).astype(np.int64) * WORD_DIMENSIONS
    at, signs = [], []
    for dimension, sign in _index_entries(h):
        for gap in (1, 2):
            same = row[gap:] == row[:-gap]
            at += [(place[:-gap] + dimension[gap:])[same], (place[gap:] + dimension[:-gap])[same]]
            signs += [sign[gap:][same], sign[:-gap][same]]
    return np.bincount(np.concatenate(at), np.concatenate(signs), PLACES * WORD_DIMENSIONS)


def _index_vectors() -> np.ndarray:
    """One sparse vector of +1 and -1 for each vocabulary code."""
    rng = np.random.default_rng(SEED)
    vectors = np.zeros((VOCABULARY, DIMENSIONS), np.int64)
    for signs in (1, -1):
        for _ in range(4):
            vectors[np.arange(VOCABULARY), rng.integers(0, DIMENSIONS, VOCABULARY)] = signs
    return vectors


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum over a task's texts of the index vectors one and two words away:
    one row for each form code, then one for each place of a word."""
    beside, contexts = np.zeros(VOCABULARY * VOCABULARY, np.int64), np.zeros(PLACES * WORD_DIMENSIONS)
    for batch in batches:
        for _, offsets, data in text_runs(batch.column(0)):
            row, code, h = word_codes(data, offsets)
            contexts += _word_contexts(row, h)
            for gap in (1, 2):
                same = row[gap:] == row[:-gap]
                beside += np.bincount((code[:-gap] * VOCABULARY + code[gap:])[same], minlength=len(beside))
    counts = beside.reshape(VOCABULARY, VOCABULARY)
    forms = (counts + counts.T) @ _index_vectors()
    for first, sums in ((0, forms), (VOCABULARY, contexts.reshape(PLACES, WORD_DIMENSIONS).astype(np.int64))):
        seen = np.flatnonzero(np.abs(sums).sum(axis=1))
        ends = np.arange(len(seen) + 1, dtype=np.int32) * sums.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array((first + seen).astype(np.int32)),
                                          pa.ListArray.from_arrays(pa.array(ends), pa.array(sums[seen].ravel()))], ["code", "sums"])


def word_vectors(texts: DataFrame) -> WordVectors:
    """Unit-length vectors from every text (one column); the tables have a fixed size.

    That of a form is the direction of its context plus its own index vector, so
    that one without context still has a vector.
    """
    at = F.col("sums")
    added = (texts.mapInArrow(_context_sums, "code int, sums array<long>").groupBy("code")
             .agg(*[F.sum(F.get(at, d)).alias(f"v{d}") for d in range(DIMENSIONS)]).toArrow())
    sums = np.column_stack([added[f"v{d}"].fill_null(0).to_numpy() for d in range(DIMENSIONS)]).astype(float)
    code = added["code"].to_numpy()
    forms, contexts = np.zeros((VOCABULARY, DIMENSIONS)), np.zeros((PLACES, WORD_DIMENSIONS))
    forms[code[code < VOCABULARY]] = sums[code < VOCABULARY]
    contexts[code[code >= VOCABULARY] - VOCABULARY] = sums[code >= VOCABULARY, :WORD_DIMENSIONS]

    def unit(rows):
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    return WordVectors(unit(unit(forms) + unit(_index_vectors().astype(float))), unit(contexts).astype(np.float32))


def _document_vectors(column: pa.Array, words: WordVectors) -> np.ndarray:
    """Mean form vector, mean context vector and mean index vector of each text's
    words, side by side; zero for a text without words."""
    pooled = np.zeros((len(column), DIMENSIONS + 2 * WORD_DIMENSIONS))
    for first, offsets, data in text_runs(column):
        row, code, h = word_codes(data, offsets)
        rows = len(offsets) - 1
        for part in range(0, rows, 256):
            lo, hi = np.searchsorted(row, [part, part + 256])
            size = min(256, rows - part)
            near, out = row[lo:hi] - part, pooled[first + part:first + part + size]
            counts = np.bincount(near * VOCABULARY + code[lo:hi], minlength=size * VOCABULARY).reshape(size, VOCABULARY)
            total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
            out[:, :DIMENSIONS] = (counts / total) @ words.forms
            if lo == hi:
                continue
            texts, begins = np.unique(near, return_index=True)
            context = np.add.reduceat(words.contexts[(h[lo:hi] % np.uint64(PLACES)).astype(np.int64)], begins, dtype=np.float64)
            out[texts, DIMENSIONS:-WORD_DIMENSIONS] = context / total[texts]
            for dimension, sign in _index_entries(h[lo:hi]):
                own = np.bincount(near * WORD_DIMENSIONS + dimension, sign, size * WORD_DIMENSIONS)
                out[:, -WORD_DIMENSIONS:] += own.reshape(size, WORD_DIMENSIONS) / total
    return pooled


def document_vector(text: Column, words: WordVectors) -> Column:
    """Pooled word vectors as an array column."""

    def pool(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            vectors = _document_vectors(column, words)
            yield pa.ListArray.from_arrays(
                pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]), pa.array(vectors.ravel()))

    return F.arrow_udf(pool, "array<double>")(text)


def _logits(x: np.ndarray, layers: tuple) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, batch: int = 512,
                  rate: float = 0.005, decay: float = 1e-4) -> tuple:
    """Two layers (ReLU, then one logit) fitted to 0/1 targets by Adam."""
    rng = np.random.default_rng(SEED)
    layers = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(())]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(x), min(batch, len(x)))
        xb, yb = x[pick], y[pick]
        w1, b1, w2, b2 = layers
        inner = np.maximum(xb @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -40, 40))) - yb) / len(xb)
        back = np.outer(error, w2) * (inner > 0)
        slopes = [xb.T @ back + decay * w1, back.sum(axis=0), inner.T @ error + decay * w2, error.sum()]
        for i, slope in enumerate(slopes):
            m, v = moments[i]
            m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
            moments[i] = m, v
            layers[i] = layers[i] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the withheld labels are likeliest."""
    choices = np.geomspace(0.25, 8, 61)
    losses = [np.mean(np.logaddexp(0, logits / t) - y * logits / t) for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``docs``.

    Word vectors come from every text. The network is fitted on at most
    ``max_labelled`` labelled texts, chosen by a hash of the id; every fifth is
    kept back for the temperature. With labels of one kind only, every text
    gets that kind's share (0.5 without labels).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = word_vectors(docs.select("text"))
    chosen = bounded_sample(
        labels.where("quality in (0, 1) and doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")),
        "doc_id", max_labelled)
    rows = (docs.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", document_vector(F.col("text"), words).alias("vector"))
            .toArrow().sort_by("doc_id"))
    y = rows["quality"].to_numpy().astype(float)
    size = DIMENSIONS + 2 * WORD_DIMENSIONS
    mean, spread = np.zeros(size), np.ones(size)
    if len(rows) < 5 or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        flat = (np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
        return QualityModel(words, mean, spread, flat, 1.0)
    x = matrix(rows["vector"])
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / spread
    kept_back = np.arange(len(x)) % 5 == 4
    layers = train_network(x[~kept_back], y[~kept_back])
    return QualityModel(words, mean, spread, layers, fit_temperature(_logits(x[kept_back], layers), y[kept_back]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a whole text is good; null counts as empty."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            x = (_document_vectors(column, model.words) - model.mean) / model.spread
            z = _logits(x, model.layers) / model.temperature
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -40, 40))))

    return F.arrow_udf(score, "double")(text)

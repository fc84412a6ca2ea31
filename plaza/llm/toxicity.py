"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Labelled clean texts are not needed: a linear classifier over the presence of
words is trained with the non-negative positive-unlabelled risk (Kiryo, Niu,
du Plessis and Sugiyama, 2017). The unlabelled texts hold some toxic ones, so
their loss as clean texts is corrected by the class prior, and the corrected
part is kept from falling below zero.

A feature is a whole word or the first four or five bytes of one, ASCII
letters lower-cased. Every feature that several toxic texts hold is counted over
the whole corpus. The classifier weighs all whose number of toxic texts chance does
not explain, given how many features were looked at; a rare word that only toxic
texts hold is among them in a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.llm.byte_text import LOWER, WORD, SpanHasher, text_runs, tokens
from plaza.llm.inputs import bounded_sample

PREFIXES = (4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their weights; ``bias`` alone scores an empty text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature hash) of every word and word beginning, repeats included."""
    data = LOWER[data]
    row, start, end, kind = tokens(data, offsets)
    word = kind == WORD
    row, start, end = row[word], start[word], end[word]
    spans = SpanHasher(data)
    rows, hashes = [row], [spans(start, end)]
    for size in PREFIXES:
        longer = end - start > size
        rows.append(row[longer])
        hashes.append(spans(start[longer], start[longer] + size) ^ np.uint64(size))
    return np.concatenate(rows), np.concatenate(hashes)


class FeatureLookup:
    """Positions of hashes in a sorted feature list; most misses end at a bitmap."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self.known = np.zeros(1 << 20, bool)
        self.known[features >> np.uint64(44)] = True

    def present(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, feature position) pairs of a run of texts, by row."""
        row, h = word_features(data, offsets)
        maybe = self.known[h >> np.uint64(44)]
        row, h = row[maybe], h[maybe]
        if not len(self.features) or not len(h):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, h), len(self.features) - 1)
        found = self.features[at] == h
        pairs = np.unique(row[found].astype(np.int64) * len(self.features) + at[found])
        return pairs // len(self.features), pairs % len(self.features)


def _toxic_text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, offsets, data in text_runs(batch.column("text")):
            row, h = word_features(data, offsets)
            order = np.lexsort((h, row))
            row, h = row[order], h[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
            feature, n = np.unique(h[new], return_counts=True)
            yield pa.RecordBatch.from_pydict({"feature": feature.view(np.int64), "n": n.astype(np.int64)})


def _count_features(features: np.ndarray, sampled: np.ndarray):
    """For each task: in how many texts each feature occurs (one row a feature),
    and the features of the sampled documents (one row a document)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = FeatureLookup(features)
        texts, counts = 0, np.zeros(len(features), np.int64)
        ids: list[int] = []
        held: list[np.ndarray] = []
        for batch in batches:
            doc_id = batch.column("doc_id").fill_null(-1).to_numpy()
            wanted = np.isin(doc_id, sampled) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            texts += len(doc_id)
            for first, offsets, data in text_runs(batch.column("text")):
                row, at = lookup.present(data, offsets)
                counts += np.bincount(at, minlength=len(features))
                for r in np.flatnonzero(wanted[first:first + len(offsets) - 1]):
                    ids.append(int(doc_id[first + r]))
                    held.append(at[np.searchsorted(row, r):np.searchsorted(row, r, "right")])
        seen = np.flatnonzero(counts)
        size = len(seen) + 1 + len(ids)
        yield pa.RecordBatch.from_arrays([
            pa.array([*seen.tolist(), -1, *[None] * len(ids)], pa.int32()),
            pa.array([*counts[seen].tolist(), texts, *[None] * len(ids)], pa.int64()),
            pa.array([None] * (size - len(ids)) + ids, pa.int64()),
            pa.array([None] * (size - len(ids)) + held, pa.list_(pa.int32()))],
            ["feature", "n", "doc_id", "present"])

    return run


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


@dataclass(frozen=True)
class Presence:
    """Which of ``features`` features each of ``rows`` texts holds, as (row, feature) pairs."""

    row: np.ndarray
    feature: np.ndarray
    rows: int
    features: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature], self.rows)

    def mean_slope(self, error: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.feature, error[self.row], self.features), error.sum()) / self.rows


def fit_non_negative_pu(toxic: Presence, unlabelled: Presence, prior: float, steps: int = 400,
                        rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative
    positive-unlabelled risk, by Adam over all rows in every step.

    Risk: ``prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean)
    - prior * loss(toxic as clean))``. While the second part is negative the
    classifier has over-fitted the toxic texts, and the step goes against it.
    """
    weights = np.zeros(toxic.features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    moment, square = np.zeros_like(weights), np.zeros_like(weights)

    for step in range(1, steps + 1):
        zt, zu = toxic.scores(weights[:-1]) + weights[-1], unlabelled.scores(weights[:-1]) + weights[-1]
        clean_part = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zt).mean()
        clean_slope = unlabelled.mean_slope(_sigmoid(zu)) - prior * toxic.mean_slope(_sigmoid(zt))
        if clean_part >= 0:
            slope = prior * toxic.mean_slope(_sigmoid(zt) - 1) + clean_slope
        else:
            slope = -clean_slope
        slope[:-1] += decay * weights[:-1]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def log_chance(held: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Logarithm of (a close upper bound of) the chance that a Poisson count with
    mean ``expected`` reaches ``held``; 0 where it is no more than expected."""
    log_factorial = np.append(0, np.cumsum(np.log(np.arange(1, int(held.max(initial=0)) + 1))))
    rest = 1 - np.minimum(expected / (held + 1), 0.999)
    tail = held * np.log(expected) - expected - log_factorial[held] - np.log(rest)
    return np.where(held > expected, np.minimum(tail, 0), 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_unlabelled: int = 8000,
                 false_features: float = 0.1) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) rows and the texts of ``docs``.

    Only rows with ``toxic = 1`` name examples; the other labels give the class
    prior alone. The classifier is fitted on at most ``max_toxic`` toxic and
    ``max_unlabelled`` other texts, both chosen by a hash of their ids. The
    features are counted over every text of ``docs``. Were toxic texts no different,
    ``false_features`` would be chosen on average, by chance. One text alone
    can never tell, so features of a single toxic text are not counted. Without a
    toxic example the model scores every text with the prior, 0 if that is unknown too.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where("toxic is not null")
    # Labels of other texts would give a prior that the word counts do not share.
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    toxic_ids = np.unique([r[0] for r in bounded_sample(
        labels.where("toxic = 1 and doc_id is not null").select("doc_id"), "doc_id", max_toxic).collect()]).astype(np.int64)
    floor = -40.0 if prior <= 0 else float(np.log(prior / max(1 - prior, 1e-9)))
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), floor)
    if not len(toxic_ids):
        return nothing
    named = spark.createDataFrame([(int(i),) for i in toxic_ids], "doc_id long")
    common = (docs.join(F.broadcast(named), "doc_id", "left_semi")
              .mapInArrow(_toxic_text_features, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).where("n > 1")
              .select("feature").toArrow())
    if not len(common):
        return nothing
    features = np.sort(common["feature"].to_numpy().view(np.uint64))
    other_ids = np.array([r[0] for r in bounded_sample(
        docs.where("doc_id is not null").select("doc_id"), "doc_id", max_unlabelled).collect()], np.int64)
    counted = docs.mapInArrow(_count_features(features, np.union1d(toxic_ids, other_ids)),
                              "feature int, n long, doc_id long, present array<int>").persist()
    totals = counted.where("feature is not null").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    sample = counted.where("feature is null").select("doc_id", "present").toArrow().combine_chunks()
    counted.unpersist()

    feature, n = totals["feature"].to_numpy(), totals["n"].to_numpy()
    everywhere, texts = np.zeros(len(features)), int(n[feature < 0].sum())
    everywhere[feature[feature >= 0]] = n[feature >= 0]
    ids = sample["doc_id"].to_numpy()
    is_toxic, unlabelled = np.isin(ids, toxic_ids), np.isin(ids, other_ids)
    if not is_toxic.any():
        return nothing
    prior = min(max(prior, 0.001), 0.5)
    lists = sample["present"].combine_chunks()
    at, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    held = np.bincount(at[is_toxic[row]], minlength=len(features))
    expected = is_toxic.sum() * (everywhere + 1) / (texts + 1)
    best = np.flatnonzero(log_chance(held, expected) <= np.log(false_features / len(features)))
    place = np.full(len(features), -1)
    place[best] = np.arange(len(best))
    chosen = place[at] >= 0
    row, at = row[chosen], place[at[chosen]]

    def presence(texts: np.ndarray) -> Presence:
        return Presence((np.cumsum(texts) - 1)[row[texts[row]]], at[texts[row]], int(texts.sum()), len(best))

    weights, bias = fit_non_negative_pu(presence(is_toxic), presence(unlabelled), prior)
    return ToxicityModel(features[best], weights, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts score low."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = FeatureLookup(model.features)
        for column in texts:
            z = np.full(len(column), model.bias)
            for first, offsets, data in text_runs(column):
                row, at = lookup.present(data, offsets)
                rows = len(offsets) - 1
                z[first:first + rows] += np.bincount(row, model.weights[at], minlength=rows)
            yield pa.array(_sigmoid(z))

    return F.arrow_udf(score, "double")(text)

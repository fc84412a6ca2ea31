"""Exact duplicates, importance sampling and hard negatives against brute force,
on texts and vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from plaza.llm import exact_dedup, hard_negatives, importance

DOCS = "doc_id long, text string, kept string, score string, bytes string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOCS)


def odd_texts():
    rng = random.Random(8)
    words = ["The", "end", "über", "don't", "  ", "\n", "\t", "1999", "漢字", "😀", "!!", "a-b", " ", "é"]
    texts = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(60)]
    return [*texts, (60, None), (61, ""), (62, "x" * 70_000), (63, "  \n\t " * 3000), (64, " "), (7, "same id"), (None, "no id"),
            texts[3], texts[3], (None, texts[3][1]), (None, "no  id"), (65, "word " * 9000)]


def grouped(rows):
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(expected, key=str), len(groups)


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 3000])
def test_groups_of_equal_texts(spark, table_bytes):
    # A third of all rows are copies of one text, spaced in different ways.
    rows = odd_texts() + [(100 + i, f"a  popular{' ' * (i % 3 + 1)}text") for i in range(40)]
    docs = table(spark, rows).repartition(5)
    got = exact_dedup.exact_groups(docs, table_bytes=table_bytes)
    assert got.columns == ["doc_id", "score", "bytes", "keep_id", "group_size", "kept", "text_sha256"]
    got = got.collect()
    expected, groups = grouped(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)


def test_buckets_are_partitioned_until_they_fit(spark):
    from plaza.session import RoundTables
    texts = spark.createDataFrame([(hashlib.sha256(str(i % 300).encode()).digest(), 100) for i in range(900)], "digest binary, bytes long")
    got = exact_dedup.bucketed(texts, RoundTables(spark, "test"), table_bytes=150).collect()
    assert len(got) == 900 and len({r.level for r in got}) > 1
    held: dict[tuple, set] = {}
    for r in got:
        held.setdefault((r.level, r.bucket), set()).add(bytes(r.digest))
    assert all(len(digests) == 1 for digests in held.values())  # two texts of 100 bytes do not fit


def test_dropping_copies_keeps_texts_as_they_were(spark):
    docs = table(spark, [(3, "a b"), (2, "a \n b"), (5, "c"), (4, None), (6, "")])
    got = exact_dedup.drop_exact_copies(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(2, "a \n b"), (4, None), (5, "c")]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_sample_equals_brute_force(spark):
    rows = odd_texts() + [(200 + i, f"common words and {i} more of them " * (i % 9)) for i in range(200)]
    target = ["common words", None, "über the end 1999 about them"]
    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in rows], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in corpus}
    expected, eligible = [], []
    for i, text in rows:
        words, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = sum(gain[b] for b in found) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected.append((i, len(found), sum(gain[b] for b in found), score))
        eligible += [(-score, i)] if words >= 20 else []
    got = importance.importance_sample(table(spark, rows), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in got), key=str) == sorted(expected, key=str)
    drawn = sorted((r.rank, r.doc_id) for r in got if r["rank"] is not None)
    assert drawn == [(n + 1, i) for n, (_, i) in enumerate(sorted(eligible)[:5 * len(eligible) // 100])] and drawn


def brute_negatives(rows, k=5):
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for a in (i for i in rows if i % 10 == 0):
        v, label = rows[a]
        ranked = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other == label) for i, (w, other) in rows.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2]][:k]:
            near = [(n, j) for n, j, same in ranked if not same and 80 * -p <= 100 * -n <= 100 * -p][:k]
            expected += [(a, i, at + 1, j, -p, -n) for at, (n, j) in enumerate(near)]
    return sorted(expected)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "CHUNK", 30)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(4, 6))
    vectors = [(i, (centres[i % 4] + 0.2 * rng.normal(size=6)).astype(np.float32).tolist(), i % 3) for i in range(300)]
    same = vectors[20][1]
    vectors += [(1000 + i, same, i % 4) for i in range(80)]  # a popular vector under several labels
    vectors += [(2000, None, 1), (2010, [], 1), (2020, [1.0, None] * 3, 1), (2030, [math.nan] * 6, 1), (2040, same, None),
                (None, same, 1), (2050, [0.0] * 6, 1), (2060, same, 9), vectors[0]]
    docs = spark.createDataFrame([(i, v, label, 1) for i, v, label in vectors], "vec_id long, embedding array<float>, label int, block int")
    got = hard_negatives.hard_negatives(docs, "id % 10 = 0").collect()
    assert sorted(map(tuple, got)) == brute_negatives(vectors)


def test_no_rows_and_no_labels(spark):
    docs = table(spark, [])
    assert exact_dedup.exact_groups(docs).count() == 0
    assert importance.importance_sample(docs, docs).count() == 0
    for rows in ([], [(0, [1.0, 2.0], None)], [(0, [1.0], 1), (1, [1.0], 2)]):
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert hard_negatives.hard_negatives(vectors, "id % 10 = 0").count() == 0

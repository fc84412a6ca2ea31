"""Each stage of the corpus pipeline on a few texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD, BAD = ["sun", "tree", "road", "lake", "bird"], ["$$$", "WIN", "click", "NOW", "!!"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)


def ids(df):
    assert df.columns == pipeline.COLUMNS
    return sorted(r.doc_id for r in df.collect())


@pytest.fixture
def labels(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return write


def test_poor_texts_go(spark, labels):
    rng = random.Random(1)
    docs = table(spark, [(i, " ".join(rng.choices(GOOD if i % 2 else BAD, k=20))) for i in range(200)])
    assert ids(pipeline.keep_good_text(spark, docs, labels([(i, i % 2, 0) for i in range(100)]))) == list(range(1, 200, 2))


def test_toxic_texts_go(spark, labels):
    # "grobnik" stands for a toxic word.
    rng = random.Random(2)
    docs = table(spark, [(i, " ".join(rng.choices(GOOD, k=9)) + " grobnik" * (i < 40)) for i in range(200)])
    assert ids(pipeline.drop_toxic_text(spark, docs, labels([(i, 1, int(i < 30)) for i in range(0, 200, 2)]))) == list(range(40, 200))


def test_repeated_lines_go_but_no_document(spark):
    passage = "The same long line stands in both of these texts, word for word, to the end."
    got = pipeline.cut_repeated_lines(spark, table(spark, [(1, f"one\n{passage}"), (2, f"two\n{passage}"), (3, None)]), "")
    assert {r.doc_id: (r.text, r.n_chars) for r in got.collect()}[2] == ("two", 3) and ids(got) == [1, 2, 3]


def test_one_of_each_group_stays_and_shared_ids_lose_no_text(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(300)) for name in "ab")
    docs = table(spark, [(1, a), (1, b), (1, b), (2, a), (3, b), (4, "other words here"), (None, "no id")])
    kept = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([a, b, "other words here", "no id"])


def test_packing_is_the_last_stage(spark):
    pieces = pipeline.pack_sequences(spark, table(spark, [(1, "a few words"), (2, None)]), "").collect()
    assert {r.doc_id for r in pieces} == {1, 2} and [name for name, _ in pipeline.STAGES][-1] == "packing"

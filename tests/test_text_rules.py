"""Sentence, token, hashtag and polarity rules against plain-Python versions
on random texts (made up by the test, with odd white space and symbols)."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plaza.functions import sentiment
from plaza.functions.text import hashtags, sentences, tokens

LEXICON = {"good": 60, "bad": -60, "great": 80, "café": 30, "nice": 50}
TOKEN = regex.compile(r"[\p{L}\p{N}_]+")
PIECES = ["good", "bad", "Great", "CAFÉ", "nice", "not", "no", "never", "isn't", "don't", "N'T",
          "#good", "##nice", "@bad", "3.5", "e.g.", "x_y", "🔥", "​", "ß", "İ", ".", "!", "?",
          " ", "  ", "\t", "\n", "\r\n", "\r", ",", "https://ex.test/a.b?c=1"]


def py_sentences(text: str) -> list[str]:
    cut = regex.split(r"(?<=[.!?])(?=[ \t])|\r\n|\n|\r", text)
    return [p.strip(" \t") for p in cut if p.strip(" \t")]


def py_polarity(text: str) -> float:
    toks = TOKEN.findall(text.lower().replace("n't", " not"))
    total, hits = 0, 0
    for i, t in enumerate(toks):
        if t in LEXICON:
            w = LEXICON[t]
            if i > 0 and toks[i - 1] in ("not", "no", "never"):
                w = -w
            total += w
            hits += 1
    return 0.0 if hits == 0 else total / (100.0 * hits)


texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=25).map("".join)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=40))
def test_rules_match_plain_python(spark, batch):
    rows = [(i, t) for i, t in enumerate(batch)]
    df = spark.createDataFrame(rows, "id int, text string")
    lexicon = spark.createDataFrame(list(LEXICON.items()), "word string, weight int")
    scored = sentiment.with_map_polarity(df, "text", sentiment.lexicon_map(lexicon))
    got = {r.id: r for r in scored.select("id", sentences(F.col("text")).alias("s"), tokens(F.col("text")).alias("t"),
                                          hashtags(F.col("text")).alias("h"), "polarity").collect()}
    for i, text in rows:
        r = got[i]
        assert r.s == py_sentences(text), text
        assert r.t == TOKEN.findall(text.lower()), text
        assert r.h == regex.findall(r"#([\p{L}\p{N}_]+)", text.lower()), text
        assert r.polarity == py_polarity(text), text


def test_only_the_last_bracket_of_a_category_text_is_cut(spark):
    from plaza.functions.places import category_list
    texts = [("List(A, B)",), ("List(A, B)\n",), ("A",), ("List()",)]
    got = spark.createDataFrame(texts, "c string").select(category_list(F.col("c")).alias("l")).collect()
    assert [r.l for r in got] == [["A", "B"], ["A", "B)\n"], ["A"], []]

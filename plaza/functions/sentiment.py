"""Lexicon polarity of a text and its sentiment label.

Polarity: lower-case the text, rewrite "n't" as " not", tokenize; every token
that is a lexicon word adds its weight, negated when the token just before it
is "not", "no" or "never". Polarity is the sum divided by 100 times the
number of lexicon tokens, or 0.0 when there are none. Weights are integers,
so a zero polarity is exact.

The lexicon, tens of words, is a literal map evaluated inside each row, which
keeps the work in whole-stage code and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.functions.text import TOKEN_PATTERN

# Words that flip the weight of the token right after them.
NEGATIONS = ["not", "no", "never"]


def polarity_tokens(text: Column) -> Column:
    lowered = F.regexp_replace(F.lower(text), "n't", " not")
    return F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0)


def polarity_of_tokens(toks: Column, lexicon: Column) -> Column:
    """Polarity of a token array (see :func:`polarity_tokens`) under a
    map<string,int> lexicon. Pass a column reference, not an expression, so
    the tokenizer is not re-run for each use of the array.

    Each token is zipped with the token before it, so one pass over the pairs
    finds the weight and whether to negate it.
    """
    before = F.concat(F.array(F.lit("")), F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))))
    pairs = F.arrays_zip(toks.alias("tok"), before.alias("prev"))

    def signed(pair):
        weight = F.try_element_at(lexicon, pair["tok"])
        return F.when(pair["prev"].isin(*NEGATIONS), -weight).otherwise(weight)

    weights = F.filter(F.transform(pairs, signed), lambda w: w.isNotNull())
    total = F.aggregate(weights, F.lit(0).cast("bigint"), lambda acc, w: acc + w)
    hits = F.size(weights)
    return (F.when(hits == 0, F.lit(0.0))
            .otherwise(total.cast("double") / (F.lit(100.0) * hits)))


def with_map_polarity(df: DataFrame, text_col: str, lexicon: Column,
                      out_col: str = "polarity") -> DataFrame:
    """Add the polarity of ``text_col`` under an inlined lexicon map.

    The tokens are materialised as a column first so the tokenizer runs once
    per row; null text gives a null polarity.
    """
    toks = "_polarity_tokens"
    return (df.withColumn(toks, polarity_tokens(F.col(text_col)))
            .withColumn(out_col, F.when(F.col(text_col).isNotNull(),
                                        polarity_of_tokens(F.col(toks), lexicon)))
            .drop(toks))


def label_of(polarity: Column, positive: str = "Positive", negative: str = "Negative",
             neutral: str = "Neutral") -> Column:
    """Sign of the polarity as a label; exactly zero is neutral."""
    return (F.when(polarity > 0, F.lit(positive))
            .when(polarity < 0, F.lit(negative))
            .otherwise(F.lit(neutral)))


def lexicon_map(lexicon: DataFrame) -> Column:
    """The lexicon, a short fixed word list, as a map literal."""
    pairs = lexicon.select("word", "weight").collect()
    if not pairs:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[F.lit(x) for row in pairs for x in (row["word"], int(row["weight"]))])

"""Licence notices in whole texts, found by an exact set-similarity join.

Templates are word lists: short phrases, which a text block must hold in full,
and passages of well-known licences, of which it must hold a given share of
the distinct words. Texts are compared block by block; a block is twice as long
as the template and starts at every multiple of its length, so every stretch
of the template's length lies within one.

The join follows prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et
al., 2008). Template words are ordered by their frequency in the whole corpus,
rarest first. A block that reaches the threshold must hold one of the first
few words (prefix filter), must have enough words (length filter), and after
its first common word enough template words must be left (position filter).
Only blocks that pass are compared in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.llm.byte_text import BYTE_KIND, LOWER, WORD

# Phrases that name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening passages of licence notices, by label.
PASSAGES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
}
CONTAINMENT = 0.8

MATCH = "struct<label: string, phrase: boolean, word: long, containment: double>"
_MATCH_TYPE = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("word", pa.int64()),
                         ("containment", pa.float64())])

# ASCII lower-cased; every byte that is not part of a word becomes a space.
_WORDS_ONLY = bytes(int(LOWER[b]) if BYTE_KIND[b] == WORD else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORDS_ONLY).split()


@dataclass(frozen=True)
class Template:
    label: str
    phrase: bool
    words: tuple[bytes, ...]
    containment: float


def templates(phrases: dict[str, str] | None = None, passages: dict[str, str] | None = None,
              containment: float = CONTAINMENT) -> list[Template]:
    """Phrases (phrase to label) and passages (label to text) as templates."""
    phrases, passages = PHRASES if phrases is None else phrases, PASSAGES if passages is None else passages
    return [*[Template(label, True, tuple(words_of(p)), 1.0) for p, label in phrases.items()],
            *[Template(label, False, tuple(words_of(p)), containment) for label, p in passages.items()]]


def word_frequencies(texts: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """Occurrences of the template words in all texts (one column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(filter(wanted.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())},
                                         pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    rows = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


class PrefixIndex:
    """Templates by the words of their prefixes under one global word order."""

    def __init__(self, items: list[Template], frequency: dict[bytes, int]):
        self.items = items
        self.ordered = [sorted(set(t.words), key=lambda w: (frequency.get(w, 0), w)) for t in items]
        self.needed = [math.ceil(t.containment * len(o) - 1e-9) for t, o in zip(items, self.ordered, strict=True)]
        self.prefix: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, (ordered, needed) in enumerate(zip(self.ordered, self.needed, strict=True)):
            for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.prefix[word].append((i, place))

    def matches(self, words: list[bytes]) -> list[tuple[str, bool, int, float]]:
        """(label, is phrase, first word, containment) of every phrase place and
        of every block that reaches its passage's threshold."""
        blocks: dict[tuple[int, int], int] = {}
        for at in [i for i, w in enumerate(words) if w in self.prefix]:
            for i, place in self.prefix[words[at]]:
                step = len(self.items[i].words)
                for block in {max(at // step - 1, 0), at // step}:
                    blocks[i, block] = min(place, blocks.get((i, block), place))
        found = set()
        for (i, block), place in blocks.items():
            item, step = self.items[i], len(self.items[i].words)
            first = block * step
            part = words[first:first + 2 * step]
            if len(part) < self.needed[i] or len(self.ordered[i]) - place < self.needed[i]:
                continue
            common = len(set(self.ordered[i]).intersection(part))
            if common < self.needed[i]:
                continue
            if not item.phrase:
                found.add((item.label, False, first, common / len(self.ordered[i])))
                continue
            for at in range(len(part) - step + 1):
                if tuple(part[at:at + step]) == item.words:
                    found.add((item.label, True, first + at, 1.0))
        return sorted(found)


def license_matches(text: Column, index: PrefixIndex) -> Column:
    """``struct<n_words, matches>`` of whole texts; null counts as empty."""

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            sizes, found = [], []
            for text in column:
                words = words_of(text.as_py())
                sizes.append(len(words))
                found.append([dict(zip(_MATCH_TYPE.names, m, strict=True)) for m in index.matches(words)])
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(_MATCH_TYPE))],
                                             ["n_words", "matches"])

    return F.arrow_udf(scan, f"struct<n_words: long, matches: array<{MATCH}>>")(text)


def scan_licenses(docs: DataFrame, items: list[Template] | None = None) -> DataFrame:
    """(doc_id, n_words, matches) of every row of ``docs``.

    ``matches`` lists label, whether a phrase or a passage matched, the first
    word (from 0) of the phrase or block, and the share of template words found.
    It is empty where nothing matched.
    """
    items = templates() if items is None else items
    frequency = word_frequencies(docs.select(F.col("text").cast("string")), {w for t in items for w in t.words})
    scanned = docs.select("doc_id", license_matches(F.col("text").cast("string"), PrefixIndex(items, frequency)).alias("s"))
    return scanned.select("doc_id", "s.n_words", "s.matches")

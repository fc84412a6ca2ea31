"""Byte-level BPE encoding from a ``tokenizers`` JSON file.

The file's vocabulary drives ``tiktoken``, which gives the same ids several
times faster. The file is read once where the job is planned; tasks get its
content from Spark, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level BPE files split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The look-ahead matters only where two white-space characters meet.
SPLIT_SINGLE_SPACES = SPLIT.replace(r"|\s+(?!\S)", "")
_MEETING_SPACES = re.compile(r"\s\s")


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 for itself, the others from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one vocabulary, as the ``tokenizers`` library
    gives without added special tokens, truncation or padding."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        byte_of = _visible_bytes()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.special = set(special)
        self.vocabulary_json = vocabulary_json
        self.encodings = [tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
                          for pattern in (SPLIT, SPLIT_SINGLE_SPACES)]
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        for token, i in special.items():
            self.token_bytes[i] = len(token.encode())

    def encode(self, text: str) -> np.ndarray:
        """Token ids (uint32); special tokens written out in the text count as such."""
        encoding = self.encodings[_MEETING_SPACES.search(text) is None]
        special = self.special if any(s in text for s in self.special) else set()
        try:
            return encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=())
        except ValueError:
            # The pattern gives up on a million white-space characters in a row.
            return np.array(self.any_text.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def any_text(self) -> Tokenizer:
        """The slower encoder, which has no such limit."""
        encoder = Tokenizer.from_str(self.vocabulary_json)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the decoded text; broken byte sequences become U+FFFD."""
        raw = self.encodings[0].decode_bytes(ids.tolist())
        return raw.decode("utf-8", errors="replace").encode()


_loaded: dict[int, ByteBpe] = {}


def ship_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a vocabulary file (a few MB) and hand its text to all tasks."""
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def loaded(vocabulary: Broadcast) -> ByteBpe:
    """The encoder of a shipped vocabulary, built once in each Python process."""
    content = vocabulary.value
    key = hash(content)
    if key not in _loaded:
        _loaded[key] = ByteBpe(content)
    return _loaded[key]

"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled as one UTF-8 byte array with row offsets, so the cost per
byte is a few numpy operations and no Python object is made per word. Memory
is about 60 bytes for each byte of a run of texts; runs are cut between texts
at ``RUN_BYTES``, so only a single longer text needs more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

SPACE, WORD, MARK = 0, 1, 2

_BYTES = np.arange(256)
_ALNUM = ((_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 65) & (_BYTES <= 90)
          | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128))
BYTE_KIND = np.where(_ALNUM, WORD, np.where(_BYTES > 32, MARK, SPACE)).astype(np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row offsets, bytes) over consecutive texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end, kind) of every run of word bytes or of marks.

    A word is a run of ASCII letters, digits and non-ASCII characters; a mark
    run is any other visible ASCII. Tokens never cross from one text to the next.
    """
    kind = BYTE_KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))
    seen = kind[start] if len(start) else np.zeros(0, np.uint8)
    keep = seen != SPACE
    start, end, seen = start[keep], end[keep], seen[keep]
    return np.searchsorted(offsets, start, "right") - 1, start, end, seen


def _grown(length: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < length:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(max(length, RUN_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


class SpanHasher:
    """64-bit hashes of any spans of one byte array, from prefix sums of a
    polynomial modulo 2^64."""

    def __init__(self, data: np.ndarray):
        up, self.down = _grown(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        return h

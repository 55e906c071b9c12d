"""Word and shingle hashes of many texts at once.

Arrow hands a task its texts as one run of bytes with offsets. The functions
here find words and hash them with a few numpy passes over that run, so no
Python code runs per word or per text. Words are runs of bytes other than
ASCII white space, which never splits a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds a task's memory: hashing takes some 40 times as much.
RUN_BYTES = 500_000
#: Encoders take longer runs, since they encode a piece once in each.
ENCODED_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


class Texts(NamedTuple):
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words; text ``i`` owns the words ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of about ``run_bytes``; null counts as empty, no text is cut."""
    column = column.cast(pa.large_string()).fill_null("")
    rows = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1] if rows else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + run_bytes, "right")) - 1)
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``start`` to ``end``; equal bytes hash alike wherever they stand."""
    if not _powers or len(_powers[0]) <= len(data):
        size = max(RUN_BYTES + 1, len(data) + 1)
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, _UNBASE)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][:len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * _powers[1][start])


def find_words(texts: Texts) -> Words:
    """All words of a run of texts."""
    data, offsets = texts.data, texts.offsets
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | opens[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | opens[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII capitals in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingles(word_hash: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words within a text, and where each text's hashes begin.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    count = np.diff(first)
    number = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    begins = np.r_[0, np.cumsum(number)]
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], number)
    last = np.repeat(first[1:], number)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        factor = np.uint64((0xD6E8FEB86659FD93 * (2 * k + 1)) & 0xFFFFFFFFFFFFFFFF)
        there = at + k < last
        if there.all():
            total += word_hash[at + k] * factor
        else:
            total[there] += word_hash[at[there] + k] * factor
    return mixed(total), begins

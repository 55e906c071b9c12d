"""Split texts into the pieces that byte-level BPE encodes one by one.

The pieces are the matches of ``PIECE_PATTERN``, found for many texts at once
from the kinds of their characters. Encoding distinct pieces only, and keeping
their ids, leaves little work for a tokenizer: most pieces of a text are common.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import regex

from starloom.llm.words import Texts, span_hashes

PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
#: Distinct pieces whose ids a task keeps at most; beyond that it starts anew.
KEPT_PIECES = 2_000_000


@cache
def _kinds() -> np.ndarray:
    """The kind of every Unicode code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    points = np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, every):
            kinds[points[match.start():match.end()]] = kind
    return kinds


def find_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all pieces, and where each text's pieces begin. Every byte is in one piece."""
    data, offsets = texts.data, texts.offsets
    place = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _kinds()[points]
    opens = np.zeros(n + 1, bool)
    opens[np.searchsorted(place, offsets)] = True
    run = opens.copy()
    run[1:-1] |= kind[1:] != kind[:-1]
    starts = run.copy()

    # White space before a word: its last character stands alone, or belongs to the word if it is a blank.
    before = np.flatnonzero(run[1:-1] & ~opens[1:-1] & (kind[:-1] == SPACE))
    starts[before] = True
    starts[before[points[before] == 32] + 1] = False

    # 's, 't, 'm, 'd, 're, 've, 'll after anything but a blank.
    quote = np.flatnonzero(starts[:-1] & run[:-1] & (points == 39))
    following = np.r_[points, 0, 0]
    one, two = following[quote + 1], following[quote + 2]
    one = np.where(opens[np.minimum(quote + 1, n)], 0, one)
    two = np.where(opens[np.minimum(quote + 2, n)], 0, two)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    starts[quote[short | long] + 1] = False
    starts[quote[short] + 2] = True
    starts[quote[long] + 3] = True

    start = place[np.flatnonzero(starts[:-1])]
    return start, np.r_[start[1:], len(data)], np.searchsorted(start, offsets)


class PieceEncoder:
    """Token ids of texts, from a function that encodes a list of distinct pieces.

    ``encode`` takes pieces as bytes and returns all their ids in one array and
    the number of ids of each. ``split`` finds the pieces of a run of texts.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], split: Callable = find_pieces):
        self.encode, self.split = encode, split
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids begin."""
        start, end, first = self.split(texts)
        pieces, example, which = np.unique(span_hashes(texts.data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_PIECES:
            self.forget()
        new = ~np.isin(pieces, self.known, assume_unique=True)
        if new.any():
            data = texts.data.tobytes()
            ids, count = self.encode([data[a:b] for a, b in zip(start[example[new]].tolist(), end[example[new]].tolist(), strict=True)])
            order = np.argsort(known := np.r_[self.known, pieces[new]])
            at = len(self.ids) + np.cumsum(count) - count
            self.known, self.at, self.count = known[order], np.r_[self.at, at][order], np.r_[self.count, count][order]
            self.ids = np.r_[self.ids, ids.astype(np.uint32)]
        found = np.searchsorted(self.known, pieces)[which]
        count = self.count[found]
        bounds = np.r_[0, np.cumsum(count)]
        return self.ids[np.arange(bounds[-1]) + np.repeat(self.at[found] - bounds[:-1], count)], bounds[first]

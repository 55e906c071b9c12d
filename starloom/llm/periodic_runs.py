"""Stretches of text that repeat the same words over and over, found whole and cut to one round.

The words of a text get names, and so do all its factors of 2, 4, 8, ... words
(the dictionary of basic factors): two factors share a name if their words are
equal. At each length, the next occurrence of a factor within that length
proposes a period. Inside a run the proposals form an arithmetic progression:
every following word proposes the same period, and where they begin and end tells
the run's extent to the word. A period shows at one length only, the first
that is not shorter, so every run is found once.

Names that occur once are dropped before the next length, so ordinary text
costs little more than a sort of its words.

Odd input: null, empty and blank texts have no runs, and their collapsed text is
empty. Texts of any length are searched whole. Rows are independent, so repeated
rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import Texts, Words, find_words, mixed, span_hashes, text_runs

#: A run holds at least so many words,
LEAST_WORDS = 6
#: and at least so many rounds of its period. Three rounds are the least that the search is sure to see.
LEAST_ROUNDS = 4

RUNS = "struct<collapsed:string,runs:array<struct<start:bigint,length:bigint,period:bigint>>>"


def find_runs(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence of word keys, by start and period."""
    name, at, size = np.empty(len(word), np.int64), np.arange(len(word)), 1
    key, found = word, []
    while len(at):
        order = np.argsort(key, kind="stable")
        ranked, place = key[order], at[order]
        same = np.zeros(len(at) + 1, bool)
        same[1:-1] = ranked[1:] == ranked[:-1]

        gap = np.diff(place, append=0)
        near = same[1:] & (gap <= size) & (2 * gap > size)
        begin, period = place[near], gap[near]
        order = np.argsort(begin)
        begin, period = begin[order], period[order]
        opens = np.ones(len(begin) + 1, bool)
        opens[1:-1] = (begin[1:] != begin[:-1] + 1) | (period[1:] != period[:-1])
        edge = np.flatnonzero(opens)
        first, period = begin[edge[:-1]], period[edge[:-1]]
        found.append(np.stack([first, np.diff(edge) - 1 + size + period, period]))

        again = same[:-1] | same[1:]
        name[:] = -1
        name[place[again]] = np.cumsum(~same[:-1])[again]
        at = np.sort(place[again])
        at = at[at + size < len(word)]
        at = at[name[at + size] >= 0]
        key = name[at] * (len(word) + 1) + name[at + size]
        size *= 2
    start, length, period = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    long = length >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * period)
    order = np.lexsort((period[long], start[long]))
    return start[long][order], length[long][order], period[long][order]


def _joined(texts: Texts, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text with one blank between them, and where each text begins."""
    start, size = words.start[kept], (words.end - words.start)[kept] + 1
    at = np.cumsum(size) - size
    joined = np.r_[texts.data, 32][np.arange(size.sum()) + np.repeat(start - at, size)]
    joined[at + size - 1] = 32
    count = np.r_[0, np.cumsum(kept)][words.first]
    ends = np.r_[0, np.cumsum(size)][count]
    full = count[1:] > count[:-1]
    solid = np.ones(len(joined), bool)
    solid[ends[1:][full] - 1] = False
    return joined[solid], ends - np.r_[0, np.cumsum(full)]


def _collapse(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Collapsed texts as bytes with their sizes, the number of runs of each text, and the runs."""
    words = find_words(texts)
    rows = len(words.first) - 1
    owner = np.repeat(np.arange(rows), np.diff(words.first))
    word = span_hashes(texts.data, words.start, words.end) + mixed(owner.astype(np.uint64))
    start, length, period = find_runs(word)
    cover = np.zeros(len(word) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    data, bounds = _joined(texts, words, np.cumsum(cover)[:-1] == 0)
    text = owner[start]
    return data, np.diff(bounds), np.bincount(text, minlength=rows), [start - words.first[text], length, period]


def _offsets(sizes: list[np.ndarray], kind: type) -> np.ndarray:
    return np.r_[0, np.cumsum(np.concatenate(sizes or [[]]))].astype(kind)


def periodic_runs(text: Column) -> Column:
    """The runs of a text in order of start and period, and the text with every run cut to its first round (see ``RUNS``).

    A run is a longest stretch of words in which words ``period`` apart are
    equal, with no smaller such period. Words are counted from 0. The collapsed
    text has one blank between words.
    """

    @F.arrow_udf(RUNS)
    def search(column: pa.Array) -> pa.Array:
        parts = [_collapse(texts) for texts in text_runs(column)]
        data = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint8)])
        bounds = _offsets([p[1] for p in parts], np.int64)
        collapsed = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.string())
        run = [pa.array(np.concatenate([p[3][i] for p in parts] or [[]]).astype(np.int64)) for i in range(3)]
        runs = pa.ListArray.from_arrays(_offsets([p[2] for p in parts], np.int32), pa.StructArray.from_arrays(run, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([collapsed, runs], ["collapsed", "runs"])

    return search(text.cast("string"))


def collapse_runs(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with a struct column ``into``: the collapsed text and its runs. It replaces a column of that name."""
    return docs.withColumn(into, periodic_runs(F.col(text)))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document, its number of runs, the run with most rounds, and digests of all runs and of the collapsed text.

    Of runs with equally many rounds the first counts, then the one of the smaller period.
    """
    found = collapse_runs(docs.select("doc_id", "text"), into="r").select("doc_id", "r.*")
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    found = found.withColumn("most", most)
    start, length, period = -F.col("most.start"), F.col("most.length"), -F.col("most.period")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Remove passages that repeat across documents.

Texts are cut into chunks where their own content says so: a gear hash rolls
over the bytes, and a word ends a chunk if the hash there is the least among its
neighbours. An insertion moves only the cuts next to it, so a passage that two
documents share has the same chunks in both, wherever it stands. Chunks are
matched by digest, and the document with the least id keeps them. The first and
last words of a passage lie in chunks that reach outside it, so a run of matched
chunks is extended word by word against the text that keeps it. Passages of
``PASSAGE_WORDS`` or more are then cut from the other documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import bound_batches, stored
from starloom.llm.words import Texts, Words, find_words, mixed, span_hashes, text_runs
from starloom.session import read_table

#: Shared passages of so many words and more are cut.
PASSAGE_WORDS = 50
#: A cut has the least hash among so many words on either side; chunks have twice as many words, plus one, on average.
NEIGHBOURS = 3
_WINDOW_DOUBLINGS = 4
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, np.uint32)

CUT = "struct<text:string,passages:array<struct<start:int,length:int,words:int,first_doc_id:bigint>>>"
_CUT = pa.struct([("text", pa.string()), ("passages", pa.list_(pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("words", pa.int32()), ("first_doc_id", pa.int64())])))])
CORE = "struct<first:int,last:int,first_doc_id:bigint,first_there:int,last_there:int>"
_CORE = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("first_doc_id", pa.int64()), ("first_there", pa.int32()), ("last_there", pa.int32())])
BESIDE = "struct<there:int,after:boolean,words:binary>"
_BESIDE = pa.struct([("there", pa.int32()), ("after", pa.bool_()), ("words", pa.binary())])


class Chunks(NamedTuple):
    """Chunk ``i`` has the words ``begin[i]`` up to ``end[i]``; text ``k`` owns the chunks ``first[k]`` up to ``first[k + 1]``."""

    words: Words
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _chunks(texts: Texts) -> Chunks:
    words = find_words(texts)
    _, end, first = words
    gear = _GEAR[texts.data]
    for k in range(_WINDOW_DOUBLINGS):
        gear[1 << k:] += gear[:-(1 << k)] << np.uint32(1 << k)
    count = np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    value = np.where(end - texts.offsets[owner] >= 1 << _WINDOW_DOUBLINGS, mixed(gear[end - 1].astype(np.uint64)) >> np.uint64(1), none)
    cut = value != none
    for k in range(1, NEIGHBOURS + 1):
        near = owner[k:] == owner[:-k]
        cut[k:] &= (value[k:] < value[:-k]) | ~near
        cut[:-k] &= (value[:-k] <= value[k:]) | ~near
    cut[first[1:][count > 0] - 1] = True
    last = np.flatnonzero(cut)
    begin = np.r_[0, last[:-1] + 1] if len(last) else last
    return Chunks(words, begin, last + 1, np.searchsorted(begin, first))


def chunk_digests(text: pa.Array) -> pa.Array:
    """Digests of a text's chunks in order."""
    lists = []
    for texts in text_runs(text):
        words, begin, end, first = _chunks(texts)
        digest = span_hashes(texts.data, words.start[begin], words.end[end - 1]).view(np.int64)
        lists.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(digest)))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))


def passage_cores(matched: pa.Array) -> pa.Array:
    """The runs of chunks that one earlier document holds in the same order (see ``CORE``).

    ``matched`` lists ``(chunk, first_doc_id, there)``: a chunk, the document
    that keeps it and its number there. Chunks between the first and the last
    of a run can be kept by yet other documents.
    """
    found = []
    for chunks in matched.to_pylist():
        cores, run, before = {}, 0, None
        for chunk, keeper, there in sorted((c["chunk"], c["first_doc_id"], c["there"]) for c in chunks or ()):
            run += before is not None and chunk > before + 1
            before = chunk
            core = cores.setdefault((run, keeper, there - chunk), {"first": chunk, "first_doc_id": keeper, "first_there": there})
            core["last"], core["last_there"] = chunk, there
        found.append(list(cores.values()))
    return pa.array(found, pa.list_(_CORE))


def _word_keys(texts: Texts, words: Words) -> np.ndarray:
    return (span_hashes(texts.data, words.start, words.end) >> np.uint64(32)).astype(np.uint32)


def words_beside(text: pa.Array, wanted: pa.Array) -> pa.Array:
    """Hashes of the ``PASSAGE_WORDS`` words before or after chunks, nearest first (see ``BESIDE``)."""
    found = []
    for texts in text_runs(text):
        words, begin, end, first = _chunks(texts)
        key = _word_keys(texts, words)
        for row in range(len(texts.offsets) - 1):
            beside = []
            for w in wanted[texts.first + row].as_py():
                chunk = first[row] + w["there"]
                if chunk >= first[row + 1]:  # another row of the same id holds it
                    continue
                if w["after"]:
                    near = key[end[chunk]:min(end[chunk] + PASSAGE_WORDS, words.first[row + 1])]
                else:
                    near = key[max(begin[chunk] - PASSAGE_WORDS, words.first[row]):begin[chunk]][::-1]
                beside.append(w | {"words": near.tobytes()})
            found.append(beside)
    return pa.array(found, pa.list_(_BESIDE))


def _equal_words(ours: np.ndarray, theirs: bytes) -> int:
    """How many words are equal before the first that differs."""
    theirs = np.frombuffer(theirs, np.uint32)[:len(ours)]
    differ = np.flatnonzero(ours[:len(theirs)] != theirs)
    return int(differ[0]) if len(differ) else len(theirs)


def cut_passages(text: pa.Array, cores: pa.Array) -> pa.Array:
    """The text without its repeated passages, and those passages.

    ``cores`` lists the fields of ``CORE`` with ``after`` and ``words``, the
    words beside that end of the core in the document that keeps it; null for
    none. A null text stays null.
    """
    found = []
    for texts in text_runs(text):
        if not any(cores[texts.first + row].is_valid for row in range(len(texts.offsets) - 1)):
            found += [{"text": text[texts.first + row].as_py(), "passages": []} for row in range(len(texts.offsets) - 1)]
            continue
        words, begin, end, first = _chunks(texts)
        key = _word_keys(texts, words)
        for row in range(len(texts.offsets) - 1):
            ranges = {}
            for c in cores[texts.first + row].as_py() or ():
                a, b = first[row] + c["first"], first[row] + c["last"]
                if b >= first[row + 1]:  # another row of the same id holds it
                    continue
                reach = ranges.setdefault((int(begin[a]), int(end[b]), c["first_doc_id"]), [0, 0])
                ours = key[end[b]:words.first[row + 1]] if c["after"] else key[words.first[row]:begin[a]][::-1]
                reach[c["after"]] = max(reach[c["after"]], _equal_words(ours, c["words"]))
            long = sorted((a - before, b + after, keeper) for (a, b, keeper), (before, after) in ranges.items() if b + after - a + before >= PASSAGE_WORDS)
            joined: list[list[int]] = []  # begin, end, keeper of the longest part, its length
            for a, b, keeper in long:
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(b, joined[-1][1])
                    if b - a > joined[-1][3]:
                        joined[-1][2:] = keeper, b - a
                else:
                    joined.append([a, b, keeper, b - a])
            if not joined:
                found.append({"text": text[texts.first + row].as_py(), "passages": []})
                continue
            at, kept, passages, length = texts.offsets[row], [], [], 0
            for a, b, keeper, _ in joined:
                kept.append(texts.data[at:words.start[a]].tobytes().decode())
                at = words.end[b - 1]
                cut = len(texts.data[words.start[a]:at].tobytes().decode())
                length += len(kept[-1])
                passages.append({"start": length, "length": cut, "words": b - a, "first_doc_id": keeper})
                length += cut
            kept.append(texts.data[at:texts.offsets[row + 1]].tobytes().decode())
            found.append({"text": "".join(kept), "passages": passages})
    return pa.array(found, _CUT)


def repeated_cores(docs: DataFrame) -> DataFrame:
    """``(doc_id, core)`` for the runs of chunks that a document of lesser id holds too."""
    chunks = docs.select("doc_id", F.posexplode(F.arrow_udf(chunk_digests, "array<bigint>")("text")).alias("chunk", "digest"))
    shared = (chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "chunk")).alias("kept"), F.max("doc_id").alias("last"))
              .where("kept.doc_id < last").select("digest", F.col("kept.doc_id").alias("first_doc_id"), F.col("kept.chunk").alias("there")))
    matched = (chunks.join(shared, "digest").where("doc_id > first_doc_id")
               .groupBy("doc_id").agg(F.collect_list(F.struct("chunk", "first_doc_id", "there")).alias("matched")))
    return matched.select("doc_id", F.explode(F.arrow_udf(passage_cores, f"array<{CORE}>")("matched")).alias("core"))


def cores_with_words_beside(docs: DataFrame) -> DataFrame:
    """``(doc_id, cores)`` as ``cut_passages`` takes them."""
    cores = stored(repeated_cores(docs), "passage-cores")
    sides = [F.struct(F.col(f"core.{end}_there").alias("there"), F.lit(end == "last").alias("after")) for end in ("first", "last")]
    ends = cores.select("doc_id", "core", F.col("core.first_doc_id").alias("keeper"), F.inline(F.array(*sides)))
    wanted = ends.select("keeper", "there", "after").distinct().groupBy("keeper").agg(F.collect_list(F.struct("there", "after")).alias("wanted"))
    beside = (docs.join(wanted, F.col("doc_id") == F.col("keeper"))
              .select("keeper", F.inline(F.arrow_udf(words_beside, f"array<{BESIDE}>")("text", "wanted"))))
    return (ends.join(beside, ["keeper", "there", "after"])
            .groupBy("doc_id").agg(F.collect_list(F.struct("core.*", "after", "words")).alias("cores")))


def remove_repeated_passages(docs: DataFrame, into: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``into``: ``text`` without repeated passages, and ``passages``.

    A passage has its ``start`` and ``length`` in characters of the original
    text, its ``words`` and the document that keeps it. ``docs`` has columns
    ``doc_id`` and ``text``.

    Odd input: null and empty texts have no passages; rows without an id keep
    their text; rows that repeat an id lose the same passages. Repeats within
    one document stay. A column called ``into`` is replaced.
    """
    bound_batches(docs.sparkSession)
    key = "document of the matches"
    text = F.col("text").cast("string")
    cores = stored(cores_with_words_beside(docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).where("doc_id is not null")), "repeated-passages")
    joined = docs.join(cores.select(F.col("doc_id").alias(key), F.col("cores").alias(f"{key}, cores")), F.col("doc_id") == F.col(key), "left")
    return joined.withColumn(into, F.arrow_udf(cut_passages, CUT)(text, F.col(f"{key}, cores"))).drop(key, f"{key}, cores")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage that is cut from a document, with the document that keeps it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", F.explode("repeats.passages").alias("passage")).select("doc_id", "passage.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without passages that earlier ones hold; ``n_chars`` follows the text."""
    cut = "repeats of the corpus"
    done = remove_repeated_passages(docs, cut).withColumn("text", F.col(f"`{cut}`.text"))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.when(F.size(F.col(f"`{cut}`.passages")) > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)

"""Quality rules: keep documents whose n-grams look like trusted text.

Every text is reduced to hashed one- and two-token n-grams. Two multinomials
over the hash buckets, one counted over trusted texts and one over the whole
corpus, give each bucket a log-likelihood ratio; a document's score is the mean
ratio of its n-grams, so long and short texts compare. Documents below a fixed
score go, as do documents that are too short or mostly repeat themselves.

Odd input: a null or empty text has zero in every count, score 0, and fails
the length rule. Repeated rows get equal verdicts. On an empty corpus all
ratios are 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import bound_batches
from starloom.llm.words import Texts, find_words, folded, mixed, shingles, span_hashes, text_runs
from starloom.session import read_table

BUCKETS = 10_000
#: Mean log-likelihood ratio, in nats per n-gram, below which a document is rejected.
LEAST_SCORE = -0.25
#: At most so many trusted documents describe the target distribution.
TRUSTED_TEXTS = 20_000
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

MEASURES = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
            "n_repeat_words:bigint,score:double>")


def _ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a run's n-grams, and where each text's buckets begin (one- and two-token lists joined).

    A token is a run of letters and digits, or a run of other visible signs.
    """
    data, offsets = folded(texts.data), texts.offsets
    kind = np.full(len(data) + 1, 3, np.uint8)
    letter = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    kind[:-1] = np.where(letter, 1, np.where((data == 32) | ((data >= 9) & (data <= 13)), 0, 2))
    change = np.ones(len(data) + 1, bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets] = True
    edge = np.flatnonzero(change)
    solid = kind[edge[:-1]] > 0
    start, end = edge[:-1][solid], edge[1:][solid]
    first = np.searchsorted(start, offsets)
    token = span_hashes(data, start, end)
    pair, begins = shingles(token, first, 2)
    count = np.diff(first) + np.diff(begins)
    bounds = np.r_[0, np.cumsum(count)]
    both = np.empty(bounds[-1], np.uint64)
    both[np.arange(len(token)) + np.repeat(begins[:-1], np.diff(first))] = token
    both[np.arange(len(pair)) + np.repeat(first[1:], np.diff(begins))] = pair
    return (both % np.uint64(BUCKETS)).astype(np.int64), bounds


def ngram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each bucket occurs over all texts: ``(bucket, n)``."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                total += np.bincount(_ngram_buckets(texts)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def log_ratios(trusted: DataFrame, corpus: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each bucket in millionths, trusted against corpus, one added to every count."""
    shares = []
    for docs in (trusted, corpus):
        counts = np.ones(BUCKETS)
        for bucket, n in ngram_counts(docs, text).collect():  # BUCKETS rows at most
            counts[bucket] += n
        shares.append(counts / counts.sum())
    return np.rint(np.log(shares[0] / shares[1]) * 1e6).astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact sums of integers between consecutive bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an equal key stands before it."""
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    more, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    more[order] = same[:-1] | same[1:]
    later[order] = same[:-1]
    return more, later


def _measure(texts: Texts, ratios: np.ndarray) -> list[np.ndarray]:
    data, offsets = texts.data, texts.offsets
    rows = len(offsets) - 1
    start, end, first = find_words(texts)
    n_words = np.diff(first)

    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    word_chars = _sums(letters[end] - letters[start], first)
    n_symbols = _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)

    breaks = np.zeros(len(data) + 1, bool)
    breaks[:-1] = data == 10
    breaks[offsets] = True
    line_end = np.flatnonzero(breaks)
    line_start = np.r_[0, line_end[:-1]]
    line_start = line_start + ((line_start < len(data)) & (np.r_[data, 0][line_start] == 10))
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    owner = np.searchsorted(offsets, line_start, "right").astype(np.uint64)
    line = span_hashes(data, line_start, line_end)
    _, later = _repeated(line + mixed(owner))
    n_dup_lines = np.bincount(owner.astype(np.int64)[later] - 1, minlength=rows)

    word = span_hashes(data, start, end)
    window, begins = shingles(word, first, REPEAT_WINDOW)
    owner = np.repeat(np.arange(rows), np.diff(begins))
    more, _ = _repeated(window + mixed(owner.astype(np.uint64)))
    at = (np.arange(len(window)) + (first[:-1] - begins[:-1])[owner])[more]
    cover = np.zeros(len(start) + REPEAT_WINDOW + 1, np.int64)
    cover[at] += 1
    cover[at + REPEAT_WINDOW] -= 1
    n_repeat_words = _sums(np.cumsum(cover)[:len(start)] > 0, first)

    bucket, bounds = _ngram_buckets(texts)
    score = _sums(ratios[bucket], bounds) / np.maximum(np.diff(bounds), 1) / 1e6
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score]


def quality_measures(text, ratios: np.ndarray):
    """A column with the counts of a text and its score under ``ratios`` (see ``MEASURES``)."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    kinds = [np.int64] * 5 + [np.float64]

    @F.arrow_udf(MEASURES)
    def measure(column: pa.Array) -> pa.Array:
        parts = [_measure(texts, ratios) for texts in text_runs(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[i] for p in parts] or [[]]).astype(kind)) for i, kind in enumerate(kinds)], names)

    return measure(text.cast("string"))


def judge_quality(docs: DataFrame, trusted: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed`` and ``kept``.

    ``trusted`` holds the texts that describe the target distribution, in a
    column of the same name. A document is kept unless it has fewer than
    ``LEAST_WORDS`` words, more than ``MOST_REPEATED_PERCENT`` of its words lie
    in repeated windows, or its score is below ``LEAST_SCORE``. ``into``
    replaces a column of that name.
    """
    bound_batches(docs.sparkSession)
    ratios = log_ratios(trusted, docs, text)
    measured = docs.withColumn(into, quality_measures(F.col(text), ratios))
    m = F.col(into)
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    return (measured.withColumn(into, m.withField("base_failed", failed))
            .withColumn(into, m.withField("kept", ~m["base_failed"] & (m["score"] >= LEAST_SCORE))))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of documents labelled good, ``TRUSTED_TEXTS`` at most, picked by a hash of their id."""
    good = (labels.where("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_TEXTS))
    return docs.join(F.broadcast(good), "doc_id", "left_semi")  # TRUSTED_TEXTS ids at most


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, trusted_documents(docs, read_table(spark, source_dir, "labels")))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that pass the quality rules, columns unchanged."""
    trusted = trusted_documents(docs, read_table(spark, source_dir, "labels"))
    verdict = "quality verdict"
    return judge_quality(docs, trusted, into=verdict).where(F.col(f"`{verdict}`.kept")).drop(verdict)

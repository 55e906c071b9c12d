"""Toxicity of documents by their nearest labelled examples.

Words and word beginnings that mark toxic examples span a TF-IDF space. For each
document the exact nearest examples by cosine are found in an inverted index
whose postings lie in blocks of examples: a block is opened only if the largest
weights in it could still beat the neighbours found. Neighbours vote with their
similarity, and a logistic curve fitted on other labelled documents turns the
votes into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.llm.words import Texts, folded, mixed, span_hashes, text_runs
from starloom.session import read_table

#: At most so many labelled documents choose the terms and fill the index.
EXAMPLES = 8_000
MOST_TERMS = 4_096
#: A term is used if toxic examples hold it this many times as often as others, with at least this G statistic.
LEAST_RATIO, LEAST_EVIDENCE = 3.0, 20.0
#: Word beginnings of so many bytes are terms beside whole words, which covers inflected forms.
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 15
BLOCK = 128
#: Similarity that votes for "not toxic" beside the neighbours, so that faint likeness counts little.
DOUBT = 0.5
TOXIC_SCORE = 0.3


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a run, and the text that each belongs to."""
    data = folded(texts.data)
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = (data >= 128) | ((data >= 97) & (data <= 122))
    opens = np.zeros(len(data) + 1, bool)
    opens[texts.offsets] = True
    start = np.flatnonzero(letter[1:-1] & (~letter[:-2] | opens[:-1]))
    end = np.flatnonzero(letter[1:-1] & (~letter[2:] | opens[1:])) + 1
    owner = np.searchsorted(texts.offsets, start, "right") - 1
    terms, owners = [span_hashes(data, start, end)], [owner]
    for size in BEGINNINGS:
        long = end - start > size
        terms.append(mixed(span_hashes(data, start[long], start[long] + size) + np.uint64(size)))
        owners.append(owner[long])
    return np.concatenate(terms), np.concatenate(owners)


def _distinct_terms(column: pa.Array) -> pa.Array:
    lists = []
    for texts in text_runs(column):
        terms, owner = _terms(texts)
        order = np.lexsort((terms, owner))
        terms, owner = terms[order], owner[order]
        new = np.r_[True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])][:len(terms)]
        bounds = np.searchsorted(owner[new], np.arange(len(texts.offsets)))
        lists.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(terms[new].view(np.int64))))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))


def marking_terms(examples: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms that mark toxic texts among ``(text, toxic)``, ``MOST_TERMS`` at most."""
    totals = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return np.zeros(0, np.uint64)
    terms = (examples.select("toxic", F.explode(F.arrow_udf(_distinct_terms, "array<bigint>")("text")).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    a, b = F.col("a"), F.col("b")
    share = (a + b) / (toxic + other)
    evidence = 2 * (a * F.log(a / (share * toxic)) + F.when(b > 0, b * F.log(b / (share * other))).otherwise(0.0))
    chosen = (terms.where(a / toxic > LEAST_RATIO * (b / other)).withColumn("evidence", evidence)
              .where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(MOST_TERMS).select("term").collect())
    return np.sort(np.array([r.term for r in chosen], np.int64).view(np.uint64))


def _counted(vocabulary: np.ndarray):
    """A function from texts to ``(term, n)`` lists over a sorted vocabulary."""
    coarse = np.zeros(1 << 20, bool)
    coarse[(vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def count(column: pa.Array) -> pa.Array:
        lists = []
        for texts in text_runs(column):
            terms, owner = _terms(texts)
            near = coarse[(terms >> np.uint64(44)).astype(np.int64)]
            terms, owner = terms[near], owner[near]
            at = np.searchsorted(vocabulary, terms)
            found = np.append(vocabulary, np.uint64(0))[at] == terms
            key, n = np.unique(owner[found] * MOST_TERMS + at[found], return_counts=True)
            bounds = np.searchsorted(key // MOST_TERMS, np.arange(len(texts.offsets)))
            pairs = pa.StructArray.from_arrays([pa.array((key % MOST_TERMS).astype(np.int32)), pa.array(n.astype(np.int32))], ["term", "n"])
            lists.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pairs))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.struct([("term", pa.int32()), ("n", pa.int32())])))

    return count


class ExampleIndex(NamedTuple):
    """Postings of examples by term and block: those of term ``t`` in block ``b`` begin at ``bounds[t, b]``."""

    idf: np.ndarray
    bounds: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    largest: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray


def weighted(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one document's terms, scaled to length 1."""
    weight = (1 + np.log(counts)) * idf[terms]
    return weight / max(np.sqrt((weight ** 2).sum()), 1e-12)


def build_index(examples: list[tuple[int, int, list[tuple[int, int]]]], idf: np.ndarray) -> ExampleIndex:
    """Index ``(id, toxic, [(term, n), ...])``; examples with the same strongest term share blocks."""
    vectors = [(i, toxic, t := np.array([p[0] for p in pairs]), weighted(t, np.array([p[1] for p in pairs]), idf)) for i, toxic, pairs in examples if pairs]
    vectors.sort(key=lambda v: (v[2][v[3].argmax()], v[0]))
    blocks = -(-len(vectors) // BLOCK)
    example = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors]) if vectors else np.zeros(0, np.int64)
    term = np.concatenate([v[2] for v in vectors] or [np.zeros(0, np.int64)]).astype(np.int64)
    weight = np.concatenate([v[3] for v in vectors] or [np.zeros(0)])
    key = term * max(blocks, 1) + example // BLOCK
    order = np.argsort(key, kind="stable")
    bounds = np.searchsorted(key[order], np.arange(len(idf) * blocks + 1))
    largest = np.zeros(len(idf) * blocks)
    np.maximum.at(largest, key, weight)
    starts = np.stack([bounds[:-1], bounds[1:]], 1).reshape(len(idf), blocks, 2)
    return ExampleIndex(idf, starts, example[order], weight[order], largest.reshape(len(idf), blocks), np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors]))


def nearest_examples(index: ExampleIndex, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Places and similarities of the ``k`` examples nearest by cosine, ties to the earlier place."""
    query = weighted(terms, counts, index.idf)
    bound = query @ index.largest[terms]
    best, scores = np.zeros(0, np.int64), np.zeros(0)
    for block in np.argsort(-bound, kind="stable"):
        if bound[block] <= 0 or len(best) == k and bound[block] < scores[-1] - 1e-12:
            break
        score = np.zeros(BLOCK)
        for term, weight in zip(terms, query, strict=True):
            a, b = index.bounds[term, block]
            score[index.example[a:b] - block * BLOCK] += weight * index.weight[a:b]
        found = np.flatnonzero(score)
        best, scores = np.r_[best, found + block * BLOCK], np.r_[scores, score[found]]
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
    return best, scores


def _vote(index: ExampleIndex, pairs: list[tuple[int, int]]) -> tuple[float, list[int]]:
    """Share of the neighbours' similarity that is toxic, and the neighbours' ids."""
    if not pairs or not len(index.ids):
        return 0.0, []
    terms, counts = np.array(pairs).T
    best, scores = nearest_examples(index, terms, counts)
    return float((scores * index.toxic[best]).sum() / (scores.sum() + DOUBT)), index.ids[best].tolist()


def _logistic(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of ``toxic`` by vote, slightly drawn to an even chance."""
    x, beta = np.stack([votes, np.ones(len(votes))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ beta)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * beta)
        beta = beta + np.clip(step, -2, 2)
    return max(float(beta[0]), 1e-3), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score, evidence)`` for every row of ``docs`` with columns ``doc_id`` and ``text``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); up to ``EXAMPLES`` of its
    rows are used, picked by a hash of their id: two of three fill the index,
    the others fit the curve. How common a term is counts over all documents.
    ``evidence`` lists the nearest examples, nearest first.

    Odd input: texts without marking terms, null and empty ones too, get the
    score of no likeness. Null labels are left out. Without examples of both
    kinds every score is the share of toxic ones, 0 if there are none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sample = stored(labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES), "labelled-sample")
    sample = F.broadcast(sample)  # EXAMPLES rows at most
    vocabulary = marking_terms(docs.join(sample, "doc_id").select("text", "toxic"))

    counted = stored(docs.select("doc_id", F.arrow_udf(_counted(vocabulary), "array<struct<term:int,n:int>>")("text").alias("terms")), "marking-terms")
    spread = counted.select(F.explode("terms.term").alias("term")).groupBy("term").count().collect()  # MOST_TERMS rows at most
    common = np.zeros(len(vocabulary))
    for term, n in spread:
        common[term] = n
    idf = np.log((1 + counted.count()) / (1 + common)) + 1
    labelled = sorted((r.doc_id, r.toxic, [(p.term, p.n) for p in r.terms]) for r in counted.join(sample, "doc_id").collect())  # EXAMPLES rows
    index = build_index([e for k, e in enumerate(labelled) if k % 3], idf)
    held = [(_vote(index, pairs)[0], toxic) for _, toxic, pairs in labelled[::3]]
    votes, toxic = np.array(held).reshape(-1, 2).T
    if len(vocabulary) and len(set(toxic.tolist())) == 2:
        slope, offset = _logistic(votes, toxic)
    else:
        share = float(np.mean([e[1] for e in labelled])) if labelled else 0.0
        slope, offset = 0.0, float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    shared = docs.sparkSession.sparkContext.broadcast((index, slope, offset))

    def score(column: pa.Array) -> pa.Array:
        index, slope, offset = shared.value
        votes, evidence = [], []
        for pairs in column.to_pylist():
            vote, ids = _vote(index, [(p["term"], p["n"]) for p in pairs or ()])
            votes.append(vote)
            evidence.append(ids)
        return pa.StructArray.from_arrays([pa.array(1 / (1 + np.exp(-(slope * np.array(votes, float) + offset)))), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return counted.select("doc_id", F.arrow_udf(score, "struct<score:double,evidence:array<bigint>>")("terms").alias("s")).select("doc_id", "s.*")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: a quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(read_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")

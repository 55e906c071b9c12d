"""Similarity join of documents on word shingles, through a MinHash LSH forest.

Each document gets one label of min-hashes per tree. Documents that share a
prefix of a label meet in one node of that tree. Matched prefixes start at full
length and are shortened until pairs at the similarity threshold meet in some
tree with the target probability; pairs above it meet more surely. Pairs that
meet are then compared exactly.

Copies count once, with their number. A node with many members is split into
blocks and every pair of blocks becomes its own piece of work, which returns
link counts and local groups but no pairs. A pair that meets in several trees
is compared in the first of them only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_roots
from starloom.llm.tables import bound_batches, stored
from starloom.llm.words import find_words, folded, mixed, shingles, span_hashes, text_runs
from starloom.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
LABEL_LENGTH = 12
TARGET_RECALL = 0.995
#: Members of a node that are compared as one block.
BLOCK = 500

NODE = ["tree", "prefix", "block_a", "block_b"]


def prefix_length(similarity: float, trees: int = TREES, recall: float = TARGET_RECALL, longest: int = LABEL_LENGTH) -> int:
    """The longest prefix at which pairs of this similarity share a node with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def _word_shingles(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end, first = find_words(texts)
    word = span_hashes(folded(texts.data), start, end)
    return word, first, *shingles(word, first, SHINGLE_WORDS)


def _labels(column: pa.Array, length: int) -> pa.Array:
    """Per text: a 128-bit digest of its words and the prefix hash of its label in each tree; null without words."""
    odd = np.random.default_rng(7).integers(1, 1 << 63, (TREES, length, 2), np.uint64) | np.uint64(1)
    digests, prefixes, found = [], [], []
    for texts in text_runs(column):
        word, first, shingle, begins = _word_shingles(texts)
        full = np.diff(begins) > 0
        at, words_at = begins[:-1][full], first[:-1][full]
        digest, prefix = np.zeros((len(full), 2), np.uint64), np.zeros((len(full), TREES), np.uint64)
        if len(at):
            place = (np.arange(len(word)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
            for k in range(2):
                digest[full, k] = np.add.reduceat(mixed(word + mixed(place * np.uint64(2) + np.uint64(k))), words_at)
            for tree in range(TREES):
                label = np.zeros(len(at), np.uint64)
                for flip, factor in odd[tree]:
                    label = mixed(label + np.minimum.reduceat((shingle ^ flip) * factor, at))
                prefix[full, tree] = label
        digests.append(digest)
        prefixes.append(prefix)
        found.append(full)
    if not found:
        return pa.array([], pa.struct([("high", pa.int64()), ("low", pa.int64()), ("prefixes", pa.list_(pa.int64()))]))
    digest, prefix = np.concatenate(digests).view(np.int64), np.concatenate(prefixes).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(prefix) + 1, dtype=np.int32) * TREES), pa.array(prefix.ravel()))
    return pa.StructArray.from_arrays([pa.array(digest[:, 0]), pa.array(digest[:, 1]), lists],
                                      ["high", "low", "prefixes"], mask=pa.array(~np.concatenate(found)))


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows regrouped so that no node is cut, with the bounds of the nodes."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        edges = _node_edges(rest)
        if len(edges) > 2:
            yield rest.slice(0, edges[-2]), edges[:-1]
            rest = rest.slice(edges[-2])
    if rest is not None and len(rest):
        yield rest, _node_edges(rest)


def _node_edges(rows: pa.Table) -> np.ndarray:
    new = np.zeros(max(len(rows) - 1, 0), bool)
    for name in NODE:
        value = rows[name].to_numpy()
        new |= value[1:] != value[:-1]
    return np.r_[0, np.flatnonzero(new) + 1, len(rows)]


def _partners(rows: pa.Table, edges: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
    """For each row, the later rows of its node and which of them are to be compared with it here."""
    prefixes = rows["prefixes"].combine_chunks()
    prefixes = np.asarray(prefixes.flatten()).reshape(len(rows), -1)
    tree, block = rows["tree"].to_numpy(), rows["block"].to_numpy()
    across = rows["block_a"].to_numpy() != rows["block_b"].to_numpy()
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        for row in range(begin, end - 1):
            later = slice(row + 1, end)
            here = ~(prefixes[later, :tree[row]] == prefixes[row, :tree[row]]).any(axis=1)
            if across[row]:
                here &= block[later] != block[row]
            if here.any():
                yield row, later, here


def _used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each node that have a pair to compare there."""
    for rows, edges in _whole_nodes(batches):
        used = np.zeros(len(rows), bool)
        for row, later, here in _partners(rows, edges):
            used[row] = True
            used[later] |= here
        yield from rows.filter(pa.array(used)).to_batches()


def _linked(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact similarity of the pairs of each node: per member, its linked documents and its local group."""
        for rows, edges in _whole_nodes(batches):
            for begin, end in _node_runs(rows, edges):
                yield _compare(rows.slice(begin, end - begin), edges[(edges >= begin) & (edges <= end)] - begin, similarity)

    return compare


def _node_runs(rows: pa.Table, edges: np.ndarray, most: int = 2 * BLOCK) -> Iterator[tuple[int, int]]:
    """Consecutive nodes of about ``most`` rows together."""
    begin = 0
    for edge, after in zip(edges[1:], np.r_[edges[2:], edges[-1] + most + 1], strict=True):
        if after - begin > most:
            yield begin, int(edge)
            begin = int(edge)


def _compare(rows: pa.Table, edges: np.ndarray, similarity: float) -> pa.RecordBatch:
    sets = []
    for texts in text_runs(rows["text"].combine_chunks()):
        *_, shingle, begins = _word_shingles(texts)
        sets += [np.unique(shingle[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
    size = np.array([len(s) for s in sets])
    bounds = np.r_[0, np.cumsum(size)]
    known, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(known), np.int32)
    member, copies = rows["member"].to_numpy(), rows["copies"].to_numpy()
    links, pairs = np.zeros(len(rows), np.int64), []
    for row, later, here in _partners(rows, edges):
        own = shingle[bounds[row]:bounds[row + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[shingle[bounds[later.start]:bounds[later.stop]]], bounds[later] - bounds[later.start])
        mark[own] = 0
        near = np.flatnonzero(here & (common * (1 + similarity) >= similarity * (size[later] + size[row]) - 1e-9)) + later.start
        links[row] += copies[near].sum()
        links[near] += copies[row]
        pairs.append((np.full(len(near), row), near))
    group = member.copy()
    if pairs:
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        while len(a) and (group[a] != group[b]).any():
            least = np.minimum(group[a], group[b])
            np.minimum.at(group, a, least)
            np.minimum.at(group, b, least)
    linked = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (member, links, group)], ["member", "links", "root"])


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, group_id, links)`` for every document.

    ``links`` counts the other documents whose sets of five-word shingles have
    a Jaccard similarity of ``similarity`` or more, copies included;
    ``group_id`` is the least id that such links lead to. Words are compared
    without regard to ASCII case and white space; a text of one to four words
    has one shingle.

    Odd input: documents without words (null and empty texts) and rows without
    an id have no links and their own group. Rows that repeat an id count as
    copies. Other columns play no part.
    """
    bound_batches(docs.sparkSession)
    length = prefix_length(similarity)

    @F.arrow_udf("struct<high:bigint,low:bigint,prefixes:array<bigint>>")
    def labels(column: pa.Array) -> pa.Array:
        return _labels(column, length)

    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = stored(docs.select("doc_id", labels("text").alias("label")).select("doc_id", "label.*"), "labels")
    known = prints.where("doc_id is not null and high is not null")
    texts = stored(known.groupBy("high", "low").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.any_value("prefixes").alias("prefixes")), "distinct-texts")

    nodes = texts.select("member", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = (nodes.groupBy("tree", "prefix").agg(F.count("*").alias("members")).where("members > 1")
              .select("tree", "prefix", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    placed = (nodes.join(shared, ["tree", "prefix"])
              .withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("member", "tree", "prefix", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b")))
    met = placed.join(texts.select("member", "copies", "prefixes"), "member").select(*NODE, "block", "member", "copies", "prefixes")
    schema = "tree int, prefix bigint, block_a int, block_b int, block int, member bigint, copies bigint, prefixes array<bigint>"
    used = stored(met.repartition(*NODE).sortWithinPartitions(*NODE).mapInArrow(_used, schema), "candidates")

    wanted = docs.withColumnRenamed("doc_id", "member").join(used.select("member").distinct(), "member", "left_semi").dropDuplicates(["member"])
    compared = stored(used.join(wanted, "member").repartition(*NODE).sortWithinPartitions(*NODE)
                      .mapInArrow(_linked(similarity), "member bigint, links bigint, root bigint"), "links")
    roots = connected_roots(compared.select(F.col("member").alias("a"), F.col("root").alias("b")))
    grouped = (texts.select("high", "low", "member", "copies")
               .join(compared.groupBy("member").agg(F.sum("links").alias("near")), "member", "left")
               .join(roots.withColumnRenamed("node", "member"), "member", "left")
               .select("high", "low", F.coalesce("root", "member").alias("root"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (prints.select("doc_id", *(F.when(F.col("doc_id").isNotNull(), F.col(c)).alias(c) for c in ("high", "low")))
            .join(grouped, ["high", "low"], "left")
            .select("doc_id", F.coalesce("root", "doc_id").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links")))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the least id of their near-duplicate group, columns unchanged."""
    others = near_duplicate_groups(docs).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(stored(others, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)

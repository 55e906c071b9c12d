"""Exact top-k search by inner product in M-trees.

A coordinate that fills every vector up to the length of the longest one turns
largest inner products into least distances, where the triangle inequality
holds. Vectors are dealt to trees of bounded size. A node of a tree has a
routing vector, the radius that covers what lies below, and the distance to its
parent's routing vector. Search opens nodes by their least possible distance
and skips, by the stored distances alone, what cannot reach the k best.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored
from starloom.session import read_table

SCALE = 1024
TOP = 10
QUERY_STRIDE = 100
#: Vectors of a tree and queries of a block, about.
TREE_ROWS, QUERY_ROWS = 20_000, 2_000
#: Entries of a node.
PAGE = 64
_SLACK = 1e-6


class MTree(NamedTuple):
    """Nodes in order of depth. ``first`` to ``last`` are a leaf's vectors or an inner node's children."""

    router: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    leaf: np.ndarray
    first: np.ndarray
    last: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    to_leaf: np.ndarray


def _distances(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - one) ** 2).sum(1))


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> MTree:
    """An M-tree of integer vectors, none longer than the square root of ``longest``."""
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    points = np.c_[vectors, np.sqrt(np.maximum(longest - squares, 0))].astype(np.float64)
    nodes, order, to_leaf = [], [], []
    queue, children, placed = [(np.arange(len(ids)), points[0], 0.0)], 1, 0
    for members, router, to_parent in queue:  # grows while it is read
        away = _distances(points[members], router)
        node = [router, away.max(), to_parent]
        if len(members) <= PAGE:
            nodes.append([*node, True, placed, placed + len(members)])
            order.append(members)
            to_leaf.append(away)
            placed += len(members)
            continue
        pivots = [int(away.argmax())]
        least = _distances(points[members], points[members[pivots[0]]])
        nearest = np.zeros(len(members), np.int64)
        while len(pivots) < min(PAGE, 2 * len(members) // PAGE + 2) and least.max() > 0:
            pivots.append(int(least.argmax()))
            to_new = _distances(points[members], points[members[pivots[-1]]])
            nearest[to_new < least] = len(pivots) - 1
            least = np.minimum(least, to_new)
        groups = [members[nearest == k] for k in range(len(pivots))] if len(pivots) > 1 else np.array_split(members, PAGE)
        groups = [g for g in groups if len(g)]
        centers = [points[members[pivots[k]]] for k in range(len(pivots))] if len(pivots) > 1 else [points[g[0]] for g in groups]
        queue += [(g, c, float(_distances(c[None], router)[0])) for g, c in zip(groups, centers, strict=True)]
        nodes.append([*node, False, children, children + len(groups)])
        children += len(groups)
    order = np.concatenate(order)
    return MTree(*(np.array(column) for column in zip(*nodes, strict=True)), ids[order], vectors[order], np.concatenate(to_leaf))


def search_tree(tree: MTree, query: np.ndarray, own: int, longest: float, k: int = TOP) -> list[tuple[int, int]]:
    """The ``k`` largest ``(score, id)`` for a query vector, without the id ``own``; ties go to the smaller id."""
    length = float((query.astype(np.float64) ** 2).sum())
    point = np.r_[query, 0].astype(np.float64)
    best, reach = [], np.inf
    to_root = float(_distances(tree.router[:1], point)[0])
    queue = [(max(to_root - tree.radius[0], 0.0), 0, to_root)]
    while queue:
        bound, node, to_router = heapq.heappop(queue)
        if bound > reach + _SLACK:
            break
        below = np.arange(tree.first[node], tree.last[node])
        if tree.leaf[node]:
            below = below[np.abs(to_router - tree.to_leaf[below]) <= reach + _SLACK]
            for score, found in zip((tree.vectors[below] @ query).tolist(), tree.ids[below].tolist(), strict=True):
                if found != own and (len(best) < k or (score, -found) > best[0]):
                    (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (score, -found))
            if len(best) == k:
                reach = max(length + longest - 2 * best[0][0], 0) ** 0.5
            continue
        below = below[np.abs(to_router - tree.to_parent[below]) - tree.radius[below] <= reach + _SLACK]
        away = _distances(tree.router[below], point)
        least = np.maximum(away - tree.radius[below], 0)
        for entry in zip(least.tolist(), below.tolist(), away.tolist(), strict=True):
            if entry[0] <= reach + _SLACK:
                heapq.heappush(queue, entry)
    return [(score, -found) for score, found in sorted(best, reverse=True)]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    size = np.asarray(lists.value_lengths())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.repeat(np.arange(len(lists)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = np.asarray(lists.flatten())
    return matrix


def _search(width: int, longest: float, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tree, found = pickle.loads(batch.column("tree")[row].as_py()), []
                queries = batch.column("queries")[row].values
                vectors = _matrix(pa.chunked_array([queries.field("vector")]), width)
                for own, vector in zip(queries.field("vec_id").to_pylist(), vectors, strict=True):
                    found += [(own, i, score) for score, i in search_tree(tree, vector, own, longest, k)]
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with every component ``x`` as ``floor(scale * x)``; vectors with a null or non-finite one go."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("bigint"), F.transform(x, lambda c: F.floor(c * scale)).alias("vector")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product for each query.

    Both inputs have columns ``vec_id`` and ``vector`` (integers). A vector is
    not compared with a query of its own id; ties go to the smaller id. Every
    block of queries searches every tree.

    Odd input: with fewer than ``k`` other vectors all are returned; shorter
    vectors count as ending in zeros; a repeated row is found as often as it
    stands there; an empty table gives no rows.
    """
    length = F.aggregate("vector", F.lit(0).cast("bigint"), lambda total, c: total + c * c)
    size = vectors.agg(F.count("*").alias("rows"), F.max(length).alias("longest"), F.max(F.size("vector")).alias("width")).first()
    asked = queries.count()
    width, longest = size.width or 0, float(size.longest or 0)
    trees, blocks = size.rows // TREE_ROWS + 1, asked // QUERY_ROWS + 1

    def build(rows: pa.Table) -> pa.Table:
        tree = build_tree(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width), longest)
        return pa.table({"number": rows["number"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    # The whole row decides its tree, so copies of one vector under many ids are dealt out.
    built = stored(vectors.withColumn("number", F.pmod(F.xxhash64("vec_id"), F.lit(trees))).groupBy("number").applyInArrow(build, "number bigint, tree binary"), "metric-trees")
    asking = (queries.groupBy(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))  # about QUERY_ROWS
              .select("queries", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(trees - 1).cast("bigint"))).alias("number")))
    found = built.join(asking, "number").select("tree", "queries").mapInArrow(_search(width, longest, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = whole_vectors(read_table(spark, source_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0))

"""The tree of all conversations' beginnings: which turns conversations share, and what that saves.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns across the cluster, so that the members of every node stand next to each
other. Each task goes through its range in blocks: the turns of a block form a
padded matrix of turn ids, one line for each conversation; a lexsort orders the
lines, and column by column an accumulated mask marks where a beginning differs
from that of the line before. These marks start the nodes of a depth, and sums
between them describe all nodes at once.

Every figure of a node is a sum over its members, given only what each member
shares with the one before it. So nodes that reach across blocks recombine by
plain sums. A task does not know the last conversation of the range before its
own; it takes the first one to share nothing, and a correction for each pair of
neighbouring ranges puts that right.

Turns are told apart by 128 bits of a SHA-256 digest of role and text.

Odd input: a null role or text counts as empty, a null turn number comes first,
and rows of the same turn are ordered by role and text. Repeated rows are turns of
their own. Rows without ``conv_id`` are left out. Conversations without turns end at
the root. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored

#: A block's matrix has at most so many cells, unless one conversation alone has more turns,
BLOCK_CELLS = 1 << 20
#: and at most so many lines.
BLOCK_LINES = 1 << 15
DIGEST = 16

#: Figures that add up over the blocks that hold members of a node.
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: ``key`` and ``parent_key`` are set for nodes that may reach beyond the block, ``ends`` lists the members that end at the node.
PARTS = ("kind string, part int, block int, key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, "
         "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, "
         "first_path binary, first_words array<int>, last_path binary")
_SCHEMA = pa.schema([
    ("kind", pa.string()), ("part", pa.int32()), ("block", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()),
    *((name, pa.int64()) for name in ["depth", "conv_id", "parent_conv_id", *SUMS]), ("ends", pa.string()),
    ("first_path", pa.binary()), ("first_words", pa.list_(pa.int32())), ("last_path", pa.binary())])


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation of a table of turns: ``conv_id`` and ``turns``, an array of (role, text) in order."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    listed = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("bigint").alias("turn"), *filled)))
    gathered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(listed.alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as the digests of its turns, one after the other, and the number of words in each."""
    def digest(turn):
        whole = F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(" "), turn["role"], turn["text"])
        return F.substring(F.sha2(whole, 256), 1, 2 * DIGEST)

    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")))
    return conversations.select("conv_id", F.unhex(F.array_join(F.transform("turns", digest), "")).alias("path"), words.alias("words"))


def _keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, the empty one first."""
    keys = [b""]
    for at in range(0, len(path), DIGEST):
        keys.append(hashlib.sha256(keys[-1] + path[at:at + DIGEST]).digest()[:DIGEST])
    return keys


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = min(len(a), len(b)) // DIGEST * DIGEST
    differ = np.flatnonzero(np.frombuffer(a[:n], np.uint8) != np.frombuffer(b[:n], np.uint8))
    return (int(differ[0]) if len(differ) else n) // DIGEST


def _blocks(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of bounded size."""
    for batch in batches:
        while batch.num_rows:
            turns = np.maximum.accumulate(pc.binary_length(batch.column(1)).to_numpy() // DIGEST + 1)
            fits = np.searchsorted(turns * np.arange(1, len(turns) + 1), cells, "right")
            rows = int(min(max(fits, 1), BLOCK_LINES))
            yield batch.slice(0, rows)
            batch = batch.slice(rows)


def _nodes(block: pa.RecordBatch, before: bytes | None, part: int, number: int) -> pa.RecordBatch:
    """All nodes with members in a block; ``before`` is the path of the conversation before it, if known."""
    path, listed = block.column(1), block.column(2)
    length = pc.binary_length(path).to_numpy() // DIGEST
    rows, width = len(length), int(length.max())
    line = np.repeat(np.arange(rows), length)
    place = np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length)
    digests = np.frombuffer(b"".join(path.to_pylist()), f"S{DIGEST}")
    turn = np.full((rows, width), -1, np.int32)
    turn[line, place] = np.unique(digests, return_inverse=True)[1]
    words = np.zeros((rows, width + 1), np.int64)
    words[line, place + 1] = listed.flatten().to_numpy()
    conv = block.column(0).to_numpy()

    order = np.lexsort((conv, *turn.T[::-1]))
    turn, length, conv, words = turn[order], length[order], conv[order], np.cumsum(words[order], 1)
    first, last = path[order[0]].as_py(), path[order[-1]].as_py()
    changed = np.logical_or.accumulate(turn[1:] != turn[:-1], 1)
    shared = np.r_[-1 if before is None else _shared(before, first), np.minimum(width - changed.sum(1), length[1:])]
    nested = shared == np.r_[-2 if before is None else len(before) // DIGEST, length[:-1]]
    saved_before = words[np.arange(rows), np.maximum(shared, 0)]

    keys = [*_keys(first), *_keys(last)]
    node, made, columns, ending = np.full(rows, -1), 0, [], []
    for depth in range(width + 1):
        member = np.flatnonzero(length >= depth)
        new = shared[member] < depth
        new[0] = True
        begin = np.flatnonzero(new)
        known, more = shared[member], length[member] > depth
        key = np.full(len(begin), -1)
        if member[0] == 0:
            key[0] = depth
        if member[-1] == rows - 1:
            key[-1] = len(first) // DIGEST + 1 + depth
        columns.append(np.stack([
            key, node[member[begin]], np.full(len(begin), depth), np.minimum.reduceat(conv[member], begin), np.diff(begin, append=len(member)),
            *(np.add.reduceat(x.astype(np.int64), begin) for x in (
                more & (known <= depth), ~(nested[member] & (known >= depth)),
                np.maximum(saved_before[member] - words[member, max(depth - 1, 0)], 0), ~more))]))
        ending.append(member[~more])
        node[member] = made + np.cumsum(new) - 1
        made += len(begin)

    key, parent, depth, least, *sums, n_ends = np.concatenate(columns, 1)
    parent_key = np.where(parent < 0, -1, key[parent])
    key_of = pa.array(keys, pa.binary())
    ends = pa.ListArray.from_arrays(np.r_[0, np.cumsum(n_ends)].astype(np.int32), pa.array(conv[np.concatenate(ending)]).cast(pa.string()))
    found = {
        "kind": pa.array(np.where(key < 0, "whole", "part")), "part": pa.array(np.full(made, part, np.int32)),
        "block": pa.array(np.full(made, number, np.int32)), "key": key_of.take(pa.array(key, mask=key < 0)),
        "parent_key": key_of.take(pa.array(parent_key, mask=parent_key < 0)), "depth": pa.array(depth), "conv_id": pa.array(least),
        "parent_conv_id": pa.array(least[parent], mask=(parent < 0) | (parent_key >= 0)),
        **dict(zip(SUMS, map(pa.array, sums), strict=True)), "ends": pc.binary_join(ends, ",")}
    return pa.RecordBatch.from_arrays([found.get(f.name, pa.nulls(made, f.type)) for f in _SCHEMA], schema=_SCHEMA)


def _grower(cells: int):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nodes of one range of sorted conversations, and a row with its first and last path."""
        part, before, edge = TaskContext.get().partitionId(), None, None
        for number, block in enumerate(_blocks(batches, cells)):
            edge = edge or {"kind": "edge", "part": part, "first_path": block.column(1)[0].as_py(), "first_words": block.column(2)[0].as_py()}
            yield _nodes(block, before, part, number)
            before = block.column(1)[-1].as_py()
        if edge:
            yield pa.RecordBatch.from_pylist([edge | {"last_path": before}], _SCHEMA)

    return grow


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first path of a range changes at the nodes that it shares with the last path ``before`` it."""
    for batch in batches:
        for row in batch.to_pylist():
            shared = _shared(row["before"], row["first_path"])
            depth, words = np.arange(shared + 1), np.cumsum([0, *row["first_words"]])
            yield pa.RecordBatch.from_arrays([
                pa.array(_keys(row["first_path"][:shared * DIGEST]), pa.binary()), pa.array(0 * depth), pa.array(-(depth < shared).astype(np.int64)),
                pa.array(np.full(shared + 1, -int(shared * DIGEST == len(row["before"])))), pa.array(words[shared] - words[np.maximum(depth - 1, 0)]),
            ], ["key", *SUMS])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A SHA-256 digest of each key's lists, which come in order; a list is never held longer than its batch."""
    key, digest = None, None
    for batch in batches:
        done = []
        for at, ends in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if at == key:
                digest.update(b",")
            else:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = at, hashlib.sha256()
            digest.update(ends.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def conversation_tree(conversations: DataFrame, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Every distinct beginning of the ``turns`` of conversations (see ``gather_turns``) as a row.

    A node is named by its smallest member ``conv_id`` and its ``depth``, the
    number of turns. ``n_convs`` counts its members, ``n_children`` the nodes one
    turn longer, ``n_leaves`` the nodes below it, itself included, that nothing
    continues. ``saved_tokens`` are the words that members need not repeat at and
    below the node if each node's last turn is stored once. ``ends_sha256`` digests
    the members that end there, in order and separated by commas.
    """
    paths = stored(_paths(conversations), "conversation-paths")
    ranged = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    rows = stored(ranged.mapInArrow(_grower(block_cells), PARTS), "conversation-nodes")
    parts, edges = rows.where("kind = 'part'"), rows.where("kind = 'edge'")

    neighbours = edges.select("part", F.lag("part").over(Window.orderBy("part")).alias("previous"))  # two numbers for each range
    pairs = (edges.select("part", "first_path", "first_words").join(neighbours, "part")
             .join(edges.select(F.col("part").alias("previous"), F.col("last_path").alias("before")), "previous"))
    changes = pairs.select("before", "first_path", "first_words").mapInArrow(_corrections, "key binary, " + ", ".join(f"{s} bigint" for s in SUMS))
    split = parts.select("key", "parent_key", "depth", "conv_id", *SUMS).unionByName(changes, allowMissingColumns=True)
    least = {c: F.min(c).alias(c) for c in ("parent_key", "depth", "conv_id")}
    joined = split.groupBy("key").agg(*least.values(), *(F.sum(s).alias(s) for s in SUMS))

    lists = parts.where("ends != ''").select("key", F.col("ends").cast("binary").alias("ends"), "part", "block")
    digests = lists.repartition("key").sortWithinPartitions("key", "part", "block").select("key", "ends").mapInArrow(_digests, "key binary, ends_sha256 string")
    names = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    across = joined.join(names, "parent_key", "left").join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    # A block's nodes find their parents among the few of that block, so that a parent of many nodes is no hot key.
    above = parts.select("part", "block", F.col("key").alias("parent_key")).join(names.withColumnRenamed("parent_conv_id", "above"), "parent_key")
    within = (rows.where("kind = 'whole'").join(above, ["part", "block", "parent_key"], "left")
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).withColumn("ends_sha256", F.sha2("ends", 256)))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    return reduce(DataFrame.unionByName, [within.select(columns), across.select(columns)])

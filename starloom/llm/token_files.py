"""Token files: documents as token ids, compressed with a Re-Pair grammar.

Documents are encoded in order of their ids and packed into blocks. In each
block, frequent pairs of ids are replaced by new symbols, again and again, until
no pair is frequent. A row of the Parquet files holds one block: its remaining
symbols, its rules with the number of ids that each expands to, and where every
document begins. No symbol reaches across documents, so one document is decoded
from its own symbols and the rules.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.pieces import PieceEncoder, find_pieces
from starloom.llm.words import ENCODED_BYTES, text_runs
from starloom.session import read_table, run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Symbols from here on stand for rules.
FIRST_RULE = 1 << 20
#: A pair is replaced while it occurs this often in a block.
FREQUENT = 32

BLOCKS = ("part int, block int, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, doc_symbols array<bigint>, "
          "symbols binary, rules binary, rule_tokens binary")


def _alternate(hit: np.ndarray) -> np.ndarray:
    """From each run of neighbouring positions, every other one, first included."""
    place = np.arange(len(hit))
    opens = np.r_[True, hit[1:] != hit[:-1] + 1][:len(hit)]
    return hit[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]


def compress(ids: np.ndarray, last: np.ndarray, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Remaining symbols, which of them end a document, the pair of each rule, and the ids it expands to.

    ``last`` marks the ids that end a document. All frequent pairs of a pass are
    replaced from left to right; rule ``k`` is the symbol ``FIRST_RULE + k`` and
    uses earlier symbols only.
    """
    symbols, rules, sizes = ids.astype(np.uint64), np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    while len(symbols) > 1:
        pair = symbols[:-1] << np.uint64(32) | symbols[1:]
        bin_of = (pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        often = np.flatnonzero((np.bincount(bin_of.astype(np.int64), minlength=1 << 20) >= frequent)[bin_of] & ~last[:-1])
        kinds, which, count = np.unique(pair[often], return_inverse=True, return_counts=True)
        chosen = np.cumsum(count >= frequent) - 1
        hit = _alternate(often[good := (count >= frequent)[which]])
        if not len(hit):
            break
        new = np.zeros(len(symbols), np.uint64)
        new[often[good]] = chosen[which[good]] + FIRST_RULE + len(rules)
        symbols[hit] = new[hit]
        last[hit] = last[hit + 1]
        kept = np.ones(len(symbols), bool)
        kept[hit + 1] = False
        symbols, last = symbols[kept], last[kept]
        kinds = kinds[count >= frequent]
        added = np.stack([kinds >> np.uint64(32), kinds & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        sizes = np.r_[sizes, expanded_sizes(added, sizes).sum(1)]
        rules = np.concatenate([rules, added])
    return symbols.astype(np.uint32), last, rules, sizes


def expanded_sizes(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.where(symbols < FIRST_RULE, 1, np.r_[sizes, 1][np.where(symbols < FIRST_RULE, -1, symbols.astype(np.int64) - FIRST_RULE)])


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while (ruled := symbols >= FIRST_RULE).any():
        at = np.cumsum(1 + ruled) - 1
        wide = np.repeat(symbols, 1 + ruled)
        pairs = rules[symbols[ruled] - FIRST_RULE]
        wide[at[ruled] - 1], wide[at[ruled]] = pairs[:, 0], pairs[:, 1]
        symbols = wide
    return symbols


@cache
def library_encoder(tokenizer_json: str, split: Callable = find_pieces) -> PieceEncoder:
    """Encodes with the tokenizer of a file's content, whose own pieces must not reach across those of ``split``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        return np.array([i for piece in ids for i in piece], np.uint32), np.array([len(piece) for piece in ids])

    return PieceEncoder(encode, split)


def _packed(tokenizer_json: str, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = library_encoder(tokenizer_json), 0
        for batch in batches:
            for texts in text_runs(batch.column(1), ENCODED_BYTES):
                ids, bounds = encoder(texts)
                rows = len(bounds) - 1
                ids = np.insert(ids, bounds[1:], end_id)
                ends = bounds[1:] + np.arange(1, rows + 1)
                last = np.zeros(len(ids), bool)
                last[ends - 1] = True
                symbols, last, rules, sizes = compress(ids, last)
                row = [TaskContext.get().partitionId(), block, len(ids), batch.column(0)[texts.first:texts.first + rows].to_pylist(),
                       np.diff(ends, prepend=0).tolist(), np.diff(np.flatnonzero(last) + 1, prepend=0).tolist(),
                       symbols.tobytes(), rules.tobytes(), sizes.astype(np.uint32).tobytes()]
                yield pa.RecordBatch.from_pylist([dict(zip(_FILE_SCHEMA.names, row, strict=True))], _FILE_SCHEMA)
                block += 1

    return pack


_LONGS = pa.list_(pa.int64())
_FILE_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", _LONGS), ("doc_tokens", _LONGS),
                          ("doc_symbols", _LONGS), ("symbols", pa.binary()), ("rules", pa.binary()), ("rule_tokens", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id`` and ``text`` in ascending order of ``doc_id`` and write them to ``path``.

    ``tokenizer_json`` is the content of a tokenizer file; ``end_id`` follows
    each document. A null or empty text is its end id alone. Rows without an id
    come first; rows that repeat an id are all written, in any order.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_packed(tokenizer_json, end_id), BLOCKS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            symbols = np.frombuffer(row["symbols"], np.uint32)
            rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
            ids = expand(symbols, rules).astype("<u4").tobytes()
            n = np.array(row["doc_tokens"])
            ends = np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - n), pa.array(n),
                 pa.array([ids[4 * (b - a):4 * b] for a, b in zip(n.tolist(), ends.tolist(), strict=True)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document; ``ids`` are packed as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))  # a row for each writing task
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", within.alias("within")).join(parts, "part").select("part", "block", (F.col("parts_before") + F.col("within")).alias("before"))
    return blocks.join(starts, ["part", "block"]).mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document, decoded from its own symbols."""
    row = spark.read.schema(BLOCKS).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("bigint"))).first()
    if row is None:
        raise KeyError(doc_id)
    at = row.doc_ids.index(doc_id)
    begin = sum(row.doc_symbols[:at])
    symbols = np.frombuffer(row.symbols, np.uint32)[begin:begin + row.doc_symbols[at]]
    return expand(symbols, np.frombuffer(row.rules, np.uint32).reshape(-1, 2))


def token_file_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and describe each one as read back from them."""
    path = run_dir(spark, "token-files")
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

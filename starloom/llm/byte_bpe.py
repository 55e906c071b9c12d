"""Byte-level BPE encoding and decoding by DuckDB queries inside Spark tasks.

A task splits its texts into pieces, and a recursive query joins the tokens of
the distinct ones with the merge table until no pair is left to contract. An
ordered aggregate over the vocabulary turns token ids back into bytes.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from importlib import resources
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pieces import PieceEncoder
from starloom.llm.words import text_runs
from starloom.session import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text and number of pieces that one query handles, about, which bounds its memory.
RUN_BYTES, QUERY_PIECES = 1_000_000, 20_000
DECODE_SQL = """
SELECT text, string_agg(hex, '' ORDER BY place) AS hex
FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""
CODED = "struct<n_tokens:bigint,ids:binary,decoded:binary>"


def _merges(ranks: dict[bytes, int]) -> dict[str, list]:
    """Every pair of tokens that forms a token; ``plain`` if the new token starts or ends none of lesser rank."""
    pairs, unsafe = [], set()
    for word, rank in ranks.items():
        for cut in range(1, len(word)):
            one, two = ranks.get(word[:cut]), ranks.get(word[cut:])
            if one is not None and two is not None:
                pairs.append((one, two, rank))
                unsafe.update(part for part in (one, two) if part > rank)
    one, two, token = zip(*pairs, strict=True)
    return {"one": one, "two": two, "token": token, "plain": [t not in unsafe for t in token]}


@cache
def _coder(rank_lines: bytes) -> tuple[duckdb.DuckDBPyConnection, PieceEncoder]:
    """A database with the vocabulary and an encoder over it, made once per worker."""
    ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, rank_lines.splitlines())}
    db = duckdb.connect(config={"threads": 1, "temp_directory": "", "allocator_flush_threshold": "8MB", "allocator_bulk_deallocation_flush_threshold": "8MB"})
    db.register("all_merges", pa.table(_merges(ranks)))
    db.execute("CREATE TABLE merges AS SELECT one::INT AS one, two::INT AS two, token::INT AS token, plain FROM all_merges")
    db.register("all_tokens", pa.table({"token": list(ranks.values()), "hex": [word.hex() for word in ranks]}))
    db.execute("CREATE TABLE vocabulary AS SELECT token::INT AS token, hex FROM all_tokens")
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    merge_sql = resources.files(__package__).joinpath("merge_pieces.sql").read_text()

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for at in range(0, len(pieces), QUERY_PIECES):
            some = pieces[at:at + QUERY_PIECES]
            owner = np.repeat(np.arange(len(some), dtype=np.int32), [len(p) for p in some])
            db.register("letters", pa.table({"piece": owner, "place": np.arange(len(owner)), "token": single[np.frombuffer(b"".join(some), np.uint8)]}))
            found = db.execute(merge_sql).fetchnumpy()
            ids.append(found["token"])
            counts.append(np.bincount(found["piece"], minlength=len(some)))
        return np.concatenate(ids), np.concatenate(counts)

    return db, PieceEncoder(encode)


def _code(column: pa.Array, rank_lines: bytes) -> pa.Array:
    db, encoder = _coder(rank_lines)
    parts = []
    for texts in text_runs(column, RUN_BYTES):
        ids, bounds = encoder(texts)
        count = np.diff(bounds)
        db.register("ids", pa.table({"text": np.repeat(np.arange(len(count)), count), "place": np.arange(len(ids)), "token": ids.astype(np.int32)}))
        back = [b""] * len(count)
        for text, digits in db.execute(DECODE_SQL).fetchall():
            back[text] = bytes.fromhex(digits)
        packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        parts.append(_coded(count, packed, back))
    return pa.concat_arrays(parts or [_coded([], [], [])])


def _coded(n_tokens, packed: list[bytes], decoded: list[bytes]) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(n_tokens, pa.int64()), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], ["n_tokens", "ids", "decoded"])


def encode_and_decode(text: Column, rank_lines: bytes) -> Column:
    """A struct of ``n_tokens``, ``ids`` (packed as little-endian unsigned 32-bit integers) and ``decoded`` bytes.

    ``rank_lines`` is the content of a rank file (see ``read_ranks``). Pieces
    are encoded separately and no special tokens are added. A null or empty
    text has no ids; texts and pieces of any length are encoded whole.
    """
    return F.arrow_udf(lambda column: _code(column, rank_lines), CODED)(text.cast("string"))


def _rank_lines(folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), _rank_lines(tokenizer_dir)).alias("coded"))
    return docs.select("doc_id", "coded.n_tokens", F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, packed ``ids`` and the ``text`` that they decode to, for every document."""
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), _rank_lines(tokenizer_dir)).alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", "coded.ids", F.col("coded.decoded").cast("string").alias("text"))

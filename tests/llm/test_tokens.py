"""Tokenizers against the public libraries, and token files by a round trip."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.byte_bpe import RANK_FILE, encode_and_decode, token_digests
from starloom.llm.pieces import PIECE_PATTERN, find_pieces
from starloom.llm.token_files import FIRST_RULE, TOKENIZER_FILE, compress, expand, read_document, read_token_files, token_file_digests, write_token_files
from starloom.llm.words import text_runs

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
SIGNS = [" ", "  ", "\n", "\t", "'", "'s", "'ll", "re", "ve", "a", "aa", "é", "1", "²", "!", " ", "　", "😀", "d", "S", "\r\n", "x", "#", "<|endoftext|>"]


def odd_texts(n, seed=4):
    rng = random.Random(seed)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(25))) for _ in range(n)] + ["a" * 20_000, "ab" * 3000, "word " * 9000, None, ""]


def test_pieces_are_the_matches_of_the_pattern():
    pattern, texts = regex.compile(PIECE_PATTERN), odd_texts(20_000)
    for run in text_runs(pa.array(texts), 50_000):
        start, end, first = find_pieces(run)
        data = run.data.tobytes()
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            assert [data[x:y].decode() for x, y in zip(start[a:b], end[a:b], strict=True)] == pattern.findall(texts[run.first + i] or "")


@needs_vocabulary
def test_ids_equal_the_library_and_decode_to_the_text(spark):
    with open(os.path.join(FOLDER, RANK_FILE), "rb") as lines:
        raw = lines.read()
    ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts(3000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in docs.select("doc_id", encode_and_decode(F.col("text"), raw).alias("c")).select("doc_id", "c.*").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(texts[row.doc_id] or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")


@needs_vocabulary
def test_digests_of_the_document_table(spark, sf0001):
    with open(os.path.join(FOLDER, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER_FILE))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in token_digests(spark, sf0001).collect():
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    start, files = 0, {r.doc_id: r for r in token_file_digests(spark, sf0001).collect()}
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        assert (files[i].start, files[i].n_tokens, files[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_expands_to_the_ids_and_saves_space():
    rng = np.random.default_rng(0)
    phrase = rng.integers(0, 50_000, 40)
    ids = np.concatenate([np.r_[phrase, rng.integers(0, 50_000, rng.integers(0, 9)), 2] for _ in range(500)] + [np.full(777, 5), [2]]).astype(np.uint32)
    last = ids == 2
    symbols, ends, rules, sizes = compress(ids, last.copy())
    assert (expand(symbols, rules) == ids).all() and len(symbols) + 2 * len(rules) < len(ids) / 3
    assert ends.sum() == last.sum()
    assert [len(expand(np.array([FIRST_RULE + k], np.uint32), rules)) for k in range(len(rules))] == sizes.tolist()
    for few in ([], [2], [7, 7, 2]):
        assert expand(*compress(np.array(few, np.uint32), np.array(few) == 2)[::2]).tolist() == few


@needs_vocabulary
def test_token_files_keep_odd_rows_and_decode_single_documents(spark, tmp_path):
    with open(os.path.join(FOLDER, TOKENIZER_FILE)) as text:
        content = text.read()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    texts = {4: "some words, some words", 1: None, 9: "", 2: "<|endoftext|> it's", 3: "say it again " * 400}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "x", 1)], "doc_id long, text string, ids int")
    write_token_files(docs, str(tmp_path / "files"), content)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()} | {None: [*tokenizer.encode("x").ids, 2]}
    rows = read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 9]
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == expected
    assert read_document(spark, str(tmp_path / "files"), 3).tolist() == expected[3]
    write_token_files(docs.where("false"), str(tmp_path / "none"), content)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0

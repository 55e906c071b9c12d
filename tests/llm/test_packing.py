"""Packed sequences: nothing lost, no padding, few cuts, and ids equal to the library's."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import TOKENIZER_FILE, Stock, pack, pack_documents, packed_pieces

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def library():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_best_fill_is_the_best_of_all_choices():
    rng = random.Random(3)
    for _ in range(300):
        lengths, room = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 90)
        sums = {sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k)}
        chosen = Stock([(i, 0, n) for i, n in enumerate(lengths)]).best_fill(room)
        assert all(lengths.count(n) >= count for n, count in chosen.items())
        assert sum(n * count for n, count in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("sizes", [[], [1], [64], [63, 1], [40] * 1000, [1] * 1000, [64 * 9 + 5], [33] * 7 + [3] * 5, list(range(1, 200))])
def test_every_token_lies_in_one_full_sequence(sizes):
    sequences, left = pack(sizes, 64, True)
    assert not left
    held = sorted(piece for sequence in sequences for piece in sequence)
    for row, n in enumerate(sizes):
        at = 0
        for _, begin, length in (p for p in held if p[0] == row):
            assert begin == at and length > 0
            at += length
        assert at == n
    lengths = [sum(p[2] for p in sequence) for sequence in sequences]
    assert lengths.count(64) == sum(sizes) // 64
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths)


def test_documents_are_seldom_cut():
    rng = random.Random(5)
    sizes = [rng.randrange(1, 1500) for _ in range(3000)]
    sequences, left = pack(sizes, 4096, False)
    assert sum(p[2] for p in left) < 4096
    assert sum(map(len, sequences)) + len(left) < len(sizes) + 10


@needs_vocabulary
def test_ids_equal_the_library(spark):
    rng = random.Random(9)
    signs = [" ", "\n", "\t", "　", "'", "'s", "a", "É", "é", "́", "1", "Σ", "ß", "!", "<|endoftext|>", "word", "İ", "​", "\x85", "\x1c"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(2000)] + [None, "", " ", "ab" * 20_000, "long words " * 9000]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, sequence_id int, ids string").repartition(3)
    tokenizer, found = library(), {}
    for row in pack_documents(docs, tokenizer.to_str(), size=512).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 512 or len(ids) & (len(ids) - 1) == 0
        for p in row.pieces:
            found.setdefault(p.doc_id, []).append((p.start, ids[p.offset:p.offset + p.length].tolist(), p.doc_tokens))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [t for _, part, _ in sorted(found[i]) for t in part] == want, text
        assert {n for *_, n in found[i]} == {len(want)}


@needs_vocabulary
def test_pieces_of_the_document_table(spark, odd):
    rows = packed_pieces(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    tokenizer, used, sizes = library(), {}, {}
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        used[r.doc_id] = used.get(r.doc_id, 0) + r.length
        sizes.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert used == {i: len(x) for i, x in ids.items()}
    for parts in sizes.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 4096 or ends[-1] & (ends[-1] - 1) == 0


@needs_vocabulary
def test_rows_without_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (0, None)], "doc_id long, text string").coalesce(1)
    sequences = pack_documents(docs, library().to_str())
    assert sorted((p.doc_id is None, p.length) for row in sequences.collect() for p in row.pieces) in (
        [(False, 1), (True, 2), (True, 2)], [(False, 1), (True, 1), (True, 1), (True, 2)])
    assert pack_documents(docs.limit(0), library().to_str()).collect() == []

"""Token sequences of one fixed length for training, packed from whole documents without padding.

Documents are encoded, and each gets an end id. What is longer than a sequence is
cut into full sequences first. The remaining lengths are packed by minimum bin
slack: a sequence takes the longest document left, and a subset-sum search over a
bit set of reachable sums picks the lengths that fill the rest of it best. Only
the lengths matter, so the search steps through distinct lengths and counts, and a
choice is used again while its lengths last. A document is cut only where no
choice fills a sequence exactly.

Each task packs the documents that it reads, in portions, and carries what fills
no sequence on to the next portion. What is left in the end goes into sequences
whose lengths are powers of two, which need no padding either.

Odd input: a null or empty text is its end id alone. Documents of any length are
encoded and packed whole. Rows that repeat are packed each for itself, rows without
an id keep a null id, and an empty table gives no sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.token_files import END_ID, library_encoder
from starloom.llm.words import ENCODED_BYTES, find_words, text_runs
from starloom.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
#: A task packs about so many tokens at a time.
PORTION_TOKENS = 2_000_000

SEQUENCES = ("sequence_id bigint, ids binary, "
             "pieces array<struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>>")

#: Part of a document: its row, where the part begins, and how long it is.
Piece = tuple[int, int, int]


class Stock:
    """Pieces that wait for a sequence, by their length."""

    def __init__(self, pieces: list[Piece]):
        self.lengths: list[int] = []
        self.of_length: dict[int, list[tuple[int, int]]] = {}
        self.tokens = 0
        for piece in pieces:
            self.put(piece)

    def put(self, piece: Piece) -> None:
        row, begin, length = piece
        if length not in self.of_length:
            insort(self.lengths, length)
            self.of_length[length] = []
        self.of_length[length].append((row, begin))
        self.tokens += length

    def take(self, length: int) -> Piece:
        row, begin = self.of_length[length].pop()
        if not self.of_length[length]:
            del self.of_length[length], self.lengths[bisect_left(self.lengths, length)]
        self.tokens -= length
        return row, begin, length

    def best_fill(self, room: int) -> dict[int, int]:
        """How many pieces of which lengths come closest to ``room`` without exceeding it.

        Bit ``s`` of ``reached`` says that some choice sums to ``s``. A length's
        pieces are offered in lots of 1, 2, 4, ...; going back through the lots
        from the greatest sum tells which were needed.
        """
        reached, within, lots = 1, (1 << room + 1) - 1, []
        for length in reversed(self.lengths[:bisect_left(self.lengths, room + 1)]):
            count, lot = min(len(self.of_length[length]), room // length), 1
            while count:
                lot = min(lot, count)
                lots.append((reached, length, lot))
                reached |= reached << lot * length & within
                count, lot = count - lot, 2 * lot
            if reached >> room:
                break
        total, chosen = reached.bit_length() - 1, {}
        for before, length, lot in reversed(lots):
            if not before >> total & 1:
                chosen[length] = chosen.get(length, 0) + lot
                total -= lot * length
        return chosen

    def fill(self, size: int) -> list[list[Piece]]:
        """One or more sequences of exactly ``size`` tokens; the stock must hold as many.

        Without an exact choice, part of the longest piece left closes the gap.
        """
        if self.lengths[-1] <= size:
            longest = self.take(self.lengths[-1])
            chosen = self.best_fill(size - longest[2])
            chosen[longest[2]] = chosen.get(longest[2], 0) + 1
            self.put(longest)
        else:
            chosen = self.best_fill(size)
        gap = size - sum(length * count for length, count in chosen.items())
        times = 1 if gap else min(len(self.of_length[length]) // count for length, count in chosen.items())
        filled = [[self.take(length) for length, count in chosen.items() for _ in range(count)] for _ in range(times)]
        if gap:
            row, begin, length = self.take(self.lengths[-1])
            filled[0].append((row, begin, gap))
            self.put((row, begin + gap, length - gap))
        return filled


def pack(sizes: list[int], size: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of exactly ``size`` tokens from rows of the given sizes, and the pieces left over.

    With ``last``, these fill further sequences whose lengths are powers of two.
    """
    whole = [[(row, begin, size)] for row, n in enumerate(sizes) for begin in range(0, n - size + 1, size)]
    stock = Stock([(row, n - n % size, n % size) for row, n in enumerate(sizes) if n % size])
    while stock.tokens >= size:
        whole += stock.fill(size)
    while last and stock.tokens:
        whole += stock.fill(1 << stock.tokens.bit_length() - 1)
    return whole, [(row, begin, length) for length in stock.lengths for row, begin in stock.of_length[length]]


class _Portion:
    """Encoded documents, or the ends of documents, that a task has not packed yet."""

    def __init__(self):
        self.ids, self.rows, self.tokens = [], [], 0

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """``rows`` has a line for each document: id, whether the id is null, first token here, tokens here, tokens in all."""
        self.ids.append(ids)
        self.rows.append(rows)
        self.tokens += len(ids)

    def packed(self, size: int, last: bool, first_id: int) -> tuple[pa.RecordBatch, _Portion]:
        """The sequences filled from these documents, and a portion of the rest."""
        ids, rows = np.concatenate(self.ids), np.concatenate(self.rows)
        begins = np.cumsum(rows[:, 3]) - rows[:, 3]
        sequences, left = pack(rows[:, 3].tolist(), size, last)
        rest = _Portion()
        if left:
            rest.add(*_cut(ids, rows, begins, left)[:2])
        taken, piece, length = _cut(ids, rows, begins, [p for sequence in sequences for p in sequence])
        count = np.r_[0, np.cumsum([len(sequence) for sequence in sequences])].astype(np.int32)
        at = np.r_[0, np.cumsum(length)]
        bounds = at[count]
        offset = at[:-1] - np.repeat(bounds[:-1], np.diff(count))
        fields = [pa.array(piece[:, 0], mask=piece[:, 1] > 0), *map(pa.array, (piece[:, 2], length, piece[:, 4], offset))]
        return pa.RecordBatch.from_arrays([
            pa.array(first_id + np.arange(len(sequences))),
            pa.Array.from_buffers(pa.binary(), len(sequences), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(taken)]),
            pa.ListArray.from_arrays(count, pa.StructArray.from_arrays(fields, ["doc_id", "start", "length", "doc_tokens", "offset"])),
        ], ["sequence_id", "ids", "pieces"]), rest


def _cut(ids: np.ndarray, rows: np.ndarray, begins: np.ndarray, pieces: list[Piece]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of the pieces one after the other, their lines as ``_Portion.add`` takes them, and their lengths."""
    row, begin, length = np.array(pieces, np.int64).reshape(-1, 3).T
    at = np.cumsum(length) - length
    taken = ids[np.arange(length.sum()) + np.repeat(begins[row] + begin - at, length)]
    lines = rows[row]
    lines[:, 2] += begin
    lines[:, 3] = length
    return taken, lines, length


def _packer(tokenizer_json: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, portion, next_id = library_encoder(tokenizer_json, find_words), _Portion(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for texts in text_runs(batch.column(1), ENCODED_BYTES):
                ids, bounds = encoder(texts)
                n = np.diff(bounds) + 1
                doc = batch.column(0)[texts.first:texts.first + len(n)]
                lines = np.stack([doc.fill_null(0).to_numpy(), doc.is_null().to_numpy(zero_copy_only=False), np.zeros(len(n), np.int64), n, n], 1)
                portion.add(np.insert(ids, bounds[1:], end_id).astype("<u4"), lines.astype(np.int64))
                if portion.tokens >= PORTION_TOKENS:
                    packed, portion = portion.packed(size, False, next_id)
                    next_id += packed.num_rows
                    yield packed
        if portion.tokens:
            yield portion.packed(size, True, next_id)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``size`` token ids with the pieces of documents they hold (see ``SEQUENCES``).

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer_json`` is the content of a
    tokenizer file that drops white space. ``ids`` are packed as little-endian
    unsigned 32-bit integers. A piece tells how many ids of its document come
    before it, its own, and where it begins in the sequence.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(_packer(tokenizer_json, end_id, size), SEQUENCES)


def packed_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    sequences = pack_documents(read_table(spark, source_dir, "documents"), tokenizer)
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    ids = F.expr("substring(ids, int(4 * p.offset + 1), int(4 * p.length))")
    return pieces.select("p.doc_id", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset")

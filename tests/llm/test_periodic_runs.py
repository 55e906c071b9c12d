"""Runs of repeated words against a brute-force search of small made-up texts."""

import hashlib
import random
import re

from starloom.llm.periodic_runs import collapse_runs, run_digests

ODD = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "a  b\ta b a\nb a b", "é é é é é é é", "x " * 30_000, "la li lu " * 3 + "la", "a b c d e f " * 4000 + "end"]


def runs_by_brute_force(words):
    """Every stretch of period q that neither neighbour extends, unless a smaller period holds it."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(6, 4 * q) and not any(
                    all(words[t] == words[t + p] for t in range(i, i + length - p)) for p in range(1, q)):
                runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {t for start, length, q in runs for t in range(start + q, start + length)}
    return " ".join(w for t, w in enumerate(words) if t not in gone)


def made_up_texts(count, seed=7):
    """Random words of a small alphabet, with repeated stretches put in."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            part = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randrange(1, 9))
            words += part * rng.randrange(1, 9) + part[:rng.randrange(len(part) + 1)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_brute_force_search(spark):
    texts = made_up_texts(600) + [t for t in ODD if not t or len(t) < 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in collapse_runs(docs, into="r").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = runs_by_brute_force(words)
        assert [tuple(r) for r in row.r.runs] == runs, texts[row.doc_id]
        assert row.r.collapsed == collapsed(words, runs)


def test_digests_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(ODD)] * 2, "doc_id long, text string, runs int, collapsed string")
    rows = run_digests(docs).distinct().collect()
    assert len(rows) == len(ODD)
    rows = {r.doc_id: r for r in rows}
    empty = hashlib.sha256(b"").hexdigest()
    for i in range(5):
        assert rows[i].n_runs == 0 and rows[i].start is None and rows[i].exponent_milli is None and rows[i].runs_sha256 == empty
    assert rows[0].collapsed_sha256 == rows[2].collapsed_sha256 == empty
    assert rows[8][1:6] == (1, 0, 30_000, 1, 30_000_000)
    assert rows[9][1:3] == (0, None)
    assert rows[10][1:6] == (1, 0, 24_000, 6, 4_000_000)
    assert rows[10].runs_sha256 == hashlib.sha256(b"0,24000,6\n").hexdigest()
    assert rows[10].collapsed_sha256 == hashlib.sha256(b"a b c d e f end").hexdigest()
    assert run_digests(docs.limit(0)).collect() == []

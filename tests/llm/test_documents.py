"""Quality, toxicity, licences, mixing, sharding and vector search on small made-up rows and the test tables."""

import random
import re
import statistics
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.license_templates import LICENSE_TEMPLATES
from starloom.llm.licenses import find_licenses
from starloom.llm.mixing import KEPT_SHARE, keep_mix, rake, sample_to_mix, sampling_rates
from starloom.llm.quality import document_quality, judge_quality, keep_good_documents
from starloom.llm.sharding import communication_matrix, draw_hypergeometric, sharded_documents, shuffle_into_shards
from starloom.llm.toxicity import build_index, document_toxicity, nearest_examples, score_toxicity, weighted
from starloom.llm.vector_search import top_inner_products, whole_vectors

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (None, "null id " * 9), (5, "é" * 3000), (6, "same words " * 5000)]


def odd_docs(spark):
    """Odd rows, with extra columns whose names clash with results."""
    rows = [(i, t, None if i == 1 else "en", None if i == 2 else "s", 0.5, True) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, kept boolean")


def counts_by_loops(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)


def test_quality_counts_equal_plain_loops_and_labels_are_met(spark, sf001):
    rows = {r.doc_id: r for r in document_quality(spark, sf001).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        r = rows[i]
        n = counts_by_loops(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
    labels = [(r.quality, rows[r.doc_id]) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()]
    assert statistics.mean(r.kept for quality, r in labels if quality == 1 and not r.base_failed) > 0.99
    assert statistics.mean(r.kept for quality, r in labels if quality == 0) < 0.05


def test_quality_of_odd_rows(spark):
    docs = odd_docs(spark)
    judged = judge_quality(docs, docs.where("doc_id = 6")).collect()
    for r in judged:
        n = counts_by_loops(r.text)
        assert (r.quality.n_words, r.quality.word_chars, r.quality.n_symbols, r.quality.n_dup_lines, r.quality.n_repeat_words) == n
    assert judge_quality(docs.where("false"), docs.where("false")).count() == 0


def test_toxicity_of_held_out_documents_and_odd_rows(spark, data_root_large):
    scored = document_toxicity(spark, data_root_large)
    labels = spark.read.parquet(f"{data_root_large}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits > 0.7 * sum(r.toxic for r in rows) and hits > 0.9 * sum(r.predicted for r in rows)

    docs = odd_docs(spark)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 1e-6 for r in score_toxicity(docs, none).collect())
    some = spark.createDataFrame([(4, 1), (5, 0), (6, None), (None, 1)], "doc_id long, toxic int")
    assert score_toxicity(docs, some).count() == len(ODD)
    assert score_toxicity(docs.where("false"), some).count() == 0


def test_block_index_finds_the_nearest_examples_exactly():
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 5, 60)
    examples = [(i, i % 2, [(int(t), int(n)) for t, n in zip(sorted(rng.choice(60, size=rng.integers(0, 9), replace=False)), rng.integers(1, 4, 9))]) for i in range(700)]
    index = build_index(examples, idf)
    vectors = {i: dict(zip((t for t, _ in p), weighted(np.array([t for t, _ in p]), np.array([n for _, n in p]), idf))) for i, _, p in examples if p}
    for _ in range(50):
        terms, counts = np.sort(rng.choice(60, size=6, replace=False)), rng.integers(1, 4, 6)
        query = dict(zip(terms.tolist(), weighted(terms, counts, idf)))
        scores = sorted((sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors.values()), reverse=True)[:15]
        assert np.allclose(nearest_examples(index, terms, counts)[1], scores)


def test_licences_are_found_alone_and_among_lines_but_not_in_prose(spark):
    texts = {1: "Some prose here.\nLicensed under the Apache License, Version 2.0.\nMore prose.", 2: "all rights reserved", 3: "We reserved all the rights seats in the hall.",
             4: "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright "
                "notice and this permission notice appear in all copies.", 5: None, 6: "", 7: "word", 8: "Licensed under CC BY-NC 4.0.\n" + "long text " * 20_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == {(1, "apache-2.0"), (2, "all-rights-reserved"), (4, "isc"), (8, "cc-by-nc-4.0")}
    assert find_licenses(docs.where("false")).count() == 0


def test_licences_are_found_within_longer_passages_and_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = next(text for name, text in LICENSE_TEMPLATES if name == "bsd-3-clause").replace("the copyright holder", "Example Works").replace("\n", " ")
    prose = "some words without any meaning for the search " * 30
    texts = {1: "Some prose. Released under the MIT License. More prose.", 2: prose + "released under the MIT license " + prose, 3: gnu.format("", 2), 4: prose + gnu.format("", 2) + prose,
             5: prose + gnu.format("Affero ", 3), 6: gnu.format("Lesser ", "2.1") + prose, 7: prose + bsd + prose, 8: prose,
             9: prose + "licensed under CC BY 4.0 and the data licensed under CC BY-NC 4.0 " + prose}
    found = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {(1, "mit"), (2, "mit"), (3, "gpl-2.0"), (4, "gpl-2.0"), (5, "agpl-3.0"), (6, "lgpl-2.1"), (7, "bsd-3-clause"), (9, "cc-by-4.0"), (9, "cc-by-nc-4.0")}


def test_raked_weights_meet_all_targets(spark):
    rng = random.Random(2)
    cells = spark.createDataFrame([(s, g, t, rng.randrange(1, 1000)) for s in "abcd" for g in "xyz" for t in "pq"], "source string, lang string, topic string, tokens long")
    shares = {"source": dict(zip("abcd", (0.4, 0.3, 0.2, 0.1))), "lang": dict(zip("xyz", (0.6, 0.3, 0.1))), "topic": dict(zip("pq", (0.5, 0.5)))}
    raked = rake(cells, {d: spark.createDataFrame(list(s.items()), f"{d} string, share double") for d, s in shares.items()}).collect()
    for dimension, target in shares.items():
        for value, share in target.items():
            assert abs(sum(r.weight for r in raked if r[dimension] == value) - share) < 1e-3


def test_a_tiny_source_stays_whole_and_does_not_thin_the_others(spark):
    rows = [("a", "x", 6 * 10 ** 9), ("a", "y", 10 ** 9), ("b", "x", 10 ** 9), ("b", "y", 2 * 10 ** 9), ("rare", "x", 1), ("none", "y", 0)]
    docs = spark.createDataFrame(rows, "source string, lang string, tokens long")
    rates = {(r.source, r.lang): r.probability for r in sampling_rates(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.col("tokens")).collect()}
    assert rates["rare", "x"] > 0.999 and rates["none", "y"] == 1 and max(rates.values()) <= 1
    kept = {(s, g): n * rates[s, g] for s, g, n in rows}
    assert abs(sum(kept.values()) / 10 ** 10 - KEPT_SHARE) < 1e-3
    a, b = 0.7 ** 0.9, 0.3 ** 0.9
    assert abs(sum(n for (s, _), n in kept.items() if s == "a") / sum(kept.values()) - a / (a + b)) < 1e-3


def test_mix_keeps_columns_and_handles_odd_rows(spark):
    docs = odd_docs(spark)
    assert keep_mix(spark, docs, "").columns == docs.columns
    assert sample_to_mix(docs).count() == len(ODD)
    assert keep_mix(spark, docs.where("false"), "").count() == 0


def test_shards_have_equal_sizes_and_gapless_slots(spark, sf001):
    rows = sharded_documents(spark, sf001).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in rows)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(40)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

    docs = odd_docs(spark).repartition(3)
    placed = shuffle_into_shards(docs, 3)
    assert Counter(r.doc_id for r in placed.collect()) == Counter(i for i, _ in ODD)
    assert sorted(r[0] for r in placed.groupBy("place.shard").agg(F.count("*").alias("n")).select("n").collect()) == [2, 3, 3]
    assert shuffle_into_shards(docs.where("false"), 3).count() == 0


def test_matrix_has_the_sums_and_the_spread_of_a_uniform_shuffle():
    matrix = communication_matrix([100, 0, 57, 1], 7, seed=1)
    assert [sum(row) for row in matrix] == [100, 0, 57, 1]
    assert sorted(map(sum, zip(*matrix))) == [22, 22, 22, 23, 23, 23, 23]
    rng = random.Random(5)
    draws = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(statistics.mean(draws) - 6) < 0.05 and abs(statistics.variance(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    assert 4.9e9 < draw_hypergeometric(rng, 10**10, 10**10, 10**10) < 5.1e9


def test_vector_search_equals_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    vectors = np.r_[rng.normal(size=(900, 8)), np.repeat(rng.normal(size=(1, 8)), 300, 0)].tolist()
    rows = [(i, v, i) for i, v in enumerate(vectors)] + [(5000, None, 0), (5001, [1.0, None] + [0.0] * 6, 0), (5002, [float("nan")] * 8, 0), (5003, [float("inf")] * 8, 0), (None, vectors[0], 0)]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"))
    found = top_inner_products(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    expected = []
    for q in range(0, 1200, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1200), -scores)).tolist() if i != q][:10]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert top_inner_products(table.where("false"), table.where("false")).count() == 0
    assert top_inner_products(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_good_documents_keep_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = keep_good_documents(spark, docs, sf0001)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()

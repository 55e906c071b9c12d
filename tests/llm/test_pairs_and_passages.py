"""Near-duplicate groups and repeated passages against brute force on small made-up texts."""

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm.components import connected_roots
from starloom.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, prefix_length
from starloom.llm.passages import chunk_digests, drop_repeated_passages, remove_repeated_passages
from starloom.llm.tables import bound_batches

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "l")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, links long, passages string"


def prose(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def table(spark, texts):
    """Documents with extra columns whose names clash with results."""
    rows = [(i, t, "en", "s", None if t is None else len(t), 7, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_and_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.choice([6, 40, 150, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            changed = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                changed[rng.randrange(len(base))] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n "), "one", "one", "ONE two", "", "  \n", None, None]
    rng.shuffle(texts)
    found = {r.doc_id: r for r in near_duplicate_groups(table(spark, list(enumerate(texts)))).collect()}

    sets = [shingle_set(t) for t in texts]
    group, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [found[i].links for i in range(len(texts))] == links
    assert [found[i].group_id for i in range(len(texts))] == group


def test_one_document_of_each_group_stays_and_odd_rows_too(spark):
    text = " ".join(prose(random.Random(1), 60))
    docs = table(spark, [(5, text), (3, text), (9, text + " end"), (None, text), (7, None), (8, ""), (8, "")])
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 3), (False, 7), (False, 8), (False, 8), (True, 0)]
    assert keep_one_of_each_group(spark, docs.where("false"), "").count() == 0


def test_prefix_reaches_the_recall_asked_for():
    for recall in (0.9, 0.99, 0.999):
        length = prefix_length(0.8, trees=20, recall=recall)
        assert 1 - (1 - 0.8 ** length) ** 20 >= recall > 1 - (1 - 0.8 ** (length + 1)) ** 20


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (300, 300), (200, 201), (201, 200), (None, 4)]
    roots = {r.node: r.root for r in connected_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 120)}, 200: 200, 201: 200, 300: 300}


def test_shared_passages_go_wherever_they_stand_and_the_rest_stays(spark):
    rng = random.Random(8)
    passage = " ".join(prose(rng, 90))
    plain = " ".join(prose(rng, 300))
    texts = {i: " ".join(prose(rng, 50 + i)) + "\n" + passage + "\n" + " ".join(prose(rng, 40)) for i in range(1, 9)}
    short = " ".join(prose(rng, 15))
    texts |= {20: plain, 21: short + ". " + " ".join(prose(rng, 80)), 22: short + ". " + " ".join(prose(rng, 80)), 23: None, 24: "", 25: "é " * 5}
    docs = table(spark, list(texts.items()) + [(None, passage)])
    rows = {r.doc_id: r.repeats for r in remove_repeated_passages(docs).collect()}
    middle = " ".join(passage.split()[20:70])
    assert middle in rows[1].text
    for i in range(2, 9):
        assert middle not in rows[i].text and texts[i][:200] == rows[i].text[:200] and texts[i][-150:] == rows[i].text[-150:]
        (cut,) = rows[i].passages
        assert texts[i][:cut.start] + texts[i][cut.start + cut.length:] == rows[i].text
        assert cut.first_doc_id == 1 and texts[i][cut.start:cut.start + cut.length] in texts[1]
    for i in (20, 21, 22, 23, 24, 25):
        assert rows[i].text == texts[i] and rows[i].passages == []
    assert rows[None].text == passage

    kept = drop_repeated_passages(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert all(r.n_chars == len(r.text) for r in kept.where("text is not null").collect())
    assert drop_repeated_passages(spark, docs.where("false"), "").count() == 0


def test_passages_of_little_more_than_the_least_length_go_whole(spark):
    rng = random.Random(21)
    texts, passages = [], {}
    for k in range(190):
        passage = " ".join(prose(rng, 51 + k % 19))
        for i in (k, 1000 + k):
            texts.append((i, " ".join(prose(rng, 60)) + " <" + str(i) + "> " + passage + " <" + str(i) + "> " + " ".join(prose(rng, 60))))
        passages[1000 + k] = passage
    rows = {r.doc_id: r.repeats for r in remove_repeated_passages(table(spark, texts)).collect()}
    for i, text in texts:
        cut = [(text[p.start:p.start + p.length], p.words, p.first_doc_id) for p in rows[i].passages]
        assert cut == ([(passages[i], len(passages[i].split()), i - 1000)] if i in passages else [])


def test_hashing_a_large_batch_takes_little_memory():
    rng = random.Random(4)
    texts = pa.array([" ".join(prose(rng, 500)) for _ in range(2500)])
    tracemalloc.start()
    chunk_digests(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000 and texts.nbytes > 5_000_000


def test_long_texts_reach_the_workers_in_several_batches(spark):
    bound_batches(spark)
    rows = F.arrow_udf(lambda column: pa.array([len(column)] * len(column), pa.int32()), "int")
    long_texts = spark.range(0, 600, 1, 1).select(F.repeat(F.col("id").cast("string"), 20_000).alias("text"))
    assert long_texts.select(rows("text").alias("n")).agg(F.max("n")).first()[0] < 600

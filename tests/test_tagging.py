"""Proper nouns by how a corpus writes its words, against small texts tagged by hand. The texts are made up for the test."""

from __future__ import annotations

from collections import Counter

from starloom.plans.text import build_proper_noun_counts, name_lexicon, tag_documents, word_forms

TEXTS = [
    "The Marins met Anna in Lisbon. Lisbon was cold, and the river ran high!",
    "Rivers run. (The) oldest Marin said: Cold soup is fine\nThe street of James, 12 doors on, was Anna's.",
    "We saw James and Anna. In the end, we saw the river -- and a marin? No: Marin.",
    "Then Marin left. It was the end; James stayed in lisbon or near Lisbon, as the Marins did.",
]
PROPER = [
    [("Marins", "NNPS"), ("Anna", "NNP"), ("Lisbon", "NNP"), ("Lisbon", "NNP")],
    [("Marin", "NNP"), ("James", "NNP"), ("Anna's", "NNP")],
    [("James", "NNP"), ("Anna", "NNP"), ("Marin", "NNP")],
    [("Marin", "NNP"), ("James", "NNP"), ("Lisbon", "NNP"), ("Marins", "NNPS")],
]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tags_equal_those_set_by_hand(spark):
    docs = _docs(spark, [*TEXTS, None, "", "- 3.5 -"])
    assert {r.name for r in name_lexicon(word_forms(docs)).collect()} == {"marins", "anna", "lisbon", "marin", "james", "anna's"}
    tagged = {r.doc_id: [(a.metadata["word"], a.result) for a in r.pos or []] for r in tag_documents(docs).collect()}
    for i, proper in enumerate(PROPER):
        assert [(w, t) for w, t in tagged[i] if t.startswith("NNP")] == proper, tagged[i]
    assert tagged[4] == tagged[5] == [] and tagged[6] == [("-", "."), ("3.5", "CD"), ("-", ".")]


def test_counts_of_proper_nouns(spark):
    docs = _docs(spark, TEXTS)
    counts = {r.word: r["count"] for r in build_proper_noun_counts(docs).collect()}
    tagged = Counter(a.metadata["word"] for r in tag_documents(docs).collect() for a in r.pos if a.result.startswith("NNP"))
    assert counts == tagged
    assert counts["Lisbon"] == counts["James"] == 3 and not counts.keys() & {"The", "Rivers", "Cold", "In", "We", "No", "It", "Then"}


def test_a_given_tagger_gets_whole_token_lists(spark):
    docs = _docs(spark, ["one two", None, "  three "])
    tagged = tag_documents(docs, tagger=lambda tokens: [f"{len(tokens)}:{t}" for t in tokens])
    assert {r.doc_id: [(a.result, dict(a.metadata)) for a in r.pos] for r in tagged.collect()} == {
        0: [("2:one", {"word": "one", "index": "0"}), ("2:two", {"word": "two", "index": "1"})], 1: [], 2: [("1:three", {"word": "three", "index": "0"})]}

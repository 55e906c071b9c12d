"""The tree of conversations against a plain dictionary of all beginnings. All turns here are made up for the test."""

import hashlib
import random
import re

import pytest

from starloom.llm.conversation_tree import conversation_tree, gather_turns


def tree_by_dictionary(conversations):
    """The nodes of ``{conv_id: [(role, text), ...]}`` as tuples in the order of the result's columns."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    figures = {node: [0, 0, 0] for node in members}
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = figures[node]
        if node:
            saved += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            above = figures[node[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + max(leaves, 1), above[2] + saved
        figures[node] = [children, max(leaves, 1), saved]
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), *figures[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items())


def made_up_conversations(seed, count=400):
    """Conversations that branch off from each other, with one very common one, one very long one and some without turns."""
    rng, made = random.Random(seed), {}
    for conv in rng.sample(range(-5, 10_000), count):
        turns = list(made[rng.choice(list(made))][:rng.randrange(6)]) if made and rng.random() < 0.7 else []
        turns += [(rng.choice(["user", "assistant"]), " ".join(rng.choices(["é", "b", " ", "\n"], k=rng.randrange(4)))) for _ in range(rng.randrange(4))]
        made[conv] = [("user", "hi there")] * 3 if rng.random() < 0.3 else turns
    made[20_000] = [("user", "again and again")] * 700
    made[20_001] = made[20_000][:650] + [("user", "no more")]
    return made


@pytest.mark.parametrize("cells", [1, 40, 1 << 20])
def test_nodes_equal_a_dictionary_of_all_beginnings(spark, cells):
    made = made_up_conversations(cells)
    rows = spark.createDataFrame(list(made.items()), "conv_id long, turns array<struct<role string, text string>>").repartition(5)
    assert sorted(map(tuple, conversation_tree(rows, cells).collect()), key=repr) == sorted(tree_by_dictionary(made), key=repr)


def test_turns_are_gathered_in_order(spark):
    turns = [(1, 1, "user", "second"), (1, None, None, "first"), (1, 2, "user", None), (1, 1, "user", "second"), (1, 1, "assistant", "z"),
             (None, 0, "user", "nobody's"), (2, 0, "user", " ")]
    rows = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id int, turn int, role string, text string, path string, n_convs int")
    gathered = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(rows).collect()}
    assert gathered == {1: [("", "first"), ("assistant", "z"), ("user", "second"), ("user", "second"), ("user", "")], 2: [("user", " ")]}
    assert conversation_tree(gather_turns(rows).limit(0)).collect() == []


def test_tree_of_the_conversation_table(spark, odd):
    gathered = gather_turns(spark.read.parquet(f"{odd}/conversations.parquet"))
    made = {r.conv_id: [tuple(t) for t in r.turns] for r in gathered.collect()}
    assert sorted(map(tuple, conversation_tree(gathered).collect()), key=repr) == sorted(tree_by_dictionary(made), key=repr)

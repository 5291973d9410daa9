"""The trie of conversation openings against a dictionary of all of them.  The turns are made up for the test."""

import hashlib
import random
import re

import pytest

from aerolake.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, node string"  # the last two names clash with inner ones


def expected(conversations):
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    leaves, saved = {}, {}
    for top in sorted(members, key=len, reverse=True):
        below = children.get(top, [])
        leaves[top] = sum(leaves[c] for c in below) or 1
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", top[-1][1])) if top else 0
        saved[top] = (len(members[top]) - 1) * n_words + sum(saved[c] for c in below)
        if top:
            children.setdefault(top[:-1], []).append(top)
    for top, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(top))
        parent = min(members[top[:-1]]) if top else None
        yield min(own), len(top), parent, len(own), len(children.get(top, [])), leaves[top], saved[top], hashlib.sha256(ends.encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    """Few different turns, so that openings are shared; copies, conversations within others, and one without turns."""
    rng = random.Random(2)
    said = [("user", "a b"), ("user", "a  b"), ("", "c"), ("user", ""), ("userc", ""), ("assistant", "long " * 50)]
    made = {k: rng.choices(said, k=rng.randrange(1, 6)) for k in range(-3, 60)}
    made |= {100 + k: made[5] for k in range(30)} | {200: made[5][:2], 201: said * 20, 202: said * 20 + said[:1], 203: []}
    return made


@pytest.mark.parametrize("stretch", [4, 1024])
def test_every_opening_is_counted(spark, monkeypatch, conversations, stretch):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    rows = [(c, 10 * k - 5 if k else None, r or None, t or None, "x", "y") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(203,), (5,)], "conv_id long")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(conversations)))


def test_repeated_rows_are_turns_and_nothing_gives_nothing(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a", "", ""), (1, 0, "user", "a", "", "")], TURNS)
    assert sorted(r.depth for r in conversation_trie.prefix_trie(rows).collect()) == [0, 1, 2]
    assert conversation_trie.prefix_trie(rows.limit(0)).count() == 0

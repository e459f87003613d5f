"""Conversation trie: nodes equal those of a plain walk over all beginnings; turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from reelhouse.llm.conversations import conversation_trie, turn_sequences


def plain_nodes(conversations):
    """Every distinct beginning with its figures, from {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for begun, who in members.items():
        below = [b for b in members if b[: len(begun)] == begun]
        inner = {b[:-1] for b in members if b}
        ends = sorted(c for c in who if len(conversations[c]) == len(begun))
        saved = sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b)
        parent = min(members[begun[:-1]]) if begun else None
        children = sum(len(b) == len(begun) + 1 for b in below)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        out.append((min(who), len(begun), parent, len(who), children, sum(b not in inner for b in below), saved, digest))
    return sorted(out, key=str)


def made_up_turns():
    rng = random.Random(3)
    texts = ["hi", "", "Wie geht's? ü", "ok", "字" * 40, None]
    turns = []
    for c in range(-20, 120):
        length = rng.choice([1, 2, 3, 5])
        turns += [(c, t, rng.choice(["user", None]), texts[rng.randrange(2 if t < 2 else 6)]) for t in range(length)]
    long = [(t, "user", f"long {t}") for t in range(60)]  # a long shared beginning with many different ends
    for c in range(200, 230):
        turns += [(c, *t) for t in long] + [(c, 60, "user", f"end {c % 11}")]
    turns += [(c, t, "user", "copy") for c in range(5000, 14000, 3) for t in range(2)]
    turns += [(300, None, "user", "first"), (300, 0, "user", "second"), (301, 1, "", None), (301, 1, None, "")]
    return turns


@pytest.mark.parametrize("most_turns", [10_000_000, 40, 1])
def test_equals_a_plain_walk(spark, most_turns):
    turns = made_up_turns()
    conversations = {}
    for c, t, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations.setdefault(c, []).append((role or "", text or ""))
    conversations[999] = []
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    turnless = spark.createDataFrame([(999, [], [])], "conv_id long, turn_ids array<string>, turn_chars array<long>")
    got = conversation_trie(turn_sequences(df).union(turnless), most_turns)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_nodes(conversations)


def test_extra_columns_rows_without_conversation_and_no_rows(spark):
    df = spark.createDataFrame([(1, 0, "a", "x", 5), (None, 0, "a", "x", 6)], "conv_id long, turn long, role string, text string, depth int")
    assert [r.n_convs for r in conversation_trie(turn_sequences(df)).orderBy("depth").collect()] == [1, 1]
    assert conversation_trie(turn_sequences(df.filter("false"))).count() == 0

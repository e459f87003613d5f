"""Near copies: components equal those of a comparison of all pairs, over rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from reelhouse.llm.near_copies import link_near_copies, partners
from reelhouse.llm.stored import connected_groups


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def made_up_texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünd", "x,"]
    shared = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 30, 80, 200, 400]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(words) + (" " + shared if rng.random() < 0.3 else ""))
    chain = rng.choices(vocabulary, k=120)
    for i in range(25):
        chain[(i * 7) % 120] = f"step{i}"
        texts.append(" ".join(chain))
    return [*texts, texts[0], texts[0].upper(), None, "", " \n", "one", "One"]


def test_equals_all_pairs(spark):
    texts = made_up_texts()
    order = random.Random(9).sample(range(len(texts)), len(texts))
    rows = [(i, texts[k], 1) for i, k in enumerate(order)]
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    df = spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(df).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(sets) - 50
    assert link_near_copies(df.filter("false")).count() == 0


def test_only_postings_with_a_possible_partner_go_on():
    rng = random.Random(3)
    for _ in range(200):
        rows = sorted((rng.randrange(4), rng.randrange(1, 60), rng.randrange(3), rng.random() < 0.5) for _ in range(rng.randrange(1, 20)))
        want = [False] * len(rows)
        for i, (shingle, n, root, early) in enumerate(rows):
            for j in range(i + 1, len(rows)):
                if early and rows[j][0] == shingle and rows[j][2] != root and 100 * n >= 80 * rows[j][1]:
                    want[i] = want[j] = True
        assert partners(*(np.array(c) for c in zip(*rows, strict=True)), 80)[0].tolist() == want


def test_connected_groups_of_odd_links(spark):
    rng = random.Random(1)
    path = list(range(100, 160))
    rng.shuffle(path)
    links = list(zip(path, path[1:], strict=False)) + [(1, 2), (2, 1), (1, 2), (3, 3), (5, None), (50, 7), (7, 9), (9, 50)]
    got = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 100 for n in path}, 1: 1, 2: 1, 7: 7, 9: 7, 50: 7}

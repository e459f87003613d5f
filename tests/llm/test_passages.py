"""Benchmark passages: against a brute-force search over rows made up for the test."""

from __future__ import annotations

import random
import re

from reelhouse.llm.passages import contamination, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(window, len(w))
        for a in range(len(w) - size + 1 if w else 0):
            for p in range(len(own) - size + 1):
                if own[p : p + size] == w[a : a + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def made_up_tables(seed=3):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Wörd", "x1"] + [f"w{i}" for i in range(25)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([0, 1, 5, 12, 13, 14, 30]))) for i in range(25)] + [(3, text(20)), (99, None), (98, " ,;")]
    docs = []
    for i in range(150):
        parts = [text(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            w = words(rng.choice(items)[1])
            a = rng.randint(0, max(0, len(w) - 13))
            parts += [", ".join(w[a : a + rng.choice([12, 13, 20])]).upper(), text(rng.randint(0, 9))]
        docs.append((i % 140, "\n".join(parts), "x"))
    return docs + [(500, None, None), (501, "", "x"), (None, "the of", "x"), docs[0], docs[0]], items


def test_equals_brute_force(spark):
    docs, items = made_up_tables()
    d = spark.createDataFrame(docs, "doc_id long, text string, words string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in contamination(d, b).collect())
    assert got == sorted((i or -1, *brute(t, items)) for i, t, _ in docs)


def test_near_matches_are_marked(spark):
    item = " ".join(f"t{i}" for i in range(13))
    docs = spark.createDataFrame([(1, item), (2, item.replace("t5 ", "other ")), (3, "t1 t2 t5 t5")], "doc_id long, text string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    texts, matches = find_passages(docs, items, near=11)
    got = {(r.doc, r.exact) for r in texts.join(matches, "row").collect()}
    assert got == {(1, True), (2, False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    row = contamination(docs, none).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
    assert contamination(docs.filter("false"), none).count() == 0

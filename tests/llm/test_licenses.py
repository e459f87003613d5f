"""License scan: against a brute-force search over rows made up for the test."""

from __future__ import annotations

import random
import re

from reelhouse.llm.licenses import NAMES, NOTICES, PHRASES, SEPARATORS, SHARE, STRIDE, scan_licenses


def words(text):
    return [w for w in re.split(SEPARATORS, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def brute(text):
    own, places, base, labels, score = words(text), [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        w = phrase.split()
        at = [i for i in range(len(own)) if own[i : i + len(w)] == w]
        places += at
        if at:
            base.add(label)
            score = 1.0
    for notice, label in NOTICES.items():
        want = set(words(notice))
        for i in range(0, len(own), STRIDE):
            block = set(own[i : i + 2 * STRIDE])
            share = len(want & block) / len(want)
            if share >= SHARE and want & NAMES <= block:
                labels.add(label)
                score = max(score, share)
    return len(own), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(base | labels), score


def made_up_texts():
    rng = random.Random(2)
    parts = [*PHRASES, *NOTICES, "CC\nBY", "cc-by", "cc", "by", "general public", "license", "the", "ünder", "x9", "of"]
    texts = [" ".join(rng.choices(parts[-8:], k=rng.randint(0, 60)) + rng.choices(parts, k=rng.randint(0, 4)) + ["of"] * rng.randint(0, 70) + rng.choices(parts, k=3)) for _ in range(200)]
    return [*texts, None, "", " .,", "All rights reserved. " * 500, texts[0], texts[0]]


def test_equals_brute_force(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(df).collect()}
    assert got == {i: brute(t) for i, t, _ in rows}
    assert scan_licenses(df.filter("false")).count() == 0


def test_licenses_with_common_wording_stay_apart(spark):
    known = {
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],  # the phrase "cc by" stands in it
        "Licensed under the MIT License": ["mit"],
        "Released under the BSD License": ["bsd"],
        "Released under the Foo License": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": ["mpl-2.0"],
        "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ["cc-by"],
    }
    df = spark.createDataFrame(list(enumerate(known)), "doc_id int, text string")
    assert [r.labels for r in scan_licenses(df).orderBy("doc_id").collect()] == list(known.values())


def test_templates_may_be_long(spark):
    notice = [f"w{i}" for i in range(150)]
    texts = [" ".join(["x"] * pad + notice[:-20]) for pad in (0, 100, 149)] + [" ".join(notice[:100])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = scan_licenses(df, notices={" ".join(notice): "long"}, phrases={" ".join(notice[:70]): "start"}).orderBy("doc_id").collect()
    assert [(r.first_word, r.labels) for r in got] == [(0, ["long", "start"]), (100, ["long", "start"]), (149, ["long", "start"]), (0, ["start"])]

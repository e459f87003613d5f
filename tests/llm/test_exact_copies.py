"""Exact copies: groups equal those of a comparison of whole texts, over rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import exact_copies, stored


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def made_up_rows():
    rng = random.Random(5)
    words = ["a", "bb", "Ünd", "x,", "字"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 90, 400]))) for _ in range(60)]
    same_head = "w " * 300
    texts += [same_head + "a", same_head + "b", same_head + "b", "y" * 3_000_000, "y" * 3_000_000]
    texts += [t.replace(" ", rng.choice(["\n", "  ", "\t \r"])) for t in texts[:30]] + [None, "", " ", "\n\n", " ", "same"] * 2
    ids = rng.sample(range(-500, 500), len(texts))
    return [*zip(ids, texts), (ids[0], texts[0]), (ids[0], "same"), (None, texts[1]), (None, "alone")]


@pytest.mark.parametrize("broadcast", [True, False])
def test_groups_equal_a_comparison_of_whole_texts(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(exact_copies, "light", lambda table: table)
    rows = made_up_rows()
    groups = {}
    for i, text in rows:
        groups.setdefault(spaced(text), []).append(i)
    df = spark.createDataFrame([(i, t, 7, "s") for i, t in rows], "doc_id long, text string, size long, head string").repartition(5)
    got = exact_copies.find_copies(df, keep={"doc_id": F.col("doc_id"), "text": F.col("text")}, every_digest=True).collect()
    assert len(got) == len(rows)
    stays = {}
    for r in got:
        ids = groups[spaced(r.text)]
        known = [i for i in ids if i is not None]
        assert (r.keep_id, r.group_size) == (min(known) if known else None, len(ids))
        assert r.text_sha256 == hashlib.sha256(spaced(r.text).encode()).hexdigest()
        if r.kept:
            assert r.doc_id == r.keep_id
            stays[spaced(r.text)] = stays.get(spaced(r.text), 0) + 1
    assert stays == dict.fromkeys(groups, 1)


def test_only_texts_with_a_possible_partner_are_digested(spark):
    df = spark.createDataFrame([(1, "one"), (2, "two"), (3, "two"), (4, "three")], "doc_id long, text string")
    got = {r.doc_id: r.text_sha256 is not None for r in exact_copies.find_copies(df).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False}
    left = exact_copies.drop_copies(df)
    assert left.columns == df.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 4]
    assert exact_copies.find_copies(df.filter("false")).count() == 0


def test_light_tables_are_measured(spark):
    table = spark.range(20)
    assert stored.light(table, 10) is table
    assert "broadcast" in stored.light(table, 20)._jdf.queryExecution().toString().lower()

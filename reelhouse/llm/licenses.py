"""License notices in texts, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words. A template (a fixed phrase or a
longer notice) joins a block when the block holds at least a given share of the
template's words. Words are ordered by their frequency in the whole
corpus, rarest first; a block that reaches the share must hold one of a template's
first words, so only those are joined on, and sizes and places in that order
rule out most of the rest before the sets are compared. Licenses have much wording in
common, so a notice also needs those of its words that tell licenses apart. Everything here
is built from DataFrame functions.

Defined results: a null or empty text has no words and no labels; repeated rows
are scanned one by one; an empty table gives an empty result; only the named
columns are read, so others may have any name.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored

# Phrases that count wherever their words stand one after the other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual wordings of license notices, with their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Released under the BSD License": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
}
# Words that tell licenses apart; a notice that has one joins only blocks that have it too.
NAMES = frozenset("apache bsd cc commons gnu lesser mit mozilla nc noncommercial sa sharealike".split())
SHARE = 0.8
STRIDE = 32  # blocks begin this many words apart, or more if a template is longer
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z read as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def license_blocks(texts: DataFrame, phrases: dict[str, str], notices: dict[str, str], share: float) -> tuple[DataFrame, DataFrame]:
    """Texts with their number of words, and every block that a template joins.

    ``texts`` has ``id`` and ``text``. Blocks have ``row``, ``at`` (the first word's place), ``label``,
    ``overlap`` (the share of the template's words found) and ``places`` (where a phrase begins,
    each place in one block only; null for notices).
    """
    spark = texts.sparkSession
    split = lambda t: [w for w in re.split(SEPARATORS, t.lower()) if w]
    templates = [(label, split(t), True) for t, label in phrases.items()] + [(label, split(t), False) for t, label in notices.items()]
    if not all(words for _, words, _ in templates):
        raise ValueError("a template has no words")
    stride = max(STRIDE, *(len(words) - 1 for _, words, _ in templates))  # a block is two strides long, so it holds any template whole
    vocabulary = sorted({w for _, words, _ in templates for w in words})
    known = F.filter(words_of(F.col("text")), lambda w: w.isin(vocabulary))
    counts = dict(texts.select(F.explode(known).alias("w")).groupBy("w").count().collect())  # a row per template word
    vocabulary.sort(key=lambda w: (counts.get(w, 0), w))
    order = {w: i for i, w in enumerate(vocabulary)}

    rows, firsts = [], set()
    for label, words, exact in templates:
        tokens = sorted(set(words), key=order.get)
        need = len(tokens) if exact else -int(-share * len(tokens) // 1)
        for i, token in enumerate(tokens[: len(tokens) - need + 1]):
            rows.append((token, i, label, tokens, need, words if exact else None, [w for w in tokens if w in NAMES]))
            firsts.add(token)
    prefixes = spark.createDataFrame(rows, "token string, i int, label string, tokens array<string>, need int, phrase array<string>, names array<string>")
    firsts = sorted(firsts, key=order.get)

    read = texts.select(F.monotonically_increasing_id().alias("row"), "id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride))
    blocks = F.transform(starts, lambda s: F.struct(s.alias("at"), F.slice("words", s + 1, 2 * stride).alias("words")))
    blocks = F.when(F.arrays_overlap("words", _array(firsts)), F.filter(blocks, lambda b: F.arrays_overlap(b["words"], _array(firsts))))
    index = stored(read.select("row", "id", F.size("words").cast("long").alias("n_words"), blocks.alias("blocks")), "license_blocks")

    held = index.select("row", F.explode("blocks").alias("b")).select("row", "b.*").withColumn("own", F.array_intersect(_array(vocabulary), F.col("words")))
    pairs = held.withColumn("token", F.explode(F.array_intersect(_array(firsts), F.col("own")))).join(F.broadcast(prefixes), "token")
    left = F.least(F.size("tokens") - F.col("i"), F.size("own") - F.array_position("own", F.col("token")).cast("int") + 1)
    pairs = pairs.filter(F.size("own") >= F.col("need")).filter(left >= F.col("need"))
    common = F.array_intersect("tokens", "own")
    pairs = pairs.withColumn("common", common).filter((F.size("common") >= F.col("need")) & (F.element_at("common", 1) == F.col("token")))
    pairs = pairs.filter(F.size(F.array_except("names", "common")) == 0)
    inside = F.filter(F.sequence(F.lit(0), F.lit(stride - 1)), lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"))
    places = F.when(F.col("phrase").isNotNull(), F.transform(inside, lambda i: (i + F.col("at")).cast("long")))
    overlap = F.size("common") / F.size("tokens")
    found = pairs.select("row", "at", "label", overlap.alias("overlap"), places.alias("places")).filter("places is null or size(places) > 0")
    return index.select("row", "id", "n_words"), found


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    share: float = SHARE,
) -> DataFrame:
    """License labels of every text.

    Per row: the id, ``n_words``, ``n_phrases`` (places of all phrases),
    ``first_word`` and ``last_word`` (the smallest and largest of those places, from 0),
    ``phrase_labels``, ``labels`` (with those of notices) and ``score`` (the largest
    share of a template's words found in one block, 0 without a label).
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    index, found = license_blocks(texts, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices, share)
    per_text = found.groupBy("row").agg(
        F.sum(F.coalesce(F.size("places"), F.lit(0)).cast("long") * F.col("places").isNotNull().cast("long")).alias("n_phrases"),
        F.min(F.array_min("places")).alias("first_word"),
        F.max(F.array_max("places")).alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("places").isNotNull(), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("overlap").alias("score"),
    )
    none = F.array().cast("array<string>")
    return index.join(per_text, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_phrases", F.lit(0).cast("long")).alias("n_phrases"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )

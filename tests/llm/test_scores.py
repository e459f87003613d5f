"""Domain losses and site quality: accuracy on rows held out of the sample, and odd rows made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import domain_loss
from reelhouse.llm.domain_loss import domain_losses
from reelhouse.llm.site_quality import fit_judges, judge_texts


def test_quality_on_held_out_labels(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    test = F.col("doc_id") % 4 == 1
    judged = judge_texts(docs, fit_judges(docs, labels.filter(~test)), F.col("source"), F.col("lang"))
    assert judged.count() == docs.count()
    held = judged.withColumnsRenamed({"quality": "q", "toxic": "t"}).join(labels.filter(test), "doc_id").toPandas()
    assert ((held.q >= 0.5) == held.quality).mean() > 0.9
    assert ((held.t >= 0.5) == held.toxic).mean() > 0.9


def test_target_texts_score_lower(spark):
    rng = np.random.default_rng(3)
    old, new = ([f"{p}{i}" for i in range(200)] for p in ("a", "b"))
    texts = [(i, " ".join(rng.choice(old if i % 2 else new, 80)), 1) for i in range(400)] + [(900, None, 1), (901, "", 1)]
    df = spark.createDataFrame([*texts, texts[1]], "doc_id long, text string, score int").repartition(3)
    got = domain_losses(df, df.filter("doc_id % 2 = 1 and doc_id < 200")).toPandas().set_index("doc_id")
    assert len(got) == len(texts) + 1
    assert got.loc[got.index.isin(range(201, 400, 2)), "score"].max() < got.loc[got.index.isin(range(200, 400, 2)), "score"].min()
    assert got.loc[[900, 901], ["target_loss", "score"]].isna().all().all()
    assert domain_losses(df.filter("false"), df.filter("false")).count() == 0


def test_rare_word_pairs_have_counts_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(domain_loss, "SENT", 20)  # so that most entries are joined
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(words, 30)) for _ in range(300)]
    texts += [" ".join(reversed(t.split())) for t in texts[:100]] + texts[:100]  # same words, other pairs
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = domain_losses(df, df.filter("doc_id < 100")).toPandas().set_index("doc_id").sort_index()
    assert (got.score[400:].to_numpy() < got.score[300:400].to_numpy() - 0.3).all()

    def counts(some):
        pairs = Counter(p for t in some for p in zip(["", *t.split()], t.split(), strict=False))
        return pairs, Counter(w for t in some for w in t.split())

    target, corpus = counts(texts[:100]), counts(texts)
    total, scale = sum(target[0].values()), sum(target[0].values()) / sum(corpus[0].values())
    loss = lambda n, k: -np.log((n + 0.5) / (total + 0.5 * len(corpus[k])))
    for i in (0, 150, 350):
        own = texts[i].split()
        steps = list(zip(["", *own], own, strict=False))
        for column, model, factor in (("target_loss", target, 1), ("corpus_loss", corpus, scale)):
            want = np.mean([loss(model[0][p] * factor, 0) + loss(model[1][p[1]] * factor, 1) for p in steps]) / 2
            assert abs(got.loc[i, column] - want) < 1e-9


def test_sites_shrink_and_odd_rows(spark):
    docs = [(i, "good plain words here" if i % 3 else "BAD!! ### $$$ BAD!!", "s1" if i % 2 else None, None) for i in range(300)]
    docs += [(500, None, "s2", "x"), (501, "", "s2", "x"), docs[0]]
    df = spark.createDataFrame(docs, "doc_id long, text string, site string, part string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(100)] + [(7, None, 0)], "doc_id long, quality int, toxic int")
    got = judge_texts(df, fit_judges(df, labels), F.col("site"), F.col("part")).toPandas()
    assert len(got) == len(docs)
    plain = got[got.doc_id < 300]
    assert (plain.keep == (plain.doc_id % 3 > 0)).all()
    none = fit_judges(df, labels.filter("false"))
    assert judge_texts(df, none, F.col("site"), F.col("part")).count() == len(docs)
    assert judge_texts(df.filter("false"), none, F.col("site"), F.col("part")).count() == 0

"""Language field: accuracy on held-out rows, mixed text, and odd rows made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm.languages import ChainField, fit_languages, identify_languages
from reelhouse.llm.queries import document_languages


def test_held_out_accuracy(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, mid_dir).filter("held_out").join(truth, "doc_id").toPandas()
    assert len(held) > 100
    assert (held.lang == held.lang_pred).mean() > 0.97
    assert held.score.between(0, 1).all()


def test_odd_rows(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    field = fit_languages(docs)
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 34 !!", "a"), (4, "中", "a"), (5, "x", "a"), (5, "x", "a"), (6, "the and of " * 50000, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(df, field, keep={"doc_id": F.col("doc_id")}).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert got[4][0] in field.languages
    assert got[6][0] == "en"
    none = fit_languages(docs.filter("false"))
    assert {r.lang_pred for r in identify_languages(df, none).collect()} == {"und"}
    assert identify_languages(df.filter("false"), field).count() == 0


def test_probabilities_equal_a_listing_of_all_paths():
    rng = np.random.default_rng(4)
    field = ChainField(["a", "b", "c"])
    field.step = rng.normal(size=(3, 3)).astype(np.float32)
    sizes = [1, 4, 6]
    scores, inside = rng.normal(size=(3, 6, 3)).astype(np.float32), np.arange(6) < np.array(sizes)[:, None]
    both = field.marginals(scores, inside)[0]
    for chain, size in enumerate(sizes):
        want = np.zeros((size, 3))
        for path in itertools.product(range(3), repeat=size):
            total = sum(scores[chain, t, k] for t, k in enumerate(path)) + sum(field.step[i, j] for i, j in itertools.pairwise(path))
            want[range(size), path] += np.exp(total)
        assert np.allclose(both[chain, :size], want / want.sum(1, keepdims=True), atol=1e-5)

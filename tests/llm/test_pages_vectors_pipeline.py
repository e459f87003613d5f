"""Page text, nearest vectors against brute force, and the whole pipeline; odd rows are made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from reelhouse.llm import vector_curves
from reelhouse.llm.page_text import extract_articles
from reelhouse.llm.queries import nearest_vectors
from reelhouse.llm.vector_curves import nearest


def test_template_and_other_roles_go(spark):
    page = '<html><head><title>T</title></head><body><div class=menu>Menu {0}</div><article><h1>Head {0}</h1><div>Read our guide</div><p>One &amp; <b>t</b>wo {0}<p>x\n y<br>z<div class="comments">Nice {0}</div></article><footer>{0}</footer>'
    rows = [(i, "http://a.example/x", page.format(i), 0) for i in range(12)] + [(50, None, None, 0), (51, "x", "", 0), (52, "http://b.example", "plain < text", 0)]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[3][0] == "Head 3 One & two 3 x y z"
    assert got[50] == got[51] == ("", 0)
    assert got[52] == ("plain < text", 12)


def test_recall_of_nearest_vectors(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/embeddings.parquet").toPandas()
    ids, v = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    got = nearest_vectors(spark, mid_dir).toPandas()
    hits = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        score = v @ v[q]
        score[q] = -np.inf
        want = set(ids[np.lexsort((ids, -score))[:20]])
        hits, total = hits + len(want & set(got[got.query_id == ids[q]].vec_id)), total + 20
    assert hits / total >= 0.9


def test_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(100, None), (101, [0.0, 0.0]), (102, [float("nan"), 1.0]), (103, [None, 1.0]), (104, [2.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(df, df.vec_id.isin(40, 100), k=5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(40, 1, 104, 10.0)] + [(40, i + 2, i, 5.0) for i in range(4)]


def test_windows_of_many_blocks(spark, monkeypatch):
    """Vectors in clear groups, made up for the test: a narrow window finds the nearest."""
    monkeypatch.setattr(vector_curves, "BLOCK_QUERIES", 50)
    rng = np.random.default_rng(5)
    v = np.repeat(rng.normal(size=(60, 16)), 50, axis=0) + rng.normal(size=(3000, 16)) / 20
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(5000, [1.0]), (5001, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = []
    measure = vector_curves.measured_window
    monkeypatch.setattr(vector_curves, "measured_window", lambda *a: asked.append((measure(*a), len(a[1][0]) + 1)) or asked[-1][0])
    got = nearest(df, df.vec_id % 5 == 0, k=10).toPandas()
    (curves, reach), cells = asked[0]
    assert curves * (2 * reach + vector_curves.CELLS) < 0.6 * cells
    hits = 0
    for q, found in got.groupby("query_id"):
        score = v @ v[q]
        score[q] = -np.inf
        assert len(found) == 10 and q not in set(found.vec_id)
        hits += len(set(np.argsort(-score)[:10]) & set(found.vec_id))
    assert hits >= 0.9 * 10 * 600
    assert nearest(df.filter("false"), df.vec_id > 0).count() == 0


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    done = corpus_pipeline.run(spark, small_dir)
    assert done.columns == ["doc_id", "token_ids", "text"]
    assert 0.5 * docs.count() < done.count() < docs.count()


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "Plain words.", None), (2, "12 -- 3", None), (3, None, None), (4, "Ещё слова", None)], "doc_id long, text string, lang string")
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {(1, None), (4, None)}


def test_texts_in_no_clear_language_go(spark):
    """Sentences in two languages, put together for the test; one text mixes both."""
    en = "the house is near the river and the people were walking with their dogs through the old town".split()
    de = "das haus steht nicht weit vom fluss und die leute gingen mit ihren hunden durch eine alte stadt".split()
    rng = np.random.default_rng(1)
    text = lambda words: " ".join(rng.choice(words, 60))
    rows = [(i, text((en, de)[i % 2]), ("en", "de")[i % 2]) for i in range(60)] + [(100, f"{text(en)} {text(de)}", "en"), (101, text(de), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i: ("en", "de")[i % 2] for i in range(60)} | {101: "de"}


def test_one_near_copy_stays_when_ids_repeat(spark):
    one, two = (" ".join(f"{p}{i}" for i in range(40)) for p in ("a", "b"))
    docs = spark.createDataFrame([(1, one), (1, one), (2, one), (2, two)], "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, corpus_pipeline.keep_one_near_copy(spark, docs, "").collect())) == [(1, one), (2, two)]


def test_token_ids_give_the_text_back(spark):
    docs = spark.createDataFrame([(1, "Plain words,\n  and größer 日本"), (2, "")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in corpus_pipeline.encode(spark, docs, "").collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_stages_take_tables_with_other_columns_shared_ids_and_no_rows(spark, scratch_dir):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    names = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred int, row int"
    rows = [(1, passage, "en", "s", 9, "x", 4, 5), (1, "a clean text under the same id", "en", "s", 9, "y", 4, 5), (None, passage, "en", "s", 9, "z", 4, 5), (None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, names)
    scores = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        scores[name] = sorted(r.score or "" for r in kept.collect())
        assert stage(spark, docs.filter("false"), scratch_dir).count() == 0
    assert scores["language"] == ["x", "y", "z"]
    assert scores["benchmark"] == ["", "y"]
    assert len(scores["near_copies"]) == 3 and "y" in scores["near_copies"]

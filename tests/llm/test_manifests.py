"""Dataset manifests: digests and proofs equal those of a tree built in plain Python; rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import manifests


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level):
    """The last digest over ``level`` and, for every leaf, its siblings from the bottom up."""
    proofs, where = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for k, at in enumerate(where):
            run = level[at // 8 * 8 : at // 8 * 8 + 8]
            proofs[k] += run[: at % 8] + run[at % 8 + 1 :]
            where[k] = at // 8
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], proofs


def expected(rows):
    parts = {}
    for part, key, text in rows:
        parts.setdefault(part, []).append((key is not None, key or 0, leaf(key, part, text)))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [climb([x[2] for x in sorted(parts[p])]) for p in names]
    root, above = climb([t[0] for t in trees])
    out = []
    for p, (subroot, proofs), more in zip(names, trees, above):
        out += [(digest, subroot, sha("".join(proof + more))) for (_, _, digest), proof in zip(sorted(parts[p]), proofs)]
    return root, sorted(out)


def made_up_rows(sizes):
    rows = [(f"p{k:02}" if k else None, i * 3 % (n + 1), f"text {i} ü") for k, n in enumerate(sizes) for i in range(n)]
    return [*rows, (rows[0][0], None, None), (rows[0][0], 1, ""), (rows[0][0], 1, ""), ("ü", 5, "x" * 2_000_000)]


def manifest_of(spark, rows):
    df = spark.createDataFrame(rows, "part string, key long, text string").repartition(3)
    digests = df.withColumn("leaf", manifests.row_digest(F.col("key"), F.col("part"), F.col("text")))
    return manifests.build_manifest(digests, "part", ["key"])


@pytest.mark.parametrize("sizes", [[600, 1, 8, 9, 64, 65], [1] * 11, [3]])
def test_equals_a_tree_in_plain_python(spark, sizes):
    rows = made_up_rows(sizes)
    root, want = expected(rows)
    manifest = manifest_of(spark, rows)
    assert manifest.root == root
    proofs = manifests.prove(manifest)
    got = proofs.select("leaf", "subroot", manifests.proof_digest(F.col("path")).alias("p"), manifests.fold(F.col("leaf"), F.col("path")).alias("r"))
    got = got.collect()
    assert sorted((r.leaf, r.subroot, r.p) for r in got) == want
    assert {r.r for r in got} == {root}


def test_some_leaves_alone_and_a_changed_one(spark):
    manifest = manifest_of(spark, made_up_rows([100, 20]))
    few = manifests.prove(manifest, manifest.leaves.filter("row.key % 40 = 7"))
    assert few.count() == manifest.leaves.filter("row.key % 40 = 7").count() > 2
    assert few.filter(manifests.fold(F.sha2(F.lit("changed"), 256), F.col("path")) == manifest.root).count() == 0


def test_one_row_and_none(spark):
    one = manifest_of(spark, [("p", 1, "t")])
    assert one.root == leaf(1, "p", "t")
    assert manifests.prove(one).select("leaf", F.size("path")).collect() == [(one.root, 0)]
    df = spark.createDataFrame([], "part string, key long, text string, leaf string")
    none = manifests.build_manifest(df, "part", ["key"])
    assert none.root is None and manifests.prove(none).count() == 0

"""Dataset manifests: Merkle trees over table rows, with proofs read from the root down.

Every row is a leaf digest. The leaves of one group stand in a fixed order; runs
of eight neighbours become one node, level by level, until one digest is
left, and the groups' digests become the manifest's root in the same way. Nodes
are stored as records from a digest to its children. A proof starts at the root
and follows the digits of a leaf's place in base eight: each record names the
next child, and the children passed by are the siblings that the proof needs.
Requests below the same node open it together, so a level costs no more
than the nodes that lie on a wanted path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import light, stored
from reelhouse.operators.relational import global_position

RUN = 8
PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns, each written as byte count, colon and value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Tree:
    """``records[k]`` holds the nodes of height k + 1 as ``digest, children``; ``tops`` each tree's last digest."""

    records: list[DataFrame]
    tops: DataFrame


@dataclass
class Manifest:
    """``leaves`` has ``leaf``, ``tree``, ``place`` and the caller's columns as ``row``; ``root`` is null without rows."""

    leaves: DataFrame
    groups: Tree
    above: Tree
    root: str | None


def _grow(leaves: DataFrame) -> Tree:
    """Trees over ``tree, place, size, digest``, where ``size`` counts the tree's leaves."""
    widest = leaves.agg(F.max("size")).first()[0] or 0
    level, records, height = leaves.select("tree", "place", "size", "digest"), [], 0
    tops = [level.filter("size = 1").select("tree", F.lit(0).alias("height"), "digest")]
    while widest > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        places = level.filter("size > 1").groupBy("tree", "size", F.expr(f"place div {RUN}").alias("above"))
        level = stored(
            places.agg(run.alias("children")).select(
                "tree",
                F.col("above").alias("place"),
                F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
                F.sha2(F.concat_ws("", "children"), 256).alias("digest"),
                "children",
            ),
            "manifest_nodes",
        )
        widest, height = -(-widest // RUN), height + 1
        records.append(level.select("digest", "children"))
        tops.append(level.filter("size = 1").select("tree", F.lit(height).alias("height"), "digest"))
    every = tops[0]
    for top in tops[1:]:
        every = every.union(top)
    return Tree(records, stored(every, "manifest_tops"))


def build_manifest(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> Manifest:
    """Trees over the leaf digests of ``rows``, one for each value of ``group``, and one over those.

    Leaves ascend by ``order``, nulls first; rows that tie stand in the order of
    their digests. Groups ascend by their value, null being the first group.
    Repeated rows are leaves of their own. Without rows the root is null.
    """
    keys = [F.col(f"`{c}`") for c in order]
    packed = rows.select(F.col(f"`{group}`").alias("part"), F.struct(*keys).alias("keys"), F.col(leaf).alias("leaf"), F.struct("*").alias("row"))
    placed = global_position(stored(packed, "manifest_rows"), [F.asc_nulls_first("part"), F.asc("keys"), F.asc("leaf")], "at")
    placed = stored(placed, "manifest_places")
    parts = stored(placed.groupBy("part").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest_groups")
    named = light(parts.withColumnRenamed("part", "name"))
    leaves = placed.join(named, F.col("part").eqNullSafe(F.col("name"))).select(
        "row", "leaf", "tree", (F.col("at") - F.col("tree")).alias("place"), "size"
    )
    leaves = stored(leaves, "manifest_leaves")
    groups = _grow(leaves.withColumnRenamed("leaf", "digest"))
    subroots = stored(global_position(groups.tops, [F.asc("tree")], "place"), "manifest_subroots")
    n = subroots.count()
    above = _grow(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(n).cast("long").alias("size"), "digest"))
    top = above.tops.first()
    groups.tops = subroots
    return Manifest(leaves, groups, above, top["digest"] if top else None)


def _passed_by(children: Column, digit: Column) -> Column:
    """The children left and right of the chosen one, each side as one text."""
    left, right = F.slice(children, 1, digit), F.slice(children, digit + 2, RUN)
    return F.struct(F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right"))


def _descend(tree: Tree, tops: DataFrame, requests: DataFrame, every: bool) -> DataFrame:
    """Each request (``tree``, ``place``, more columns) with its ``digest`` and the ``path`` down to it.

    ``tops`` are the trees' tops with the path that leads to each. Unless ``every``
    leaf is requested, only nodes above a request are opened.
    """
    here = None
    for height in range(len(tree.records), 0, -1):
        begun = tops.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
        here = begun if here is None else begun.union(here)
        opened = here.withColumnRenamed("place", "above").join(tree.records[height - 1].dropDuplicates(["digest"]), "digest").drop("digest")
        digit = F.col("digit")
        path = F.concat("path", F.array(_passed_by(F.col("children"), digit))).alias("path")
        if height > 1:
            below = opened.select("*", F.posexplode("children").alias("digit", "digest"))
            here = below.select("tree", (F.col("above") * RUN + digit).alias("place"), "digest", path)
            if not every:
                above = F.expr(f"place div {RUN ** (height - 1)}").alias("place")
                here = here.join(requests.select("tree", above).distinct(), ["tree", "place"], "left_semi")
        else:  # the leaves' own columns meet the paths of their run, eight at a time
            digits = requests.withColumn("above", F.expr(f"place div {RUN}")).withColumn("digit", (F.col("place") % RUN).cast("int"))
            here = digits.join(opened, ["tree", "above"]).select(*requests.columns, F.element_at("children", digit + 1).alias("digest"), path)
    alone = requests.join(tops.filter("height = 0").select("tree", "digest", "path"), "tree")
    return alone if here is None else here.unionByName(alone)


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """The proof of every leaf, or of those in ``wanted`` (rows of ``manifest.leaves``).

    Columns: ``row``, ``leaf``, ``subroot`` and ``path``, the siblings on the
    left and right at each level from the leaf up to the root.
    """
    requests = manifest.leaves if wanted is None else wanted
    root = manifest.above.tops.withColumn("path", F.array().cast(PATH))
    subroots = _descend(manifest.above, root, manifest.groups.tops.select(F.lit(0).cast("long").alias("tree"), "place", F.col("tree").alias("name"), "height"), True)
    subroots = stored(subroots.select(F.col("name").alias("tree"), "height", "digest", "path"), "manifest_paths")
    found = _descend(manifest.groups, subroots, requests.select("tree", "place", "row"), wanted is None)
    tops = light(subroots.select("tree", F.col("digest").alias("subroot")))
    return found.join(tops, "tree").select("row", F.col("digest").alias("leaf"), "subroot", F.reverse("path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda digest, side: F.sha2(F.concat(side["left"], digest, side["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda side: F.concat(side["left"], side["right"]))), 256)

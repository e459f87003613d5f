"""Prefix trie of conversations, built as a burst trie over Spark partitions.

Each conversation becomes the sequence of its turns' ids. Sequences lie in
suffix containers below trie heads. A container that holds too many turns
bursts: its sequences move on to containers named by their next turn, past the
turns that all of them share. Containers that remain fit in a task, which sorts
each one and sweeps it into nodes. The heads' own prefixes form a much smaller
trie that is built in the same way, and carries the sums from below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from reelhouse.llm.stored import light, stored
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

ID = 32
NODE_ROWS = 20_000
SUMS = ("n_convs", "n_leaves", "n_children", "saved")
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
    "ends string, own_id string, parent_path string, parent_chars array<long>"
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turn_ids, turn_chars``: one row per conversation, its turns in order.

    Turns are the same if role and text are; null and empty are one. They
    ascend by ``turn``, nulls first, and tied ones by their id, so repeated rows are
    turns of their own. Rows without a conversation are left out. A row holds
    about 50 bytes per turn, whatever the texts' length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn"), named.alias("id"), F.length(text).cast("long").alias("chars"))
    gathered = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    return gathered.select("conv_id", F.col("t.id").alias("turn_ids"), F.col("t.chars").alias("turn_chars"))


def hash_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each path's member ids, which arrive sorted in joined pieces."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    out = []
    for path, pieces in groupby(rows, key=lambda r: r[0]):
        digest, least, n = hashlib.sha256(), None, 0
        for _, _, first, count, ids in pieces:
            digest.update((ids if least is None else "," + ids).encode())
            least, n = first if least is None else least, n + count
        out.append((path, least, n, digest.hexdigest()))
        if len(out) >= NODE_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["path_id", "least", "n_convs", "ends"])
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["path_id", "least", "n_convs", "ends"])


def _distinct_paths(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence, with its number of conversations and the digest of their ids.

    The ids of a very common sequence are joined in pieces of 4,096 possible ids
    all over the cluster before one task digests the pieces as they stream by.
    """
    path = F.array_join("turn_ids", "")
    rows = stored(sequences.select("conv_id", path.alias("path"), F.col("turn_chars").alias("chars"), F.md5(path).alias("path_id")), "turn_paths")
    ids = F.array_sort(F.collect_list("conv_id"))
    pieces = rows.groupBy("path_id", F.shiftright("conv_id", 12).alias("piece")).agg(ids.alias("ids"))
    pieces = pieces.select("path_id", "piece", F.col("ids")[0], F.size("ids").cast("long"), F.array_join(F.col("ids").cast("array<string>"), ","))
    members = pieces.repartition("path_id").sortWithinPartitions("path_id", "piece")
    members = members.mapInArrow(hash_members, "path_id string, least long, n_convs long, ends string")
    found = members.join(rows.drop("path_id"), F.col("least") == F.col("conv_id"))
    zero = F.lit(0).cast("long")
    return found.select("path", "chars", "least", "n_convs", zero.alias("n_leaves"), zero.alias("n_children"), zero.alias("saved"), "ends")


@F.pandas_udf(IntegerType())
def shared_turns(first: pd.Series, last: pd.Series) -> pd.Series:
    """How many turns the first and the last path of a sorted container have in common."""
    return pd.Series([next((i for i in range(len(a) // ID) if a[i * ID : i * ID + ID] != b[i * ID : i * ID + ID]), len(a) // ID) for a, b in zip(first, last)])


def _head(depth: str) -> Column:
    return F.expr(f"substring(path, 1, {ID} * {depth})")


def _containers(paths: DataFrame, most_turns: int) -> DataFrame:
    """``paths`` with the ``depth`` of the head whose container holds each.

    A path that is shorter than its depth ends above the containers.
    """
    turns = F.sum(F.length("path") / ID + 1)
    few = paths.agg(turns).first()[0] or 0
    if few <= most_turns:
        return paths.withColumn("depth", F.lit(0))
    open_rows, closed = paths.withColumn("depth", F.lit(1)), []
    while True:
        named = open_rows.withColumn("head", F.md5(_head("depth")))
        inside = named.filter(f"length(path) >= {ID} * depth")
        full = inside.groupBy("head").agg(turns.alias("turns"), F.count(F.lit(1)).alias("n")).filter((F.col("turns") > most_turns) & (F.col("n") > 1))
        full = stored(full.select("head"), "full_containers")
        if full.isEmpty():
            break
        ends = inside.join(light(full), "head", "left_semi").groupBy("head").agg(F.min("path").alias("a"), F.max("path").alias("b"))
        burst = stored(ends.select("head", (shared_turns("a", "b") + 1).alias("next")), "burst_containers")
        moved = stored(named.join(light(burst), "head", "left").drop("head"), "moved_paths")
        closed.append(moved.filter("next is null").drop("next"))
        open_rows = moved.filter("next is not null").drop("depth").withColumnRenamed("next", "depth").select(open_rows.columns)
    for rows in closed:
        open_rows = open_rows.union(rows.select(open_rows.columns))
    return open_rows


def sweep(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The nodes of one container from its paths in sorted order.

    The first node is the container's head; it names its parent by path, the
    others by the parent's smallest conversation.
    """
    chars, up, least, ends, own = [], [], [], [], []
    n, leaves, children, saved = [], [], [], []
    open_nodes, before, top, top_row = [], "", 0, None
    for path, lengths, depth, first, n_convs, n_leaves, n_children, below, digest in rows:
        if top_row is None:
            top, top_row = depth, (path, lengths)
        size, common = len(path) // ID, 0
        if open_nodes:
            most = min(size, len(before) // ID)
            common = top
            while common < most and path[common * ID : common * ID + ID] == before[common * ID : common * ID + ID]:
                common += 1
            del open_nodes[common - top + 1 :]
        for d in range(common + 1 if open_nodes else top, size + 1):
            up.append(open_nodes[-1] if open_nodes else -1)
            open_nodes.append(len(chars))
            chars.append(lengths[d - 1] if d else 0)
            for column, value in ((least, None), (ends, None), (own, None), (n, 0), (leaves, 0), (children, 0), (saved, 0)):
                column.append(value)
        at, before = open_nodes[-1], path
        least[at], ends[at], own[at] = first, digest, hashlib.md5(path.encode()).hexdigest()
        n[at], leaves[at], children[at], saved[at] = n_convs, n_leaves, n_children, below
    depths = [top] * len(up)
    for i in range(1, len(up)):
        depths[i] = depths[up[i]] + 1
    for i in range(len(up) - 1, -1, -1):
        saved[i] += (n[i] - 1) * chars[i]
        leaves[i] = leaves[i] or 1
        if i:
            p = up[i]
            least[p] = least[i] if least[p] is None else min(least[p], least[i])
            n[p], leaves[p], children[p], saved[p] = n[p] + n[i], leaves[p] + leaves[i], children[p] + 1, saved[p] + saved[i]
    for i in range(len(up)):
        parent = least[up[i]] if i else None
        above = (None, None) if i or not top else (top_row[0][: (top - 1) * ID], top_row[1][: top - 1])
        yield least[i], depths[i], parent, n[i], children[i], leaves[i], saved[i], ends[i], own[i], *above


def sweep_containers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep each container of a partition sorted by container and path."""
    types = [pa.int64()] * 7 + [pa.string()] * 3 + [pa.list_(pa.int64())]
    names = [c.split()[0] for c in NODES.split(", ")]
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    out = []
    for _, container in groupby(rows, key=lambda r: r[0]):
        for node in sweep(r[1:] for r in container):
            out.append(node)
            if len(out) >= NODE_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _nodes(paths: DataFrame, most_turns: int) -> DataFrame:
    placed = stored(_containers(paths, most_turns), "container_paths")
    inside = f"length(path) >= {ID} * depth"
    sorted_rows = (
        placed.filter(inside)
        .select(F.md5(_head("depth")).alias("head"), "path", "chars", "depth", "least", "n_convs", "n_leaves", "n_children", "saved", "ends")
        .repartition("head")
        .sortWithinPartitions("head", "path")
    )
    swept = stored(sorted_rows.mapInArrow(sweep_containers, NODES), "trie_nodes")
    if swept.filter("parent_path is not null").isEmpty():
        return swept
    heads = swept.filter("parent_path is not null")
    shorter = heads.groupBy(F.col("parent_path").alias("path")).agg(
        F.any_value("parent_chars").alias("chars"),
        F.min("conv_id").alias("least"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        F.count(F.lit(1)).alias("n_children"),
        F.sum("saved").alias("saved"),
        F.lit(None).cast("string").alias("ends"),
    )
    above = placed.filter(f"not ({inside})").select(shorter.columns).union(shorter)
    merged = above.groupBy("path").agg(
        F.any_value("chars").alias("chars"), F.min("least").alias("least"), *[F.sum(c).alias(c) for c in SUMS], F.max("ends").alias("ends")
    )
    upper = stored(_nodes(stored(merged.select(shorter.columns), "head_paths"), most_turns), "head_nodes")
    parents = light(upper.filter("own_id is not null").select(F.col("own_id").alias("parent_id"), F.col("conv_id").alias("found")))
    linked = heads.join(parents, F.md5("parent_path") == F.col("parent_id")).withColumn("parent_conv_id", F.col("found"))
    nothing = {"parent_path": F.lit(None).cast("string"), "parent_chars": F.lit(None).cast("array<long>")}
    return swept.filter("parent_path is null").union(linked.withColumns(nothing).select(swept.columns)).union(upper)


def conversation_trie(sequences: DataFrame, most_turns: int = 10_000) -> DataFrame:
    """One row per distinct beginning of the given ``turn_sequences``, from the empty one on.

    Columns: ``conv_id`` (smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (ends of the trie
    below), ``saved_tokens`` (characters of repeated turns that a shared store
    need not hold, summed over the node and all below it) and ``ends_sha256``
    (digest of the ids of the conversations that end here, comma-joined).

    Conversations without turns belong to the root. Without conversations
    there are no nodes. A container bursts beyond ``most_turns`` turns; a single
    distinct conversation is never split, so a task holds at least its ids.
    """
    nodes = _nodes(stored(_distinct_paths(sequences), "distinct_paths"), most_turns)
    nobody = hashlib.sha256(b"").hexdigest()
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(nobody)).alias("ends_sha256"),
    )

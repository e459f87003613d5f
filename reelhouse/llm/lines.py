"""Fuzzy repeated lines, of which one occurrence stays in the whole collection.

Lines are compared as sequences of words, so case, punctuation and spacing don't
count. Two lines are similar when their word edit distance is small enough, and of every
group connected by such links the first occurrence is kept. No similar pair is left out.

An edit breaks at most ``n`` of a line's runs of ``n`` words, so similar lines have
many runs in common. In any common order of all runs they then share one
among the first few of each; these are the line's keys. Rare runs come first in
that order, so phrases that many lines use are seldom keys. Lines with a
common key are candidates, unless their sizes or word bitmaps rule the pair out.

Among the lines of a key each is first compared with the ``REACH`` lines next to it,
which is every other line for most keys. Larger groups are
looked at again once those links are known: lines that no link connects yet
are compared with all others there, so large groups of like lines need
no comparison pair by pair and no candidate is left out. Lines that are equal as word
sequences are one node from the start and need no comparison.

Defined results: lines of fewer than ``min_words`` words always stay, as short
phrases recur in unrelated texts; a null text stays null; rows that repeat
both id and text count as one text and are all treated alike; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelhouse.llm.near_copies import whole_groups
from reelhouse.llm.stored import connected_groups, light, stored
from reelhouse.llm.words import WordReader, mix, slices, utf8
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

MIN_WORDS = 5
SIMILARITY = 0.8
RUN_WORDS = 3  # at most; short lines have keys of fewer words
REACH = 8
BITMAP = 4  # numbers of 64 bits
COMPARED_AT_ONCE = 1 << 18
SLOTS = 1 << 20
SLICE = 2 << 20  # bytes of text a task looks at together; each word takes some hundred bytes meanwhile
BUCKETS = 1 << 20
BUCKET_SHIFT = np.uint64(44)
PARTS = 13  # bits of a key by which keys are dealt to tasks
TAG = 38  # bits of a line's hash that go with its keys
TOGETHER = 1 << 19  # keys a task packs at once
BITS = [f"bits{k}" for k in range(BITMAP)]


def text_lines(column: pa.Array, reader: WordReader, min_words: int):
    """Word hashes of texts, and of each line with enough words: its text, number, first word, size and hash."""
    data, offsets = utf8(column)
    parts = list(reader.spans(data, offsets))
    if not parts:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none, none, none.view(np.uint64)
    hashes, starts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    line = np.searchsorted(breaks, starts, "right") - 1
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    size = np.diff(np.append(first, len(line)))
    power = np.multiply.accumulate(np.full(int(size.max()), 0x5851F42D4C957F2D, np.uint64))
    place = np.arange(len(line)) - np.repeat(first, size)
    name = mix(np.add.reduceat(hashes * power[place], first))
    text = np.searchsorted(offsets, breaks[line[first]], "right") - 1
    number = line[first] - np.searchsorted(breaks, offsets[text])
    long = size >= min_words
    return hashes, text[long], number[long], first[long], size[long], name[long]


def line_words(hashes: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of the given lines one after another, each one's line, and how many words of the line are left from there."""
    line = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(line)) - (np.cumsum(size) - size)[line]
    return hashes[first[line] + place], line, size[line] - place


def line_bitmaps(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which bits an odd number of a line's words fall on: an array (line, number)."""
    bit = np.uint64(1) << (words & np.uint64(63))
    part, begins = words >> np.uint64(6) & np.uint64(BITMAP - 1), np.cumsum(size) - size
    found = [np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), begins) for k in range(BITMAP)] if len(size) else [words] * BITMAP
    return np.stack(found, 1).view(np.int64)


def line_runs(words: np.ndarray, line: np.ndarray, left: np.ndarray, size: np.ndarray, similarity: float):
    """Hashes of runs of words by which lines can be found, each one's line, and how many of them are a line's keys.

    Lines of similarity s and at least m words, of which the longer has n, have n - k + 1 - k * (1 - s) * n
    runs of k words in common. That is one or more from a size on; below it, runs are shorter. Lines
    that may have partners on both sides of that size have runs of both kinds.
    """
    runs, change = words, 1 - similarity
    for k in range(1, RUN_WORDS + 1):
        if k > 1:
            runs = mix(runs * np.uint64(0x9FB21C651E98DF25) + np.append(words[k - 1 :], np.zeros(min(k - 1, len(words)), np.uint64)))
        least, longer = (j / (1 - j * change) if j * change < 1 and j <= RUN_WORDS else np.inf for j in (k, k + 1))
        if k > 1 and least == np.inf:
            break
        own = ((size >= least - 1e-9) | (k == 1)) & (similarity * size < longer + 1e-9)
        at = np.flatnonzero(own[line] & (left >= k))
        yield runs[at], line[at], np.floor(k * change * size + 1e-9).astype(np.int64) + 1


def line_keys(runs: np.ndarray, line: np.ndarray, keys: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first runs of each line, rare ones before others, and their lines."""
    order = np.lexsort((runs, level[(runs >> BUCKET_SHIFT).astype(np.int64)], line))
    counts = np.bincount(line, minlength=len(keys))
    rank = np.arange(len(line)) - (np.cumsum(counts) - counts)[line]
    order = order[rank < keys[line]]  # ``line`` is sorted already
    return runs[order], line[order]


def _lines(texts: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """All lines with enough words: their text, number, hash, size and bitmap. Rows without a text hold a bucket of runs and its count."""

    def run(batches):
        reader, counts = WordReader(), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text", SLICE):
            hashes, text, number, first, size, name = text_lines(batch.column(2), reader, min_words)
            words, line, left = line_words(hashes, first, size)
            for runs, _, _ in line_runs(words, line, left, size, similarity):
                counts += np.bincount((runs >> BUCKET_SHIFT).astype(np.int64), minlength=BUCKETS)
            at, bits = pa.array(text), line_bitmaps(words, size)
            columns = [pa.array(number, pa.int32()), pa.array(name.view(np.int64)), pa.array(size, pa.int32()), *(pa.array(np.ascontiguousarray(b)) for b in bits.T)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *columns], names)
        often = np.flatnonzero(counts > 8 + 4 * counts.mean())
        none = [pa.nulls(len(often), k) for k in (pa.int64(), id_type, pa.int32(), *[pa.int64()] * BITMAP)]
        yield pa.RecordBatch.from_arrays([*none[:2], pa.array(often, pa.int32()), pa.array(counts[often]), *none[2:]], names)

    kind = texts.schema["id"].dataType
    id_type, names = to_arrow_type(kind), ["row", "id", "number", "name", "size", *BITS]
    return texts.mapInArrow(run, f"row long, id {kind.simpleString()}, number int, name long, size int, " + ", ".join(f"{b} long" for b in BITS))


def _levels(found: DataFrame) -> np.ndarray:
    """How common the runs of each bucket are in the whole collection, in powers of two."""
    often = found.filter("row is null").groupBy("number").agg(F.sum("name").alias("n")).toArrow()  # at most BUCKETS rows
    level = np.zeros(BUCKETS, np.uint8)
    level[often["number"].to_numpy()] = 1 + np.log2(often["n"].to_numpy()).astype(np.uint8)
    return level


def _packed(keys: list[np.ndarray], tags: list[np.ndarray]) -> pa.RecordBatch:
    """Keys and the tags of their lines, each pair as one number, in a list for each part."""
    key, tag = np.concatenate(keys), np.concatenate(tags)
    part = (key >> np.uint64(64 - PARTS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    pairs = ((key << np.uint64(PARTS) >> np.uint64(TAG) << np.uint64(TAG)) | tag)[order]
    counts = np.bincount(part, minlength=1 << PARTS)
    some = np.flatnonzero(counts)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[some])), pa.int32()), pa.array(pairs.view(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), lists], ["part", "pairs"])


def _keys(texts: DataFrame, level: np.ndarray, min_words: int, similarity: float) -> DataFrame:
    """Keys of distinct lines, as far as two lines have them, with the last ``TAG`` bits of the lines' hashes.

    Most keys belong to a single line, so they travel as short as possible: eight bytes for a
    key and its line. Keys or lines that are taken for others so are told apart later.
    """
    shared = texts.sparkSession.sparkContext.broadcast(level)

    def run(batches):
        reader, found, tags, held = WordReader(), [], [], 0
        for batch in slices(batches, "text", SLICE):
            hashes, _, _, first, size, name = text_lines(batch.column(0), reader, min_words)
            name, one = np.unique(name, return_index=True)
            first, size = first[one], size[one]
            for runs, line, keys in line_runs(*line_words(hashes, first, size), size, similarity):
                key, line = line_keys(runs, line, keys, shared.value)
                found.append(key)
                tags.append(name[line] & np.uint64((1 << TAG) - 1))
                held += len(key)
            if held > TOGETHER:
                yield _packed(found, tags)
                found, tags, held = [], [], 0
        if held:
            yield _packed(found, tags)

    def several(batches):
        for table in whole_groups(batches, "part"):
            part, pairs = table["part"].to_numpy(), table["pairs"].combine_chunks()
            ends = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
            begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            values = pairs.flatten().to_numpy().view(np.uint64)
            for k, lo, hi in zip(part[begins].tolist(), ends[begins].tolist(), [*ends[begins[1:]].tolist(), len(values)], strict=True):
                own = np.unique(values[lo:hi])  # several tasks may have met a line
                key = own >> np.uint64(TAG)
                same = key[1:] == key[:-1]
                many = np.append(False, same) | np.append(same, False)
                block = key[many].view(np.int64) + (k << (64 - TAG))
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array((own[many] & np.uint64((1 << TAG) - 1)).view(np.int64))], ["block", "tag"])

    found = texts.select("text").mapInArrow(run, "part int, pairs array<long>")
    return found.repartition("part").sortWithinPartitions("part").mapInArrow(several, "block long, tag long")


def _neighbours(blocks: DataFrame, similarity: float) -> DataFrame:
    """Candidates ``a``, ``b`` next to each other under a key; and, without ``b``, all lines of keys with too many for that to be every pair."""

    def run(batches):
        names = ["a", "b", "block"]
        for table in whole_groups(batches, "block"):
            block, name, size = (table[c].to_numpy() for c in ("block", "name", "size"))
            bits = np.stack([table[b].to_numpy() for b in BITS], 1)
            found = [np.zeros((0, 2), np.int64)]
            for step in range(1, min(REACH, len(name) - 1) + 1):
                i = np.flatnonzero(block[step:] == block[:-step])
                i = i[_may_be_similar(size[i], size[i + step], bits[i], bits[i + step], similarity)]
                found.append(np.stack([name[i], name[i + step]], 1))
            pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
            yield pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(pairs[:, k])) for k in (0, 1)), pa.nulls(len(pairs), pa.int64())], names)
            begins = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            counts = np.diff(np.append(begins, len(block)))
            many = np.repeat(counts > REACH + 1, counts)
            yield pa.RecordBatch.from_arrays([pa.array(name[many]), pa.nulls(int(many.sum()), pa.int64()), pa.array(block[many])], names)

    return blocks.repartition("block").sortWithinPartitions("block", "size", "name").mapInArrow(run, "a long, b long, block long")


def _may_be_similar(n: np.ndarray, m: np.ndarray, x: np.ndarray, y: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the sizes and bitmaps of two lines allow the similarity; an edit changes two bits at most."""
    most = np.maximum(n, m)
    return (np.minimum(n, m) >= similarity * most - 1e-9) & (np.bitwise_count((x ^ y).view(np.uint64)).sum(-1, dtype=np.int64) <= 2 * np.floor((1 - similarity) * most + 1e-9))


def _unconnected(large: DataFrame, shapes: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Candidates from large blocks whose lines are in different groups so far."""

    def run(batches):
        for table in whole_groups(batches, "block"):
            block, name, size, root = (table[c].to_numpy() for c in ("block", "name", "size", "root"))
            bits = np.stack([table[b].to_numpy() for b in BITS], 1)
            begins = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            for lo, hi in zip(begins.tolist(), [*begins[1:].tolist(), len(block)], strict=True):
                own = slice(lo, hi)
                roots, counts = np.unique(root[own], return_counts=True)
                outside = lo + np.flatnonzero(root[own] != roots[counts.argmax()])  # of the block's largest group
                for i in np.split(outside, range(max(1, COMPARED_AT_ONCE // (hi - lo)), len(outside), max(1, COMPARED_AT_ONCE // (hi - lo)))):
                    can = _may_be_similar(size[i, None], size[own], bits[i, None], bits[own], similarity)
                    x, y = np.nonzero(can & (root[i, None] != root[own]))
                    a, b = name[i[x]], name[lo + y]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    rows = large.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    block = Window.partitionBy("block")
    rows = rows.withColumn("open", F.min("root").over(block) < F.max("root").over(block)).filter("open").drop("open").join(shapes, "name")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long").distinct()


def _line_codes(names: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """The named lines, with one character for each word."""
    slots = np.zeros(SLOTS, bool)
    slots[names.select(F.pmod("name", F.lit(SLOTS)).alias("s")).distinct().toArrow()["s"].to_numpy()] = True  # at most SLOTS numbers
    shared = texts.sparkSession.sparkContext.broadcast(slots)

    def run(batches):
        reader, wanted, seen = WordReader(), shared.value, set()
        for batch in slices(batches, "text", SLICE):
            hashes, _, _, first, size, name = text_lines(batch.column(0), reader, min_words)
            rows = np.flatnonzero(wanted[name & np.uint64(SLOTS - 1)])
            letters = (hashes % np.uint64(1 << 20)).astype(np.uint32) + 0x10000  # all characters beyond the first plane
            keys, codes = [], []
            for i in rows.tolist():
                if (key := int(name[i])) not in seen:
                    seen.add(key)
                    keys.append(name[i])
                    codes.append(letters[first[i] : first[i] + size[i]].tobytes().decode("utf-32-le"))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(codes, pa.string())], ["name", "code"])

    return texts.select("text").mapInArrow(run, "name long, code string").join(names, "name", "left_semi").dropDuplicates(["name"])


def _similar(pairs: DataFrame, codes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose word edit distance is small enough."""
    first = codes.select(F.col("name").alias("a"), F.col("code").alias("x"))
    second = codes.select(F.col("name").alias("b"), F.col("code").alias("y"))
    most = F.floor((1 - similarity) * F.greatest(F.length("x"), F.length("y")) + 1e-9).cast("int")
    close = F.call_function("levenshtein", F.col("x"), F.col("y"), most) >= 0  # -1 beyond the limit
    return pairs.join(first, "a").join(second, "b").filter(close).select("a", "b")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """All rows and columns, with ``text_col`` freed of repeated lines, and ``n_lines`` and ``n_dropped``.

    Of each group of similar lines the one in the text with the smallest id stays.
    """
    row: Column = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = stored(_lines(texts, min_words, similarity), "lines")
    lines = read.filter("row is not null").select("row", "id", "number", "name")
    keys = stored(_keys(texts, _levels(read), min_words, similarity), "line_keys")
    tagged = read.filter("row is not null").select("name", "size", *BITS, F.col("name").bitwiseAND(F.lit((1 << TAG) - 1)).alias("tag"))
    shapes = stored(tagged.join(keys.select("tag").distinct(), "tag", "left_semi").dropDuplicates(["name"]), "line_shapes")
    found = stored(_neighbours(keys.join(shapes, "tag").drop("tag"), similarity), "line_neighbours")
    pairs = stored(found.filter("b is not null").select("a", "b").distinct(), "line_pairs")
    names = stored(found.select(F.explode(F.array("a", "b")).alias("name")).filter("name is not null").distinct(), "candidate_lines")
    codes = stored(_line_codes(names, texts, min_words), "line_codes")
    links = stored(_similar(pairs, codes, similarity), "line_links")
    groups = connected_groups(links)
    large = found.filter("b is null").select(F.col("a").alias("name"), "block")
    pairs = stored(_unconnected(large, shapes.drop("tag"), groups, similarity), "line_pairs")
    if not pairs.isEmpty():
        groups = connected_groups(links.union(_similar(pairs, codes, similarity)))

    names = lines.groupBy("name").agg(F.count(F.lit(1)).alias("n")).join(groups.withColumnRenamed("node", "name"), "name", "left")
    names = names.filter("root is not null or n > 1").select("name", F.coalesce("root", "name").alias("root"))
    repeated = stored(lines.join(names, "name").select("root", "id", "row", "number"), "repeated_lines")
    kept = repeated.groupBy("root").agg(F.min(F.struct("id", "row", "number")).alias("kept"))
    drop = repeated.join(kept, "root").filter((F.col("row") != F.col("kept.row")) | (F.col("number") != F.col("kept.number")))
    drop = light(stored(drop.groupBy(F.col("row").alias("__row")).agg(F.collect_set("number").alias("__drop")), "dropped_lines"))
    parts = F.split(F.col(text_col), "\n")
    left = F.array_join(F.filter(parts, lambda line, i: ~F.array_contains("__drop", i)), "\n")
    done = docs.withColumn("__row", row).join(drop, "__row", "left")
    columns = [F.when(F.col("__drop").isNull(), F.col(c)).otherwise(left).alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*columns, F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("n_dropped"))

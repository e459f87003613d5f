"""Texts whose sets of word shingles overlap strongly, with no pair left out.

The join compares sets within tiles: texts that share one of their rarest
shingles and lie in neighbouring size bands. Fixed-size bitmaps of the sets
bound the overlap of two texts from above, and only pairs that can reach the
threshold are intersected exactly.

Two texts with a Jaccard similarity of at least t share at least t times the size
of either set, so in any common order of all shingles they share one among
the first ``size - ceil(t * size) + 1`` of each, and that one is even among the
first ``size - ceil(2 * t / (1 + t) * size) + 1`` of the smaller set: its early ones. Rare
shingles come first in that order, so passages that many texts quote seldom define a
tile. Equal sets are one node from the start. Texts that stand next to each other in a
tile are compared first, then each text with the most similar one of every tile. Only
tiles with more pairs that could be similar are looked at again, unless their texts are all
connected by then, which keeps large groups of copies from being compared pair by pair.

Defined results: a null or empty text has an empty set and links with
nothing; repeated rows and ids are rows of one component when their sets
are linked; an empty table gives an empty result; only the named columns are
read, so others may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelhouse.llm.stored import connected_groups, stored
from reelhouse.llm.words import WordReader, mix, slices, word_ngrams
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE_WORDS = 4
PERCENT = 85
BITS = 256
BUCKETS = 1 << 20
SLOTS = 1 << 20
PAIRS_AT_ONCE = 1 << 16


def text_sets(column: pa.Array, reader: WordReader, size: int) -> Iterator[tuple[np.ndarray, int]]:
    """Each text's distinct shingle hashes in order, and a 64-bit name of the set."""
    shingles, places = word_ngrams(*reader.read(column), size)
    for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True):
        own = np.sort(shingles[a:b])
        if b - a > 1:
            own = own[np.append(True, own[1:] != own[:-1])]
        yield own, int(mix(np.array([mix(own + np.uint64(17)).sum(dtype=np.uint64) + np.uint64(len(own))]))[0].view(np.int64))


def set_bitmap(own: np.ndarray) -> np.ndarray:
    """Which of its bits an odd number of shingles fall on; there are at least as many bits as shingles."""
    bits = BITS
    while len(own) > bits:
        bits *= 2
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def fold(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has with fewer bits."""
    return np.bitwise_xor.reduce(bitmap.view(np.uint64).reshape(-1, words), 0)


def can_link(n: np.ndarray, m: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``n`` and ``m`` can reach the threshold when their bitmaps differ in so many bits."""
    return (n + m - differ) // 2 * (100 + percent) >= percent * (n + m)


def whole_groups(batches, key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never cut the rows of one key apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(key))
        cut = batch.num_rows - pc.sum(pc.equal(column, column[-1])).as_py()
        last = held[-1].column(held[-1].schema.get_field_index(key))[-1] if held else None
        if cut or (held and last != column[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """Name, size and bitmap of every text's set; rows without a name count how often shingle buckets are hit."""

    def run(batches):
        reader, counts = WordReader(False), np.zeros(BUCKETS, np.int64)
        names = ["id", "n", "name", "bits", "bucket", "count"]
        for batch in slices(batches, "text"):
            sizes, keys, bits, hit = [], [], [], []
            for own, name in text_sets(batch.column(1), reader, size):
                sizes.append(len(own))
                keys.append(name)
                bits.append(set_bitmap(own))
                hit.append((own >> np.uint64(44)).astype(np.int64))
            counts += np.bincount(np.concatenate(hit), minlength=BUCKETS)
            n = batch.num_rows
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, bits)]), pa.int32()), pa.array(np.concatenate(bits)))
            none = pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists, none, none], names)
        often = np.flatnonzero(counts > 8 + 4 * counts.mean())
        if len(often):
            kinds = [texts_id, pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(often), k) for k in kinds), pa.array(often), pa.array(counts[often])], names)

    kind = texts.schema["id"].dataType
    texts_id = to_arrow_type(kind)
    return texts.mapInArrow(run, f"id {kind.simpleString()}, n long, name long, bits array<long>, bucket long, count long")


def _postings(texts: DataFrame, often: np.ndarray, size: int, percent: int) -> DataFrame:
    """The rarest shingles of every distinct set, enough of them that linked sets share one."""
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def run(batches):
        reader, level, seen = WordReader(False), shared.value, set()
        for batch in slices(batches, "text"):
            firsts, early, names, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, bool)], [], []
            for own, name in text_sets(batch.column(0), reader, size):
                if not len(own) or name in seen:
                    continue
                seen.add(name)
                own_level = level[(own >> np.uint64(44)).astype(np.int64)]
                keep = len(own) - (percent * len(own) + 99) // 100 + 1
                firsts.append(own[np.argsort(own_level, kind="stable")[:keep]] if own_level.any() else own[:keep])
                early.append(np.arange(keep) <= len(own) - (2 * percent * len(own) + 99 + percent) // (100 + percent))
                names.append(name)
                sizes.append(len(own))
            counts = [len(f) for f in firsts[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(firsts).view(np.int64)), *(pa.array(np.repeat(np.array(c, np.int64), counts)) for c in (names, sizes)), pa.array(np.concatenate(early))],
                ["shingle", "name", "n", "early"],
            )

    return texts.select("text").mapInArrow(run, "shingle long, name long, n long, early boolean")


def partners(shingle: np.ndarray, n: np.ndarray, root: np.ndarray, early: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which postings have one of another root and a similar size under their shingle, and the last row of similar size after each.

    Postings are in the order of shingle and size. The smaller set's one has to be early.
    """
    rows = np.arange(len(n))
    group = np.cumsum(np.append(False, shingle[1:] != shingle[:-1]))
    most = int(n.max()) + 1
    last = np.searchsorted(group * most + n, group * most + np.minimum(100 * n // percent, most - 1), "right") - 1
    changes = np.append(np.flatnonzero(root[1:] != root[:-1]) + 1, len(n))
    larger = early & (changes[np.searchsorted(changes, rows, "right")] <= last)
    # The nearest early posting before each row, or the nearest one of another root than that.
    first = np.flatnonzero(early)
    if not len(first):
        return larger, last
    new = np.append(True, root[first[1:]] != root[first[:-1]])
    other = np.maximum.accumulate(np.where(new, np.arange(len(first)), 0)) - 1
    at = np.searchsorted(first, rows) - 1
    at = np.where((at >= 0) & (root[first[at]] == root), other[at], at)
    return larger | ((at >= 0) & (last[first[at]] >= rows)), last


def _shared_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Postings by which a set can have a partner, each with the set before it in size order."""

    def run(batches):
        for table in whole_groups(batches, "shingle"):
            shingle, name, n, early = (table[c].to_numpy() for c in ("shingle", "name", "n", "early"))
            new = np.ones(len(name), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])
            shingle, name, n, early = shingle[new], name[new], n[new], early[new]
            some, _ = partners(shingle, n, name, early, percent)
            near = np.append(False, early[:-1] & (shingle[1:] == shingle[:-1]) & (100 * n[:-1] >= percent * n[1:]))
            before = pa.array(np.roll(name, 1), mask=~near)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (shingle, name, n, early)] + [before], ["shingle", "name", "n", "early", "before"]).filter(pa.array(some))

    ordered = postings.repartition("shingle").sortWithinPartitions("shingle", "n", "name")
    return ordered.mapInArrow(run, "shingle long, name long, n long, early boolean, before long")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))


def _tiles(postings: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Sets by tile (a shared shingle and a size band), as far as they can have partners that they aren't connected with.

    A set is in the tile of its own size band, and a guest in that of the next if sets there are of similar size.
    """

    def run(batches):
        for table in whole_groups(batches, "shingle"):
            shingle, name, n, early, root = (table[c].to_numpy() for c in ("shingle", "name", "n", "early", "root"))
            some, last = partners(shingle, n, root, early, percent)
            band = np.floor(np.log(n) / math.log(100 / percent) + 1e-9).astype(np.int64)
            own, next_to = np.flatnonzero(some), np.flatnonzero(some & early & (band[last] > band))
            rows, guest = np.append(own, next_to), np.repeat([False, True], [len(own), len(next_to)])
            tile = mix(shingle[rows].view(np.uint64) + mix((band[rows] + guest).astype(np.uint64) + np.uint64(1))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (tile, n[rows], name[rows], guest)], ["tile", "n", "name", "guest"])

    held = _with_roots(postings.select("shingle", "name", "n", "early"), roots)
    return held.repartition("shingle").sortWithinPartitions("shingle", "n", "name").mapInArrow(run, "tile long, n long, name long, guest boolean")


def _open_tiles(tiles: DataFrame, roots: DataFrame) -> DataFrame:
    """The sets of those tiles that hold sets not yet connected."""
    tile = Window.partitionBy("tile")
    rows = _with_roots(tiles, roots).withColumn("open", F.min("root").over(tile) < F.max("root").over(tile))
    return rows.filter("open").select(*tiles.columns)


def _tile_pairs(tiles: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs ``a``, ``b`` within tiles that aren't connected yet and whose bitmaps allow the threshold.

    With ``closest`` each set is paired with the most similar one of each tile only; and
    without ``b``, all sets of tiles with more such pairs are returned.
    """

    def run(batches):
        for table in whole_groups(batches, "tile"):
            tile, n, name, root, guest = (table[c].to_numpy() for c in ("tile", "n", "name", "root", "guest"))
            lists = table["bits"].combine_chunks()
            flat, cuts = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            words = np.diff(cuts)
            begins = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
            least = np.repeat(np.minimum.reduceat(words, begins), np.diff(np.append(begins, len(tile))))
            found, possible = [np.zeros((0, 2), np.int64)], np.zeros(len(tile), np.int64)
            for width in np.unique(least).tolist():  # tiles by the size of their smallest bitmap
                rows = np.flatnonzero(least == width)
                wide = np.stack([fold(flat[a:b], width) for a, b in zip(cuts[rows].tolist(), cuts[rows + 1].tolist(), strict=True)])
                left = np.arange(len(rows) - 1)
                best, partner = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), -1)
                step = 1
                while len(left):  # each row with the next, with the one after it, and so on
                    i, j = rows[left], rows[left + step]
                    near = (tile[i] == tile[j]) & (100 * n[i] >= percent * n[j])
                    left, i, j = left[near], i[near], j[near]
                    new = np.flatnonzero((root[i] != root[j]) & ~(guest[i] & guest[j]))
                    for at in np.split(new, range(PAIRS_AT_ONCE, len(new), PAIRS_AT_ONCE)):
                        differ = np.bitwise_count(wide[left[at]] ^ wide[left[at] + step]).sum(1, dtype=np.int64)
                        can = can_link(n[i[at]], n[j[at]], differ, percent)
                        good, differ = at[can], differ[can]
                        if not closest:
                            found.append(np.stack([name[i[good]], name[j[good]]], 1))
                            continue
                        possible += np.bincount(i[good], minlength=len(tile))
                        for own, other in ((left[good], left[good] + step), (left[good] + step, left[good])):
                            better = differ < best[own]
                            best[own[better]], partner[own[better]] = differ[better], other[better]
                    step += 1
                    left = left[left + step < len(rows)]
                own = np.flatnonzero(partner >= 0)
                found.append(np.stack([name[rows[own]], name[rows[partner[own]]]], 1))
            pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
            none = [pa.nulls(len(pairs), k) for k in (pa.int64(), pa.int64(), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(pairs[:, k])) for k in (0, 1)), *none], names)
            more = np.flatnonzero(np.repeat(np.add.reduceat(possible, begins) > 1, np.diff(np.append(begins, len(tile)))))
            yield pa.RecordBatch.from_arrays([pa.array(name[more]), pa.nulls(len(more), pa.int64()), *(pa.array(c[more]) for c in (tile, n, guest))], names)

    names = ["a", "b", "tile", "n", "guest"]
    rows = _with_roots(tiles, roots).join(sets.select("name", "bits"), "name")
    return rows.repartition("tile").sortWithinPartitions("tile", "n", "name").mapInArrow(run, "a long, b long, tile long, n long, guest boolean")


def _linked(pairs: DataFrame, texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose exact sets reach the threshold."""
    names = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    needed = stored(sets.join(names, "name").select("name", F.pmod(F.xxhash64("id"), F.lit(SLOTS)).alias("slot")), "needed_sets")
    slots = np.zeros(SLOTS, bool)
    slots[needed.select("slot").distinct().toPandas()["slot"].to_numpy()] = True  # at most SLOTS numbers
    shared = texts.sparkSession.sparkContext.broadcast(slots)

    def read(batches):
        reader, wanted = WordReader(False), shared.value
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(1).to_numpy()]))
            for part in slices([batch], "text"):
                own = list(text_sets(part.column(0), reader, size))
                yield pa.RecordBatch.from_arrays([pa.array([k for _, k in own], pa.int64()), pa.array([s.tobytes() for s, _ in own], pa.binary())], ["name", "own"])

    found = texts.select("text", F.pmod(F.xxhash64("id"), F.lit(SLOTS)).alias("slot")).mapInArrow(read, "name long, own binary")
    own = stored(found.join(needed.select("name"), "name", "left_semi").dropDuplicates(["name"]), "shingle_sets")

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = own.select(F.col("name").alias("a"), F.col("own").alias("x"))
    second = own.select(F.col("name").alias("b"), F.col("own").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bitmaps allow the threshold."""

    def run(batches):
        for batch in batches:
            n, m = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            differ = np.zeros(len(n), np.int64)
            for i, (x, y) in enumerate(zip(batch.column(4), batch.column(5), strict=True)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                words = min(len(x), len(y))
                differ[i] = np.bitwise_count(fold(x, words) ^ fold(y, words)).sum()
            yield batch.select(["a", "b"]).filter(pa.array(can_link(n, m, differ, percent)))

    first = sets.select(F.col("name").alias("a"), F.col("n"), F.col("bits").alias("x"))
    second = sets.select(F.col("name").alias("b"), F.col("n").alias("m"), F.col("bits").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long")


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The component of every text under links of similar shingle sets.

    Per row: the id, ``n_shingles`` and ``component_id``, the smallest id reachable
    by links. Words are runs of anything but white space, A-Z read as a-z; two
    texts link when 100 times the number of common shingles is at least
    ``percent`` times the number of all their shingles.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    read = stored(_sets(texts, size), "sets")
    members = read.filter("n is not null").select("id", "n", "name", "bits")
    often = read.filter("n is null").groupBy("bucket").agg(F.sum("count").alias("count")).toPandas()  # at most BUCKETS rows
    level = np.zeros(BUCKETS, np.uint8)
    level[often["bucket"].to_numpy(np.int64)] = 1 + np.log2(often["count"].to_numpy(np.float64)).astype(np.uint8)
    sets = stored(members.filter("n > 0").groupBy("name").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "distinct_sets")

    postings = stored(_shared_postings(_postings(texts, level, size, percent), percent), "shared_shingles")
    next_to = postings.filter("before is not null").select(F.least("name", "before").alias("a"), F.greatest("name", "before").alias("b")).distinct()
    near = stored(_promising(next_to, sets, percent), "near_pairs")
    links = stored(_linked(near, texts, sets, size, percent), "links")
    roots = connected_groups(links)

    tiles = _tiles(postings, roots, percent)
    for closest in (True, False):
        found = stored(_tile_pairs(tiles, roots, sets, percent, closest), "tile_pairs")
        pairs = found.filter("b is not null").select("a", "b").distinct()
        links = stored(links.union(_linked(pairs, texts, sets, size, percent)), "links")
        roots = connected_groups(links)
        tiles = _open_tiles(found.filter("b is null").select("tile", "n", F.col("a").alias("name"), "guest"), roots)

    named = members.select("id", "n", "name").join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    low = sets.select("name", F.col("id").alias("low")).join(roots.withColumnRenamed("node", "name"), "name", "left")
    low = low.groupBy(F.coalesce("root", "name").alias("root")).agg(F.min("low").alias("low"))
    return named.join(low, "root", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("low")).otherwise(F.col("id")).alias("component_id"))

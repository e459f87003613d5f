"""Benchmark passages in a corpus, found through a positional inverted index.

Counts over the whole corpus tell how rare each benchmark word is. Every window
of an item is looked up by its rarest word: the index holds the places of those
words only, each with the words around it. Lists of an item and a text are
then intersected with their offsets adjusted, which gives exact runs and, if
asked for, near ones.

Defined results: a null or empty text or item has no words and no matches;
repeated rows are matched one by one; repeated item ids count once; an empty
table on either side gives no matches; only the named columns are read, so
others may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import WordReader, slices
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

WINDOW = 13
SIEVE_BITS = 20


def _item_words(items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """Distinct items with their word hashes, items without words left out."""

    def run(batches):
        reader = WordReader()
        for batch in slices(batches, "text"):
            words, places = reader.read(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["item", "words"])

    rows = items.select(items[item_id].cast("string").alias("item"), items[item_text].alias("text"))
    return rows.mapInArrow(run, "item string, words array<long>").filter("size(words) > 0").distinct()


def _sieve(terms: DataFrame) -> np.ndarray:
    """A fixed-size table that is true for every given term and for few others."""
    size = 1 << SIEVE_BITS
    rows = terms.select(F.pmod("term", F.lit(size)).cast("int").alias("b")).distinct().toPandas()  # at most 2^20 numbers
    table = np.zeros(size, bool)
    table[rows["b"].to_numpy()] = True
    return table


def _term_counts(docs: DataFrame, text_col: str, sieve: np.ndarray) -> DataFrame:
    """How often each benchmark word stands in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(sieve)

    def run(batches):
        reader, known = WordReader(), shared.value
        for batch in slices(batches, "text"):
            words, _ = reader.read(batch.column(0))
            terms, counts = np.unique(words[known[words & np.uint64(len(known) - 1)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    rows = docs.select(docs[text_col].alias("text")).mapInArrow(run, "term long, n long")
    return rows.groupBy("term").agg(F.sum("n").alias("n"))


def _anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """For each item the places of its windows' rarest words, with the words around.

    A window with a word that the corpus lacks occurs nowhere and needs none.
    """
    words = items.select("item", "words", F.posexplode("words").alias("at", "term")).join(counts, "term", "left")
    rare = words.groupBy("item", "words").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n")))).alias("n"))
    reach = 2 * window - 1

    def run(batches):
        for batch in batches:
            out = []
            for item, own, n in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                size = min(window, len(own))
                places = set()
                for at in range(len(own) - size + 1):
                    rarest = min(range(at, at + size), key=lambda i: (n[i], own[i], i))
                    if n[rarest]:
                        places.add(rarest)
                padded = np.concatenate([np.zeros(window - 1, np.int64), np.array(own, np.int64), np.zeros(window - 1, np.int64)])
                out += [(own[p], item, p, size, padded[p : p + reach].tobytes()) for p in sorted(places)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [[]] * 5, kinds, strict=True)], names)

    names = ["term", "item", "item_at", "size", "item_around"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.binary()]
    rows = rare.select("item", "words", F.col("n.n").alias("n"))
    return rows.mapInArrow(run, "term long, item string, item_at int, size int, item_around binary")


def _postings(docs: DataFrame, doc_id: str, text_col: str, sieve: np.ndarray, window: int) -> DataFrame:
    """One row per text: its number of words and its places of anchor words with what stands around them."""
    shared = docs.sparkSession.sparkContext.broadcast(sieve)
    reach = 2 * window - 1

    def run(batches):
        reader, known = WordReader(), shared.value
        for batch in slices(batches, "text"):
            words, places = reader.read(batch.column(2))
            at = np.flatnonzero(known[words & np.uint64(len(known) - 1)])
            owner = np.searchsorted(places, at, "right") - 1
            near = at[:, None] + np.arange(1 - window, window)
            inside = (near >= places[owner][:, None]) & (near < places[owner + 1][:, None])
            around = np.where(inside, words[np.clip(near, 0, len(words) - 1)] if len(words) else near.astype(np.uint64), np.uint64(1))
            hits = pa.StructArray.from_arrays(
                [
                    pa.array(words[at].view(np.int64)),
                    pa.array((at - places[owner]).astype(np.int32)),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(reach * 8), len(at), [None, pa.py_buffer(np.ascontiguousarray(around).tobytes())]).cast(pa.binary()),
                ],
                ["term", "at", "around"],
            )
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, places), pa.int32()), hits)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(places)), lists], ["row", "doc", "n_words", "hits"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("doc"), docs[text_col].alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, doc {kind}, n_words long, hits array<struct<term:long,at:int,around:binary>>")


def _intersect(pairs: DataFrame, window: int, near: int | None) -> DataFrame:
    """Runs of equal words around each shared anchor, at adjusted offsets."""
    middle, reach = window - 1, 2 * window - 1

    def run(batches):
        for batch in batches:
            read = lambda i: np.frombuffer(b"".join(batch.column(i).to_pylist()), np.int64).reshape(-1, reach)
            same = read(4) == read(5)
            left = np.argmin(np.concatenate([same[:, middle::-1], np.zeros((len(same), 1), bool)], 1), 1) - 1
            right = np.argmin(np.concatenate([same[:, middle:], np.zeros((len(same), 1), bool)], 1), 1) - 1
            at, size = batch.column(1).to_numpy(), batch.column(3).to_numpy()
            exact = left + right + 1 >= size
            keep = exact
            if near is not None:
                sums = np.concatenate([np.zeros((len(same), 1), int), np.cumsum(same, 1)], 1)
                most = (sums[:, window:] - sums[:, :-window]).max(1)
                keep = exact | (most >= np.minimum(near, size))
            rows = np.flatnonzero(keep)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(2).take(pa.array(rows)), pa.array((at - left)[rows], pa.int64()), pa.array((at + right)[rows], pa.int64()), pa.array(exact[rows])],
                ["row", "item", "first", "last", "exact"],
            )

    rows = pairs.select("row", "at", "item", "size", "around", "item_around")
    return rows.mapInArrow(run, "row long, item string, first long, last long, exact boolean").distinct()


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    near: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """All places where texts repeat ``window`` consecutive words of an item.

    Returns the texts (``row``, ``doc``, ``n_words``) and their matches
    (``row``, ``item``, ``first``, ``last``, ``exact``): runs of equal words by
    place, from 0. An item of fewer words counts as one window. With ``near``,
    places that share at least so many words of a window at the same offsets,
    its rarest among them, are matches too (``exact`` is false).
    """
    own = stored(_item_words(items, item_id, item_text), "items")
    terms = own.select(F.explode("words").alias("term")).distinct()
    counts = stored(_term_counts(docs, text_col, _sieve(terms)), "term_counts")
    anchors = stored(_anchors(own, counts.join(terms, "term", "left_semi"), window), "anchors")
    index = stored(_postings(docs, doc_id, text_col, _sieve(anchors), window), "postings")
    hits = index.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    return index.select("row", "doc", "n_words"), _intersect(hits.join(anchors, "term"), window, near)


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, share: int = 20) -> DataFrame:
    """How much of every text repeats benchmark windows.

    Per row: the id, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``n_items``, ``items`` (their ids, sorted) and ``contaminated``: at least one
    word in ``share`` is hit.
    """
    texts, matches = find_passages(docs, items, doc_id, text_col, item_id, item_text, window)
    exact = matches.filter("exact")
    hit = exact.select("row", "first", "last").distinct().groupBy("row").agg(F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))).cast("long").alias("n_hit"))
    found = exact.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        texts.join(hit.join(found, "row"), "row", "left")
        .select(F.col("doc").alias(doc_id), "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("n_items", F.size("items").cast("long"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.lit(share) * F.col("n_hit") >= F.col("n_words")))
    )

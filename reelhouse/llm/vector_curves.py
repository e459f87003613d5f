"""Nearest vectors by inner product, searched along shifted Hilbert curves.

Vectors are projected at random to a few dimensions and ordered along a Hilbert
curve; other curves with other projections and shifts make up for neighbours
that one of them parts. On each curve the queries are cut into blocks of neighbours,
and a block meets all vectors in a window around it. A task streams these past
its queries and keeps the best found so far, by the exact product of the original
vectors, so what it returns grows with the queries alone.

How many curves to search and how wide is measured, not guessed: on a bounded sample the
search is compared with brute force, and of all choices that find ``recall`` of the
nearest the one with the fewest comparisons is taken. Where vectors have little structure that
is one curve with a window over most of the table, so the work never exceeds that of comparing all.

Equal query vectors are searched once, and of equal vectors only as many as can be among the
nearest are searched, those with the smallest ids. Defined results: vectors that are null, zero,
hold a null or non-finite component, or are of another length than most take no part; ties go to
the smaller id; repeated ids are one vector each; an empty table gives an empty result; only the
named columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.operators.relational import top_n_per_group
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

CURVES = 8
DIMENSIONS = 6
BITS = 10
BLOCK_QUERIES = 4096  # queries that a task holds at a time
CELLS = 8  # windows are measured in this part of a block
SPLITS = 8  # tasks that share the window of a block
STREAMED = 2000
SAMPLE = 8000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer points (row, dimension)."""
    x = cells.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys of all vectors on every curve: an array (row, curve). Lengths don't count."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for curve in range(CURVES):
        rng = np.random.default_rng(curve)
        turn = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
        place = unit @ turn * np.sqrt(vectors.shape[1]) / 8 + 0.5 + rng.uniform(-0.1, 0.1, turn.shape[1])
        keys.append(hilbert_keys((place.clip(0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS))
    return np.stack(keys, 1)


def measured_window(vectors: np.ndarray, bounds: list[np.ndarray], k: int, recall: float) -> tuple[int, int]:
    """How many curves to search and how many cells on either side, so that ``recall`` of the ``k`` nearest are found."""
    n, cells = len(vectors), len(bounds[0]) + 1
    if n <= 2 * k or cells <= CELLS:
        return 1, cells
    queries = np.linspace(0, n - 1, min(n, 400)).astype(int)
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argpartition(-scores, k, axis=1)[:, :k]
    keys = curve_keys(vectors)
    place = np.stack([np.searchsorted(b, keys[:, c], "right") for c, b in enumerate(bounds)], 1)
    apart = np.minimum.accumulate(np.abs(place[nearest] - place[queries][:, None]), axis=2)
    reach = np.quantile(apart.reshape(-1, CURVES), recall, axis=0, method="higher").astype(int)
    work = (np.arange(CURVES) + 1) * np.minimum(1.0, (2 * reach + CELLS) / cells)
    return int(work.argmin()) + 1, int(reach[work.argmin()])


class BestFound:
    """The ``k`` best vectors for each query of a block, among those streamed past so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.queries, self.asked, self.k = ids, vectors, k
        self.least = np.full(len(ids), -np.inf)
        self.row, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.asked @ vectors.T
        least = self.least
        if np.isinf(least).any() and len(ids) > self.k:
            least = np.maximum(least, -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1])
        row, at = np.nonzero(scores >= (least - 1e-9 * np.maximum(1.0, np.abs(least)))[:, None])
        if not len(row):
            return
        exact = (self.asked[row] * vectors[at]).sum(1)  # summed alike for equal vectors, so that ties are ties
        row, found, score = np.append(self.row, row), np.append(self.id, ids[at]), np.append(self.score, exact)
        order = np.lexsort((found, -score, row))
        first = np.searchsorted(row[order], row[order])
        order = order[np.arange(len(order)) - first < self.k]
        self.row, self.id, self.score = row[order], found[order], score[order]
        full = np.flatnonzero(np.arange(len(order)) - np.searchsorted(self.row, self.row) == self.k - 1)
        self.least[self.row[full]] = self.score[full]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.queries[self.row]), pa.array(self.id), pa.array(self.score)], ["q", "id", "score"])


def search_blocks(k: int):
    """A task's function from rows sorted by tile, queries first, to the ``k`` best of each tile's queries."""

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(1).to_numpy(), np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float64).reshape(batch.num_rows, -1)

    def run(batches):
        tile, asked, best = None, [], None
        for batch in batches:
            tiles, other = batch.column(0).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (other[1:] != other[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(tiles)], strict=True):
                if lo == hi:
                    continue
                if tiles[lo] != tile:
                    if best:
                        yield best.batch()
                    tile, asked, best = tiles[lo], [], None
                if not other[lo]:
                    asked.append(read(batch.slice(lo, hi - lo)))
                    continue
                if best is None and asked:
                    best = BestFound(*map(np.concatenate, zip(*asked, strict=True)), k)
                for at in range(lo, hi, STREAMED) if best else ():
                    best.add(*read(batch.slice(at, min(STREAMED, hi - at))))
        if best:
            yield best.batch()

    return run


def nearest(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank``, the id and ``score``."""
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    rows = df.filter(good & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("v") == (length["length"] if length else 0))

    def key(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * CURVES, pa.int32()), pa.array(curve_keys(vectors).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary()), batch.column(2), keys], ["id", "v", "query", "keys"])

    keyed = stored(rows.dropDuplicates(["id"]).mapInArrow(key, "id long, v binary, query boolean, keys array<long>"), "curve_keys")
    held = stored(top_n_per_group(keyed, "v", [F.col("id")], k + 1, "copy").drop("copy", "query"), "distinct_vectors")
    asked = stored(keyed.filter("query").groupBy("v").agg(F.min(F.struct("id", "keys")).alias("one")).select("one.id", "v", "one.keys"), "distinct_queries")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    cells = blocks * CELLS
    cuts = [i / cells for i in range(1, cells)]
    bounds = asked.agg(*[F.percentile_approx(F.col("keys")[c], cuts, 100 * cells).alias(str(c)) for c in range(CURVES)]).first()
    bounds = [np.array(b or [0] * len(cuts), np.int64) for b in bounds]
    sample = held.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toPandas()["v"]
    curves, reach = measured_window(np.frombuffer(b"".join(sample), np.float64).reshape(len(sample), -1), bounds, k, recall) if len(sample) else (1, 0)

    def place(other: bool):
        def run(batches):
            for batch in batches:
                keys = batch.column(2).flatten().to_numpy().reshape(-1, CURVES)[:, :curves]
                cell = np.stack([np.searchsorted(bounds[c], keys[:, c], "right") for c in range(curves)], 1)
                wide = reach if other else 0
                first, last = np.maximum(cell - wide, 0) // CELLS, np.minimum(cell + wide, cells - 1) // CELLS
                row, curve = np.divmod(np.repeat(np.arange(cell.size), (last - first + 1).ravel()), curves)
                step = np.arange(len(row)) - np.searchsorted(row * curves + curve, row * curves + curve)
                tile = (curve * blocks + first[row, curve] + step) * SPLITS
                if other:
                    tile += row % SPLITS
                else:  # every part of the window meets all queries of the block
                    tile, row = (tile[:, None] + np.arange(SPLITS)).ravel(), np.repeat(row, SPLITS)
                for at in range(0, len(row), 10_000):
                    some = pa.array(row[at : at + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(tile[at : at + 10_000]), batch.column(0).take(some), batch.column(1).take(some), pa.array(np.full(len(some), other))], ["tile", "id", "v", "other"])

        return run

    schema = "tile long, id long, v binary, other boolean"
    met = asked.mapInArrow(place(False), schema).union(held.select("id", "v", "keys").mapInArrow(place(True), schema))
    found = met.repartition("tile").sortWithinPartitions("tile", "other").mapInArrow(search_blocks(k + 1), "q long, id long, score double")
    best = top_n_per_group(found.dropDuplicates(["q", "id"]), "q", [F.desc("score"), F.col("id")], k + 1)
    best = best.groupBy("q").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("best"))
    per_query = keyed.filter("query").select(F.col("id").alias("query_id"), "v").join(asked.select(F.col("id").alias("q"), "v"), "v").join(best, "q")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    listed = per_query.select("query_id", F.posexplode(others).alias("place", "b"))
    return listed.select("query_id", (F.col("place") + 1).alias("rank"), F.col("b.id").alias(id_col), "b.score")

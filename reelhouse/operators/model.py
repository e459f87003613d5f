"""Matrix factorization with ``spark.ml`` ALS on dense keys, and recommendations.

User and movie ids may exceed 32 bits, which ALS cannot take, so both are
first numbered densely (``dense_index``); factors are mapped back to the
original ids afterwards. Explicit ratings, squared loss, L2 regularization.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.held_out import held_out_errors
from reelhouse.operators.relational import dense_index, top_n_per_group
from reelhouse.session import shared_dir
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

FACTOR_SCHEMA = "id bigint, features array<float>"
TRIED_SCHEMA = "rank int, penalty double, scored bigint, unscored bigint, rmse double, best boolean"
RANKED_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double"

# Movie vectors sent to every task at most: 40 MB at rank 100.
SENT_MOVIES = 50_000
MOVIE_BLOCK = 1024
# Movies at most whose equations are added up over all tasks: 100 MB a fit and task at rank 100.
TUNED_MOVIES = 5_000


@dataclass
class Factors:
    users: DataFrame
    movies: DataFrame
    model: ALSModel | None
    user_keys: DataFrame
    movie_keys: DataFrame

    def table(self) -> DataFrame:
        """Both factor sets as ``(kind, id, features)``."""
        return self.users.select(F.lit("user").alias("kind"), "id", "features").unionByName(
            self.movies.select(F.lit("movie").alias("kind"), "id", "features")
        )


def _als(spark: SparkSession, rank: int, iterations: int, reg: float, seed: int, blocks: int | None = None) -> ALS:
    # One block per core at most: ALS ships factor blocks every half-iteration,
    # so more blocks than cores only adds tasks.
    n_blocks = blocks or max(
        min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), 1
    )
    return ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        seed=seed,
        userCol="u",
        itemCol="m",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=10,
        coldStartStrategy="nan",
    )


def fit_factors(
    train: DataFrame,
    rank: int = 100,
    iterations: int = 30,
    reg: float = 0.1,
    seed: int = 42,
    blocks: int | None = None,
) -> Factors:
    """Fit ALS on ``(user_id, movie_id, rating)`` rows; null ratings are dropped.

    ALS takes 32-bit ids, so users and movies are numbered densely first.
    """
    spark = train.sparkSession
    shared_dir(spark)
    rows = train.filter(F.col("rating").isNotNull())
    if rows.isEmpty():
        empty = spark.createDataFrame([], FACTOR_SCHEMA)
        keys = spark.createDataFrame([], "user_id bigint, u int")
        return Factors(empty, empty, None, keys, spark.createDataFrame([], "movie_id bigint, m int"))
    user_keys, movie_keys = dense_index(rows, "user_id", "u"), dense_index(rows, "movie_id", "m")
    encoded = rows.join(user_keys, "user_id").join(movie_keys, "movie_id").select("u", "m", F.col("rating").cast("float"))
    model = _als(spark, rank, iterations, reg, seed, blocks).fit(encoded)
    users = model.userFactors.join(user_keys, F.col("id") == F.col("u")).select(
        F.col("user_id").alias("id"), "features"
    )
    movies = model.itemFactors.join(movie_keys, F.col("id") == F.col("m")).select(
        F.col("movie_id").alias("id"), "features"
    )
    return Factors(users, movies, model, user_keys, movie_keys)


def cross_validate(
    rows: DataFrame, settings: Iterable[tuple[int, float]], folds: int = 3, iterations: int = 30, seed: int = 42, parallel: int = 4
) -> DataFrame:
    """How well each setting ``(rank, penalty)`` predicts ratings that it wasn't fit on.

    All rows of a user and movie fall into the same fold, and every setting uses the
    same folds. All settings are fitted together up to ``TUNED_MOVIES`` movies; for a larger
    catalog ALS fits each one, up to ``parallel`` at a time. One row per
    setting: rows scored and not scored (no factors for the user or the movie), the
    RMSE, and whether it is the ``best``, which no setting is when nothing was scored.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = rows.filter(F.col("rating").isNotNull())
    fold = F.pmod(F.xxhash64("user_id", "movie_id", F.lit(seed)), F.lit(folds)).alias("fold")
    keyed = rows.join(dense_index(rows, "user_id", "u"), "user_id").join(dense_index(rows, "movie_id", "m"), "movie_id")
    encoded = keyed.select("u", "m", F.col("rating").cast("float"), fold.cast("int").alias("fold")).checkpoint()
    sizes = {r.fold: r.n for r in encoded.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    filled, settings, total = sorted(sizes), list(settings), sum(sizes.values())
    n_movies = (encoded.agg(F.max("m")).first()[0] or 0) + 1

    def measure(setting: tuple[int, float]) -> list[tuple]:
        found = []
        for held in filled:
            train, test = encoded.filter(F.col("fold") != held), encoded.filter(F.col("fold") == held)
            scores = _als(spark, setting[0], iterations, setting[1], seed).fit(train).transform(test)
            error = F.when(~F.isnan("prediction"), F.col("prediction").cast("double") - F.col("rating"))
            found.append(tuple(scores.agg(F.count(error), F.coalesce(F.sum(error * error), F.lit(0.0))).first()))
        return found

    if len(filled) < 2:
        errors = [[(0, 0.0)] for _ in settings]
    elif n_movies <= TUNED_MOVIES:
        fits = [(*setting, held) for setting in settings for held in filled]
        by_fit = held_out_errors(encoded, total, n_movies, fits, iterations, seed)
        errors = [[by_fit[i * len(filled) + k] for k in range(len(filled))] for i in range(len(settings))]
    else:
        with ThreadPoolExecutor(parallel) as pool:
            errors = list(pool.map(inheritable_thread_target(measure), settings))
    measured = []
    for setting, found in zip(settings, errors):
        scored, squares = (sum(f[k] for f in found) for k in (0, 1))
        measured.append((*setting, scored, total - scored, math.sqrt(squares / scored) if scored else None))
    best = min((m for m in measured if m[4] is not None), key=lambda m: (m[4], m[0], m[1]), default=None)
    return spark.createDataFrame([(*m, m is best) for m in measured], TRIED_SCHEMA)


def recommend_unrated(
    factors: Factors,
    users: DataFrame,
    rated_pairs: DataFrame,
    n: int = 20,
) -> DataFrame:
    """Top ``n`` movies by score per user among movies with factors the user has not rated.

    ``rated_pairs`` holds ``(user_id, movie_id)``; equal scores go to the lower id. Movie
    vectors are sent to every task while there are at most ``SENT_MOVIES`` of them, and
    each user's row is ranked there. A larger catalog goes through ALS's blocked
    top-k instead, fetching as many more as any user has rated.
    """
    spark = users.sparkSession
    if factors.model is None:
        return spark.createDataFrame([], RANKED_SCHEMA)
    wanted = users.select("user_id").distinct()
    known = factors.movie_keys.select("movie_id")
    rated = rated_pairs.select("user_id", "movie_id").distinct().join(known, "movie_id", "left_semi")
    if known.count() > SENT_MOVIES:
        return _ranked_by_blocks(factors, wanted, rated, n)
    movies = factors.movies.toPandas()
    own = rated.groupBy("user_id").agg(F.collect_list("movie_id").alias("own"))
    vectors = factors.users.select(F.col("id").alias("user_id"), "features").join(wanted, "user_id", "left_semi")
    rank = unrated_ranker(movies["id"].to_numpy(), np.array(movies["features"].tolist(), dtype=float), n)
    return vectors.join(own, "user_id", "left").select("user_id", "features", "own").mapInArrow(rank, RANKED_SCHEMA)


def unrated_ranker(ids: np.ndarray, vectors: np.ndarray, n: int, block: int = MOVIE_BLOCK) -> Callable:
    """A task's function from users' ``user_id, features, own`` to their ``n`` best other movies.

    Movies are scored in blocks from the longest vector down. No score can exceed the
    product of both vectors' lengths, so a user's search ends once that bound falls
    below the ``n`` best found; the lists equal those of scoring every pair.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths)
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    by_id = np.argsort(ids)

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users, features, own = (batch.column(c).to_pylist() for c in ("user_id", "features", "own"))
            rows = []
            for user, vector, taken in zip(users, features, own):
                vector = np.array(vector, dtype=float)
                free = np.ones(len(ids), bool)
                free[by_id[np.searchsorted(ids, taken or [], sorter=by_id)]] = False
                reach, best = np.linalg.norm(vector) * (1 + 1e-9), (np.zeros(0), np.zeros(0, np.int64))
                for at in range(0, len(ids), block):
                    if len(best[0]) == n and reach * lengths[at] < best[0][-1]:
                        break
                    part = slice(at, at + block)
                    scores = np.concatenate([best[0], (vectors[part] @ vector)[free[part]]])
                    found = np.concatenate([best[1], ids[part][free[part]]])
                    first = np.lexsort((found, -scores))[:n]
                    best = scores[first], found[first]
                rows += [(user, k + 1, int(m), float(s)) for k, (s, m) in enumerate(zip(*best))]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["user_id", "rank", "movie_id", "score"])

    return rank


def _ranked_by_blocks(factors: Factors, users: DataFrame, rated: DataFrame, n: int) -> DataFrame:
    wanted = users.join(factors.user_keys, "user_id")
    most_rated = rated.join(users, "user_id", "left_semi").groupBy("user_id").count().agg(F.max("count")).first()[0]
    recs = factors.model.recommendForUserSubset(wanted.select("u"), n + int(most_rated or 0))
    exploded = recs.select("u", F.explode("recommendations").alias("r")).select(
        "u", F.col("r.m").alias("m"), F.col("r.rating").cast("double").alias("score")
    )
    decoded = exploded.join(wanted, "u").join(factors.movie_keys, "m").select("user_id", "movie_id", "score")
    unrated = decoded.join(rated, ["user_id", "movie_id"], "left_anti")
    ranked = top_n_per_group(unrated, "user_id", [F.desc("score"), F.asc("movie_id")], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "movie_id", "score")

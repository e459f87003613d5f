"""Closest catalog titles for titles that match none, by edit distance.

Up to a fifth of a title's characters may change, which leaves few pieces whole, so
an index of common pieces would return much of the catalog. Instead each
title gets a small bitmap of its pairs of neighbouring characters. One edit changes four
of its bits at most, so titles whose bitmaps differ in more are too far apart. A looked-up
title meets the catalog titles of each allowed length, bitmap against bitmap, and
only the few pairs that pass are measured. None within reach is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import normalized_title
from reelhouse.operators.relational import top_n_per_group

# With more edits allowed the bitmaps would rule out too little.
WIDEST_SHARE = 0.25
BITMAP = 4  # numbers of 64 bits
SHARDS = 8  # parts of the titles of one length, each met in a task of its own


def _allowed(length: Column, share: float) -> Column:
    """Edits allowed when the longer title has ``length`` characters."""
    return F.floor(length * share + 1e-9).cast("int")


def title_bitmaps(titles: DataFrame, title: str, name: str) -> DataFrame:
    """Titles of two characters or more, their ``length``, and the bits that an odd number of their pairs of characters fall on."""
    size = F.length(title)
    pairs = F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.xxhash64(F.substring(F.col(title), i, F.lit(2))))
    hashed = titles.filter(size >= 2).select(title, size.alias("length"), pairs.alias("pairs"))
    none = F.lit(0).cast("long")

    def bits(k: int) -> Column:
        own = F.filter("pairs", lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(BITMAP - 1)) == k)
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(own, none, lambda found, h: found.bitwiseXOR(bit(h)))

    return hashed.select(title, "length", *[bits(k).alias(f"{name}{k}") for k in range(BITMAP)])


def close_titles(wanted: DataFrame, known: DataFrame, share: float) -> DataFrame:
    """``wanted, known, distance`` for all pairs of distinct titles within ``share`` of the longer one's length."""
    shard = F.pmod(F.xxhash64("known"), F.lit(SHARDS)).cast("int")
    filed = title_bitmaps(known, "known", "k").withColumnRenamed("length", "size").withColumn("shard", shard)
    looked = title_bitmaps(wanted, "wanted", "w")
    sizes = F.sequence(F.floor(F.col("length") * (1 - share)).cast("int"), F.ceil(F.col("length") / (1 - share)).cast("int"))
    looked = looked.withColumn("size", F.explode(sizes)).withColumn("edits", _allowed(F.greatest("size", "length"), share))
    looked = looked.filter((F.abs(F.col("size") - F.col("length")) <= F.col("edits")) & (F.col("edits") > 0))
    looked = looked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))))
    differ = sum((F.bit_count(F.col(f"w{k}").bitwiseXOR(F.col(f"k{k}"))) for k in range(1, BITMAP)), F.bit_count(F.col("w0").bitwiseXOR(F.col("k0"))))
    near = looked.hint("merge").join(filed, ["size", "shard"]).filter(differ <= F.col("edits") * 4)
    distance = F.call_function("levenshtein", F.col("wanted"), F.col("known"), F.col("edits"))  # -1 beyond the limit
    fuzzy = near.select("wanted", "known", distance.alias("distance")).filter("distance > 0")
    same = wanted.join(known, F.col("wanted") == F.col("known")).select("wanted", "known", F.lit(0).alias("distance"))
    return same.unionByName(fuzzy)


def suggest_titles(entries: DataFrame, movies: DataFrame, k: int = 3, max_share: float = 0.2) -> DataFrame:
    """The ``k`` closest catalog titles for each ``user_id, title`` entry, as stored in the catalog.

    Titles are compared trimmed and in lower case. A title qualifies if at
    most ``max_share`` of the longer one's characters have to change. Ties go to
    the suggestion that comes first by code point; titles held by several movies
    count once.
    """
    if not 0 <= max_share <= WIDEST_SHARE:
        raise ValueError(f"max_share must lie between 0 and {WIDEST_SHARE}")
    stored = movies.select("title").distinct().select(F.col("title").alias("suggestion"), normalized_title("title").alias("known"))
    asked = entries.select("user_id", "title", normalized_title("title").alias("wanted"))
    close = close_titles(asked.select("wanted").distinct(), stored.select("known").distinct(), max_share)
    options = close.join(stored, "known")
    best = top_n_per_group(options, "wanted", [F.asc("distance"), F.asc("suggestion")], k)
    return asked.join(best, "wanted").select("user_id", "title", F.col("rank").cast("int"), "suggestion", "distance")

"""Text quality from each text itself, its site, and its part of the site.

Two linear classifiers, fitted on a bounded sample of labelled texts, judge whether a text
is well written and whether it is toxic. Grouped means of these judgements
over all texts give each site a posterior between its own mean and the global
one, and each part of a site one between its own and the site's; the fewer
texts, the nearer to the level above. A text's final probability takes the
posterior of its part as prior and the classifier's evidence on top.

Defined results: a null or empty text is judged by its shape features, all zero;
null sites or parts are groups of their own; repeated rows are judged alike; an
empty table gives an empty result; without labels every judgement is even; only
the named columns are read, so others may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import WordReader, slices, utf8
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

SAMPLE = 5000
LEXICON = 20_000
SHAPES = 8
HEADS = ("quality", "toxic")


def text_features(column: pa.Array, reader: WordReader) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape features of every text, and its distinct words as hashes with their first places."""
    data, offsets = utf8(column)
    hashes, places = reader.read(column)
    size, words = np.maximum(np.diff(offsets), 1), np.diff(places)
    text = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    hashes, text = hashes[new], text[new]
    distinct = np.bincount(text, minlength=len(words))

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / size

    plain = reader.word[data] | np.isin(data, list(b" \n.,"))
    shapes = [
        share((data >= 65) & (data <= 90)),
        share(~plain),
        share(data == ord("|")),
        share((data >= 48) & (data <= 57)),
        share(data == 10),
        distinct / np.maximum(words, 1) ** 0.8,
        np.minimum(size / np.maximum(words, 1), 20) / 10,
        np.log1p(words) / 8,
    ]
    empty = words == 0
    return np.where(empty[:, None], 0, np.minimum(np.stack(shapes, 1) * [5, 10, 20, 10, 10, 1, 1, 1], 3)), hashes, np.append(0, np.cumsum(distinct))


class Judges:
    """Logistic classifiers on shape features and on the presence of frequent words."""

    def __init__(self, shapes: np.ndarray, words: list[np.ndarray], labels: np.ndarray):
        common, counts = np.unique(np.concatenate(words or [np.zeros(0, np.uint64)]), return_counts=True)
        often = counts >= 5
        common, counts = common[often], counts[often]
        self.lexicon = np.sort(common[np.lexsort((common, -counts))[:LEXICON]])
        self.word = np.zeros((len(self.lexicon) + 1, len(HEADS)))
        self.shape = np.zeros((2 * SHAPES + 1, len(HEADS)))
        if not len(shapes):
            return
        text = np.repeat(np.arange(len(words)), [len(w) for w in words])
        place = self._places(np.concatenate(words))
        text, place = text[place < len(self.lexicon)], place[place < len(self.lexicon)]
        wide = self._wide(shapes)
        squares = [np.full_like(self.word, 1e-2), np.full_like(self.shape, 1e-2)]
        for _ in range(250):
            error = labels - 1 / (1 + np.exp(-self._scores(wide, text, place)))
            slopes = [np.stack([np.bincount(place, error[text, k], len(self.word)) for k in range(len(HEADS))], 1) - 0.5 * self.word, wide.T @ error - 0.1 * self.shape]
            for table, square, slope in zip((self.word, self.shape), squares, slopes, strict=True):
                square += slope**2
                table += 0.3 * slope / np.sqrt(square)

    @staticmethod
    def _wide(shapes: np.ndarray) -> np.ndarray:
        return np.concatenate([shapes, shapes**2, np.ones((len(shapes), 1))], 1)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.lexicon, hashes), max(len(self.lexicon) - 1, 0))
        return np.where(self.lexicon[at] == hashes, at, len(self.lexicon)) if len(self.lexicon) else np.zeros(len(hashes), np.int64)

    def _scores(self, wide: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
        return wide @ self.shape + np.stack([np.bincount(text, self.word[place, k], len(wide)) for k in range(len(HEADS))], 1)

    def scores(self, shapes: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Log odds of every text for both judgements."""
        text = np.repeat(np.arange(len(shapes)), np.diff(firsts))
        return self._scores(self._wide(shapes), text, self._places(hashes)).clip(-12, 12)


def fit_judges(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Judges:
    """Fit both classifiers on at most ``sample`` labelled texts, chosen by a hash of their ids."""
    chosen = labels.select(labels[id_col].alias("id"), *[labels[h].cast("int").alias(h) for h in HEADS]).dropna().dropDuplicates(["id"])
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(sample)

    def run(batches):
        reader = WordReader()
        for batch in slices(batches, "text"):
            shapes, hashes, firsts = text_features(batch.column(0), reader)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(shapes) + 1) * SHAPES, pa.int32()), pa.array(shapes.ravel()))]
            lists.append(pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(hashes.view(np.int64))))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *lists], [*HEADS, "shapes", "words"])

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "id").select("text", *HEADS)
    rows = texts.mapInArrow(run, "quality int, toxic int, shapes array<double>, words array<long>").toPandas()
    shapes = np.stack(rows["shapes"]) if len(rows) else np.zeros((0, SHAPES))
    return Judges(shapes, [np.asarray(w, np.int64).view(np.uint64) for w in rows["words"]], rows[list(HEADS)].to_numpy(float))


def _posterior(rows: DataFrame, name: str) -> DataFrame:
    """Shrunken means of one judgement for every part of a site: ``site``, ``part`` and the posterior."""
    parts = rows.groupBy("site", "part").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(name)).alias("s"))
    sites = parts.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("s").alias("site_s"))
    mean = F.sum("site_s") / F.sum("site_n")
    whole = sites.agg(mean.alias("mean"), F.var_samp(F.col("site_s") / F.col("site_n")).alias("spread"), F.avg(1 / F.col("site_n")).alias("inverse")).first()
    level = min(max(whole["mean"] if whole["mean"] is not None else 0.5, 1e-3), 1 - 1e-3)
    noise = level * (1 - level)
    # Sites that differ no more than chance would make them are drawn fully towards the global mean.
    strength = min(max(noise / max((whole["spread"] or 0.0) - noise * (whole["inverse"] or 0.0), 1e-6) - 1, 1.0), 1e4)
    site = (F.col("site_s") + strength * level) / (F.col("site_n") + strength)
    sites = sites.select(F.col("site").alias("of"), site.alias("site_mean"))
    part = (F.col("s") + strength * F.col("site_mean")) / (F.col("n") + strength)
    shift = F.log(part / (1 - part)) - F.lit(float(np.log(level / (1 - level))))
    return parts.join(sites, F.col("site").eqNullSafe(F.col("of"))).select(F.col("site").alias("of_site"), F.col("part").alias("of_part"), shift.alias(f"{name}_shift"))


def judge_texts(docs: DataFrame, judges: Judges, site: Column, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: the id, ``site``, ``part``, the probabilities ``quality`` and ``toxic``, and ``keep``.

    A text is kept when it is more likely well written than not, and more likely harmless than toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(judges)

    def run(batches):
        reader = WordReader()
        for batch in slices(batches, "text"):
            odds = shared.value.scores(*text_features(batch.column(3), reader))
            columns = [pa.array(np.ascontiguousarray(odds[:, k])) for k in range(len(HEADS))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["id", "site", "part", "quality_odds", "toxic_odds"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), site.cast("string").alias("site"), part.cast("string").alias("part"), F.col(text_col).alias("text"))
    rows = stored(rows.mapInArrow(run, f"id {kind}, site string, part string, quality_odds double, toxic_odds double"), "text_odds")
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    rows = rows.withColumns({h: chance(F.col(f"{h}_odds")) for h in HEADS})
    out = rows
    for head in HEADS:
        same = F.col("site").eqNullSafe(F.col("of_site")) & F.col("part").eqNullSafe(F.col("of_part"))
        out = out.join(_posterior(rows, head), same).drop("of_site", "of_part")
    final = {h: chance(F.col(f"{h}_odds") + F.col(f"{h}_shift")) for h in HEADS}
    out = out.select(F.col("id").alias(id_col), "site", "part", *[c.alias(h) for h, c in final.items()])
    return out.withColumn("keep", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))

"""How much more a text looks like a target collection than like the corpus around it.

Two models of words and word pairs of the same form score every word: one learned from the target
texts, one from the whole corpus. They share one vocabulary and one
smoothing, and the corpus counts are scaled to the target's size,
so that a difference in loss comes from the texts alone. The loss of a word is
the mean of its own and that of the pair it forms with the word before it, so a word that a
model doesn't know costs more than a known word in a new place.

Every word and every pair has counts of its own, so the models grow with the
corpus; they are tables and are joined to the texts' pairs. Only the most
frequent entries are also sent to all tasks, which saves joining them. An entry that
the corpus has once and the target never has the same loss wherever it is, so it needs no join.
A bitmap of all other entries tells a task which ones to leave to the join; in a very
large corpus it fills up and lets more of them through, at no change to the result.

Defined results: a null or empty text has no words and null losses; repeated
rows are scored alike; an empty table gives an empty result, and without target
texts the target model is flat; only the named columns are
read, so others may have any name.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import WordReader, mix, slices
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

SENT = 1 << 19  # entries at most that all tasks get
MARKS = 1 << 27  # bits of the map of entries to join
PIECES = 4  # rare entries are joined in so many steps, so that they are never all shuffled at once
SMOOTHING = 0.5
START = np.uint64(0x9FB21C651E98DF25)  # stands before the first word of a text


def text_entries(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Entries of all words: first their pairs with the word before, which are odd, then the words alone, which are even."""
    before = np.append(START, hashes)[:-1]
    before[places[:-1][np.diff(places) > 0]] = START
    pairs = mix(before * np.uint64(0xA24BAED4963EE407) + hashes)
    return np.concatenate([pairs | np.uint64(1), hashes & ~np.uint64(1)]).view(np.int64)


def _counts(texts: DataFrame) -> DataFrame:
    def run(batches):
        reader = WordReader()
        for batch in slices(batches, "text"):
            entries, counts = np.unique(text_entries(*reader.read(batch.column(0))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(counts)], ["entry", "n"])

    return texts.mapInArrow(run, "entry long, n long")


def _marked(entries: DataFrame) -> np.ndarray:
    """A bitmap of ``MARKS`` bits, set where an entry falls: 16 MB, whatever the number of entries."""
    bit = F.pmod("entry", F.lit(MARKS)) + 1
    parts = entries.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((MARKS >> 15, 4096), np.uint8)
    for part, bits in parts.toPandas().itertuples(index=False):
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def domain_losses(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text: str = "text") -> DataFrame:
    """Per text: the id, ``n_words``, the mean loss per word under both models, and ``score``, target less corpus.

    The lower the score, the closer a text is to the target.
    """
    row = F.xxhash64(docs[id_col], docs[text_col])
    none = F.lit(0).cast("long")
    both = _counts(docs.select(docs[text_col].alias("text"))).withColumn("m", none)
    both = both.union(_counts(target.select(target[target_text].alias("text"))).select("entry", none, "n"))
    counts = both.groupBy("entry").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    # An entry that the corpus has once and the target never is only counted: many are of that kind.
    odd, once, seen = F.col("entry").bitwiseAND(F.lit(1)), (F.col("n") <= 1) & (F.col("m") == 0), Observation()
    of_pairs = [F.sum(F.when(odd == 1, F.col(c))).alias(c) for c in "nm"]
    counts = counts.observe(seen, *of_pairs, *[F.count_if(odd == k).alias(f"distinct{k}") for k in (0, 1)])
    counts = stored(counts.filter(~once), "entry_counts")
    words = {c: seen.get[c] or 0 for c in "nm"}
    scale = float(words["m"]) / max(float(words["n"]), 1.0)
    distinct = [float(seen.get[f"distinct{k}"]) for k in (0, 1)]

    def loss(count, k):
        return -0.5 * F.log((count + SMOOTHING) / (float(words["m"]) + SMOOTHING * max(distinct[k], 1.0)))

    shares = [F.when(odd == 1, loss(c, 1)).otherwise(loss(c, 0)) for c in (F.col("m"), F.col("n") * scale)]
    table = counts.select("entry", "n", "m", shares[0].alias("t"), shares[1].alias("c"))
    usual = [[-0.5 * np.log((c + SMOOTHING) / (float(words["m"]) + SMOOTHING * max(distinct[k], 1.0))) for c in (0.0, scale)] for k in (0, 1)]
    power = F.floor(F.log2(F.col("n") + 0.5)).alias("power")
    sizes = counts.groupBy(power).agg(F.count(F.lit(1)).alias("distinct")).toPandas()  # at most 65 rows
    by_power = sizes.set_index("power")["distinct"].sort_index(ascending=False).cumsum()
    least = 2 ** int(min(by_power.index[by_power <= SENT], default=62))
    top = table.filter(F.col("n") >= max(least, 2)).select("entry", "t", "c").toArrow().sort_by("entry")  # at most SENT rows
    more = table.filter((F.col("n") < max(least, 2)) & ((F.col("n") > 1) | (F.col("m") > 0)))
    losses = np.stack([top[c].to_numpy() for c in "tc"], 1)
    shared = docs.sparkSession.sparkContext.broadcast((top["entry"].to_numpy(), losses, np.array(usual), _marked(more)))

    def run(batches):
        reader, (known, losses, once, marks) = WordReader(), shared.value
        for batch in slices(batches, "text"):
            hashes, places = reader.read(batch.column(1))
            n = np.diff(places)
            entries, text = text_entries(hashes, places), np.tile(np.repeat(np.arange(len(n)), n), 2)
            at = np.minimum(np.searchsorted(known, entries), max(len(known) - 1, 0))
            found = known[at] == entries if len(known) else np.zeros(len(entries), bool)
            own = once[entries & 1]
            own[found] = losses[at[found]]
            sums = [pa.array(np.bincount(text, own[:, k], len(n))) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.nulls(len(n), pa.int64()), pa.array(n), *sums], names)
            bit = entries & (MARKS - 1)
            rest = np.flatnonzero(~found & (marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0))
            nothing = [pa.nulls(len(rest), k) for k in (pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text[rest])), pa.array(entries[rest]), *nothing], names)

    names = ["row", "entry", "n_words", "t", "c"]
    read = stored(docs.select(row.alias("row"), docs[text_col].alias("text")).mapInArrow(run, "row long, entry long, n_words long, t double, c double"), "text_entries")
    more = more.select("entry", *[(F.col(c) - F.when(odd == 1, float(usual[1][k])).otherwise(float(usual[0][k]))).alias(c) for k, c in enumerate("tc")])
    rare = read.filter("entry is not null").select("row", "entry")
    joined = []
    for k in range(PIECES):
        own = F.pmod(F.shiftright("entry", 1), F.lit(PIECES)) == k
        sums = rare.filter(own).join(more.filter(own), "entry").groupBy("row").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        joined.append(stored(sums, "rare_losses").select("row", none, "t", "c", none))
    whole = read.filter("entry is null").select("row", "n_words", "t", "c", F.lit(1).cast("long").alias("rows"))
    sums = reduce(DataFrame.union, joined, whole).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_words", "t", "c", "rows")])  # repeated rows add up alike
    means = [F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")) for c in "tc"]
    scored = sums.select("row", (F.col("n_words") / F.col("rows")).cast("long").alias("n_words"), means[0].alias("target_loss"), means[1].alias("corpus_loss"))
    ids = docs.select(docs[id_col].alias("id"), row.alias("row"))
    return ids.join(scored, "row").select(F.col("id").alias(id_col), "n_words", "target_loss", "corpus_loss", (F.col("target_loss") - F.col("corpus_loss")).alias("score"))

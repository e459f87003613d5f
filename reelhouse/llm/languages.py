"""The language of every word in mixed-language text, by a linear-chain conditional random field.

A word's features are its first and last bytes, its byte trigrams and its place
in a lexicon of frequent words; learned transitions tie neighbours together.
Forward-backward gives each word's language probabilities, and a text gets the
language with the largest sum over all of its words.

The field is fitted on a bounded sample: at most ``per_language`` labelled texts
of each language and ``words_per_text`` words of each, cut into spans that are
joined at random, so that transitions between languages are seen.

Defined results: a text that is null or has no letter is ``und`` with score 0;
repeated rows get the same answer; an empty table gives an empty result, and
without labelled texts every text is ``und``; only the named columns are read,
so others may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import WordReader, slices, utf8
from reelhouse.operators.relational import top_n_per_group
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

TABLE = 1 << 15
LEXICON = 2000
CHAIN = 64


class ChainField:
    """A linear-chain conditional random field over words, with hashed features."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        k = len(languages)
        self.first, self.last, self.inner = (np.zeros((TABLE, k), np.float32) for _ in range(3))
        self.word = np.zeros((LEXICON + 1, k), np.float32)
        self.lexicon = np.zeros(0, np.uint64)
        self.step = np.eye(k, dtype=np.float32) * 2

    def features(self, column: pa.Array, reader: WordReader):
        """For each part of the texts: first bytes, affixes, lexicon places, and trigrams with their words."""
        data, offsets = utf8(column)
        low = reader.lower[data]
        accents = np.flatnonzero(data[:-1] == 0xC3) + 1 if len(data) else np.zeros(0, np.int64)
        accents = accents[(low[accents] >= 0x80) & (low[accents] <= 0x9E) & (low[accents] != 0x97)]
        low[accents] += 0x20  # capital letters with accents
        for hashes, starts, ends in reader.spans(data, offsets):
            at = lambda i: low[np.clip(i, starts, ends - 1)].astype(np.uint32)
            first = self._slot(at(starts) << 16 | at(starts + 1) << 8 | at(starts + 2))
            last = self._slot(at(ends - 3) << 16 | at(ends - 2) << 8 | at(ends - 1))
            counts = np.maximum(ends - starts - 2, 0)
            owner = np.repeat(np.arange(len(starts)), counts)
            places = np.arange(len(owner)) + np.repeat(starts - np.append(0, np.cumsum(counts))[:-1], counts)
            inner = self._slot(low[places].astype(np.uint32) << 16 | low[places + 1].astype(np.uint32) << 8 | low[places + 2])
            if len(self.lexicon):
                found = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
                word = np.where(self.lexicon[found] == hashes, found, LEXICON)
            else:
                word = np.full(len(hashes), LEXICON)
            yield starts, first, last, word, inner, counts

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return ((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)

    def emissions(self, first, last, word, inner, counts) -> np.ndarray:
        """Unnormalised scores of every word for every language."""
        scores = self.first[first] + self.last[last] + self.word[word]
        ends = np.cumsum(counts)
        for k in range(scores.shape[1]):
            sums = np.append(0.0, np.cumsum(self.inner[inner, k], dtype=np.float64))
            scores[:, k] += (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)
        return scores

    def marginals(self, scores: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains (chain, place, language); also the expected transitions."""
        n, length, k = scores.shape
        own = np.exp(scores - scores.max(2, keepdims=True))
        own[~inside] = 1.0
        step = np.exp(self.step)
        ahead, back = np.empty_like(own), np.empty_like(own)
        ahead[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            now = ahead[:, t - 1] @ step * own[:, t]
            ahead[:, t] = now / now.sum(1, keepdims=True)
        back[:, -1] = 1.0
        for t in range(length - 2, -1, -1):
            now = (back[:, t + 1] * own[:, t + 1]) @ step.T
            back[:, t] = np.where(inside[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)  # nothing follows the last word
        both = ahead * back
        both /= both.sum(2, keepdims=True)
        return both, (ahead[:, :-1], back[:, 1:] * own[:, 1:], step)

    def fit(self, texts: list[str], labels: list[int], words_per_text: int, rounds: int = 6, seed: int = 7) -> None:
        """Adaptive gradient steps on the log-likelihood of spans joined at random."""
        rng, reader, k = np.random.default_rng(seed), WordReader(), len(self.languages)
        hashes, places = reader.read(pa.array(texts, pa.large_string()))
        taken = np.concatenate([np.arange(a, min(b, a + words_per_text)) for a, b in zip(places[:-1], places[1:], strict=True)])
        common, counts = np.unique(hashes[taken], return_counts=True)
        self.lexicon = np.sort(common[np.lexsort((common, -counts))[:LEXICON]])
        parts = list(self.features(pa.array(texts, pa.large_string()), reader))
        first, last, word, inner, sizes = (np.concatenate([p[i] for p in parts]) for i in range(1, 6))
        cuts = np.append(0, np.cumsum(sizes))
        truth = np.repeat(np.array(labels), np.diff(places))
        spans = [taken[i : i + 16] for i in range(0, len(taken) - 15, 16)]
        spans = np.array([s for s in spans if s[-1] - s[0] == 15 and truth[s[0]] == truth[s[-1]]])
        if not len(spans):
            return
        tables = [self.first, self.last, self.word, self.inner, self.step]
        squares = [np.full_like(t, 1e-3) for t in tables]
        for _ in range(rounds):
            order = rng.permutation(len(spans))
            # Two of three spans are followed by one of the same language.
            order = order[np.lexsort((rng.random(len(order)) + 3 * (rng.random(len(order)) < 0.67) * truth[spans[order, 0]], np.arange(len(order)) // 512))]
            chains = spans[order[: len(order) // 4 * 4]].reshape(-1, CHAIN) if len(order) >= 4 else spans[order]
            for part in np.array_split(chains, max(1, len(chains) // 128)):
                at = part.ravel()
                size = sizes[at]
                owner = np.repeat(np.arange(len(at)), size)
                own = inner[np.arange(len(owner)) + np.repeat(cuts[at] - np.append(0, np.cumsum(size))[:-1], size)]
                scores = self.emissions(first[at], last[at], word[at], own, size).reshape(*part.shape, k)
                both, (ahead, after, step) = self.marginals(scores, np.ones(part.shape, bool))
                right = np.eye(k, dtype=np.float32)[truth[at]]
                error = right - both.reshape(-1, k)
                pair = np.einsum("nti,ij,ntj->ntij", ahead, step, after)
                pair /= pair.sum((2, 3), keepdims=True)
                seen = right.reshape(*part.shape, k)
                moves = np.einsum("nti,ntj->ij", seen[:, :-1], seen[:, 1:]) - pair.sum((0, 1))
                shares = error[owner] / np.maximum(size, 1)[owner, None]
                sums = [np.stack([np.bincount(i, e[:, j], len(t)) for j in range(k)], 1) for i, e, t in ((first[at], error, self.first), (last[at], error, self.last), (word[at], error, self.word), (own, shares, self.inner))]
                for table, square, slope in zip(tables, squares, [*sums, moves], strict=True):
                    slope = slope - 1e-3 * table
                    square += slope**2
                    table += (0.3 * slope / np.sqrt(square)).astype(np.float32)

    def label(self, column: pa.Array, reader: WordReader) -> np.ndarray:
        """The sum of every text's word probabilities by language."""
        k, (data, offsets) = len(self.languages), utf8(column)
        out = np.zeros((len(column), k))
        for starts, *features in self.features(column, reader):
            if not len(starts):
                continue
            scores = self.emissions(*features)
            text = np.searchsorted(offsets, starts, "right") - 1
            new = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            place = np.arange(len(text)) - np.repeat(new, np.diff(np.append(new, len(text))))
            chain = np.cumsum(place % CHAIN == 0) - 1
            padded = np.zeros((chain[-1] + 1, CHAIN, k), np.float32)
            inside = np.zeros(padded.shape[:2], bool)
            padded[chain, place % CHAIN] = scores
            inside[chain, place % CHAIN] = True
            both = self.marginals(padded, inside)[0][chain, place % CHAIN]
            for j in range(k):
                out[:, j] += np.bincount(text, both[:, j], len(column))
        return out


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, words_per_text: int = 1500) -> ChainField:
    """Fit the field on a bounded sample of labelled texts, chosen by a hash of the text."""
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).filter("text is not null and lang is not null")
    # Only a bounded part of each sampled text travels to where the field is fitted.
    rows = rows.select(F.substring("text", 1, words_per_text * 20).alias("text"), "lang", F.xxhash64("text").alias("h"))
    sample = top_n_per_group(rows, "lang", [F.col("h"), F.col("text")], per_language).select("text", "lang", "h").toPandas().sort_values(["lang", "h"])
    field = ChainField(sorted(set(sample["lang"])))
    if len(field.languages):
        field.fit(sample["text"].tolist(), [field.languages.index(x) for x in sample["lang"]], words_per_text)
    return field


def identify_languages(docs: DataFrame, field: ChainField, text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The language of every text: the columns ``keep`` (by new name), ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kept = [c.alias(name) for name, c in (keep or {}).items()]
    rows = docs.select(*kept, docs[text_col].alias("__text"))

    def run(batches):
        model, reader = shared.value, WordReader()
        letter = np.isin(reader.lower, np.arange(97, 123))
        for batch in slices(batches, "__text", 2 << 20):
            texts = batch.column(batch.num_columns - 1)
            data, offsets = utf8(texts)
            sums = np.append(0, np.cumsum(letter[data]))
            has = sums[offsets[1:]] > sums[offsets[:-1]]
            for i in np.flatnonzero(~has & (np.diff(offsets) > 0)).tolist():
                has[i] = any(c.isalpha() for c in texts[i].as_py())
            if model.languages:
                share = model.label(texts, reader)
                total = share.sum(1)
                has &= total > 0
                best = share.argmax(1)
                score = np.where(has, share.max(1) / np.maximum(total, 1e-9), 0.0).clip(0, 1)
                names = np.where(has, np.array(model.languages, object)[best], "und")
            else:
                names, score = np.full(len(has), "und", object), np.zeros(len(has))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score)], [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = rows.drop("__text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)

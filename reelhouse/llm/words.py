"""Words of many texts at once: splitting and hashing UTF-8 bytes with NumPy.

Python tasks that look at every word of a corpus cannot afford a Python object
per word. ``WordReader`` works on the bytes of an Arrow string column instead
and gives one 64-bit hash per word, with the place of each text's words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

SLICE_BYTES = 8 << 20
PIECE_BYTES = 1 << 17
WHITE = b" \t\n\x0b\x0c\r"


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


class WordReader:
    """Hashes the words of texts, A-Z read as a-z.

    A word is a longest run of word bytes within one text. ``letters_only``
    takes ASCII letters and digits and everything beyond ASCII as word bytes;
    otherwise every byte but white space is one. Equal words have equal hashes;
    different words share one only by a 64-bit collision.
    """

    def __init__(self, letters_only: bool = True):
        codes = np.arange(256)
        self.lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint8)
        if letters_only:
            self.word = (codes >= 128) | ((codes >= 48) & (codes <= 57)) | ((self.lower >= 97) & (self.lower <= 122))
        else:
            self.word = ~np.isin(codes, list(WHITE))
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        self.values = np.where(self.word, values[self.lower], np.uint64(0))
        self._grow(PIECE_BYTES + 4096)

    def _grow(self, n: int) -> None:
        base = 0x5851F42D4C957F2D
        self.power = np.multiply.accumulate(np.full(n, base, np.uint64))
        self.inverse = np.multiply.accumulate(np.full(n, pow(base, -1, 1 << 64), np.uint64))

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Hashes, first bytes and end bytes of words, piece by piece in order."""
        at, n = 0, len(data)
        while at < n:
            end = min(n, at + PIECE_BYTES)
            while end < n:  # a piece ends where no word is cut
                gap = np.flatnonzero(~self.word[data[end : end + 4096]])
                if len(gap):
                    end += int(gap[0])
                    break
                end = min(n, end + 4096)
            piece = data[at:end]
            inside = self.word[piece]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            breaks = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
            first[breaks] = inside[breaks]
            last[breaks - 1] = inside[breaks - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            if len(piece) > len(self.power):
                self._grow(len(piece))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(self.values[piece] * self.power[: len(piece)], out=sums[1:])
            yield mix((sums[ends] - sums[starts]) * self.inverse[starts]), starts + at, ends + at
            at = end

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in order, and each text's first place among them."""
        data, offsets = utf8(column)
        parts = list(self.spans(data, offsets))
        if not parts:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        starts = np.concatenate([p[1] for p in parts])
        return np.concatenate([p[0] for p in parts]), np.searchsorted(starts, offsets)


def word_ngrams(hashes: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within each text, and each text's first place among them.

    A text of fewer words, but not none, has one run: all its words.
    """
    sizes = np.diff(places)
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = places[:-1][owner] + np.arange(firsts[-1]) - firsts[:-1][owner]
    left = places[1:][owner] - at
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        word = np.where(left > k, padded[at + k], np.uint64(0))
        out = (out ^ word) * np.uint64(0x9FB21C651E98DF25) + np.uint64(k + 1)
        out ^= out >> np.uint64(31)
    return mix(out), firsts

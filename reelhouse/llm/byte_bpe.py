"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

Every task splits its texts, keeps each distinct piece once, and encodes all
pieces together: an index from merged token to the places where its pair
stands is worked off in rank order, and only the neighbours of a merged
pair are looked at again. Very long pieces are replayed one by one, in the same order. The tokens of a text are those of its pieces.
Ids equal those of the ``tiktoken`` library for the same ranks and pattern.

Defined results: a null or empty text has no tokens and decodes to nothing;
repeated rows are encoded alike; an empty table gives an empty result; only
the named columns are read, so others may have any name.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.words import mix, slices, utf8
from reelhouse.shipping import ship_with_tasks

ship_with_tasks(__name__)

GROUP_BYTES = 16 << 20
PART_BYTES = 1 << 18
LONG_PIECE = 1000
LETTER, NUMBER, SPACE, OTHER = range(4)
# Unicode white space, as the split pattern's \s takes it.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Splitter:
    """Finds the pieces of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """

    def __init__(self):
        kinds = {"L": LETTER, "N": NUMBER}
        self.kind = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
        self.kind[WHITE_SPACE] = SPACE

    def starts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """First bytes of all pieces; ``texts`` holds the first byte of each text that isn't empty."""
        n = len(data)
        kind = self.kind[data]
        wide = np.flatnonzero(data >= 0xC0)
        if len(wide):
            lead = data[wide].astype(np.int32)
            follow = [data[np.minimum(wide + k, n - 1)].astype(np.int32) & 0x3F for k in (1, 2, 3)]
            two = (lead & 0x1F) << 6 | follow[0]
            three = (lead & 0x0F) << 12 | follow[0] << 6 | follow[1]
            four = (lead & 0x07) << 18 | follow[0] << 12 | follow[1] << 6 | follow[2]
            of = self.kind[np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))]
            kind[wide] = of
            for k, low in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
                more = lead >= low
                kind[wide[more] + k] = of[more]
        begins = np.zeros(n, bool)
        begins[texts] = True
        first = np.empty(n, bool)
        first[0] = True
        np.not_equal(kind[1:], kind[:-1], out=first[1:])
        first |= begins
        runs = np.flatnonzero(first)
        after = np.append(runs[1:], n)
        ends_text = np.append(begins[runs[1:]], True)
        white = (kind[runs] == SPACE) & ~ends_text
        # White space before a word: its last character stands apart, and a plain space goes to the word.
        last = after[white] - 1
        while len(back := np.flatnonzero((data[last] & 0xC0) == 0x80)):
            last[back] -= 1
        first[last] = True
        plain = data[last] == 32
        first[after[white][plain]] = False
        quote = runs[(data[runs] == 39) & (after - runs == 1) & ~ends_text]
        quote = quote[first[quote]]
        for letters in CONTRACTIONS:
            k = len(letters)
            at = quote[quote + k < n]
            for j in range(k):
                at = at[(data[at + 1 + j] == letters[j]) & ~begins[at + 1 + j]]
            first[at + 1] = False
            end = at + 1 + k
            first[end[end < n]] = True
        return np.flatnonzero(first)


class MergeReplay:
    """Encodes distinct pieces by applying merges in rank order over all of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token
        self.end = len(self.token)  # stands between pieces
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.end + 1) + right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        merged = np.fromiter(pairs.values(), np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys, self.merged = np.append(keys[order], np.iinfo(np.int64).max), np.append(merged[order], self.end)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Tokens that can be part of one with a lower rank: their merges go one by one within a piece.
        left, right = np.divmod(keys, self.end + 1)
        self.early = np.zeros(self.end, bool)
        self.early[left[merged < left]] = True
        self.early[right[merged < right]] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * (self.end + 1) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], self.end)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in order, and each piece's first place among them.

        ``data`` holds the pieces' bytes, each piece followed by a zero byte that is no part of it.
        """
        n = len(data)
        stops = np.append(starts[1:], n) - 1
        token = self.byte[data].astype(np.int32)
        token[stops] = self.end
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        pairs = np.append(self.byte, self.end)
        table = self.rank(np.repeat(pairs, 257), np.tile(pairs, 257)).reshape(257, 257).astype(np.int32)
        code = data.astype(np.int16)
        code[stops] = 256
        rank = np.full(n, self.end, np.int32)
        rank[:-1] = table[code[:-1], code[1:]]
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(places: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            firsts = [0, *cuts.tolist()]
            for r, a, b in zip(ranks[firsts].tolist(), firsts, [*firsts[1:], len(places)], strict=True):
                if r in index:
                    index[r].append(places[a:b])
                else:
                    index[r] = [places[a:b]]
                    heapq.heappush(waiting, r)

        found = np.flatnonzero(rank < self.end).astype(np.int32)
        if len(found):
            note(found, rank[found])
        while waiting:
            r = heapq.heappop(waiting)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[rank[at] == r]
            if not len(at):
                continue
            if len(lists) > 1:
                at = np.unique(at)
            if len(at) > 1:
                if self.early[r]:
                    _, one = np.unique(np.searchsorted(starts, at, "right"), return_index=True)
                    keep = np.zeros(len(at), bool)
                    keep[one] = True
                    note(at[~keep], np.full(len(at) - len(one), r)) if len(one) < len(at) else None
                    at = at[keep]
                else:
                    joined = after[at[:-1]] == at[1:]
                    if joined.any():  # of overlapping pairs, every other one from the left
                        begin = np.flatnonzero(np.append(True, ~joined))
                        place = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
                        at = at[place % 2 == 0]
            gone = after[at]
            then = after[gone]
            token[at] = r
            token[gone] = -1
            rank[gone] = self.end
            after[at] = then
            before[then] = at
            left = before[at]
            inner = left >= 0
            touched = np.concatenate([left[inner], at])
            now = self.rank(token[touched], token[after[touched]])
            rank[touched] = now
            more = now < self.end
            if more.any():
                note(touched[more], now[more])
        alive = np.flatnonzero((token >= 0) & (token < self.end))
        return token[alive], np.searchsorted(alive, np.append(starts, n))


    def encode_long(self, piece: bytes) -> np.ndarray:
        """Token ids of one piece, in time that grows little faster than its length.

        A heap holds the merges that are possible, lowest rank first and from left to right.
        """
        ranks, token, n = self.ranks, self.token, len(piece)
        now = array("i", self.byte[np.frombuffer(piece, np.uint8)].tolist())
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        merge = array("i", bytes(4 * n))  # rank of the merge that begins at each place, -1 if none
        waiting = []

        def look(at: int) -> int:
            then = after[at]
            merge[at] = rank = ranks.get(token[now[at]] + token[now[then]], -1) if then < n else -1
            return rank

        for at in range(n):
            if (rank := look(at)) >= 0:
                waiting.append(rank * n + at)
        heapq.heapify(waiting)
        while waiting:
            rank, at = divmod(heapq.heappop(waiting), n)
            if merge[at] != rank:
                continue
            gone = after[at]
            now[at], now[gone], merge[gone], after[at] = rank, -1, -1, after[gone]
            if after[gone] < n:
                before[after[gone]] = at
            for place in (before[at], at):
                if place >= 0 and (rank := look(place)) >= 0:
                    heapq.heappush(waiting, rank * n + place)
        ids = np.frombuffer(now, np.int32)
        return ids[ids >= 0]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, extra: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``data`` one after another, each followed by ``extra`` zero bytes, and their first places."""
    firsts = np.concatenate([[0], np.cumsum(sizes + extra)])[:-1]
    out = np.zeros(int((sizes + extra).sum()), data.dtype)
    to = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)) * extra, sizes)
    out[to] = data[np.arange(len(to)) + np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)])[:-1], sizes)]
    return out, firsts


class TextCoder:
    """Encodes groups of texts; pieces that repeat within a group are encoded once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.splitter, self.replay = Splitter(), MergeReplay(ranks)
        base = 0x5851F42D4C957F2D
        self.base = base
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        self.power = self.inverse = np.zeros(0, np.uint64)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First bytes and hashes of all pieces, found part by part; no text is cut."""
        starts, hashes = [], []
        firsts = offsets[:-1][np.diff(offsets) > 0]
        at = 0
        while at < len(data):
            next_text = np.searchsorted(firsts, at + PART_BYTES)
            end = int(firsts[next_text]) if next_text < len(firsts) else len(data)
            part = data[at:end]
            if len(part) > len(self.power):
                self.power = np.multiply.accumulate(np.full(len(part), self.base, np.uint64))
                self.inverse = np.multiply.accumulate(np.full(len(part), pow(self.base, -1, 1 << 64), np.uint64))
            begin = self.splitter.starts(part, firsts[np.searchsorted(firsts, at) : next_text] - at)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.values[part] * self.power[: len(part)], out=sums[1:])
            hashes.append(mix((sums[np.append(begin[1:], len(part))] - sums[begin]) * self.inverse[begin]))
            starts.append(begin + at)
            at = end
        return np.concatenate(starts or [np.zeros(0, np.int64)]), np.concatenate(hashes or [np.zeros(0, np.uint64)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which distinct piece stands where, each text's first place, and the distinct pieces' ids."""
        data, offsets = utf8(column)
        starts, hashes = self._pieces(data, offsets)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        del hashes
        sizes = np.diff(np.append(starts, len(data)))[one]
        pieces, firsts = gather(data, starts[one], sizes, 1)
        raw = pieces.tobytes()
        known = np.fromiter((self.replay.ranks.get(raw[a : a + n], -1) for a, n in zip(firsts.tolist(), sizes.tolist(), strict=True)), np.int64, len(one))
        counts = np.ones(len(one), np.int64)
        long = (known < 0) & (sizes > LONG_PIECE)
        short = (known < 0) & ~long
        long_tokens = [self.replay.encode_long(raw[a : a + n]) for a, n in zip(firsts[long].tolist(), sizes[long].tolist(), strict=True)]
        counts[long] = [len(t) for t in long_tokens]
        if short.any():
            some, some_firsts = gather(pieces, firsts[short], sizes[short], 1)
            tokens, places = self.replay.encode(some, some_firsts)
            counts[short] = np.diff(places)
        ids = np.repeat(known, counts)
        if short.any():
            ids[np.repeat(short, counts)] = tokens
        if long_tokens:
            ids[np.repeat(long, counts)] = np.concatenate(long_tokens)
        return which.astype(np.int32), np.searchsorted(starts, offsets), ids, np.concatenate([[0], np.cumsum(counts)])


def grouped(batches, column: str, limit: int) -> Iterator[pa.Table]:
    """Rows gathered into tables of about ``limit`` bytes of text, so that more pieces repeat within one."""
    held, size = [], 0
    for batch in slices(batches, column, limit):
        held.append(batch)
        size += len(utf8(batch.column(batch.schema.get_field_index(column)))[0])
        if size >= limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column and ``token_ids array<int>``."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        coder = TextCoder(shared.value)
        for table in grouped(batches, "text", GROUP_BYTES):
            which, texts, ids, firsts = coder.encode(table["text"].combine_chunks())
            for lo in range(0, table.num_rows, 256):
                places = texts[lo : lo + 257]
                own = which[places[0] : places[-1]]
                sizes = np.diff(firsts)[own]
                tokens, _ = gather(ids, firsts[own], sizes)
                ends = np.concatenate([[0], np.cumsum(sizes)])[places - places[0]]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))
                yield pa.RecordBatch.from_arrays([table["id"].slice(lo, 256).combine_chunks(), lists], ["id", "token_ids"])

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text")).mapInArrow(run, f"id {kind}, token_ids array<int>")
    return rows.withColumnRenamed("id", id_col)


def encoding_digests(df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return the size and digests of both results.

    Columns: the id column, ``n_tokens``, ``ids_sha256`` over the decimal ids
    joined by commas, and ``decoded_sha256`` over the bytes that the ids decode to.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        coder = TextCoder(shared.value)
        token, decimal = coder.replay.token, [b"%d," % i for i in range(coder.replay.end)]
        for table in grouped(batches, "text", GROUP_BYTES):
            which, texts, ids, firsts = coder.encode(table["text"].combine_chunks())
            counts, listed, cuts = np.diff(firsts), ids.tolist(), firsts.tolist()
            spans = list(zip(cuts[:-1], cuts[1:], strict=True))
            written = [decimal[listed[a]] if b - a == 1 else b"".join([decimal[i] for i in listed[a:b]]) for a, b in spans]
            decoded = [token[listed[a]] if b - a == 1 else b"".join([token[i] for i in listed[a:b]]) for a, b in spans]
            del listed, cuts, spans
            sizes, of_ids, of_bytes = [], [], []
            for a, b in zip(texts[:-1].tolist(), texts[1:].tolist(), strict=True):
                own = which[a:b]
                sizes.append(int(counts[own].sum()))
                own = own.tolist()
                of_ids.append(hashlib.sha256(b"".join([written[i] for i in own])[:-1]).hexdigest())
                of_bytes.append(hashlib.sha256(b"".join([decoded[i] for i in own])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [table["id"].combine_chunks(), pa.array(sizes, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text")).mapInArrow(run, schema)
    return rows.withColumnRenamed("id", id_col)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Replace token ids by the text they stand for; null ids give null, unreadable bytes the replacement mark."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    columns = [c for c in df.columns if c != ids_col]
    schema = df.select(*[df[c] for c in columns]).schema.add("text", "string")

    def run(batches):
        token = MergeReplay(shared.value).token
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            texts = [None if ids is None else b"".join([token[i] for i in ids]).decode("utf-8", "replace") for ids in batch.column(at).to_pylist()]
            kept = [batch.column(i) for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*columns, "text"])

    return df.mapInArrow(run, schema)

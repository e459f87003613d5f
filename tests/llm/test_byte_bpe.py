"""Byte-level BPE: equal to tiktoken on odd texts, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import time

import pyarrow as pa
import pytest
import tiktoken

from reelhouse.llm.byte_bpe import TextCoder, decode_ids, encode_texts, encoding_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    """A small vocabulary made up for the test, with tokens that precede their own parts."""
    rng = random.Random(5)
    tokens = {bytes([b]): b for b in range(256)}
    letters = [bytes([b]) for b in b"abc 's"]
    while len(tokens) < 700:
        token = b"".join(rng.choices(letters, k=rng.randint(2, 5)))
        tokens.setdefault(token, len(tokens))
    return tokens


def texts():
    rng = random.Random(1)
    alphabet = list("aaabbbccc  '''srtvemld1\n\t.,!") + ["é", "中", " ", "　", "ß", "٣", "😀", "'ll", "'re", " '"]
    odd = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(3000)]
    return [*odd, None, "", "a" * 999, " " * 999 + "x", "\n\n x", "abc " * 20000]


def test_ids_equal_tiktoken(ranks):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    which, places, ids, firsts = TextCoder(ranks).encode(pa.array(texts(), pa.string()))
    for text, a, b in zip(texts(), places[:-1], places[1:], strict=True):
        got = [int(i) for k in which[a:b] for i in ids[firsts[k] : firsts[k + 1]]]
        assert got == encoding.encode_ordinary(text or "")


def test_long_pieces_take_no_quadratic_time(ranks):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abc", k=300_000)), "ab" * 150_000, "a" * 300_000]
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    begun = time.monotonic()
    coder = TextCoder(ranks)
    got = [coder.replay.encode_long(t.encode()).tolist() for t in texts]
    assert time.monotonic() - begun < 30  # one merge at a time over the whole piece takes minutes
    assert got == [encoding.encode_ordinary(t) for t in texts]
    which, places, ids, firsts = coder.encode(pa.array([f"x {texts[1]} abc"], pa.string()))
    assert [int(i) for k in which for i in ids[firsts[k] : firsts[k + 1]]] == encoding.encode_ordinary(f"x {texts[1]} abc")


def test_digests_and_round_trip(spark, ranks):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "x") for i, t in enumerate(texts()[-300:])]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)
    for r in encoding_digests(df, ranks).collect():
        text = rows[r.doc_id][1] or ""
        ids = encoding.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    back = {r.doc_id: r.text for r in decode_ids(encode_texts(df, ranks), ranks).collect()}
    assert back == {i: t or "" for i, t, _ in rows}
    assert encode_texts(df.filter("false"), ranks).count() == 0

"""Tokens against the tiktoken library and exact round trips."""

import hashlib
import random

import pytest
import tiktoken

from sitelens.llm import byte_bpe

ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n x", "it's  I'LL we'll", "naïve 👩‍👩‍👧 日本語", "x" * 3000, "　a b \x1c c",
       "a\t b", "12 345,67 €", "<|endoftext|> <|endoftext|>", "﻿é é", "a\x85b   c", "tab\tend\t", "q   w"]


@pytest.fixture(scope="module")
def both():
    path = byte_bpe.ranks_path()
    ours = byte_bpe.ByteBpe(path, kept=50)
    theirs = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    return ours, theirs


def test_same_ids_and_exact_round_trip(both):
    ours, theirs = both
    rng = random.Random(1)
    bits = [" ", "  ", "\n", "word", "Wörter", "é", "'s", "don't", "7", "👍🏽", ".", "\t", " ", "\x1f", "日本", "!?"]
    texts = ODD + ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(3000)]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert ids.tolist() == theirs.encode_ordinary(text), repr(text)
        assert ours.decode(ids) == text.encode()


def test_offsets_cover_the_text(both):
    ours, _ = both
    text = "naïve 👍🏽 日本語 x"
    spans = ours.offsets(text, ours.encode([text])[0]).tolist()
    assert spans[0][0] == 0 and spans[-1][1] == len(text)
    assert all(b[0] in (a[1], a[1] - 1) for a, b in zip(spans, spans[1:]))
    assert ours.offsets("", ours.encode([""])[0]).tolist() == []


def test_null_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "a b", 6)], "doc_id long, text string, n_tokens int")
    rows = byte_bpe.round_trip(df).orderBy("doc_id").collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in rows[:2]] == [(1, 0, nothing, nothing)] * 2
    assert (rows[2].n_tokens, rows[2].decoded_sha256) == (2, hashlib.sha256(b"a b").hexdigest())
    tokens = byte_bpe.with_tokens(df)
    assert tokens.columns == ["doc_id", "ids", "n_tokens", "restored"]
    assert sorted((r.doc_id, len(r.ids), r.n_tokens, r.restored) for r in tokens.collect()) == [(1, 0, 0, True)] * 2 + [(2, 2, 2, True)]
    assert byte_bpe.with_tokens(df.limit(0)).count() == 0


def test_offsets_of_each_token_on_request(spark):
    texts = ["one two", "é 日本", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.with_tokens(df, offsets=True).orderBy("doc_id").collect()
    assert [tuple(o) for o in rows[0].offsets] == [(0, 3), (3, 7)]
    for r, text in zip(rows, texts):
        assert len(r.offsets) == len(r.ids)
        assert {i for o in r.offsets for i in range(o.start, o.end)} == set(range(len(text or "")))

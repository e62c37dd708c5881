"""SentencePiece encoding against the library itself."""

import hashlib
import random

import pytest

from sitelens.llm import piece_bpe as pb

ODD = ["", " ", "   ", "  a  b ", "\n a\tb", "é x", "▁x", "x▁", " ▁ ", "ﬁ Ａ", "<s>hi</s> <0x0A>", "é", "\x00a", "🙂🙂 ok", "a" * 300 + " " * 70]


@pytest.fixture(scope="module")
def bpe():
    return pb.PieceBpe(pb.model_path())


def same_as_the_library(bpe, texts):
    for text, (ids, numbers, agrees) in zip(texts, bpe.encode(texts), strict=True):
        assert ids.tolist() == bpe.library.encode(text), text
        assert agrees and numbers == ",".join(map(str, ids.tolist()))


@pytest.mark.parametrize("block", [40, pb.BLOCK])
def test_tokens_are_those_of_the_library(bpe, monkeypatch, block):
    monkeypatch.setattr(pb, "BLOCK", block)
    pick = random.Random(7)
    made = ["".join(pick.choices("aabethe  ▁\nñ漢<0x>ing", k=pick.randrange(200))) for _ in range(2000)]
    same_as_the_library(bpe, ODD + made)


def test_both_agendas_merge_alike(bpe):
    pick = random.Random(8)
    for _ in range(500):
        text = "".join(pick.choices("▁theringast", k=pick.randrange(80)))
        assert bpe.merge(text) == bpe.merge_short(text)


def test_a_full_store_changes_nothing(bpe):
    small = pb.PieceBpe(pb.model_path(), kept=3)
    texts = ["one two three four", "five six", "one two seven"] * 100
    assert [ids.tolist() for ids, *_ in small.encode(texts)] == bpe.library.encode(texts)


def test_what_the_library_disputes_is_told(bpe):
    other = pb.PieceBpe(pb.model_path())
    other.order = {}
    assert [agrees for *_, agrees in other.encode(["the same", "x", ""])] == [False, False, True]


def test_documents_with_odd_rows(spark, bpe):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "again", "again"])] + [(None, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = pb.round_trip(docs).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        ids = bpe.library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.agrees) == (len(ids), sha(",".join(map(str, ids))), True)
        assert r.decoded_sha256 == sha(bpe.library.decode(ids))
    # The mark that stands for a space comes back as one.
    assert all(r.restored or "▁" in texts[r.doc_id] for r in pb.with_pieces(docs).collect())
    assert pb.with_pieces(docs.limit(0)).count() == 0

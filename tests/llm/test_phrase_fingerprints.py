"""Equal stretches have equal phrases, and neighbours equal a plain loop."""

import hashlib
import random

import numpy as np
import pytest

from sitelens.llm import phrase_fingerprints as pf


def text(rng, n):
    return "".join(rng.choices("aaabcdeé 日\n", k=n))


def test_same_alone_and_together():
    rng = random.Random(1)
    texts = ["", "a", "aaaa", "ab" * 400, "a" * 5000, *(text(rng, rng.randint(0, 3000)) for _ in range(60)), ""]
    together = pf.fingerprints(texts)
    for t, row in zip(texts, together, strict=True):
        assert (pf.fingerprints([t])[0] == row).all()
        assert (row > 0).any() == bool(t)


def test_likeness_follows_the_shared_part_wherever_it_stands():
    rng = random.Random(2)
    for _ in range(20):
        a, b = text(rng, 6000), text(rng, 6000)
        shifted = text(rng, rng.randint(1, 99)) + a
        rows = pf.fingerprints([a, shifted, b, pf.edited(a, b)])
        same, moved, other, third = pf.likeness(np.repeat(rows[:1], 4, 0), rows[[0, 1, 2, 3]])
        assert same == 1 and moved > 0.85 and other < 0.2 and 0.25 < third < 0.75


@pytest.mark.parametrize("partitions", [1, 7])
def test_neighbours_in_descending_order(spark, partitions):
    rng = random.Random(3)
    docs = [(i, text(rng, rng.choice([0, 1, 2, 50, 900]))) for i in range(60)]
    docs += [(70, None), (71, ""), (30, docs[30][1]), (30, docs[5][1]), (None, "zz zz")]
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, place string")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = pf.compare_neighbours(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ordered = sorted(docs, key=lambda d: (d[0] is None, -(d[0] or 0), d[1] or ""))
    wanted = []
    for (doc_id, own), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        own, after = own or "", after or ""
        changed = own[: len(own) - len(own) // 3] + after[: len(own) // 3]
        a, b, c = pf.fingerprints([own, changed, after])
        digest = hashlib.sha256(changed.encode()).digest()
        near = [float(pf.likeness(a[None], x[None])[0]) for x in (b, c)]
        wanted.append((str(doc_id), len(own), digest, a.astype(">u2").tobytes(), b.astype(">u2").tobytes(), *near))
    got = [(str(r[0]), r[1], bytes(r[2]), bytes(r[3]), bytes(r[4]), r[5], r[6]) for r in rows]
    assert sorted(got) == sorted(wanted)


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    row = pf.compare_neighbours(one).first()
    assert bytes(row.edited_sha256) == hashlib.sha256(b"abcdab").digest() and row.near_next == 1
    assert pf.compare_neighbours(one.limit(0)).count() == 0

"""Removed passages against brute force over all windows."""

import hashlib
import random

import pytest

from sitelens.llm import repeated_passages as rp


def brute(docs, size):
    first = {}
    for doc_id, text in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1):
            w = tuple(words[i : i + size])
            if doc_id is not None:
                first[w] = min(first.get(w, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1):
            if doc_id is not None and first[tuple(words[i : i + size])] < doc_id:
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id if doc_id is not None else -1, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def corpus(size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(40)] + ["Ä", "a\x1cb"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(size - 2, 3 * size))] for _ in range(6)]
    docs = []
    for i in range(80):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 2 * size))]
        for p in rng.sample(passages, rng.randint(0, 3)):
            words += p + [rng.choice(vocabulary) for _ in range(rng.randint(0, 4))]
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [(3, docs[9][1]), (3, docs[9][1]), (None, docs[5][1]), (90, None), (91, ""), (92, "x " * 5 * size), (93, "x " * 3 * size)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("size, gathered", [(50, rp.GATHERED), (12, 20), (12, 0), (5, 3)])
def test_equals_brute_force(spark, size, gathered):
    docs = corpus(size)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, start string")
    rows = rp.without_repeats(df, size, gathered).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows)
    assert got == brute(docs, size)
    assert sum(r[2] for r in got) > 0


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

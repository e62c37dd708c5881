"""Sampling towards a target, against plain loops over all documents."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from sitelens.llm import target_sampling as ts

SCHEMA = "doc_id long, text string, rank string, __key string"


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def brute_force(rows, target):
    held, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([r[1] for r in rows], target))
    s_all, t_all = sum(held.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((held[b] + 1) * t_all)))
    out = []
    for doc_id, text, *_ in rows:
        n, found = features(text)
        weight, score = sum(map(gain, found)), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, n, len(found), weight, score, None])
    running = sorted((r for r in out if r[1] >= 20 and r[4] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(running[: len(running) * 5 // 100], 1):
        row[5] = rank
    return Counter(map(tuple, out))


def made_rows():
    pick = random.Random(3)
    words = ["Sea", "wind", "über", "漢字", "rain,", "x" * 70, "a-b", "9", "Île"]
    texts = [" ".join(pick.choices(words, k=pick.randrange(60))) for _ in range(900)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])] * 30 + [(None, texts[1]), (1000, None), (1001, "")]
    return [(*r, "x", "y") for r in rows], ["wind and rain", "sea wind rain", None, "Île über"]


def test_draw_equals_sorting_everything(spark, monkeypatch):
    rows, target = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    monkeypatch.setattr(ts, "PIVOTS", 5)
    for range_rows in (1_000_000, 9):
        monkeypatch.setattr(ts, "RANGE_ROWS", range_rows)
        got = ts.with_ranks(ts.with_scores(docs, goal)).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
        assert Counter(map(tuple, got.collect())) == brute_force(rows, target)


def test_nothing_to_draw(spark):
    goal = spark.createDataFrame([("a",)], "text string")
    few = spark.createDataFrame([(1, "too short", None, None)], SCHEMA)
    assert [r.rank for r in ts.with_ranks(ts.with_scores(few, goal)).collect()] == [None]
    assert ts.with_ranks(ts.with_scores(few.limit(0), goal.limit(0))).count() == 0


@pytest.mark.parametrize("k", [1, 2, 57, 300])
def test_least_key_with_many_equal_ones(spark, k):
    keys = sorted([(5, 5)] * 150 + [(i % 40, i) for i in range(150)])
    rows = spark.createDataFrame([(key,) for key in keys], "__key struct<a:long,b:long>")
    assert ts.least_key(rows, k, pivots=4) == keys[k - 1]

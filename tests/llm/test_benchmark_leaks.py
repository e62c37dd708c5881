"""Leaked items against the share of shingles of all pairs."""

import random

from sitelens.llm import benchmark_leaks as bl


def brute(docs, items, size=5, least=0.8):
    found = set()
    for d, text in docs:
        held = bl.shingle_set(bl._words(text or ""), size)
        for i, item in items:
            own = bl.shingle_set(bl._words(item or ""), size)
            if own and len(own & held) >= least * len(own) - 1e-9:
                found.add((d, i, round(len(own & held) / len(own), 6)))
    return found


def corpus():
    rng = random.Random(2)
    vocabulary = [f"wörd{i}" for i in range(200)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 80)))) for i in range(60)]
    docs = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.choice([0, 10, 400, 3000]))
        for _, item in rng.sample(items, 2):
            passage = item.split()
            for _ in range(rng.randint(0, 3)):
                passage[rng.randrange(len(passage))] = "other"
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + rng.choice(["", ",", "."]) for w in passage]
        docs.append((i, " ".join(words)))
    docs += [(200, None), (201, ""), (202, items[0][1]), (202, items[0][1]), (None, items[1][1]), (203, "one two")]
    return docs, items + [(70, None), (71, ""), (72, "..."), (73, "One two!"), (3, items[3][1]), (3, items[4][1])]


def test_equals_all_pairs(spark):
    docs, items = corpus()
    d = spark.createDataFrame([(*x, "x") for x in docs], "doc_id long, text string, leaks string")
    i = spark.createDataFrame(items, "item_id long, text string")
    wanted = brute(docs, items)
    assert {(r.doc_id, r.item_id, round(r.share, 6)) for r in bl.leaks(d, i).collect()} == wanted
    assert (203, 73, 1.0) in wanted and len(wanted) > 100
    in_blocks = bl.with_leaks(d, i, block_chars=4000)
    assert {(r.doc_id, x.item_id, round(x.share, 6)) for r in in_blocks.collect() for x in r.leaks} == wanted
    clean = bl.without_leaks(d, i)
    leaked = {x[0] for x in wanted}
    assert clean.columns == d.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(x for x, _ in docs if x not in leaked)


def test_empty_tables(spark):
    docs, items = corpus()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame(items, "item_id long, text string")
    assert bl.leaks(d.limit(0), i).count() == 0
    assert bl.leaks(d, i.limit(0)).count() == 0
    assert bl.without_leaks(d, i.limit(0)).count() == len(docs)

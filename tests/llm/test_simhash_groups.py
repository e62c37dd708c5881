"""SimHash groups against brute force over all pairs."""

import random

import xxhash

from sitelens.llm import simhash_groups as sg


def fingerprint(text, shingle):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    rows = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute(docs, distance):
    prints = [fingerprint(t or "", 3) for _, t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    least = {g: min(d[0] for d, h in zip(docs, group) if h == g) for g in group}
    return sorted((d[0], p, least[g], g) for d, p, g in zip(docs, prints, group))


def corpus():
    rng = random.Random(5)
    words = [f"Wörd{i}" for i in range(300)]
    texts = [[rng.choice(words) for _ in range(rng.randint(1, 200))] for _ in range(40)]
    for t in texts[:25]:
        for _ in range(4):
            copy = list(t)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    docs = [(i, " \n".join(t)) for i, t in enumerate(texts)]
    docs += [(500, None), (501, ""), (502, " \t"), (503, "one two"), (504, "ONE two"), (3, docs[7][1]), (505, docs[0][1]), (505, docs[0][1])]
    rng.shuffle(docs)
    return docs


def test_groups_equal_brute_force(spark):
    docs = corpus()
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("x", "simhash")
    got = sorted((r.doc_id, r.simhash % 2**64, r.component_id) for r in sg.near_duplicate_groups(df).collect())
    assert got == [row[:3] for row in brute(docs, 3)]


def test_no_link_is_lost(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in range(6)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "simhash long")
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    for pieces in (None, 6, 7):
        assert {tuple(r) for r in sg.links(df, 3, pieces).collect()} == wanted


def test_one_row_of_each_group_stays(spark):
    docs = corpus()
    df = spark.createDataFrame([(*d, "c", 1) for d in docs], "doc_id long, text string, component string, rows int")
    kept = sg.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(c for c, _ in {row[2:] for row in brute(docs, 3)})
    assert sg.without_near_duplicates(df.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(str(r.text) for r in sg.without_near_duplicates(nulls).collect()) == ["None", "a b"]

"""Rotated dialogues; all turns are made up for the test."""

import random
from collections import Counter, defaultdict

from sitelens.llm import perspectives as ps

SCHEMA = "conv_id long, turn long, role string, text string"


def rendered(rows):
    """Every dialogue for every speaker, turn by turn."""
    dialogues = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            dialogues[conv].append((turn is None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in dialogues.items():
        numbered, loose = {t for t in turns if not t[0]}, [t for t in turns if t[0]]
        for who in {t[2] for t in turns} - {"", "system"}:
            text, learned = "", []
            for *_, role, said in sorted(numbered) + sorted(loose):
                name = "assistant" if role == who else "system" if role == "system" else f"user name={role}" if role else "user"
                text += f"<|im_start|>{name}\n{said}<|im_end|>\n"
                learned += [f"{said}<|im_end|>"] if role == who else []
            out[conv, who] = text, learned
    return out


def same(spark, rows):
    got = ps.rotate(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(r.conv_id, r.assistant): (r.text, [r.text[s.start : s.end] for s in r.learned]) for r in got}
    assert len(found) == len(got) and found == rendered(rows)
    return got


def test_each_speaker_is_the_assistant_once(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 2, "bob", "Hi Ann"), (1, 1, "ann", "Hello"), (1, 3, None, "?"), (1, 4, "ann", None),
        (1, 2, "bob", "Hi Ann"), (2, 0, "system", "Alone"), (None, 0, "ann", "lost"), (3, None, "cat", "late"), (3, 7, "", ""),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", assistant string")
    got = {(r.conv_id, r.assistant): r for r in ps.rotate(df).collect()}
    assert got.keys() == {(1, "ann"), (1, "bob"), (3, "cat")}
    assert got[1, "ann"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=bob\nHi Ann<|im_end|>\n"
        "<|im_start|>user\n?<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert got[1, "bob"].n_turns == 5
    same(spark, rows)
    assert ps.rotate(df.limit(0)).count() == 0


def test_long_dialogues_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(ps, "_HANDED_ON", 2000)
    pick = random.Random(6)
    rows = [(9, 0, "system", "Stay calm.")] + [(9, t, pick.choice(["ann", "bob", "é"]), f"{t} é") for t in range(1, 300)]
    rows += [(c, t, "abc"[(c + t) % (1 + c % 3)], f"{c} says {t} é") for c in range(8) for t in range(c % 11 + 1)]
    got = same(spark, rows)
    assert Counter(r.n_turns for r in got)[300] == 3


def test_turns_without_a_number_stay_together(spark):
    rows = [(1, None, "ann", "yes")] * 3 + [(1, None, "bob", "no"), (1, 5, "bob", "so"), (1, 5, "bob", "so")]
    assert {r.n_turns for r in same(spark, rows)} == {5}

"""Rows numbered over ranges against sorting each group."""

import random

from pyspark.sql import functions as F

from sitelens.operators.ranking import numbered


def test_numbers_equal_sorting_each_group(spark):
    pick = random.Random(9)
    rows = [(pick.choice(["big"] * 8 + ["small", None]), pick.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    got = numbered(df, "g", [F.desc("score"), F.asc("id")], "n").collect()
    expected = set()
    for group in {g for g, *_ in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        expected |= {(*r, n) for n, r in enumerate(members, 1)}
    assert len(got) == len(rows) and set(map(tuple, got)) == expected
    assert numbered(df.limit(0), "g", [F.asc("id")], "n").count() == 0

"""Working-day ages and the visit-report backlog rating on hand-made rows.

The reporting day is Friday 2024-03-15.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from sitelens.functions.dates import working_days
from sitelens.plans import visit_reports as vr

AS_OF = dt.date(2024, 3, 15)
LOAD = dt.datetime(2024, 3, 15, 2, 0)
DETAIL_DDL = (
    "project_id string, event_type string, visit_id string, "
    "visit_end_date timestamp_ntz, report_completion_date timestamp_ntz"
)


def ts(day: str, time: str = "12:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{day}T{time}")


def test_working_day_ages_of_the_fixture_dates(spark):
    ends = ["03-18", "03-15", "03-09", "03-07", "03-06", "03-04", "03-01", "02-20", "02-19"]
    df = spark.createDataFrame([(ts(e),) for e in ends], "end timestamp_ntz")
    got = [r[0] for r in df.select(working_days(F.col("end"), AS_OF)).collect()]
    assert got == [0, 1, 5, 7, 8, 10, 11, 19, 20]


def _brute(start: dt.date, end: dt.date) -> int:
    n, d = 0, start
    while d <= end:
        n += d.weekday() < 5
        d += dt.timedelta(days=1)
    return n


def test_working_days_equal_a_day_by_day_count(spark):
    rng = random.Random(3)
    base = dt.date(1965, 1, 1)
    pairs = []
    for _ in range(400):
        a = base + dt.timedelta(days=rng.randrange(0, 30000))
        b = a + dt.timedelta(days=rng.randrange(-20, 400))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(working_days(F.col("a"), F.col("b"))).collect()]
    assert got == [_brute(a, b) for a, b in pairs]


def test_a_week_later_every_age_grows_by_five(spark):
    rng = random.Random(5)
    ends = [AS_OF - dt.timedelta(days=rng.randrange(0, 900)) for _ in range(200)]
    df = spark.createDataFrame([(e,) for e in ends], "e date")
    later = AS_OF + dt.timedelta(days=7)
    rows = df.select(working_days(F.col("e"), AS_OF), working_days(F.col("e"), later)).collect()
    assert all(b == a + 5 for a, b in rows)


def _detail(spark, rows):
    return spark.createDataFrame(
        [(p, t, v, e, None) for p, t, v, e in rows], DETAIL_DDL
    )


FIXTURE_VISITS = (
    [("A", "IMV", "a0", ts("02-20"))] + [("A", "IMV", f"a{i}", ts("03-15")) for i in range(1, 5)]
    + [("B", "IMV", "b0", ts("02-19"))] + [("B", "IMV", f"b{i}", ts("03-15")) for i in range(1, 5)]
    + [("C", "IMV", "c0", ts("03-01"))] + [("C", "IMV", f"c{i}", ts("03-15")) for i in range(1, 4)]
    + [("D", "IMV", "d0", ts("03-04")), ("D", "SMC", "d1", ts("03-07"))]
    + [("E", "SMC", "e0", ts("03-06")), ("E", "COV", "e1", ts("03-01"))]
    + [("E", "COV", f"e{i}", ts("03-15")) for i in range(2, 6)]
    + [("F", "IMV", "f0", ts("03-01")), ("F", "COV", "f1", ts("02-20"))]
    + [("G", "IMV", "g0", ts("03-18"))]
    + [("H", "IMV", "h0", ts("03-07", "09:00")), ("H", "IMV", "h0", ts("03-07", "17:00"))]
)


def _kpi(spark):
    detail = _detail(spark, FIXTURE_VISITS)
    aging = vr.mvr_aging(detail, LOAD, AS_OF)
    outstanding = vr.mvrs_outstanding(detail)
    overdue = vr.mvrs_overdue(outstanding, aging)
    return aging, outstanding, overdue, vr.mvr_aging_kpi(aging, outstanding, overdue, LOAD)


def test_backlog_rating_keeps_the_published_quirks(spark):
    aging, outstanding, overdue, kpi = _kpi(spark)
    got = sorted((r.project_id, r.kpi_rag) for r in kpi.collect())
    assert got == [
        ("A", "AMBER"),
        ("B", "RED"),
        ("C", "RED"),
        ("E", "AMBER"),
        ("E", "RED"),
        ("F", "RED"),
        ("H", "RED"),
    ]
    ages = {(r.project_id, r.visit_id): r.mvr_aging for r in aging.collect()}
    assert ages[("H", "h0")] == 14
    assert ("G", "g0") not in ages
    outs = {(r.project_id, r.event_type): r.mvrs_outstanding for r in outstanding.collect()}
    assert outs[("H", "IMV")] == 2 and outs[("G", "IMV")] == 1
    late = {(r.project_id, r.event_type): r.mvrs_overdue for r in overdue.collect()}
    assert ("D", "SMC") not in late and late[("E", "SMC")] == 1


def test_corrected_rating_gives_one_row_per_project(spark):
    detail = _detail(spark, FIXTURE_VISITS)
    got = {r.project_id: (r.kpi_rag, r.value) for r in vr.mvr_aging_kpi_corrected(detail, LOAD, AS_OF).collect()}
    assert got["D"] == ("GREEN", 0.0)
    assert got["G"] == ("GREEN", 0.0)
    assert got["A"] == ("AMBER", 20.0)
    assert got["H"][0] == "GREEN"  # one visit aged once by its earliest end: 7 days
    assert set(got) == set("ABCDEFGH")


def test_rows_with_a_completed_report_or_other_type_are_not_open(spark):
    rows = [
        ("P", "IMV", "v1", ts("02-01"), ts("02-05")),
        ("P", "SCV", "v2", ts("02-01"), None),
        ("P", "IMV", "v3", None, None),
        ("P", "IMV", "v4", ts("03-01"), None),
    ]
    detail = spark.createDataFrame(rows, DETAIL_DDL)
    assert [r.visit_id for r in vr.open_reports(detail).collect()] == ["v4"]

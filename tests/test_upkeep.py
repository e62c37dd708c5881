"""Ratings kept up to date load by load against the rating of each load by itself."""

import datetime as dt
import random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from sitelens.functions.dates import worked_through, working_days
from sitelens.plans import upkeep
from sitelens.plans.context import open_run
from sitelens.plans.jobs import merge_latest
from sitelens.plans.sites import site_detail
from sitelens.plans.visit_reports import mvr_aging_kpi_corrected
from sitelens.sources.named_tables import NamedTables

from .conftest import data_dir

TABLES = ("visit_facts", "site_history", "people", "site_facilities")


def rated_anew(t, load):
    """Colours after ``load`` from all that was known then."""
    now = F.lit(load).cast("timestamp_ntz")
    known = merge_latest(None, t.site_events.where(F.col("last_processed_date") <= now)).withColumn("last_processed_date", now)
    hidden = {c: F.when(F.col(c) <= now, F.col(c)) for c in ("visit_end_date", "mvr_completion_date")}
    detail = site_detail(known, t.visit_facts.withColumns(hidden), t.site_history, t.people, t.site_facilities, load)
    return {r.project_id: r.kpi_rag for r in mvr_aging_kpi_corrected(detail, load, load.date()).collect()}


def stored(tables):
    return {r.project_id: r.kpi_rag for r in tables.read(upkeep.RATINGS).collect() if r.kpi_rag}


@pytest.fixture(scope="module")
def some_loads(spark, tmp_path_factory):
    """(folder, loads): tables with a few loads, in which some events change."""
    run, folder = open_run(spark, data_dir("sf0.001")), str(tmp_path_factory.mktemp("upkeep"))
    for name in TABLES:
        run.tables.get(name).write.parquet(f"{folder}/{name}.parquet")
    events = run.tables.site_events
    every = sorted(r[0] for r in events.select("last_processed_date").distinct().collect())
    loads = [dt.datetime(2026, 1, 10), dt.datetime(2026, 3, 1), *every[-4:]]
    pick, kinds = random.Random(4), ["SMV", "SMC", "SIV", "none"]
    visits = events.where("record_kind = 'visit' and visit_id is not null").dropDuplicates(["hrow_id"]).collect()
    parts = []
    for load in loads:
        rows = [r.asDict() | {"last_processed_date": load} for r in visits if pick.random() < 0.4]
        for row in rows:
            if pick.random() < 0.3:
                row["event_type"] = pick.choice(kinds)
            if pick.random() < 0.05:
                row["visit_id"] = pick.choice(visits).visit_id
        parts.append(spark.createDataFrame([tuple(row[c] for c in events.columns) for row in rows], events.schema))
    return folder, loads, parts


def test_each_load_equals_rating_anew(spark, some_loads):
    folder, loads, parts = some_loads
    tables = NamedTables(spark, f"upkeep_{uuid4().hex}")
    colours, seen = {}, 0
    for n, (load, part) in enumerate(zip(loads, parts)):
        part.write.mode("append").parquet(f"{folder}/site_events.parquet")
        if n == 2:  # two loads in one run
            continue
        changes = upkeep.visit_report_upkeep(spark, folder, tables).collect()
        t = open_run(spark, folder).tables
        for done in loads[n - 1 : n + 1] if n == 3 else [load]:
            now = rated_anew(t, done)
            expected = {(p, colours.get(p), now.get(p)) for p in colours.keys() | now.keys() if colours.get(p) != now.get(p)}
            assert {tuple(r)[1:] for r in map(lambda r: (r.last_processed_date, r.project_id, r.old_rag, r.new_rag), changes) if r[0] == done} == expected
            colours, seen = now, seen + len(expected)
        assert stored(tables) == colours and len(changes) == seen
    where = tables.location(upkeep.CHANGES)
    assert upkeep.visit_report_upkeep(spark, folder, tables).count() == seen > 5
    assert tables.location(upkeep.CHANGES) == where
    scratch = NamedTables(spark, f"upkeep_{uuid4().hex}")
    again = upkeep.visit_report_upkeep(spark, folder, scratch)
    assert again.exceptAll(tables.read(upkeep.CHANGES)).isEmpty() and again.count() == seen
    assert stored(scratch) == colours
    # A load that comes late changes what was known after it.
    late = parts[0].withColumn("last_processed_date", F.lit(loads[1] + dt.timedelta(days=1)).cast("timestamp_ntz"))
    late.write.mode("append").parquet(f"{folder}/site_events.parquet")
    upkeep.visit_report_upkeep(spark, folder, tables)
    assert stored(tables) == rated_anew(open_run(spark, folder).tables, loads[-1])


def test_first_day_after_so_many_working_days(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(n) for n in range(15)]
    df = spark.createDataFrame([(d, n) for d in days for n in (0, 7, 10, 19)], "start date, days int")
    after = worked_through("start", F.col("days"))
    checked = df.select((working_days("start", after) > F.col("days")).alias("passed"), (working_days("start", F.date_sub(after, 1)) > F.col("days")).alias("before"))
    assert {tuple(r) for r in checked.collect()} == {(True, False)}

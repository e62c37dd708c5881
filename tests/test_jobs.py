"""Scheduled jobs: atomic publication, reruns, resumption after a stop,
upserts, dated snapshots and incremental site detail."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from sitelens.params import RunParams
from sitelens.plans import jobs
from sitelens.plans.context import open_run
from sitelens.plans.sites import site_detail
from sitelens.sources.named_tables import NamedTables

from .conftest import data_dir
from .support import assert_same_bag, bag

ROOT = data_dir("sf0.01")


def fresh(spark):
    return NamedTables(spark, f"jobs_{uuid4().hex}")


def test_nightly_refresh_is_repeatable_and_equals_the_reports(spark):
    wh = fresh(spark)
    first = jobs.nightly_site_refresh(spark, ROOT, warehouse=wh).collect()
    tables1 = {t: bag(wh.read(t).collect()) for t in ["site_detail", "mvr_aging", "mvrs_outstanding", "mvrs_overdue", "mvr_aging_kpi"]}
    second = jobs.nightly_site_refresh(spark, ROOT, warehouse=wh).collect()
    tables2 = {t: bag(wh.read(t).collect()) for t in tables1}
    assert bag(first) == bag(second)
    assert tables1 == tables2
    run = open_run(spark, ROOT)
    from sitelens.plans import visit_reports as vr

    expected = vr.report_tables(run)["mvr_aging_kpi"].collect()
    assert_same_bag(first, expected, "nightly")


@pytest.mark.parametrize("stop", ["stage_detail", "promote_detail", "mvr_aging", "mvrs_overdue"])
def test_resumed_refresh_equals_a_clean_run(spark, stop):
    clean_wh = fresh(spark)
    clean = jobs.resumable_nightly_refresh(spark, ROOT, warehouse=clean_wh).collect()
    wh = fresh(spark)
    with pytest.raises(jobs.StopRun):
        jobs.resumable_nightly_refresh(spark, ROOT, warehouse=wh, stop_after=stop)
    table = {"stage_detail": "site_detail_staged", "promote_detail": "site_detail"}.get(stop, stop)
    stored = wh.location(table)
    resumed = jobs.resumable_nightly_refresh(spark, ROOT, warehouse=wh).collect()
    assert bag(resumed) == bag(clean)
    assert wh.location(table) == stored
    for t in ["site_detail", "mvr_aging", "mvrs_outstanding", "mvrs_overdue", "mvr_aging_kpi"]:
        assert bag(wh.read(t).collect()) == bag(clean_wh.read(t).collect()), t


def test_promotion_switches_readers_in_one_step(spark):
    wh = fresh(spark)
    wh.point("site_detail", wh.write(spark.createDataFrame([(1,)], "x int"), "site_detail_staged"))
    before = wh.location("site_detail")
    # a new copy is invisible to readers until the table points to it
    copy = wh.write(spark.createDataFrame([(2,), (3,)], "x int"), "site_detail_staged")
    assert wh.location("site_detail") == before
    assert [r.x for r in wh.read("site_detail").collect()] == [1]
    wh.point("site_detail", copy)
    assert sorted(r.x for r in wh.read("site_detail").collect()) == [2, 3]


def test_published_tables_are_orc_with_snappy(spark):
    import pyarrow.orc as orc

    wh = fresh(spark)
    folder = wh.write(spark.createDataFrame([(1, "a")], "x int, y string"), "t").removeprefix("file:")
    files = [f for f in os.listdir(folder) if f.endswith(".orc")]
    assert files
    assert orc.ORCFile(os.path.join(folder, files[0])).compression == "SNAPPY"


def test_upsert_is_idempotent_and_order_free(spark):
    run = open_run(spark, ROOT)
    events = run.tables.site_events
    loads = [r[0] for r in events.select("last_processed_date").distinct().orderBy("last_processed_date").collect()]
    early = events.where(F.col("last_processed_date") <= F.lit(loads[len(loads) // 2]))
    late = events.where(F.col("last_processed_date") > F.lit(loads[len(loads) // 2]))
    wh = fresh(spark)
    jobs.apply_loads(wh, late)
    jobs.apply_loads(wh, early)
    jobs.apply_loads(wh, early)
    got = wh.read("site_events_current").collect()
    expected = jobs.merge_latest(None, events).collect()
    assert bag(got) == bag(expected)
    assert len({r.hrow_id for r in got}) == len(got)


def test_snapshot_append_replaces_only_its_date(spark):
    wh = fresh(spark)
    p = RunParams.resolve(spark, ROOT)
    other = p.with_(scorecard_load=p.load.replace(year=p.load.year - 1))
    jobs.scorecard_snapshot_append(spark, ROOT, params=other, warehouse=wh)
    first = jobs.scorecard_snapshot_append(spark, ROOT, params=p, warehouse=wh).collect()
    again = jobs.scorecard_snapshot_append(spark, ROOT, params=p, warehouse=wh).collect()
    assert bag(first) == bag(again)
    dates = {r.snapshot_date for r in again}
    assert dates == {p.load.date(), other.scorecard_load.date()}


def test_incremental_detail_lists_new_or_changed_rows_only(spark):
    run = open_run(spark, ROOT)
    p, t = run.params, run.tables
    got = jobs.incremental_site_detail(spark, ROOT).collect()
    cols = [c for c in t.site_events.columns if c != "last_processed_date"]
    cur = {tuple(r) for r in t.site_events.where(F.col("last_processed_date") == F.lit(p.load)).select(*cols).collect()}
    prev = {tuple(r) for r in t.site_events.where(F.col("last_processed_date") == F.lit(p.previous_load)).select(*cols).collect()}
    changed = {row[0] for row in cur - prev}
    detail = site_detail(t.site_events, t.visit_facts, t.site_history, t.people, t.site_facilities, p.load)
    expected = [r for r in detail.select("hrow_id", "project_id", "int_site_id", "event_type", "event_date", "visit_id", "last_processed_date").collect() if r.hrow_id in changed]
    assert_same_bag(got, expected, "incremental")


def at_once(work, n=12):
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(work, range(n)))


def test_runs_that_publish_at_once_each_store_a_whole_table(spark):
    wh = fresh(spark)

    def publish(i):
        rows = spark.createDataFrame([(i, k) for k in range(4)], "run int, k int")
        return wh.replace(rows, "t").collect()

    assert at_once(lambda i: {r.run for r in publish(i)} == {i}) == [True] * 12
    last = wh.read("t").collect()
    assert len(last) == 4 and len({r.run for r in last}) == 1


def test_partitions_appended_at_once_are_all_kept_and_none_twice(spark):
    wh = fresh(spark)
    odd = ["a", "A", "a ", "é'\\/%3A", "31E5", "01"]

    def append(i):
        wh.add_partitions(spark.createDataFrame([(i, odd[i % 6]), (i, None)], "run int, p string"), "t", "p")

    at_once(append)
    assert sorted(r.p for r in wh.read("t").collect()) == sorted(odd)


def test_replaced_table_takes_the_declared_widths_and_new_columns(spark):
    from sitelens.schemas import KPI_RAW

    wh = fresh(spark)
    wh.replace(spark.createDataFrame([(1,)], "x int"), "kpi_raw")
    rows = spark.createDataFrame([("P", "x" * 200, None, None, None, None, None)], KPI_RAW.struct)
    wh.replace(rows, "kpi_raw", KPI_RAW)
    assert [len(r.event_type) for r in wh.read("kpi_raw").collect()] == [100]


def test_upserts_at_once_lose_no_load(spark):
    root, later, _ = with_later_load(spark)
    wh = fresh(spark)
    jobs.site_events_upsert(spark, root, warehouse=wh)
    before = wh.location("site_events_current")
    later.write.mode("append").parquet(f"{root}/site_events.parquet")
    jobs.site_events_upsert(spark, root, warehouse=wh)
    # a run that started before the later load was merged stores its copy last
    wh.point("site_events_current", before)
    got = jobs.site_events_upsert(spark, root, warehouse=wh).collect()
    assert bag(got) == bag(jobs.merge_latest(None, open_run(spark, root).tables.site_events).collect())


def test_upsert_load_by_load_matches_brute_force(spark):
    from sitelens.schemas import INPUTS

    def row(hid, day, site):
        when = None if day is None else dt.datetime(2026, 5, day, 2)
        return (hid, "site", "P1", site, "US", "SIV", None, when, "MC", when)

    loads = [
        [row("a", 1, "s1"), row("b", 1, "s1"), row(None, 1, "s0")],
        [row("a", 2, "s2"), row("c", 2, "s3"), row("c", 2, "s3")],  # repeated row
        [row("b", 3, "s4"), row(None, 3, "s9"), row("d", None, "s5")],
    ]
    schema = INPUTS["site_events"]
    wh = fresh(spark)
    for load in [loads[2], loads[0], loads[1], loads[1]]:  # out of order, one twice
        jobs.apply_loads(wh, spark.createDataFrame(load, schema))
    got = wh.read("site_events_current").collect()
    newest = {}
    for r in [r for load in loads for r in load]:
        key, when = r[0], r[9]
        if key not in newest or (when is not None and (newest[key][9] is None or when > newest[key][9])):
            newest[key] = r
    assert bag(got) == bag(newest.values())


def with_later_load(spark, long_ids=False):
    """A copy of the input tables in which a load of one day later brings two new events."""
    import shutil

    root = tempfile.mkdtemp(prefix="later-load-")
    for name in ["visit_facts", "site_history", "people", "site_facilities"]:
        shutil.copy(os.path.join(ROOT, f"{name}.parquet"), root)
    events = open_run(spark, ROOT).tables.site_events
    last = RunParams.resolve(spark, ROOT).load
    current = events.where(F.col("last_processed_date") == F.lit(last))
    stamp = F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
    new = current.orderBy("hrow_id").limit(2).withColumn("hrow_id", F.concat(F.lit("x" * 300 if long_ids else "x"), "hrow_id"))
    later = current.unionByName(new).withColumn("last_processed_date", stamp)
    events.write.parquet(f"{root}/site_events.parquet")
    return root, later, last


def test_a_load_that_arrives_in_the_session_is_used(spark):
    root, later, last = with_later_load(spark, long_ids=True)
    assert open_run(spark, root).params.load == last
    later.write.mode("append").parquet(f"{root}/site_events.parquet")
    run = open_run(spark, root)
    assert run.params.load > last and run.params.previous_load == last
    got = jobs.incremental_site_detail(spark, root).collect()
    assert got and all(r.hrow_id.startswith("x" * 200) for r in got)


def test_resumed_refresh_restores_what_another_run_replaced(spark):
    wh = fresh(spark)
    clean = jobs.nightly_site_refresh(spark, ROOT, warehouse=fresh(spark)).collect()
    for stop in ("stage_detail", "mvr_aging"):
        with pytest.raises(jobs.StopRun):
            jobs.resumable_nightly_refresh(spark, ROOT, warehouse=wh, stop_after=stop)
        p = RunParams.resolve(spark, ROOT)
        jobs.nightly_site_refresh(spark, ROOT, p.with_(load=p.previous_load, as_of=p.previous_load.date()), wh)
    assert bag(jobs.resumable_nightly_refresh(spark, ROOT, warehouse=wh).collect()) == bag(clean)
    assert {r.last_processed_date for r in wh.read("site_detail").collect()} == {RunParams.resolve(spark, ROOT).load}


def test_upsert_merges_new_loads_only(spark):
    root, later, _ = with_later_load(spark)
    wh = fresh(spark)
    jobs.site_events_upsert(spark, root, warehouse=wh)
    stored = wh.location("site_events_current")
    jobs.site_events_upsert(spark, root, warehouse=wh)
    assert wh.location("site_events_current") == stored
    later.write.mode("append").parquet(f"{root}/site_events.parquet")
    got = jobs.site_events_upsert(spark, root, warehouse=wh).collect()
    assert bag(got) == bag(jobs.merge_latest(None, open_run(spark, root).tables.site_events).collect())


def test_empty_snapshot_clears_its_date(spark):
    wh = fresh(spark)
    rows = spark.createDataFrame([(1,)], "x int")
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    for day in days:
        wh.replace_partition(rows, "cards", "snapshot_date", day)
    got = wh.replace_partition(rows.limit(0), "cards", "snapshot_date", days[1])
    assert [r.snapshot_date for r in got.collect()] == days[:1]


def test_a_load_delivered_again_with_other_ids_is_merged(spark):
    events = open_run(spark, ROOT).tables.site_events.limit(20)
    again = events.withColumn("hrow_id", F.concat(F.lit("again-"), "hrow_id"))
    wh, folder = fresh(spark), tempfile.mkdtemp(prefix="again-")
    for name, rows in {"first": events, "second": again}.items():
        rows.write.parquet(f"{folder}/{name}/site_events.parquet")
        got = jobs.site_events_upsert(spark, f"{folder}/{name}", warehouse=wh).collect()
    ids = {r.hrow_id for r in events.collect()}
    assert {r.hrow_id for r in got} == ids | {f"again-{i}" for i in ids}

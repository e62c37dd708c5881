"""Backlog trend, resolution time and site activation against plain loops over
the stored rows."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from sitelens.plans import indicators, visit_reports
from sitelens.plans.context import open_run

from .conftest import data_dir

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def run(spark):
    return open_run(spark, data_dir("sf0.001"))


def test_backlog_trend(spark, run):
    as_of = run.params.as_of
    smc = {(r.project_id, r.int_site_id, r.visit_id) for r in run.tables.site_events.collect() if r.event_type == "SMC"}
    facts = defaultdict(list)
    for r in run.tables.visit_facts.collect():
        if r.sys_update_date:
            facts[r.project_code, r.int_site_id, r.int_site_visit_id].append(r)
    wanted: dict = defaultdict(lambda: [0, 0])
    for key, rows in facts.items():
        newest = max(r.sys_update_date for r in rows)
        rows = [r for r in rows if r.sys_update_date == newest]
        end = min((r.visit_end_date.date() for r in rows if r.visit_end_date), default=None)
        done = min((r.mvr_completion_date.date() for r in rows if r.mvr_completion_date), default=None)
        if end is None:
            continue
        day, weekdays = end, 0
        while day <= as_of and (done is None or day < done):
            weekdays += day.weekday() < 5
            if day.weekday() == 6:
                for monitor in {r.visit_monitoring_cra for r in rows}:
                    wanted[monitor, day][0] += 1
                    wanted[monitor, day][1] += weekdays > (7 if key in smc else 10)
            day += DAY
    for monitor in {m for m, _ in wanted}:
        day = min(d for m, d in wanted if m == monitor)
        while day <= as_of:
            wanted[monitor, day][0] += 0
            day += 7 * DAY
    got = run_rows(visit_reports.run_monitor_backlog_trend(spark, run.root), 2)
    assert len(got) > 50 and got == {k: tuple(v) for k, v in wanted.items()}


def run_rows(df, keys):
    rows = df.collect()
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_resolution_time(spark, run):
    last: dict = {}
    for r in run.tables.query_resolutions.collect():
        if r.resolved_on:
            last[r.query_id] = max(last.get(r.query_id, r.resolved_on), r.resolved_on)
    groups = defaultdict(list)
    for q in {(r.query_id, r.project_id, r.form_name, r.opened_on) for r in run.tables.data_queries.collect()
              if r.query_id is not None and (r.query_status or "").strip(" ").lower() == "answered"}:
        at = last.get(q[0])
        groups[q[1:3]].append((at.date() - q[3].date()).days if at and q[3] else None)
    got = run_rows(indicators.run_query_resolution_time(spark, run.root), 2)
    assert got.keys() == groups.keys() and got
    for key, days in groups.items():
        timed = [d for d in days if d is not None]
        assert got[key][:2] == (len(days), len(timed))
        if timed:
            assert got[key][2:] == pytest.approx((statistics.mean(timed), statistics.median(timed), max(timed)))
        else:
            assert got[key][2:] == (None, None, None)


def test_site_activation(spark, run):
    p, sites = run.params, defaultdict(lambda: defaultdict(list))
    for r in run.tables.site_events.collect():
        if r.last_processed_date == p.load and r.record_kind == "milestone":
            sites[r.project_id, r.int_site_id][r.event_type].extend([r.event_date.date()] if r.event_date else [])
    wanted = defaultdict(list)
    for (project, _), found in sites.items():
        wanted[project]
        first = [min(found[n], default=None) if n in found else None for n in ("SITE_SELECTED", "SITE_ACTIVATED")]
        if None not in first and first[0] <= first[1] <= p.as_of:
            wanted[project].append((first[1] - first[0]).days)
    got = {r.project_id: (r.value, r.kpi_rag) for r in indicators.run_site_activation_kpi(spark, run.root).collect()}
    assert got.keys() == wanted.keys()
    for project, days in wanted.items():
        value = statistics.median(days) if days else None
        colour = value is not None and ("GREEN" if value < 60 else "AMBER" if value <= 120 else "RED") or None
        assert got[project] == (value, colour)

"""Jobs that store tables return what the reports compute, and hand-made rows
for the groups of projects and sites."""

import datetime as dt
import statistics
from uuid import uuid4

from sitelens.plans import approx, indicators, jobs, networks, scorecard
from sitelens.plans import visit_reports as reports
from sitelens.plans.context import open_run
from sitelens.schemas import INPUTS
from sitelens.sources.named_tables import NamedTables

from .conftest import data_dir
from .support import assert_same_bag

ROOT = data_dir("sf0.001")


def fresh(spark):
    return NamedTables(spark, f"stored_{uuid4().hex}")


def test_scorecard_refresh_equals_the_report(spark):
    expected = scorecard.run_project_kpi(spark, ROOT).collect()
    wh = fresh(spark)
    got = jobs.scorecard_refresh(spark, ROOT, warehouse=wh).collect()
    assert expected
    assert_same_bag(got, expected, "scorecard")
    assert_same_bag(wh.read("project_kpi").collect(), expected, "stored scorecard")


def test_promoted_detail_holds_the_current_load(spark):
    wh = fresh(spark)
    got = jobs.promote_site_detail(spark, ROOT, warehouse=wh)
    assert_same_bag(got.collect(), wh.read("site_detail").select(*got.columns).collect(), "detail")
    assert {r.last_processed_date for r in got.collect()} == {open_run(spark, ROOT).params.load}


def test_indicator_refresh_and_board(spark):
    got = jobs.indicator_refresh(spark, ROOT, warehouse=fresh(spark)).collect()
    ages = {(r.project_id, r.kpi_rag) for r in indicators.run_query_aging_kpi(spark, ROOT).collect()}
    assert {(r.project, r.kpi_rag) for r in got if r.indicator == "query_aging"} == ages
    names = {"co_status": "change_orders", "investigator_payments": "payments", "query_aging": "query_aging", "site_data_entry": "data_entry"}
    rated = [(r.project, names[r.indicator], r.kpi_rag) for r in got]
    rated += [(r.project_id, "mvr", r.kpi_rag) for r in reports.run_mvr_aging_kpi(spark, ROOT).collect()]
    order = ["GREEN", "AMBER", "RED"]
    worst: dict = {}
    for project, name, colour in rated:
        row = worst.setdefault(project, {})
        colour = "RED" if colour == "RAW" else colour
        if colour in order:
            row[name] = max(row.get(name, colour), colour, key=order.index)
    worst.pop(None, None)
    board = {r.project_id: {k: v for k, v in r.asDict().items() if v and k != "project_id"} for r in jobs.indicator_board(spark, ROOT).collect()}
    assert board == worst


def test_worst_current_rating(spark):
    rows = [("P", "green", 1), ("P", "Red", 2), ("P", "Red", 1), ("Q", "Amber", 1), ("Q", "Grey", 3), ("R", None, 1)]
    df = spark.createDataFrame([(p, v, dt.datetime(2026, 1, d)) for p, v, d in rows], "project_code string, event_value string, event_date timestamp_ntz")
    got = {r.project_code: (r.worst, r.n_red, r.last_rated.day) for r in scorecard.worst_current_rating(df).collect()}
    assert got == {"P": ("RED", 2, 2), "Q": ("AMBER", 0, 3)}


def test_projects_that_share_masters(spark):
    rows = [(1, "A", "a", "M1"), (2, "B", None, "M1"), (3, "C", "c", "M2"), (2, "B", None, "M2"), (4, "D", "d", "M3"), (5, "E", "e", None)]
    df = spark.createDataFrame(rows, INPUTS["plan_entities"].names).select("planning_code", "short_name", "inc_project_code", "master_proj_id")
    got = {r.project_code: (r.group_id, r.group_size) for r in networks.master_project_groups(df).collect()}
    assert got == {"a": ("B", 3), "B": ("B", 3), "c": ("B", 3), "d": ("d", 1)}


def test_sites_that_share_investigators(spark):
    rows = [("S1", 1, "Y"), ("S2", 1, "Y"), ("S2", 2, "Y"), ("S3", 2, "Y"), ("S4", 1, "N"), ("S5", 3, "Y")]
    df = spark.createDataFrame(rows, "int_site_id string, int_pi_id long, active_flag string")
    got = {r.int_site_id: (r.group_id, r.pis) for r in networks.pi_site_network(df).collect()}
    assert got == {"S1": ("S1", 2), "S2": ("S1", 2), "S3": ("S1", 2), "S5": ("S5", 1)}


def test_median_lag_is_close_to_the_exact_one(spark):
    start = dt.datetime(2026, 1, 1)
    lags = [(i * 37) % 101 for i in range(301)]
    rows = [("P", start, start + dt.timedelta(days=n)) for n in lags] + [("P", start, None), ("Q", None, start)]
    df = spark.createDataFrame(rows, "project_code string, visit_end_date timestamp_ntz, mvr_completion_date timestamp_ntz")
    (row,) = approx.approx_report_lag_median(df).collect()
    assert row.completed == 301 and abs(row.median_lag - statistics.median(lags)) <= 1

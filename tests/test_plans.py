"""Physical plans: no Python evaluation, no nested-loop or cartesian joins,
filters and column pruning reach the scans, and results do not depend on
the number of shuffle partitions."""

import contextlib
import io

import pytest

from sitelens.plans import indicators as ind
from sitelens.plans import quality, scorecard as sc, sites
from sitelens.plans import visit_reports as vr
from sitelens.plans.context import open_run

from .conftest import data_dir
from .support import bag


def plans(run):
    t, p = run.tables, run.params
    detail = sites.site_detail(t.site_events, t.visit_facts, t.site_history, t.people, t.site_facilities, p.load)
    ratings = sc.kpi_raw(t.plan_entities, t.rating_history, t.plan_notes, p.load)
    reports = vr.report_tables(run, detail)
    return {
        "site_detail": detail,
        "site_detail_replica": sites.site_detail_replica(t.site_events, t.site_master, p.load),
        "mvr_aging_kpi": reports["mvr_aging_kpi"],
        "mvr_aging_kpi_corrected": vr.mvr_aging_kpi_corrected(detail, p.load, p.as_of),
        "co_status_kpi": ind.co_status_kpi(t.project_contracts, p.load, p.as_of),
        "query_aging_kpi": ind.query_aging_kpi(t.data_queries, p.load),
        "kpi_raw": ratings,
        "project_kpi": sc.project_kpi(ratings, sc.kpi_category_raw(ratings), p.load),
        "stale_site_events": quality.stale_site_events(t.site_events, p.load),
        "project_site_footprint": quality.project_site_footprint(t.site_events, t.visit_facts, p.load, p.as_of),
    }


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def run(spark):
    return open_run(spark, data_dir("sf0.01"))


PLANS = [
    "site_detail", "site_detail_replica", "mvr_aging_kpi", "mvr_aging_kpi_corrected", "co_status_kpi",
    "query_aging_kpi", "kpi_raw", "project_kpi", "stale_site_events", "project_site_footprint",
]


@pytest.mark.parametrize("name", PLANS)
def test_plans_stay_in_the_jvm_without_cartesian_joins(run, name):
    text = physical(plans(run)[name])
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_snapshot_filter_and_pruning_reach_the_scan(run):
    text = physical(plans(run)["site_detail"])
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "last_processed_date" in line]
    assert scan and "EqualTo(last_processed_date" in scan[0]
    schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema") and "hrow_id" in line]
    assert schemas and all("record_kind" in s for s in schemas)
    qa = physical(plans(run)["query_aging_kpi"])
    read = [line for line in qa.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("query_text" not in r and "form_name" not in r for r in read)


def test_latest_rows_use_a_partial_group_limit(run):
    text = physical(plans(run)["site_detail"])
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["site_detail", "mvr_aging_kpi", "project_kpi", "project_site_footprint"])
def test_results_do_not_depend_on_shuffle_partitions(spark, run, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = bag(plans(run)[name].collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = bag(plans(run)[name].collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many

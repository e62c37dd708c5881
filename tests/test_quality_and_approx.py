"""Data-quality reports on hand-made rows, validated loading, and the error
bounds of the approximate reports against exact counts."""

import datetime as dt
import os
import tempfile
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from sitelens.plans import approx, quality
from sitelens.schemas import INPUTS
from sitelens.sources.tables import SchemaMismatch
from sitelens.sources.named_tables import NamedTables

from .conftest import data_dir

LOAD = dt.datetime(2024, 3, 15, 2, 0)
OLD = dt.datetime(2024, 3, 14, 2, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, INPUTS[name])


def ev(hrow, kind="milestone", source="MC", visit=None, load=LOAD, site="S1", project="P1", date=LOAD):
    return (hrow, kind, project, site, "FRA", "X", visit, date, source, load)


def test_repeated_and_stale_rows(spark):
    events = frame(spark, "site_events", [
        ev("a"), ev("a"), ev("a", load=OLD), ev("b", load=OLD), ev("b", load=OLD),
        ev("c", kind="visit", load=OLD), (None, None, "P1", "S1", None, None, None, None, None, OLD),
        (None, None, "P1", "S1", None, None, None, None, None, OLD),
    ])
    rep = sorted((r.hrow_id or "", r.copies) for r in quality.repeated_event_rows(events).collect())
    assert rep == [("", 2), ("a", 2), ("b", 2)]
    stale = {r.hrow_id: (r.last_load, r.record_kind) for r in quality.stale_site_events(events, LOAD).collect()}
    assert stale == {"b": (OLD, "milestone"), "c": (OLD, "visit"), None: (OLD, None)}


def test_unmatched_events_and_visits_without_facts(spark):
    events = frame(spark, "site_events", [
        ev("known"), ev("nohist", site="S9"), ev("bad", kind="visit", source="mc", visit="V1"),
        ev("both", kind="visit", source=None, visit="V1", site="S9"),
        ev("spaced", site="S1 "), ev("fact", kind="visit", visit="V1"), ev("nofact", kind="visit", visit="V2"),
    ])
    history = frame(spark, "site_history", [("P1", "S1", 1, "R", 1, LOAD, "MC", "Y")])
    got = {r.hrow_id: r.reason for r in quality.unmatched_site_events(events, history, LOAD).collect()}
    assert got == {"nohist": "no_history", "bad": "bad_source", "both": "no_history", "spaced": "no_history"}
    facts = frame(spark, "visit_facts", [("P1", "S1", "V1", None, LOAD, LOAD, LOAD, "1", None, None, None, 1, 1)])
    missing = sorted(r.hrow_id for r in quality.visits_without_facts(events, facts, LOAD).collect())
    assert missing == ["nofact"]


def test_validated_loading_quarantines_with_the_first_failing_rule(spark):
    folder = tempfile.mkdtemp(prefix="validate-")
    path = os.path.join(folder, "site_events.parquet")
    rows = [
        ev("ok"), ev("ok"), ev("kind", kind="other"), ev("src", source="XX"), ev("src2", source=None),
        ev("novisit", kind="visit"), ev("nodate", date=None), ev("both", kind="nope", source="XX"),
    ]
    frame(spark, "site_events", rows).coalesce(1).write.parquet(path)
    wh = NamedTables(spark, f"checked_{uuid4().hex}")
    passed = quality.validate_site_events(spark, path, wh)
    assert sorted(r.hrow_id for r in passed.collect()) == ["ok", "ok"]
    reasons = {r.hrow_id: r.reason for r in wh.read("site_events_quarantine").collect()}
    assert reasons == {
        "kind": "bad_kind", "src": "bad_source", "src2": "bad_source",
        "novisit": "no_visit_id", "nodate": "no_date", "both": "bad_kind",
    }
    counts = {r.outcome: r.rows for r in wh.read("site_events_validation_counts").collect()}
    assert counts == {"passed": 2, "quarantined": 6}


def test_validated_loading_rejects_another_schema(spark):
    folder = tempfile.mkdtemp(prefix="validate-bad-")
    path = os.path.join(folder, "site_events.parquet")
    frame(spark, "site_events", [ev("a")]).withColumn("event_date", F.col("event_date").cast("string")).write.parquet(path)
    wh = NamedTables(spark, f"checked_{uuid4().hex}")
    with pytest.raises(SchemaMismatch):
        quality.validate_site_events(spark, path, wh)


@pytest.fixture(scope="module")
def tables(spark):
    root = data_dir("sf0.01")
    return {n: spark.read.schema(INPUTS[n]).parquet(os.path.join(root, f"{n}.parquet")) for n in INPUTS}


def test_distinct_estimates_within_bounds(spark, tables):
    est = {r.project_id: r.sites for r in approx.approx_sites_per_project(tables["site_events"]).collect()}
    exact = {
        r.project_id: r.n
        for r in tables["site_events"].where(F.col("project_id").isNotNull())
        .groupBy("project_id").agg(F.count_distinct("int_site_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)
    q = tables["data_queries"]
    status = F.lower(F.trim("query_status"))
    open_q = q.where(status.isin("open", "reopened"))
    exact_ids = {
        (r.project_id, r.form_name): r.n
        for r in open_q.groupBy("project_id", "form_name").agg(F.count_distinct("query_id").alias("n")).collect()
    }
    est_ids = {(r.project_id, r.form_name): r.open_ids for r in approx.approx_distinct_open_queries(q).collect()}
    assert set(est_ids) == set(exact_ids)
    assert all(abs(est_ids[k] - exact_ids[k]) <= max(1, 0.05 * exact_ids[k]) for k in exact_ids)


def test_quantiles_are_values_near_the_exact_rank(spark, tables):
    q = tables["data_queries"]
    got = {r.project_id: r for r in approx.approx_query_age_quantiles(q).collect()}
    ages = {}
    for r in q.select("project_id", "query_age").where(F.col("query_age").isNotNull()).collect():
        ages.setdefault(r.project_id, []).append(r.query_age)
    for project, values in ages.items():
        values.sort()
        n = len(values)
        row = got[project]
        assert row.n == n
        for est, frac in ((row.p50, 0.5), (row.p90, 0.9)):
            lo = values[max(0, int(frac * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(frac * n + 0.01 * n))]
            assert lo <= est <= hi


def test_top_sites_are_exact(spark, tables):
    q = tables["data_queries"]
    got = approx.approx_top_query_sites(q).collect()
    counts = sorted(
        ((r["count"], r.project_id, r.int_site_id) for r in q.groupBy("project_id", "int_site_id").count().collect()),
        key=lambda t: (-t[0], t[1] or "", t[2] or ""),
    )
    assert [(r.queries, r.project_id, r.int_site_id) for r in got] == counts[:20]

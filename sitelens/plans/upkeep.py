"""The visit-report rating of every project, kept up to date load by load.

A report is open, overdue or old for certain spans of time: from its visit's end, or
from the day when too many working days have passed, until it is completed or the
event behind it changes. Where these spans begin and end, a project's counts step up
or down; between two steps its colour cannot change. So no load is computed by
itself: the steps are summed up over the loads, and colours are compared where there
was a step.

Three tables are stored: the events as last delivered, each project's colour with the
day of its next step, and all changes of colour. A run reads the projects whose events
changed or whose next step has come, and leaves the others alone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens import rules
from sitelens.functions.columns import recode
from sitelens.functions.dates import worked_through
from sitelens.plans.context import open_run
from sitelens.plans.jobs import load_marks
from sitelens.sources.checkpoints import materialize
from sitelens.sources.named_tables import NamedTables

EVENTS, RATINGS, CHANGES = "visit_report_events", "visit_report_ratings", "visit_report_changes"
_LOAD = "last_processed_date"
_SAID = ("record_kind", "data_source", "project_id", "int_site_id", "event_type", "visit_id")
_COUNTS = ("open", "overdue", "old")


def event_versions(site_events: DataFrame) -> DataFrame:
    """What each row id said about its visit, and since and until which load."""
    order = Window.partitionBy("hrow_id").orderBy(_LOAD)
    said = F.struct(*_SAID)
    rows = site_events.select("hrow_id", F.col(_LOAD).alias(_LOAD), *_SAID).where(F.col(_LOAD).isNotNull())
    # Loads that repeat what an earlier one said add nothing.
    changed = rows.withColumn("before", F.lag(said).over(order)).where(~said.eqNullSafe(F.col("before"))).drop("before")
    return changed.withColumn("until", F.lead(_LOAD).over(order))


def report_steps(versions: DataFrame, visit_facts: DataFrame, site_history: DataFrame) -> DataFrame:
    """(project_id, at, open, overdue, old): by how much each project's counts change, and when."""
    kind = recode("event_type", rules.VISIT_TYPES)
    visits = versions.where((F.col("record_kind") == "visit") & F.col("data_source").isin(*rules.SOURCE_CODES)).select(
        "project_id", "int_site_id", "visit_id", kind.alias("kind"), F.col(_LOAD).alias("since"), "until"
    )
    facts = visit_facts.where("visit_end_date is not null").select(
        F.col("project_code").alias("project_id"), "int_site_id", F.col("int_site_visit_id").alias("visit_id"), "visit_end_date", "mvr_completion_date"
    )
    registered = site_history.select(F.col("project_code").alias("project_id"), "int_site_id")
    site = ["project_id", "int_site_id"]
    reports = visits.where(F.col("kind").isin(*rules.REPORT_TYPES)).join(facts.distinct(), [*site, "visit_id"]).join(registered, site, "left_semi")

    end = F.col("visit_end_date")
    limit = F.when(F.col("kind") == "SMC", rules.REPORT_LIMITS["SMC"]).otherwise(rules.REPORT_LIMITS["IMV"])
    late = lambda days: worked_through(end, days).cast("timestamp_ntz")
    starts = {"open": end, "overdue": F.greatest(end, late(limit)), "old": F.greatest(end, late(F.lit(rules.REPORT_AGE_LIMIT)))}
    until = F.least("until", "mvr_completion_date")
    spans = F.array(*(F.struct(F.lit(name).alias("count"), F.greatest("since", start).alias("since"), until.alias("until")) for name, start in starts.items()))
    report = ["project_id", "kind", "visit_id", "count"]
    held = reports.select("project_id", "kind", "visit_id", F.inline(spans)).where("until is null or since < until")
    edge = lambda c, by: F.struct(F.col(c).alias("at"), F.lit(by).alias("by"))
    # A visit may have several facts and events; it counts while any of them holds.
    edges = held.select(*report, F.inline(F.array(edge("since", 1), edge("until", -1)))).where("at is not null")
    sums = edges.groupBy(*report, "at").agg(F.sum("by").alias("by"))
    holding = F.sum("by").over(Window.partitionBy(*report).orderBy("at"))
    steps = sums.withColumn("now", holding).withColumn(
        "step", (F.col("now") > 0).cast("int") - (F.col("now") - F.col("by") > 0).cast("int")
    )
    counted = [F.sum(F.when(F.col("count") == name, F.col("step")).otherwise(0)).alias(name) for name in _COUNTS]
    return steps.where("step != 0").groupBy("project_id", "at").agg(*counted)


def _colour() -> Column:
    mild = (F.col("old") == 0) & (F.col("overdue") * 100.0 / F.col("open") < rules.REPORT_OVERDUE_PCT)
    return F.when(F.col("open") > 0, F.when(F.col("overdue") == 0, "GREEN").when(mild, "AMBER").otherwise("RED"))


def colours(steps: DataFrame, loads: list, known: DataFrame) -> DataFrame:
    """(project_id, load, old_rag, new_rag): the colour of each project at those ``loads`` where it may differ.

    ``known`` gives the colours before the first of them.
    """
    instants = F.array(*(F.lit(load).cast("timestamp_ntz") for load in loads))
    # The first load that sees the step; there is about one load a day.
    seen = F.array_min(F.filter(instants, lambda load: load >= F.col("at")))
    at_loads = steps.withColumn(_LOAD, seen).where(F.col(_LOAD).isNotNull()).select("project_id", _LOAD, *_COUNTS)
    first = F.lit(loads[0]).cast("timestamp_ntz")
    start = known.select("project_id", first.alias(_LOAD), *(F.lit(0).cast("long").alias(c) for c in _COUNTS))
    summed = at_loads.unionByName(start).groupBy("project_id", _LOAD).agg(*(F.sum(c).alias(c) for c in _COUNTS))
    order = Window.partitionBy("project_id").orderBy(_LOAD)
    now = summed.select("project_id", _LOAD, *(F.sum(c).over(order).alias(c) for c in _COUNTS)).withColumn("new_rag", _colour())
    before = F.when(F.row_number().over(order) == 1, F.col("kpi_rag")).otherwise(F.lag("new_rag").over(order))
    return now.join(known.select("project_id", "kpi_rag"), "project_id", "left").select("project_id", _LOAD, before.alias("old_rag"), "new_rag")


def _stored_loads(tables: NamedTables, names: list[str]) -> int:
    """How many of the loads, oldest first, all three tables hold; ``names`` are those of each number."""
    folders = [(tables.location(table) or "").rsplit("/", 1)[-1] for table in (EVENTS, RATINGS, CHANGES)]
    return next((n for n in range(len(names) - 1, 0, -1) if all(f.startswith(f"{names[n]}-") for f in folders)), 0)


def visit_report_upkeep(spark: SparkSession, root: str, warehouse: NamedTables | None = None) -> DataFrame:
    """Bring the stored ratings up to the latest load; return all changes of colour.

    Loads are applied oldest first, each once. The folders of the stored tables are
    named for the loads that they hold. If a load comes late or is delivered anew with
    other rows, no name fits and all is built again, as it is after a stop halfway.
    """
    run = open_run(spark, root, warehouse=warehouse)
    t, tables = run.tables, run.state
    marks = sorted(mark for mark in load_marks(t.site_events) if mark[0] is not None)
    names = [hashlib.sha1(repr(marks[:n]).encode()).hexdigest()[:16] for n in range(len(marks) + 1)]
    loads, done = [load for load, *_ in marks], _stored_loads(tables, names)
    if done and done == len(loads):
        return tables.read(CHANGES)
    events = t.site_events.select("hrow_id", _LOAD, *_SAID)
    known = spark.createDataFrame([], "project_id string, kpi_rag string, due timestamp_ntz")
    changes = spark.createDataFrame([], f"{_LOAD} timestamp_ntz, project_id string, old_rag string, new_rag string")
    if done:
        last = F.lit(loads[done - 1])
        events = tables.read(EVENTS).unionByName(events.where(F.col(_LOAD) > last))
        known, changes = tables.read(RATINGS), tables.read(CHANGES)
    versions = materialize(event_versions(events))
    touched, others = versions, known.limit(0)
    if done:
        moved = versions.where((F.col(_LOAD) > last) | F.col("until").isNotNull()).select("project_id")
        stepping = known.where(F.col("due") <= F.lit(loads[-1])).select("project_id")
        projects = materialize(moved.union(stepping).distinct())
        touched = versions.join(projects, "project_id", "left_semi")
        others = known.join(projects, "project_id", "left_anti")
        known = known.join(projects, "project_id", "left_semi")
    if loads:
        steps = materialize(report_steps(touched, t.visit_facts, t.site_history).where("project_id is not null"))
        found = materialize(colours(steps, loads[done:], known))
        rated = found.groupBy("project_id").agg(F.max_by("new_rag", _LOAD).alias("kpi_rag"))
        due = steps.where(F.col("at") > F.lit(loads[-1])).groupBy("project_id").agg(F.min("at").alias("due"))
        ratings = others.unionByName(rated.join(due, "project_id", "full").where("kpi_rag is not null or due is not null"))
        changed = found.where(~F.col("old_rag").eqNullSafe(F.col("new_rag")))
        changes = changes.unionByName(changed)
    else:
        ratings = known
    tables.replace(versions.where("until is null").drop("until"), EVENTS, run=names[-1])
    tables.replace(ratings, RATINGS, run=names[-1])
    return tables.replace(changes, CHANGES, run=names[-1])
